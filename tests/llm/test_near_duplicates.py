import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import columns, records, read_stored_rows
from wickline.llm import linking, queries
from wickline.llm.components import connected_components
from wickline.llm.linking import BlockSize, link_within_groups
from wickline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from wickline.llm.signatures import MinHash
from wickline.llm.workers import ship_package
from wickline.sources.tables import create_small_df

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force_components(texts: dict[int, str | None], percent: int) -> list[tuple]:
    sets = {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, 1))
        sets[doc_id] = {b" ".join(words[at : at + 5]) for at in starts} - {b""}
    label = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((label[a], label[b]))
            label = {
                doc_id: low if own == high else own for doc_id, own in label.items()
            }
    return [(n, len(sets[n]), label[n], label[n] == n) for n in sets]


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    words, draw = text.split(), random.Random(seed)
    for at in draw.sample(range(len(words)), edits):
        words[at] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("size", [BlockSize(), BlockSize(members=9)])
def test_classes_equal_all_pairs_at_any_block_size(spark, size):
    chain = [prose(1, 200)]
    for step in range(30):
        chain.append(apply_random_edits(chain[-1], step, 2))
    around_the_threshold = [
        apply_random_edits(prose(2, 140), seed, 1 + seed % 4) for seed in range(90)
    ]
    odd = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "a b",
        "b a",
        "É",
        "é",
        prose(3, 30_000),
        prose(3, 29_000),
    ]
    # 17 of 20 shingles is exactly 85%, and 16 of 19 just under it.
    numbers = [
        " ".join(f"{tag}{n}" for n in range(k))
        for tag, k in zip("xxyy", (24, 21, 23, 20))
    ]
    texts = chain + around_the_threshold + odd + numbers + [prose(4)] * 40
    random.Random(0).shuffle(texts)
    found = find_near_duplicate_clusters(
        documents(spark, texts), MinHash(percent=85), size
    )
    expected = brute_force_components(dict(enumerate(texts)), 85)
    assert columns(records(found, "doc_id"), *RESULT_COLUMNS) == expected


def make_templated_texts(count: int) -> list[str]:
    """Texts that are 74% alike, because each fills one gap in a template with its own words."""
    return [
        f"{prose(-1, 90)} {prose(10 + n, 26)} {prose(-2, 90)}" for n in range(count)
    ]


def test_a_templated_family_is_regrouped_without_losing_a_link(spark):
    texts = make_templated_texts(60)
    texts += [apply_random_edits(texts[n], n, 1 + n % 5) for n in range(20)]
    # Gaps so short that the template alone links some of these texts.
    texts += [
        f"{prose(-1, 90)} {prose(500 + n, n)} {prose(-2, 90)}"
        for n in (15, 16, 17, 18, 19)
    ]
    texts += [f"{prose(-1, 90)} {prose(10, 14)} {prose(600, 12)} {prose(-2, 90)}"]
    found = find_near_duplicate_clusters(
        documents(spark, texts), MinHash(), BlockSize(members=9)
    )
    expected = brute_force_components(dict(enumerate(texts)), 80)
    assert columns(records(found, "doc_id"), *RESULT_COLUMNS) == expected
    assert 40 < sum(row[-1] for row in expected) < 80


def test_the_work_on_a_templated_family_grows_in_proportion(spark, monkeypatch):
    span_tiles, tile_rows = linking._span_tiles, []

    def count_and_span(members, matcher):
        tile_rows[-1] += members.count() if matcher.__name__ == "confirmed" else 0
        return span_tiles(members, matcher)

    monkeypatch.setattr(linking, "_span_tiles", count_and_span)
    for count in (200, 800):
        tile_rows.append(0)
        given = documents(spark, make_templated_texts(count))
        assert (
            find_near_duplicate_clusters(given, size=BlockSize(50))
            .filter("kept")
            .count()
            == count
        )
    assert tile_rows[1] < 4.5 * tile_rows[0]


def test_classes_of_null_and_repeated_ids_beside_clashing_columns(spark):
    rows = [
        (None, prose(1)),
        (4, prose(1)),
        (4, prose(1)),
        (4, prose(2)),
        (3, prose(2)),
    ]
    given = with_clashing_columns(
        create_documents_df(spark, [(*row, None, None) for row in rows])
    )
    found = records(find_near_duplicate_clusters(given), "doc_id", "component_id")
    expected = [
        (3, 3, True),
        (4, 3, False),
        (4, 4, True),
        (4, 4, True),
        (None, 4, False),
    ]
    assert columns(found, "doc_id", "component_id", "kept") == expected


def test_query_equals_all_pairs_without_any_broadcast(spark, small_data, as_if_large):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(small_data, "documents")
    }
    found = records(queries.near_duplicates(spark, small_data), "doc_id")
    assert columns(found, *RESULT_COLUMNS) == brute_force_components(texts, 85)


def test_one_row_of_each_class_stays_despite_null_and_repeated_ids(spark):
    stay = [
        (1, prose(1), None, None),
        (1, prose(2), "en", "a"),
        (None, prose(3), "en", "a"),
    ]
    stay += [(7, None, "en", "a"), (8, None, "en", "a")]
    go = [
        stay[0],
        (None, prose(1), "en", "a"),
        (5, apply_random_edits(prose(2), 0, 1), "en", "a"),
    ]
    given = with_clashing_columns(create_documents_df(spark, go + stay))
    kept = drop_near_duplicates(given)
    assert kept.columns == given.columns
    assert sorted(repr(tuple(row.values())[:4]) for row in records(kept)) == sorted(
        map(repr, stay)
    )


def test_empty_table(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).count() == 0


def test_shingles_have_equal_hashes_only_if_they_have_equal_words():
    draw, spelling_of = random.Random(0), {}
    words = [
        b"a" * length + end
        for length in range(40)
        for end in (b"b", b"B", b"\0", b"\xff")
    ]
    gaps = [b" ", b"\t\n", b"\v\f\r"]
    texts = [
        draw.choice(gaps).join(draw.choices(words, k=n % 6)) for n in range(60_000)
    ]
    for text, hashes in zip(texts, MinHash().shingles(texts), strict=True):
        spelled = tuple(text.lower().split())
        assert len(hashes) == bool(spelled)
        assert spelling_of.setdefault(tuple(hashes), spelled) == spelled
    assert len(set(spelling_of.values())) == len(spelling_of)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 500, 900])
def test_estimate_is_corrected_for_chance_agreement(bits, shared):
    method = MinHash(bits=bits)
    draw = np.random.default_rng(0)
    estimates = []
    for _ in range(100):
        pool = draw.integers(1 << 64, size=2000 - shared, dtype=np.uint64)
        packed = [
            signature for _, signature in method.sketch([pool[:1000], pool[-1000:]])
        ]
        assert len(packed[0]) == 192 * bits // 8
        signatures = method.unpack(packed)
        estimates.append(method.estimate(signatures[0], signatures[1:])[0])
    assert np.mean(estimates) == pytest.approx(shared / (2000 - shared), abs=0.02)


def test_a_hot_group_of_copies_gives_links_in_proportion_to_its_size(spark):
    ship_package(spark)
    alike = "0L AS group", "id AS node", "binary('12345678') AS payload"
    members = spark.range(20_000).selectExpr(*alike)
    links = link_within_groups(members, MinHash().confirmed, BlockSize())
    assert links.count() < 21_000
    assert connected_components(links).groupBy("root").count().collect() == [
        (0, 20_000)
    ]


def test_components_of_long_paths_dealt_over_many_tasks(spark):
    shuffled = random.Random(0).sample(range(1000, 1200), 200)
    paths = [*zip(range(199), range(1, 200)), *zip(shuffled, shuffled[1:])]
    links = create_small_df(spark, paths, "node long, root long")
    found = connected_components(links.repartition(8), links_per_task=100)
    assert dict(found.collect()) == dict.fromkeys(range(200), 0) | dict.fromkeys(
        shuffled, 1000
    )
