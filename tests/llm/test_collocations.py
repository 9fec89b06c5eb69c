import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows
from wickline.llm import queries
from wickline.llm.automata import CountAutomaton, Phrases
from wickline.llm.collocations import (
    BEST_COLLOCATIONS_SQL,
    MiningConfig,
    mine_collocations,
    rank_collocations,
)
from wickline.llm.phrase_counts import TaskSizes, count_frequent_phrases
from wickline.sources.tables import create_small_df

SMALL_TASK_SIZES = TaskSizes(
    shard_bytes=3000, range_bytes=3000, fan_out=4, block_phrases=40
)

WORDS = st.sampled_from([b"", b"a", b"ab", b"b", "é".encode(), b"\x00"])
PHRASES = st.lists(WORDS, min_size=1, max_size=3).map(tuple)
COUNTS = st.dictionaries(PHRASES, st.integers(1, 2**40), min_size=1)


def build_phrases(word_lists) -> Phrases:
    return Phrases.from_lists(pa.array(list(word_lists), pa.list_(pa.binary())), 3)


def build_automaton(counts: dict) -> CountAutomaton:
    return CountAutomaton.of(build_phrases(counts), np.array(list(counts.values())))


def to_count_dict(phrases: Phrases, counts: np.ndarray) -> dict:
    return dict(
        zip(map(tuple, phrases.to_lists().to_pylist()), counts.tolist(), strict=True)
    )


def reference_phrase_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang, _ in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, *words[start:end]] += 1
    return counts


def reference_collocations(counts: Counter, config: MiningConfig) -> list[tuple]:
    candidates = {
        p: count
        for p, count in counts.items()
        if len(p) > 2 and count >= config.min_count
    }
    covered = {
        subphrase
        for (lang, *words), parent_count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * parent_count
        >= config.covered_percent * counts[subphrase := (lang, *words[start:end])]
    }
    scored = []
    for (lang, *words), count in candidates.items():
        splits = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        weakest_split = min(splits, key=lambda split: 2_000_000 * count // sum(split))
        if (lang, *words) not in covered:
            score = 2_000_000 * count // sum(weakest_split)
            scored.append(
                (lang, " ".join(words), count, *weakest_split, counts[lang,], score)
            )
    ranks, top_rows = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= config.top:
            top_rows.append((lang, ranks[lang], *rest))
    return sorted(top_rows)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Generate documents with fixed phrases, unusual separators, duplicates and one hot bigram."""
    rng = random.Random(0)
    tokens = [
        *"abcdefg",
        "A",
        "É",
        "é",
        "😀",
        "￿",
        "x\x00",
        "n b",
        "New York City Hall",
    ]
    tokens += [*".,;:!?\n\v\f\r\t"[::2], "\t", "ad hoc", "of the", "of the", "of the"]
    rows = [
        (n, " ".join(rng.choices(tokens, k=rng.randint(0, 90))), lang, "web")
        for n, lang in enumerate(
            rng.choices(["en", "en", "en", "de", "", "und", None], k=400)
        )
    ]
    rows += [(None, text, "en", None) for text in EDGE_CASE_TEXTS] + rows[:20]
    return [
        *rows,
        (500, "la " * 9000 + "ti do " * 40, "a b", "web"),
        (501, "rare", "xx", "web"),
    ]


@settings(deadline=None)
@given(st.lists(COUNTS, min_size=1, max_size=4), st.lists(PHRASES, min_size=1))
def test_union_sums_phrase_and_prefix_counts(shards, lookups):
    serialized = [build_automaton(counts).to_bytes() for counts in shards]
    merged = CountAutomaton.union(
        [CountAutomaton.from_bytes(payload) for payload in serialized]
    )
    totals = sum(map(Counter, shards), Counter())
    prefixes = Counter()
    for phrase, count in totals.items():
        prefixes.update({phrase[:end]: count for end in range(1, len(phrase) + 1)})
    assert to_count_dict(*merged.phrases()) == totals
    assert to_count_dict(*merged.prefixes()) == prefixes
    assert merged.compose(build_phrases(lookups)).tolist() == [
        totals[phrase] for phrase in lookups
    ]


@settings(deadline=None)
@given(COUNTS, st.sets(PHRASES).map(sorted))
def test_phrases_are_range_partitioned_by_bounds(counts, bounds):
    weights = np.array(list(counts.values()))
    automata = CountAutomaton.by_range(
        build_phrases(counts), weights, build_phrases(bounds)
    )
    actual = {
        phrase: range_id
        for range_id, automaton in automata
        for phrase in to_count_dict(*automaton.phrases())
    }
    assert actual == {
        phrase: sum(bound <= phrase for bound in bounds) for phrase in counts
    }


def test_equivalent_states_are_merged():
    counts = {
        (first, b"of", last): 1 for first in (b"a", b"b", b"c") for last in (b"x", b"y")
    }
    assert [len(layer.fanouts) for layer in build_automaton(counts).layers] == [1, 1, 1]
    counts[b"c", b"of", b"y"] = 2
    assert [len(layer.fanouts) for layer in build_automaton(counts).layers] == [1, 2, 2]


def test_counts_are_exact_across_shards_ranges_and_shuffles(spark, corpus):
    actual = count_frequent_phrases(
        create_documents_df(spark, corpus), 4, 3, SMALL_TASK_SIZES
    ).collect()
    expected = {
        phrase: n for phrase, n in reference_phrase_counts(corpus, 4).items() if n >= 3
    }
    assert {tuple(phrase): n for phrase, n in actual} == expected


@pytest.mark.parametrize(
    "mining", [MiningConfig(min_count=4, top=150), MiningConfig(max_words=2, top=5)]
)
def test_collocations_match_reference(spark, corpus, mining, as_if_large):
    docs_df = with_clashing_columns(create_documents_df(spark, corpus))
    actual = mine_collocations(docs_df, mining, TaskSizes(block_phrases=40)).collect()
    expected = reference_collocations(
        reference_phrase_counts(corpus, mining.max_words), mining
    )
    assert sorted(map(tuple, actual)) == expected
    assert max(row[1] for row in expected) == mining.top


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    big = 2**62
    counts = {
        ("en",): 2**63 - 1,
        ("en", "a"): big + 1,
        ("en", "b"): big + 7,
        ("en", "a", "b"): big,
    }
    counts_df = create_small_df(
        spark, counts.items(), "phrase array<string>, count long"
    )
    assert list(
        map(tuple, rank_collocations(counts_df).collect())
    ) == reference_collocations(counts, MiningConfig())


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_insufficient_text_returns_no_collocations(spark, texts):
    assert mine_collocations(documents(spark, texts)).count() == 0


def test_query_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(BEST_COLLOCATIONS_SQL).to_arrow_table()
    assert expected.num_rows > 100
    assert_same_rows(queries.collocations(spark, medium_data), expected)
