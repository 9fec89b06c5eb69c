import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    encoded_lengths,
    prose,
    with_clashing_columns,
)
from tests.support import column, columns, records, read_stored_rows
from wickline.llm import queries
from wickline.llm.packing import PackingConfig, pack_best_fit, pack_documents


def assert_valid_bins(pieces: list[dict], config: PackingConfig) -> None:
    sorted_pieces = sorted(
        pieces, key=lambda p: (p["bin_id"], p["bin_offset"], p["n_tokens"])
    )
    for _, bin_pieces in groupby(sorted_pieces, lambda piece: piece["bin_id"]):
        bin_pieces, offset = list(bin_pieces), 0
        for piece in bin_pieces:
            assert piece["bin_offset"] == offset
            offset += piece["n_tokens"]
        assert offset <= config.capacity
        assert (
            max(
                Counter(filter(None, column(bin_pieces, "cluster"))).values(), default=0
            )
            <= 1
        )
        for (source, quota), pieces in Counter(
            columns(bin_pieces, "source", "source_quota")
        ).items():
            assert source is None or pieces <= (
                quota if config.by_share else config.per_source
            )


@pytest.mark.parametrize("per_source", [1, 3])
def test_assigns_each_piece_to_best_fit_compatible_bin(per_source):
    rng = random.Random(per_source)
    labels = [None, *range(30)]
    pieces = [
        (rng.randint(0, 40), rng.choice(labels[:5]), rng.choice(labels))
        for _ in range(600)
    ]
    bins: list[list[tuple]] = []
    for piece, placement in zip(
        pieces,
        pack_best_fit(*zip(*pieces), PackingConfig(100, per_source)),
        strict=True,
    ):
        size, source, cluster = piece
        candidates = [
            (-used, bin_id)
            for bin_id, bin_pieces in enumerate([*bins, []])
            if (used := sum(other[0] for other in bin_pieces)) + size <= 100
            and (
                source is None
                or sum(other[1] == source for other in bin_pieces) < per_source
            )
            and (cluster is None or all(other[2] != cluster for other in bin_pieces))
        ]
        used, bin_id = min(candidates)
        assert placement == (bin_id, -used)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(piece)


def test_query_packs_every_token_once_with_high_utilization(spark, medium_data):
    pieces = records(queries.packed_sequences(spark, medium_data), "doc_id", "piece")
    assert_valid_bins(pieces, PackingConfig())
    tokens_by_doc = Counter()
    for piece in pieces:
        assert piece["start"] == tokens_by_doc[piece["doc_id"]]
        tokens_by_doc[piece["doc_id"]] += piece["n_tokens"]
    stored_rows = read_stored_rows(medium_data, "documents")
    lengths = encoded_lengths(column(stored_rows, "text"))
    assert tokens_by_doc == dict(
        zip(column(stored_rows, "doc_id"), lengths, strict=True)
    )
    assert tokens_by_doc.total() > 0.97 * 1024 * len(set(column(pieces, "bin_id")))


@pytest.mark.parametrize(("share", "quota"), [(0, 1), (1 / 3, 5), (1, 13)])
def test_bin_utilization_stays_high_under_source_skew(spark, share, quota):
    source = F.when(F.rand(1) < share, "big").otherwise(
        (F.col("id") % 20).cast("string")
    )
    df = (
        spark.range(6000, numPartitions=1).select("id", source).toDF("doc_id", "source")
    )
    size = 50 + F.col("doc_id") * 7919 % 351
    unique_cluster = F.col("doc_id")
    pieces = records(pack_documents(df, n_tokens=size, cluster=unique_cluster))
    assert_valid_bins(pieces, PackingConfig())
    assert sum(column(pieces, "n_tokens")) > 0.95 * 1024 * len(
        set(column(pieces, "bin_id"))
    )
    assert {p["source_quota"] for p in pieces if p["source"] != "big"} <= {1}
    assert max(column(pieces, "source_quota")) <= quota


def test_enforces_fixed_quota_for_single_source(spark):
    config = PackingConfig(per_source=2, by_share=False)
    pieces = records(pack_documents(documents(spark, map(prose, range(10))), config))
    assert_valid_bins(pieces, config)
    assert len(set(column(pieces, "bin_id"))) == 5


def test_query_separates_near_duplicates_regardless_of_id(spark, tmp_path, as_if_large):
    ids = [None, None, 1, 1, *range(2, 10)]
    rows = [
        (doc_id, f"{prose(0, 60)} w{n}", "en", f"copy{n}")
        for n, doc_id in enumerate(ids)
    ]
    rows += [(1, prose(1, 60), "en", "other"), (None, prose(2, 60), "en", "no id")]
    rows += [
        (20, None, "en", "no text"),
        (21, " ", "en", "blank"),
        (22, " ", "en", "blank too"),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = records(queries.packed_sequences(spark, str(tmp_path)))
    assert Counter(column(pieces, "source")) == Counter(row[3] for row in rows)
    near_duplicates = [piece for piece in pieces if piece["source"].startswith("copy")]
    assert len(set(column(near_duplicates, "bin_id"))) == len(ids)
    clusters = dict(columns(pieces, "source", "cluster"))
    assert clusters.pop("no text") is None
    assert len(set(clusters.values())) == 4


def test_packs_edge_case_and_duplicate_rows_across_shards(spark):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(10, prose(0, 1005), "en", "a"), *[(None, "same words", "en", "b")] * 300]
    config = PackingConfig(capacity=10, shard_pieces=50)
    pieces = records(
        pack_documents(with_clashing_columns(create_documents_df(spark, rows)), config)
    )
    assert_valid_bins(pieces, config)
    assert Counter(column(pieces, "doc_id")) == {
        **dict.fromkeys(range(6), 1),
        10: 101,
        None: 300,
    }
    assert max(Counter(piece["bin_id"] >> 32 for piece in pieces).values()) < 100
    assert pack_documents(documents(spark, [])).count() == 0


def test_accepts_custom_size_and_cluster_columns(spark):
    input_df = documents(spark, ["aaaa", "bbb", "cc"])
    packed_df = pack_documents(
        input_df, PackingConfig(9, 5), F.col("n_chars"), F.col("doc_id") < 2
    )
    assert columns(records(packed_df, "doc_id"), "bin_id", "bin_offset") == [
        (0, 0),
        (1, 0),
        (0, 4),
    ]
