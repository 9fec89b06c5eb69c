import math
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    prose,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import column, columns, records, read_stored_rows
from wickline.llm import lattice, queries, segmentations
from wickline.llm.lattice import PieceModel
from wickline.llm.segmentations import decode_pieces, draw, sample_segmentations
from wickline.llm.token_counts import TokenCounter, count_tokens

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_BPE_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(tokenizer_path(SENTENCEPIECE_MODEL_FILE).read_bytes())


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def segmentation_probabilities(
    model, processor, text: str, alpha: float
) -> dict[tuple, float]:
    def enumerate_paths(suffix: str) -> list[tuple]:
        splits = (
            (processor.piece_to_id(suffix[:end]), suffix[end:])
            for end in range(1, len(suffix) + 1)
        )
        paths = [
            (piece, *path)
            for piece, tail in splits
            if piece
            for path in enumerate_paths(tail)
        ]
        return paths if suffix else [()]

    all_paths = enumerate_paths(f" {text}".replace(" ", "▁"))
    weights = np.array(
        [math.exp(alpha * model.scores[list(path)].sum()) for path in all_paths]
    )
    return dict(zip(all_paths, weights / weights.sum(), strict=True))


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_token_counts_match_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [*map(chr, range(0x310)), *"  \n'Σς😀中한\u2028\u200b\ufeff\U00011f04"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"] * 30
    fragments += ["'S", "'ll", " the ", "123"] * 30
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(4000)]
    texts += [
        f"a{c}b .{c}" for c in map(chr, [*range(0x400), *range(0x400, 0xD800, 37)])
    ]
    texts += [f"{c} A{c}, {c}b., .{c}" for c in map(chr, range(0x400))]
    texts += ["a" * 100_001, "ab" * 30_000, "!" * 5000]
    counter = TokenCounter(tokenizer_path(name).read_bytes())
    assert [counter.count(text.encode()) for text in texts] == reference_token_counts(
        name, texts
    )


def test_count_query_matches_reference_tokenizer(spark, small_data):
    stored_rows = sorted(
        read_stored_rows(small_data, "documents"), key=lambda row: row["doc_id"]
    )
    counts = reference_token_counts(WORD_BPE_FILE, column(stored_rows, "text"))
    results = records(queries.document_token_counts(spark, small_data), "doc_id")
    assert columns(results, "n_bytes", "n_tokens", "over_limit") == [
        (len(row["text"].encode()), n, n > 2048)
        for row, n in zip(stored_rows, counts, strict=True)
    ]


def test_counts_tokens_for_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, "é a", "fr", "x"),
        *[(None, "a b c", None, None)] * 2,
    ]
    result_df = count_tokens(
        with_clashing_columns(create_documents_df(spark, rows)), WORD_BPE_FILE, limit=2
    )
    assert [tuple(row.values()) for row in records(result_df, "doc_id")] == [
        (1, 0, 0, False),
        (2, 4, 2, False),
        *[(None, 5, 3, True)] * 2,
    ]
    assert count_tokens(documents(spark, []), WORD_BPE_FILE).collect() == []


@pytest.mark.parametrize("stretch", [segmentations.LATTICE_BYTES, 2])
def test_search_enumerates_each_segmentation_once_with_correct_probability(
    model, processor, monkeypatch, stretch
):
    monkeypatch.setattr(segmentations, "LATTICE_BYTES", stretch)
    expected = segmentation_probabilities(model, processor, "the cat", 0.5)
    (samples,) = draw(model, [b"the cat"], [7], len(expected) + 5, 0.5)
    assert len(samples) == len(expected) > 20
    probabilities = {
        tuple(sample.piece_ids): math.exp(sample.log_probability) for sample in samples
    }
    assert probabilities == pytest.approx(expected)
    assert {sample.log_inclusion for sample in samples} == {0.0}


@pytest.mark.parametrize(
    ("stretch", "runs", "error"),
    [(segmentations.LATTICE_BYTES, 12_000, 0.015), (2, 3000, 0.03)],
)
def test_draws_follow_sampling_without_replacement(
    model, processor, monkeypatch, stretch, runs, error
):
    monkeypatch.setattr(segmentations, "LATTICE_BYTES", stretch)
    probabilities = segmentation_probabilities(model, processor, "an ox", 0.1)
    first_freq = Counter()
    second_freq = Counter()
    weighted_freq = Counter()
    for samples in draw(model, [b"an ox"] * runs, range(runs), 4, 0.1):
        first_freq[tuple(samples[0].piece_ids)] += 1 / runs
        second_freq[tuple(samples[1].piece_ids)] += 1 / runs
        for ids, log_probability, log_inclusion in samples:
            weighted_freq[tuple(ids)] += (
                math.exp(log_probability - log_inclusion) / runs
            )
    for path, prob in probabilities.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other, p in probabilities.items() if other != path
        )
        assert first_freq[path] == pytest.approx(prob, abs=error)
        assert second_freq[path] == pytest.approx(second_draw_prob, abs=error)
        assert weighted_freq[path] == pytest.approx(prob, abs=error)


def test_sequential_and_vectorized_draws_match_on_long_unbroken_text(
    model, monkeypatch
):
    texts = [b"-" * 5000, b"ab" * 2500, prose(0).encode()]
    sequential_draws = draw(model, texts, [1, 2, 3], 3, 0.5)
    monkeypatch.setattr(lattice, "FEW_RUNS", 0)
    for sequential, vectorized in zip(
        sequential_draws, draw(model, texts, [1, 2, 3], 3, 0.5), strict=True
    ):
        assert [s.piece_ids.tolist() for s in sequential] == [
            v.piece_ids.tolist() for v in vectorized
        ]
        assert [s[1:] for s in sequential] == [v[1:] for v in vectorized]


def test_samples_megabyte_of_unbroken_text_without_truncation(model):
    text = b"-" * 2**20
    (samples,) = draw(model, [text], [0], 2, 0.5)
    assert [model.decode(sample.piece_ids) for sample in samples] == [text] * 2


def test_samples_decode_losslessly_and_are_independent_of_partitioning(
    spark, processor
):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "mark ▁ <s>",
        "ab" * 2000,
        prose(0, 200_000),
    ]
    rows = [(n, text, None, None) for n, text in enumerate(texts)]
    rows += [(doc_id, prose(1), None, None) for doc_id in (50, None, None)]
    input_df = with_clashing_columns(create_documents_df(spark, rows))
    sampled_df = sample_segmentations(input_df, SENTENCEPIECE_MODEL_FILE, samples=3)
    decoded_df = sampled_df.withColumn(
        "text", decode_pieces(spark, "piece_ids", SENTENCEPIECE_MODEL_FILE)
    )
    results = records(decoded_df, "doc_id", "sample")
    text_by_id = {row[0]: row[1] or "" for row in rows}
    for row in results:
        assert (
            row.pop("text")
            == processor.decode(row["piece_ids"])
            == text_by_id[row["doc_id"]]
        )
        assert row["lossless"]
        assert row["log_inclusion"] <= 0
    short_text_counts = {0: 1, 1: 1, 2: 2, 5: 2}
    expected = dict.fromkeys(text_by_id, 3) | short_text_counts | {None: 6}
    assert Counter(column(results, "doc_id")) == expected
    assert len({tuple(row["piece_ids"]) for row in results[-9:]}) == 6
    assert (
        records(
            sample_segmentations(input_df.coalesce(1), SENTENCEPIECE_MODEL_FILE, 3),
            "doc_id",
            "sample",
        )
        == results
    )
    assert (
        sample_segmentations(documents(spark, []), SENTENCEPIECE_MODEL_FILE).collect()
        == []
    )
    assert (
        sample_segmentations(documents(spark, [None]), SENTENCEPIECE_MODEL_FILE).count()
        == 1
    )


def test_sampling_query_covers_every_document(spark, small_data):
    results = records(queries.sampled_segmentations(spark, small_data))
    distinct_samples = {
        (row["doc_id"], tuple(row["piece_ids"])) for row in results if row["lossless"]
    }
    assert len(distinct_samples) == 3 * len(read_stored_rows(small_data, "documents"))
