from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    documents,
    encoded_lengths,
    prose,
    with_clashing_columns,
)
from tests.support import column, records
from wickline.sources.scratch import materialize


def test_each_stage_consumes_previous_stage_output(spark):
    clean = [(n, prose(n, 100 + 40 * n), "en", f"site{n % 7}") for n in range(60)]
    # The email address is synthetic test data.
    clean += [
        (60, f"{prose(60)} someone@mail.example", None, None),
        (None, prose(61), "en", "x"),
    ]
    duplicates = [
        clean[0],
        (70, clean[1][1], "en", "x"),
        (71, f"{clean[2][1]} and more", "en", "x"),
    ]
    low_quality = [
        (80 + n, text, "en", "x")
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(9).upper()])
    ]
    low_quality += [(99, "spam " * 200_000, "en", "x")]

    df = input_df = with_clashing_columns(
        create_documents_df(spark, low_quality + duplicates + clean)
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, ""), name)
        results.append(records(df, "doc_id"))
    filtered, deduplicated, redacted, packed = results

    assert len(filtered) == len(clean + duplicates)
    assert column(deduplicated, "doc_id") == [row[0] for row in clean]
    masked_text = f"{prose(60)} [EMAIL]"
    assert redacted.pop(60) == deduplicated.pop(60) | {
        "text": masked_text,
        "n_chars": len(masked_text),
    }
    assert redacted == deduplicated
    texts = [masked_text if doc_id == 60 else text for doc_id, text, *_ in clean]
    assert sum(column(packed, "n_tokens")) == sum(encoded_lengths(texts))
    assert df.agg(F.max(F.col("bin_offset") + F.col("n_tokens"))).first()[0] == 1024


def test_splits_long_text_without_whitespace_by_token_count(spark):
    # The text is synthetic test data.
    text = "山川草木" * 600
    num_full_pieces, remainder = divmod(*encoded_lengths([text]), 1024)
    pieces = records(corpus_pipeline.pack(spark, documents(spark, [text]), ""), "piece")
    assert num_full_pieces > 1
    assert column(pieces, "n_tokens") == [1024] * num_full_pieces + [remainder]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
