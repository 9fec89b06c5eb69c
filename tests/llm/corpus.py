"""Helpers for building small synthetic test corpora."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wickline.llm.tables import SCHEMAS
from wickline.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "naïve 😀 Ünï\u00a0code\u2003ΟΔΟΣ",
    "a\x00b\x1cc",
]

# Column names the operators use internally, for testing name collisions.
INTERNAL_COLUMN_NAMES = (
    "key row node root group groups point kept distance n_words n_tokens size cluster part piece "
    "carried findings spans blob place seed sample score rank repeat segments component_id problem"
).split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_df(
        spark, ((doc_id, text, "en", "web") for doc_id, text in enumerate(texts))
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text, language, source) tuples."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return create_small_df(spark, rows_with_length, SCHEMAS["documents"]).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*INTERNAL_COLUMN_NAMES, "odd.name"]}
    )


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random words, so texts with different seeds share no passages."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("aeinorstlu", k=rng.randint(2, 8))) for _ in range(words)
    ]
    lines = (
        " ".join(tokens[i : i + 15]).capitalize() + "." for i in range(0, words, 15)
    )
    return "\n".join(lines)


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def encoded_lengths(texts: Iterable[str]) -> list[int]:
    """Return the token count of each text according to the ``tokenizers`` package."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path("word_bpe_49k.json")))
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]
