"""Build a training sequence plan from raw documents: filter, deduplicate, redact and pack."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.near_duplicates import drop_near_duplicates
from wickline.llm.packing import pack_documents
from wickline.llm.pii import redact_documents
from wickline.llm.quality import keep_good_documents
from wickline.llm.tables import load
from wickline.llm.token_counts import DEFAULT_TOKENIZER, token_count
from wickline.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and outliers within each language and source.

    Null and empty texts are dropped as too short, and long texts are evaluated without truncation.
    A null language or source forms its own group. Duplicate rows are kept or dropped together, and
    extra columns are preserved.
    """
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, at 80% similarity of five-word shingles.

    The smallest id is kept, with nulls ordered last. Duplicate rows are reduced to one. Texts
    without words never match, long texts are compared without truncation, and extra columns are
    preserved.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type label and recompute ``n_chars``.

    All rows, including duplicates, and all other columns are preserved. Null texts stay null, and
    long texts are scanned in full. Overlapping matches are merged under the first match's label.
    """
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence, measured in tokenizer tokens.

    A null or empty text yields one zero-token chunk, and long texts are split. Duplicate rows are
    all packed, ties are broken by the smaller id, a null source never causes a conflict, and extra
    columns are dropped.
    """
    return pack_documents(docs, n_tokens=token_count(spark, "text", DEFAULT_TOKENIZER))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output.

    Every stage returns an empty DataFrame for empty input.
    """
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
