"""Predefined ``(spark, data_dir)`` queries that run each operator on its full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import pii, quality, secret_scan
from wickline.llm.clustering import cluster_vectors, exact_sum
from wickline.llm.collocations import mine_collocations
from wickline.llm.extraction import extract_main_text
from wickline.llm.near_duplicates import (
    find_near_duplicate_clusters,
    select_with_cluster,
)
from wickline.llm.neighbours import find_nearest_neighbours
from wickline.llm.packing import pack_documents
from wickline.llm.segmentations import sample_segmentations
from wickline.llm.signatures import MinHash
from wickline.llm.spans import span_report_columns
from wickline.llm.tables import load
from wickline.llm.token_counts import DEFAULT_TOKENIZER, count_tokens, token_count
from wickline.sources.scratch import create_scratch_dir


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document chunks to mixed-source sequences, with no near-duplicates in a sequence.

    Sizes are in tokens. Texts whose five-word shingles overlap by 80% or more are near-duplicates.
    """
    n_tokens = token_count(spark, "text", DEFAULT_TOKENIZER).alias("size")
    documents = select_with_cluster(
        load(spark, data_dir, "documents"), "doc_id", "source", n_tokens
    )
    return pack_documents(documents, n_tokens=F.col("size"), cluster=F.col("cluster"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles overlap by 85% or more."""
    return find_near_duplicate_clusters(
        load(spark, data_dir, "documents"), MinHash(percent=85)
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all rows for each vector whose ID is divisible by 20."""
    return find_nearest_neighbours(
        load(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest for the base kinds."""
    findings = pii.detect_pii(load(spark, data_dir, "documents"))
    kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    return findings.select("doc_id", *span_report_columns(F.col("findings"), kinds))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct segmentations per document, decoding each as a round-trip check."""
    return sample_segmentations(
        load(spark, data_dir, "documents"), "piece_bpe_32k.model"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality result for its language and source."""
    return quality.evaluate_quality(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.round("distance", 4).alias("distance"),
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, from an initial scan with a new ledger."""
    ledger_path = f"{create_scratch_dir(spark, 'secrets')}/ledger"
    findings = secret_scan.scan_history(
        load(spark, data_dir, "documents"), ledger_path, ["doc_id"]
    )
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return findings.select(
        "doc_id", *span_report_columns(F.col("findings"), kinds), "blob_sha256"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, flagging those over a 2,048-token context window."""
    return count_tokens(
        load(spark, data_dir, "documents"), "word_bpe_49k.json", limit=2048
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of eight clusters, with its distance, inertias and centroid digest."""
    clustering = cluster_vectors(load(spark, data_dir, "embeddings"))
    total_inertia = clustering.centroids.agg(exact_sum(F.col("inertia"))).first()[0]
    serialized_centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    clusters = clustering.centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total_inertia).cast("long").alias("inertia"),
        F.sha2(serialized_centroid, 256).alias("centroid_sha256"),
    )
    joined = clustering.members.join(F.broadcast(clusters), "cluster")
    return joined.select(*clustering.members.columns, *clusters.columns[1:])


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return mine_collocations(load(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length and container element."""
    extracted = extract_main_text(load(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "container", "by_consensus"
    )
