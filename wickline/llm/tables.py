"""Schemas and loader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, ignoring columns that are not in the table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
