"""Jobs that compute and store the feature table."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.features import (
    FILE_SERIES,
    LOG_SERIES,
    TIME_SERIES,
    feature_table,
)
from wickline.operators.segments import SeriesOrder
from wickline.sources.bar_files import (
    PIPE_SEPARATED,
    parse_bar_lines,
    read_feature_files,
    read_lines,
)
from wickline.sources.crawl_store import CrawlStore
from wickline.sources.feature_store import FeatureStore
from wickline.sources.published import PARQUET, Table, open_table
from wickline.sources.schemas import FEATURE_COLUMNS
from wickline.sources.scratch import materialize
from wickline.sources.tables import is_parquet, read_table, repartition_small_scan

logger = logging.getLogger(__name__)


def read_bar_files(
    spark: SparkSession, path: str, crawl: int | None = None
) -> DataFrame:
    """Read bars from pipe-separated files.

    ``path`` can point to the files, a ``.parquet`` table of their lines, or the output of the
    export or ingest job. For ingest output, all crawls are read unless ``crawl`` is given.
    """
    if is_parquet(path):
        return parse_bar_lines(
            repartition_small_scan(
                read_table(spark, path, "bar_lines"), "file_name", "line_no"
            )
        )
    crawl_store = CrawlStore(spark, path)
    export_table = Table(spark, path)
    if crawl_store.ledger.head():
        return crawl_store.parsed_bars(crawl)
    return parse_bar_lines(
        read_lines(spark, export_table.folder() if export_table.head() else path)
    )


def read_features(
    spark: SparkSession, path: str, generation: int | None = None
) -> tuple[DataFrame, SeriesOrder]:
    """Read stored features and return them with their series ordering.

    ``path`` can point to the output of any feature job or stream, a ``.parquet`` table, or
    pipe-separated feature files. For job and stream output, ``generation`` defaults to the latest.
    """
    if not (head := Table(spark, path).head()):
        df = (
            spark.read.parquet(path)
            if is_parquet(path)
            else read_feature_files(spark, path)
        )
    elif head.appended_since:
        df = FeatureStore(spark, path).read(generation)
    elif (table := open_table(spark, path)).file_format == PARQUET:
        df = table.read(generation)
    else:
        df = read_feature_files(
            spark, table.folder(generation), quoted_line_breaks=True
        )
    return df, infer_series_order(df)


def infer_series_order(features: DataFrame) -> SeriesOrder:
    return LOG_SERIES if "bar_id" in features.columns else TIME_SERIES


def compute_features_from_files(
    spark: SparkSession, path: str, crawl: int | None = None
) -> DataFrame:
    """Compute features from bar files, materializing the bars so the text is parsed only once."""
    return feature_table(
        materialize(read_bar_files(spark, path, crawl), "bars"), FILE_SERIES
    )


def in_file_order(features: DataFrame) -> DataFrame:
    """Return the 42 output columns, sorted and range-partitioned into files by symbol and time.

    The files omit the tiebreaker for equal timestamps, so their row order must preserve it.
    """
    return features.orderBy(*map(F.asc_nulls_last, FILE_SERIES.columns)).select(
        *FEATURE_COLUMNS
    )


def build_feature_table(spark: SparkSession, bars: str, output: str) -> Table:
    """Rebuild the typed feature table used for training and scoring from the bar log."""
    table = Table(spark, output)
    commit = table.replace(feature_table(read_table(spark, bars, "price_bars")))
    logger.info("wrote %d feature rows", commit.rows_written)
    return table


def build_feature_files(
    spark: SparkSession,
    bar_files: str,
    output: str,
    crawl: int | None = None,
    **facts: Any,
) -> Table:
    """Rebuild the pipe-separated feature files from bar files, each sorted by symbol and time."""
    table = Table(spark, output, PIPE_SEPARATED)
    commit = table.replace(
        in_file_order(compute_features_from_files(spark, bar_files, crawl)), **facts
    )
    logger.info("wrote %d feature rows", commit.rows_written)
    return table
