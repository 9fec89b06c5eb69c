"""Select the latest or top-N rows of each group.

These operators reduce within each input partition before the shuffle, so the task that handles a
hot key receives only a few rows per partition instead of the whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.text import quoted


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` (nulls lowest) per key, plus ``aggregates``."""
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    aggregated_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_newest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_columns = (
        name if name in keys else f"_newest.{quoted(name)}" for name in df.columns
    )
    return aggregated_df.select(*output_columns, *aggregates)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop redelivered rows. Streams deduplicate on ``id_column`` so state holds only the ids."""
    return df.dropDuplicates([id_column]) if df.isStreaming else df.distinct()


def get_top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, ranked from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)
