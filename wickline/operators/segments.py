"""Split oversized series into overlapping segments, so no window partition holds an entire hot key.

One pass over the key column checks whether any series is too long for a task. If none is, the rows
are not split and windows are partitioned by series. Otherwise every n-th key of a sorted sample
becomes a split point. Split points use the full sort key, so large runs of rows with the same or a
null timestamp are divided like any other range.

The sample is a subset of the data, so the sampled key k positions before a split point is at least
k rows before it. Copying that range into the next segment therefore covers any window frame with a
lookback of k rows. Sampling only affects how work is partitioned, never the results.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.operators.ordering import SortKey, sample_predicate
from wickline.settings import MIN_SEGMENT_ROWS, SHUFFLE_PARTITIONS

SEGMENT_COLUMN = "_segment"
IS_COPY_COLUMN = "_is_copy"

# Bounds the sample, the split points and the carry-over totals table, regardless of input size.
MAX_SEGMENTS = 20_000
# Caps segment size, however few partitions the session has, until MAX_SEGMENTS is reached.
LARGE_SEGMENT_ROWS = 5_000_000
# Several segments per shuffle partition even out the skew from hash collisions.
SEGMENTS_PER_PARTITION = 4
MIN_SAMPLES_PER_SEGMENT = 64
# At most one in this many rows of a split series is copied into an adjacent segment.
ROWS_PER_COPY = 8


@dataclass(frozen=True)
class SeriesOrder:
    """The partition keys and sort columns (ascending, nulls last) of a series."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys + self.order


@dataclass(frozen=True)
class Segments:
    """Rows with ``SEGMENT_COLUMN`` and ``IS_COPY_COLUMN``. ``is_cut`` is None if none was split."""

    rows: DataFrame
    series: SeriesOrder
    is_cut: Column | None = None

    @property
    def window(self) -> WindowSpec:
        order_by = map(F.asc_nulls_last, self.series.order)
        return Window.partitionBy(*self.series.keys, SEGMENT_COLUMN).orderBy(*order_by)


def target_segment_count(spark: SparkSession) -> int:
    """Return the target number of segments per table, based on the session's shuffle partitions."""
    return min(SHUFFLE_PARTITIONS.get(spark) * SEGMENTS_PER_PARTITION, MAX_SEGMENTS)


def target_segment_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the target number of rows per segment for a table of ``total_rows`` rows."""
    preferred_rows = min(total_rows // target_segment_count(spark), LARGE_SEGMENT_ROWS)
    return max(preferred_rows, total_rows // MAX_SEGMENTS, MIN_SEGMENT_ROWS.get(spark))


def segment_by_series(df: DataFrame, series: SeriesOrder) -> Segments:
    """Assign one segment per series, for series whose length is known to be bounded."""
    return Segments(
        df.withColumns({SEGMENT_COLUMN: F.lit(0), IS_COPY_COLUMN: F.lit(False)}), series
    )


def split_series(
    df: DataFrame, series: SeriesOrder, before: int, after: int
) -> Segments:
    """Split long series, keeping each row with ``before`` preceding and ``after`` following rows."""
    total_rows, max_series_rows = (
        df.groupBy(*series.keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    size = target_segment_rows(df.sparkSession, total_rows or 0)
    if (max_series_rows or 0) <= 2 * size:
        return segment_by_series(df, series)

    sort_key = SortKey.of(df, series.columns)
    split_points = _choose_split_points(df, series, sort_key, size, before, after)
    if not split_points:
        return segment_by_series(df, series)

    # Each split has three boundaries: the overlap start, the split point and the overlap end.
    # Rows within the overlap belong to both adjacent segments.
    boundaries = [boundary for point in split_points for boundary in point["_marks"]]
    bucket = F.col("_passed")
    segmented_df = (
        sort_key.with_reached(df, "_passed", boundaries)
        .withColumn(
            SEGMENT_COLUMN,
            F.explode(F.sequence(_one_third(bucket), _one_third(bucket + 2))),
        )
        .withColumn(IS_COPY_COLUMN, F.col(SEGMENT_COLUMN) != _one_third(bucket + 1))
    )
    return Segments(
        segmented_df.drop("_passed"), series, _is_split_series(series, split_points)
    )


def _choose_split_points(
    df: DataFrame,
    series: SeriesOrder,
    sort_key: SortKey,
    size: int,
    before: int,
    after: int,
) -> list[Row]:
    """Choose about one split point per ``size`` rows of each long series, up to ``MAX_SEGMENTS``."""
    min_samples = max(MIN_SAMPLES_PER_SEGMENT, ROWS_PER_COPY * (before + after))
    stride = max(size // min_samples, 1)
    samples_per_segment = max(size // stride, min_samples)
    sample = df.filter(sample_predicate(stride, series.columns))
    sample = sample.select(*series.keys, sort_key.column.alias("_key")).distinct()

    window = Window.partitionBy(*series.keys).orderBy("_key")
    boundaries = F.array(
        F.lag("_key", before).over(window), "_key", F.lead("_key", after).over(window)
    )
    has_enough_remaining = (
        F.lead("_key", samples_per_segment // 2).over(window).isNotNull()
    )
    is_split_point = (
        F.row_number().over(window) % samples_per_segment == 0
    ) & has_enough_remaining
    split_points = sample.withColumns(
        {"_marks": boundaries, "_chosen": is_split_point}
    ).filter("_chosen")
    boundaries_json = F.transform("_marks", lambda boundary: F.to_json(boundary))
    key_hash = F.xxhash64(*series.keys)
    return split_points.select(
        *series.keys, key_hash.alias("_hash"), boundaries_json.alias("_marks")
    ).collect()


def _is_split_series(series: SeriesOrder, split_points: list[Row]) -> Column:
    """Build a predicate for rows of split series. With one key column, it can be pushed down."""
    if len(series.keys) > 1:
        return F.xxhash64(*series.keys).isin(
            sorted({point["_hash"] for point in split_points})
        )
    (key_column,) = series.keys
    key_values = {point[key_column] for point in split_points}
    matches_key = F.col(key_column).isin(sorted(key_values - {None}))
    return matches_key | F.isnull(key_column) if None in key_values else matches_key


def _one_third(count: Column) -> Column:
    return (count / 3).cast("int")
