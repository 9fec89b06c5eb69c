"""Assign global row numbers without moving the whole table into a single partition."""

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.ordering import SortKey, sample_predicate
from wickline.operators.segments import SEGMENT_COLUMN, target_segment_count

SAMPLES_PER_SEGMENT = 32


@dataclass(frozen=True)
class Ranking:
    """A table split into contiguous ranges of a unique sort key, with row offsets in ``starts``."""

    rows: DataFrame
    order: Sequence[str]
    key: SortKey
    starts: list[int]

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[str]) -> "Ranking":
        """Compute range bounds and sizes. Scans the sort columns three times; shuffles no rows."""
        sort_key = SortKey.of(df, order_by)
        # Sample a fixed number of keys per range, regardless of table size.
        sample_size = target_segment_count(df.sparkSession) * SAMPLES_PER_SEGMENT
        sample = df.filter(
            sample_predicate(math.ceil(df.count() / sample_size), order_by)
        )
        boundary_keys = F.filter(
            F.sort_array(F.collect_list(sort_key.column)),
            lambda _, index: (index + 1) % SAMPLES_PER_SEGMENT == 0,
        )
        boundaries = sample.agg(
            F.transform(boundary_keys, lambda key: F.to_json(key))
        ).first()[0]
        segmented_df = sort_key.with_reached(df, SEGMENT_COLUMN, boundaries)
        segment_sizes = dict(segmented_df.groupBy(SEGMENT_COLUMN).count().collect())
        offsets = accumulate(
            (segment_sizes.get(i, 0) for i in range(len(boundaries) + 1)), initial=0
        )
        return cls(segmented_df, order_by, sort_key, list(offsets))

    @property
    def total(self) -> int:
        return self.starts[-1]

    def numbered(self, output_column: str) -> DataFrame:
        """Return all rows with their zero-based global position in ``output_column``."""
        return self._number(self.rows, output_column)

    def keys_at(self, positions: Sequence[int]) -> dict[int, str]:
        """Return the JSON sort keys at a few positions, sorting only the ranges containing them."""
        segment_ids = [
            bisect_right(self.starts, position) - 1 for position in positions
        ]
        numbered_df = self._number(
            self.rows.filter(F.col(SEGMENT_COLUMN).isin(segment_ids)), "_position"
        )
        matched_df = numbered_df.filter(F.col("_position").isin(list(positions)))
        return dict(
            matched_df.select("_position", F.to_json(self.key.column)).collect()
        )

    def _number(self, df: DataFrame, output_column: str) -> DataFrame:
        window = Window.partitionBy(SEGMENT_COLUMN).orderBy(
            *map(F.asc_nulls_last, self.order)
        )
        offset = F.get(
            F.from_json(F.lit(json.dumps(self.starts)), "array<bigint>"), SEGMENT_COLUMN
        )
        return df.withColumn(
            output_column, offset + F.row_number().over(window) - 1
        ).drop(SEGMENT_COLUMN)
