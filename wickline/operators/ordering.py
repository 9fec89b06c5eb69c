"""Composite sort keys, and range bucketing of rows against a bounded list of boundaries.

Boundaries are serialized as JSON sort keys, which preserves numeric and microsecond precision.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, StructType, TimestampType


@dataclass(frozen=True)
class SortKey:
    """A struct column that sorts like its source columns: ascending, nulls last."""

    column: Column
    data_type: StructType

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "SortKey":
        fields = []
        for index, name in enumerate(columns):
            value_expr = f"`{name}`"
            if isinstance(df.schema[name].dataType, TimestampType):
                value_expr = f"unix_micros({value_expr})"
            elif isinstance(df.schema[name].dataType, DateType):
                value_expr = f"unix_date({value_expr})"
            fields.append(f"`{name}` IS NULL AS _n{index}, {value_expr} AS _v{index}")
        key = F.expr(f"struct({', '.join(fields)})")
        return cls(key, df.select(key).schema[0].dataType)

    def reaches(self, boundary: str) -> Column:
        """Return whether the row's sort key is greater than or equal to ``boundary``."""
        return self.column >= F.from_json(F.lit(boundary), self.data_type)

    def with_reached(
        self, df: DataFrame, output_column: str, boundaries: Sequence[str]
    ) -> DataFrame:
        """Add ``output_column``: the number of boundaries less than or equal to each row's key.

        Uses a binary search with one projection per level, so it stays in generated code.
        """
        sorted_boundaries = sorted(boundaries, key=self._parse)
        node = F.col("_node")
        search_df = df.withColumns({"_key": self.column, "_node": F.lit(0)})
        for level in reversed(range(len(sorted_boundaries).bit_length())):
            pivots = ",".join(sorted_boundaries[2**level - 1 :: 2 ** (level + 1)])
            pivot = F.get(
                F.from_json(F.lit(f"[{pivots}]"), ArrayType(self.data_type)), node
            )
            goes_right = F.when(pivot <= F.col("_key"), 1).otherwise(0)
            search_df = search_df.withColumn("_node", 2 * node + goes_right)
        # Generator output is never inlined. With a plain column, a downstream filter would make the
        # optimiser inline the whole search into one expression that grows exponentially with depth.
        return search_df.select(
            *df.columns, F.explode(F.array("_node")).alias(output_column)
        )

    def _parse(self, boundary: str) -> list:
        """Parse a boundary into values that sort as in Spark. JSON stores infinities as strings."""
        return [
            (
                float(value)
                if isinstance(self.data_type[name].dataType, DoubleType)
                else value
            )
            for name, value in json.loads(boundary).items()
        ]


def sample_predicate(stride: int, columns: Sequence[str]) -> Column:
    """Build a predicate matching about one row in ``stride``, deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(max(stride, 1))) == 0
