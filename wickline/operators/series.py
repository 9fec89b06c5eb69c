"""Row-preserving window calculations over ordered series of any length.

A ``Recipe`` defines new columns in terms of lag/lead values, rolling windows and running totals.
``apply_recipes`` evaluates any number of recipes in one shuffle, one sort and two window passes.
"""

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, fields, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wickline.functions.numbers import sorted_quantile
from wickline.operators.newest import get_top_rows
from wickline.operators.ordering import SortKey
from wickline.operators.segments import (
    IS_COPY_COLUMN,
    SEGMENT_COLUMN,
    Segments,
    SeriesOrder,
    split_series,
    segment_by_series,
)
from wickline.sources.scratch import materialize

# The column in which ``apply_recipe_incrementally`` stores each row's running totals.
TOTALS_COLUMN = "totals"

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Shifted:
    """The value ``offset`` rows away: a lead if positive, a lag if negative."""

    value: Column
    offset: int

    @property
    def reach(self) -> tuple[int, int]:
        return max(-self.offset, 0), max(self.offset, 0)

    def over(self, window: WindowSpec) -> Column:
        return F.lead(self.value, self.offset).over(window)


@dataclass(frozen=True)
class TrailingAggregate:
    """An aggregate of the last ``width`` rows; NULL with fewer than ``min_count`` non-null values.

    ``finish``, if given, is applied to each frame's result.
    """

    value: Column
    aggregate: Aggregate
    width: int
    min_count: int = 0
    finish: Callable[[Column], Column] | None = None

    def __post_init__(self):
        if self.width < 1 or not 0 <= self.min_count <= self.width:
            raise ValueError(
                f"a frame of {self.width} rows cannot hold {self.min_count} values"
            )

    @property
    def reach(self) -> tuple[int, int]:
        return self.width - 1, 0

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(1 - self.width, Window.currentRow)
        result = self.aggregate(self.value).over(frame)
        if self.finish:
            result = self.finish(result)
        if self.min_count == 0:
            return result
        return F.when(F.count(self.value).over(frame) >= self.min_count, result)


@dataclass(frozen=True)
class Running:
    """A cumulative aggregate from the start of the series, ignoring nulls.

    ``aggregate`` must also be able to combine its own partial results. ``merge`` must combine the
    result of the preceding segments with that of the current segment, either of which may be NULL.
    """

    value: Column
    aggregate: Aggregate
    merge: Callable[[Column, Column], Column]

    reach = (0, 0)

    @classmethod
    def sum(cls, value: Column) -> "Running":
        return cls(value, F.sum, lambda prev, curr: F.coalesce(prev + curr, prev, curr))

    @classmethod
    def max(cls, value: Column) -> "Running":
        return cls(value, F.max, F.greatest)

    @classmethod
    def last(cls, value: Column) -> "Running":
        return cls(value, _last_non_null, lambda prev, curr: F.coalesce(curr, prev))

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return self.aggregate(F.when(~F.col(IS_COPY_COLUMN), self.value)).over(frame)

    def total(self, sort_key: Column) -> Column:
        """Aggregate a whole segment without assuming that its rows are sorted."""
        if self.aggregate is _last_non_null:
            return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))
        return self.aggregate(self.value)


Step = Shifted | TrailingAggregate | Running


@dataclass(frozen=True)
class Recipe:
    """Column definitions in four stages, each of which can reference columns from earlier stages.

    Columns whose names start with an underscore are intermediate and are dropped from the result.
    """

    first_pass: Mapping[str, Shifted | TrailingAggregate] = field(default_factory=dict)
    between: Mapping[str, Column] = field(default_factory=dict)
    second_pass: Mapping[str, Step] = field(default_factory=dict)
    afterwards: Mapping[str, Column] = field(default_factory=dict)

    def __post_init__(self):
        if any(isinstance(step, Running) for step in self.first_pass.values()):
            raise ValueError("running aggregates belong in the second pass")

    def __add__(self, other: "Recipe") -> "Recipe":
        stages = (stage.name for stage in fields(self))
        return Recipe(
            *({**getattr(self, name), **getattr(other, name)} for name in stages)
        )

    @property
    def running(self) -> dict[str, Running]:
        return {
            name: step
            for name, step in self.second_pass.items()
            if isinstance(step, Running)
        }

    @property
    def reach(self) -> tuple[int, int]:
        """The number of preceding and following rows a row depends on, excluding running totals."""
        lookback = lookahead = 0
        for steps in (self.first_pass, self.second_pass):
            lookback += max((step.reach[0] for step in steps.values()), default=0)
            lookahead += max((step.reach[1] for step in steps.values()), default=0)
        return lookback, lookahead


def rolling(
    name: str, column: str, aggregate: Aggregate, width: int, min_count: int = 1
) -> Recipe:
    """Build a rolling aggregate over ``width`` rows that requires ``min_count`` non-null values.

    Spark recomputes the aggregate for every frame. Where possible, a wide ``max`` or ``min`` is
    therefore combined from shorter frames, so its cost grows with the square root of the width.
    """
    full_agg = TrailingAggregate(F.col(column), aggregate, width, min_count)
    combine = {F.max: F.greatest, F.min: F.least}.get(aggregate)
    num_blocks = max(
        (n for n in range(1, math.isqrt(width // 2) + 1) if width % n == 0), default=1
    )
    if combine is None or num_blocks == 1:
        return Recipe(first_pass={name: full_agg})

    block_size = width // num_blocks
    extreme_col = f"_{name}_extreme"
    count_col = f"_{name}_count"
    offsets = range(0, width, block_size)
    extremes = {
        f"{extreme_col}_{lag}": Shifted(F.col(extreme_col), -lag) for lag in offsets
    }
    counts = {f"{count_col}_{lag}": Shifted(F.col(count_col), -lag) for lag in offsets}
    has_min_count = sum(map(F.zeroifnull, counts)) >= min_count
    return Recipe(
        first_pass={
            extreme_col: TrailingAggregate(full_agg.value, aggregate, block_size),
            count_col: TrailingAggregate(full_agg.value, F.count, block_size),
        },
        second_pass=extremes | counts,
        afterwards={name: F.when(has_min_count, combine(*extremes))},
    )


def rolling_quantile(
    name: str, column: str, quantile: float, width: int, min_count: int = 1
) -> Recipe:
    """Build an exact, interpolated rolling quantile.

    Sorting the frame is much faster than using ``percentile``.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"quantile {quantile} is not between 0 and 1")
    frame = TrailingAggregate(F.col(column), F.collect_list, width, finish=F.sort_array)
    return Recipe(
        first_pass={f"_{name}_frame": frame},
        between={name: sorted_quantile(F.col(f"_{name}_frame"), quantile, min_count)},
    )


def apply_recipes(
    df: DataFrame,
    series: SeriesOrder,
    recipes: Iterable[Recipe],
    *,
    bounded: bool = False,
) -> DataFrame:
    """Add the recipes' columns to every row.

    Rows with a null key belong to no series and get NULL. Non-finite results also become NULL.
    Series lengths are measured first, and oversized series are split into segments. Pass
    ``bounded`` to skip this when the length has a known limit, such as one row per calendar day.
    """
    recipe = sum(recipes, Recipe())
    segments = (
        segment_by_series(df, series)
        if bounded
        else split_series(df, series, *recipe.reach)
    )
    window = segments.window
    derived_df = (
        segments.rows.withColumns(
            {n: step.over(window) for n, step in recipe.first_pass.items()}
        )
        .withColumns(dict(recipe.between))
        .withColumns({n: step.over(window) for n, step in recipe.second_pass.items()})
        .filter(~F.col(IS_COPY_COLUMN))
    )
    if recipe.running and segments.is_cut is not None:
        derived_df = _propagate_running_totals(derived_df, segments, recipe.running)
    return _finish(derived_df.withColumns(dict(recipe.afterwards)), df.columns, series)


def apply_recipe_incrementally(
    previous_df: DataFrame | None,
    new_df: DataFrame,
    series: SeriesOrder,
    recipe: Recipe,
) -> DataFrame:
    """Apply a recipe to new rows that follow ``previous_df``, the earlier output of this function.

    For each series, only the previous rows within the recipe's lookback are used, along with the
    running totals stored on the last one. The work therefore scales with the new rows rather than
    the full history.
    """
    running_aggs = recipe.running
    recipe += Recipe(afterwards={TOTALS_COLUMN: F.struct(*running_aggs)})
    if previous_df is None:
        return apply_recipes(new_df, series, [recipe])

    newest_first = [F.desc_nulls_first(name) for name in series.order]
    lookback_df = get_top_rows(
        previous_df, series.keys, newest_first, max(recipe.reach[0], 1), "_age"
    )
    combined_df = new_df.unionByName(
        lookback_df.select(*new_df.columns, TOTALS_COLUMN, "_age"),
        allowMissingColumns=True,
    )
    is_new = F.isnull("_age")
    is_last = F.col("_age") == 1
    seeded_aggs = {
        name: replace(
            step,
            value=F.when(is_new, step.value).when(is_last, F.col(TOTALS_COLUMN)[name]),
        )
        for name, step in running_aggs.items()
    }
    derived_df = apply_recipes(
        materialize(combined_df, "tails"),
        series,
        [recipe, Recipe(second_pass=seeded_aggs)],
    )
    return derived_df.filter(is_new).drop("_age")


def _propagate_running_totals(
    df: DataFrame, segments: Segments, running_aggs: Mapping[str, Running]
) -> DataFrame:
    """Merge the totals of all preceding segments into each segment's running totals."""
    keys = segments.series.keys
    sort_key = SortKey.of(df, segments.series.order).column
    segment_totals_df = (
        df.filter(segments.is_cut)
        .groupBy(*keys, SEGMENT_COLUMN)
        .agg(*(step.total(sort_key).alias(name) for name, step in running_aggs.items()))
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(SEGMENT_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carryover_df = segment_totals_df.select(
        *(F.col(key).alias(f"_of_{key}") for key in keys),
        (F.col(SEGMENT_COLUMN) + 1).alias(f"_of_{SEGMENT_COLUMN}"),
        *(
            s.aggregate(F.col(n)).over(cumulative_window).alias(f"_carried_{n}")
            for n, s in running_aggs.items()
        ),
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in (*keys, SEGMENT_COLUMN)
    ]
    # Safe to broadcast: one row per segment of a split series, and MAX_SEGMENTS caps the splits.
    return df.join(F.broadcast(carryover_df), join_condition, "left").withColumns(
        {
            name: step.merge(F.col(f"_carried_{name}"), F.col(name))
            for name, step in running_aggs.items()
        }
    )


def _finish(df: DataFrame, input_columns: list[str], series: SeriesOrder) -> DataFrame:
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in series.keys)
    select_exprs = [f"`{name}`" for name in input_columns]
    for column in df.schema:
        if column.name in input_columns or column.name.startswith("_"):
            continue
        name, is_valid = f"`{column.name}`", keys_not_null
        if isinstance(column.dataType, DoubleType):
            is_valid += f" AND abs({name}) < double('inf')"
        select_exprs.append(f"if({is_valid}, {name}, NULL) AS {name}")
    return df.selectExpr(*select_exprs)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
