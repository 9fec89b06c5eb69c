"""Label generation and feature selection for model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from wickline.functions.numbers import finite, parse_number
from wickline.functions.text import quoted
from wickline.operators.features import LOG_SERIES, feature_table
from wickline.operators.segments import SeriesOrder
from wickline.operators.series import Recipe, Shifted, apply_recipes
from wickline.sources.schemas import NUMERIC_FEATURES

LABELS = ("next_close", "next_direction")
EXCLUDED_INPUTS = ("running_max", *LABELS)
# Model inputs provided by the standard feature set.
MODEL_INPUTS = tuple(name for name in NUMERIC_FEATURES if name not in EXCLUDED_INPUTS)


def select_numeric_inputs(
    features_df: DataFrame, series: SeriesOrder = LOG_SERIES
) -> DataFrame:
    """Select the key columns, plus every eligible feature cast to a finite number or NULL."""
    excluded_cols = (*series.columns, *EXCLUDED_INPUTS)
    input_fields = (
        field for field in features_df.schema if field.name not in excluded_cols
    )
    return features_df.select(
        *series.columns, *(_number(field).alias(field.name) for field in input_fields)
    )


def add_labels(
    df: DataFrame, *recipes: Recipe, series: SeriesOrder = LOG_SERIES
) -> DataFrame:
    """Add the next bar's close and whether it is higher; drop rows that have no next close.

    Any ``recipes`` are computed in the same shuffle, before rows are dropped.
    """
    return _keep_labelled(apply_recipes(df, series, [*recipes, _next_close_recipe()]))


def examples_from_features(
    features_df: DataFrame, series: SeriesOrder = LOG_SERIES
) -> DataFrame:
    """Build labelled training examples from a stored feature table with arbitrary feature columns."""
    return add_labels(select_numeric_inputs(features_df, series), series=series)


def examples_from_bars(
    bars_df: DataFrame,
    series: SeriesOrder = LOG_SERIES,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Build labelled training examples directly from bars, computing features and labels together."""
    features_df = feature_table(
        bars_df, series, [_next_close_recipe()], ["next_close", *passthrough_cols]
    )
    return _keep_labelled(features_df).select(
        *series.columns, *MODEL_INPUTS, *LABELS, *passthrough_cols
    )


def _number(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, NumericType | BooleanType):
        return finite(value.cast("double"))
    if isinstance(field.dataType, StringType):
        return parse_number(value)
    return F.lit(None).cast("double")


def _next_close_recipe() -> Recipe:
    return Recipe(first_pass={"next_close": Shifted(F.col("close"), 1)})


def _keep_labelled(df: DataFrame) -> DataFrame:
    next_direction = F.when(F.col("next_close") > F.col("close"), 1).otherwise(0)
    return df.filter(F.isnotnull("next_close")).withColumn(
        "next_direction", next_direction
    )
