"""Parse per-symbol scoring files: comma-separated text whose columns vary between files.

Cells are stored in long format, one row per line and column, so one schema fits every file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wickline.functions.numbers import finite, is_number, parse_number
from wickline.functions.text import key_date, key_symbol, non_empty
from wickline.operators.joins import Lookup
from wickline.operators.newest import get_top_rows

# Identifier columns excluded from model inputs, and the tokens that denote a missing number.
IDENTIFIER_COLUMNS = ("data", "ativo", "timestamp", "date")
MISSING_VALUE_TOKENS = ("NaN", "null", "inf", "-inf")


def with_file_dates(files: DataFrame) -> DataFrame:
    """Add the ``symbol`` and ``file_date`` parsed from each object key, where present."""
    object_key = F.col("object_key")
    return files.withColumns(
        {"symbol": key_symbol(object_key), "file_date": key_date(object_key)}
    )


def get_latest_keys(files: DataFrame) -> DataFrame:
    """Return each symbol's object key with the latest file date; ties go to the smallest key."""
    dated_keys = with_file_dates(files.select("object_key")).dropna(
        subset=["symbol", "file_date"]
    )
    order_by = [F.desc("file_date"), F.col("object_key")]
    return get_top_rows(dated_keys, ["symbol"], order_by, 1, "recency").drop("recency")


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the files selected by ``get_latest_keys``, which never sorts or shuffles bodies."""
    return Lookup.of(get_latest_keys(files), "object_key").join(
        files, "inner", "object_key"
    )


def parse_file_cells(files: DataFrame) -> DataFrame:
    """Return one row per data line and column. Empty lines are skipped; empty cells are NULL."""
    passthrough_columns = ("symbol", "object_key", "file_date")
    files_with_lines = files.withColumn(
        "lines", F.array_remove(F.split("body", r"\r?\n"), "")
    )
    lines = (
        files_with_lines.withColumn("header", F.split(F.get("lines", 0), ","))
        .withColumn("data_lines", F.array_size("lines") - 1)
        .select(
            *passthrough_columns,
            "header",
            "data_lines",
            F.posexplode("lines").alias("row_no", "line"),
        )
        .filter(F.col("row_no") > 0)
        .withColumn("cells", F.split("line", ","))
    )
    return lines.select(
        "*", F.posexplode("header").alias("place", "column_name")
    ).select(
        *passthrough_columns,
        "data_lines",
        "row_no",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        non_empty(F.get("cells", "place")).alias("cell"),
    )


def extract_last_row_inputs(cells: DataFrame) -> DataFrame:
    """Return the last row's value for each fully numeric column, filling missing values with 0."""
    cell = F.col("cell")
    is_numeric_or_missing = (
        cell.isNull() | cell.isin(*MISSING_VALUE_TOKENS) | is_number(cell)
    )
    last_value = F.max(
        F.when(F.col("row_no") == F.col("data_lines"), parse_number(cell))
    )
    return (
        cells.filter(~F.col("column_name").isin(*IDENTIFIER_COLUMNS))
        .groupBy("symbol", "column_no", "object_key", "column_name")
        .agg(
            F.bool_and(is_numeric_or_missing).alias("numeric"),
            F.coalesce(last_value, F.lit(0.0)).alias("value"),
            F.count("*").alias("rows_used"),
        )
        .filter("numeric")
        .drop("numeric")
    )


def find_symbols_without_input(files: DataFrame, inputs: DataFrame) -> DataFrame:
    """Return symbols that have a folder but no model input, with the ``reason`` for each."""
    files_by_symbol = with_file_dates(files).dropna(subset="symbol").groupBy("symbol")
    reason = F.when(F.count("file_date") == 0, "no_dated_file").otherwise(
        "no_numeric_data"
    )
    symbols = files_by_symbol.agg(F.count("*").alias("files"), reason.alias("reason"))
    return symbols.join(inputs.select("symbol").distinct(), "symbol", "left_anti")


def zero_fill_numeric(df: DataFrame, keys: list[str]) -> DataFrame:
    """Select a typed table's keys and numeric inputs, filling NULL and non-finite inputs with 0."""
    input_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in (*keys, *IDENTIFIER_COLUMNS)
    ]
    filled_columns = (
        F.coalesce(finite(F.col(c).cast("double")), F.lit(0.0)).alias(c)
        for c in input_columns
    )
    return df.select(*keys, *filled_columns)
