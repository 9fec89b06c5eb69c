"""Read and write pipe-separated files: nine-field exchange-format bars and feature exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import finite, parse_number
from wickline.functions.text import non_empty, quoted
from wickline.functions.times import format_datetime, parse_datetime
from wickline.operators.joins import Lookup
from wickline.operators.segments import SeriesOrder
from wickline.operators.series import Recipe, Running, apply_recipes
from wickline.sources.files import write_rows
from wickline.sources.published import FileFormat
from wickline.sources.schemas import BAR_NUMERIC_COLUMNS, FEATURE_TYPES
from wickline.sources.scratch import materialize

# Maps each bar file header field, in file order, to its internal column name.
EXCHANGE_FIELDS = {
    "symbol": "symbol",
    "datetime": "datetime_text",
    "timestamp": "epoch_s",
    "high": "high",
    "low": "low",
    "open": "open",
    "close": "close",
    "volumefrom": "volume",
    "volumeto": "quote_volume",
}

# Preserve text exactly: no trimming, and quote fields with a pipe, quote or line break (RFC 4180).
PIPE_SEPARATED = FileFormat(
    "csv",
    {
        "sep": "|",
        "header": "true",
        "encoding": "UTF-8",
        "lineSep": "\n",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss",
        "timeZone": "UTC",
        "comment": "\0",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def to_exchange_format(bars: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert typed bars to the nine bar file fields, followed by ``passthrough_cols``."""
    ts = F.col("ts")
    exprs = {
        "symbol": non_empty(F.col("symbol")),
        "datetime_text": format_datetime(ts),
        "epoch_s": (
            F.col("epoch_s") if "epoch_s" in bars.columns else F.unix_seconds(ts)
        ),
        **{name: finite(F.col(name)) for name in BAR_NUMERIC_COLUMNS},
    }
    return bars.select(
        *(exprs[name].alias(field) for field, name in EXCHANGE_FIELDS.items()),
        *passthrough_cols,
    )


def from_exchange_format(df: DataFrame) -> DataFrame:
    """Rename bar file fields to their internal column names."""
    return df.withColumnsRenamed(EXCHANGE_FIELDS)


def write_pipe_separated(df: DataFrame, output_dir: str) -> None:
    write_rows(df, output_dir, PIPE_SEPARATED.name, **PIPE_SEPARATED.options)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read UTF-8 text files as one row per line: ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in parallel blocks. Lines are numbered within each block, then offset by
    the cumulative line count of the file's preceding blocks.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    lines = materialize(lines, "lines")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name",
            "block",
            (cumulative_lines - F.col("last_serial")).alias("offset"),
        )
    )
    line_no = (F.col("serial") + F.col("offset")).alias("line_no")
    return lines.join(offsets, ["file_name", "block"]).select(
        "file_name", line_no, "line_text"
    )


def read_feature_files(
    spark: SparkSession, path: str, quoted_line_breaks: bool = False
) -> DataFrame:
    """Read the 42 feature columns by position, and any extra columns as strings by header name.

    Large files are read in parallel blocks unless ``quoted_line_breaks`` enables multiline fields.
    Feature files have no ids, so ``bar_id`` is a 1-based row number ordered by file name and
    position within the file, regardless of scan order.
    """
    options = {
        k: v for k, v in PIPE_SEPARATED.options.items() if k != "timestampFormat"
    }
    if not quoted_line_breaks:
        del options["multiLine"], options["lineSep"]
    extra_cols = spark.read.options(**options).csv(path).columns[len(FEATURE_TYPES) :]
    column_types = FEATURE_TYPES | dict.fromkeys(extra_cols, "string")
    schema = ", ".join(
        f"{quoted(name)} {dtype}" for name, dtype in column_types.items()
    )
    df = spark.read.options(**options).csv(path, schema)
    return _with_global_row_number(df, "bar_id")


def _with_global_row_number(df: DataFrame, output_col: str) -> DataFrame:
    # Spark zero-pads part numbers to only five digits; pad to six so larger ones sort correctly.
    sortable_path = F.regexp_replace(
        "_metadata.file_path", r"/part-(?=\d{5}-[^/]*$)", "/part-0"
    )
    block_key = F.struct(
        sortable_path.alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    scanned = df.select(
        block_key.alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.struct("*").alias("row"),
    )
    scanned = materialize(scanned, "scanned")
    block_stats = scanned.groupBy("block").agg(
        F.count("*").alias("rows"), F.max("serial").alias("last")
    )
    cumulative_counts = apply_recipes(
        block_stats.select("*", "block.*", F.lit("files").alias("all")),
        SeriesOrder(("all",), ("file", "start")),
        [Recipe(second_pass={"so_far": Running.sum(F.col("rows"))})],
    )
    offsets = Lookup.of(
        cumulative_counts.selectExpr("block", "so_far - last AS offset"), "block"
    )
    with_offsets = offsets.join(scanned, "inner", "serial")
    return with_offsets.select(
        (F.col("serial") + F.col("offset")).alias(output_col), "row.*"
    )


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into typed bars, mapping fields by position rather than header name.

    Only each file's first line and blank lines are dropped. Malformed values become NULL.
    """
    is_data_line = (F.col("line_no") != 1) & (F.trim("line_text") != "")
    fields = F.split("line_text", r"\|", len(EXCHANGE_FIELDS) + 1)
    raw_cols = {
        name: F.get("fields", index)
        for index, name in enumerate(EXCHANGE_FIELDS.values())
    }
    return (
        lines.filter(is_data_line)
        .withColumn("fields", fields)
        .select(
            "file_name",
            "line_no",
            non_empty(raw_cols["symbol"]).alias("symbol"),
            parse_datetime(raw_cols["datetime_text"]).alias("ts"),
            *(parse_number(raw_cols[name]).alias(name) for name in BAR_NUMERIC_COLUMNS),
        )
    )
