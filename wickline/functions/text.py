"""String expressions for symbols, labels and object keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.times import format_datetime

# The lookbehind keeps matching linear-time on long runs of inner whitespace.
OUTER_WHITESPACE_PATTERN = (
    r"^\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)

# Per-symbol input files are stored as data/<symbol>/<name>_<year>-<month>-<day>.csv.
KEY_SYMBOL_PATTERN = r"^data/([^/]+)/"
KEY_DATE_PATTERN = r"_((?!0000)\d{4}-\d{1,2}-\d{1,2})\.csv\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def non_empty(text: Column) -> Column:
    return F.when(text != "", text)


def first_non_empty(*cols: Column) -> Column:
    return F.coalesce(*map(non_empty, cols))


def normalize_symbol(text: Column) -> Column:
    """Trim Unicode whitespace and convert to uppercase; return NULL if the result is empty."""
    return F.nullif(
        F.upper(F.regexp_replace(text, OUTER_WHITESPACE_PATTERN, "")), F.lit("")
    )


def move_direction(change: Column) -> Column:
    """Return ``up`` for a positive change and ``down`` otherwise, including for zero and NULL."""
    return F.when(change > 0, "up").otherwise("down")


def two_decimals(value: Column) -> Column:
    """Format to two decimals, rounding half away from zero. Adding 0.0 normalizes negative zero."""
    return F.when(value.isNotNull(), F.format_string("%.2f", value + 0.0))


def snapshot_key(symbol: Column, ts: Column) -> Column:
    """Build a snapshot's object key: ``data/<date>/<symbol>/<date>T<HH-mm-ss-SSS>Z.json``."""
    formatted_ts = F.translate(format_datetime(ts), " :", "T-")
    millis = F.lpad(F.pmod(F.unix_millis(ts), F.lit(1000)).cast("string"), 3, "0")
    file_name = F.concat(formatted_ts, F.lit("-"), millis, F.lit("Z.json"))
    return F.concat_ws(
        "/", F.lit("data"), F.substring(formatted_ts, 1, 10), symbol, file_name
    )


def key_symbol(object_key: Column) -> Column:
    """Extract the symbol from an input file's key; NULL for a key outside ``data/<symbol>/``."""
    return non_empty(F.regexp_extract(object_key, KEY_SYMBOL_PATTERN, 1))


def key_date(object_key: Column) -> Column:
    """Extract the date suffix of a ``.csv`` file name; NULL if it is missing or invalid."""
    return F.regexp_extract(object_key, KEY_DATE_PATTERN, 1).try_cast("date")
