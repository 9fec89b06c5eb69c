"""SQL fragments shared by the DuckDB queries."""

from wickline.sources.schemas import BAR_NUMERIC_COLUMNS

NUMERIC_COLUMNS = ", ".join(BAR_NUMERIC_COLUMNS)


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def is_number(text: str) -> str:
    return f"regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"


def parse_number(text: str) -> str:
    return f"CASE WHEN {is_number(text)} THEN {finite_or_null(f'TRY_CAST({text} AS DOUBLE)')} END"


def whole(text: str) -> str:
    return (
        f"CASE WHEN ({parse_number(text)}) % 1 = 0 THEN TRY_CAST({text} AS BIGINT) END"
    )


def to_utc(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}))"


def json_object_or_null(body: str) -> str:
    """Build an expression that returns ``body`` if it is a JSON object, otherwise NULL."""
    valid_json = f"CASE WHEN json_valid({body}) THEN {body} END"
    return f"CASE WHEN json_type({valid_json}) = 'OBJECT' THEN {body} END"


def explode_json_array(table: str, json_path: str) -> str:
    """Build SQL to explode a JSON array in ``body`` into ``element`` and its 1-based ``place``."""
    return f"""
    SELECT * EXCLUDE (items), unnest(items) AS element,
           generate_subscripts(items, 1)::INTEGER AS place
    FROM (SELECT *, json_extract({json_object_or_null("body")}, '{json_path}[*]') AS items FROM {table})"""


FINITE_NUMERIC_COLUMNS = ", ".join(
    f"{finite_or_null(name)} AS {name}" for name in BAR_NUMERIC_COLUMNS
)
