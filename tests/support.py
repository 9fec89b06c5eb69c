"""Test helpers for building small tables and comparing results."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.sources.schemas import TABLE_SCHEMAS

START = datetime(2024, 1, 1, tzinfo=UTC)


def day(offset: float) -> datetime:
    """Return the UTC timestamp ``offset`` days after Monday, 2024-01-01."""
    return START + timedelta(days=offset)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pyarrow.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are NULL."""
    return pyarrow.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(name, rows), StructType.fromDDL(TABLE_SCHEMAS[name])
    )


def write_input_file(directory: Path, name: str, rows: Iterable[Mapping]) -> str:
    """Write input table rows to a new Parquet file in ``directory`` and return the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    file = directory / f"arrival-{len(list(directory.iterdir())):03}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pyarrow.parquet.write_table(arrow_table(name, rows), directory / ".landing")
    (directory / ".landing").rename(file)
    return str(directory)


def remove_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a stream stopping just before committing."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def make_unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite the files with zeros so that any scan that opens one fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def get_file_scan_formats(df: DataFrame) -> list[str]:
    """Return the format of each file scan in the physical plan."""
    return re.findall(
        r"FileScan (\w+)", df._jdf.queryExecution().sparkPlan().toString()
    )


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pyarrow.parquet.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps, sorted by the given columns."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: [_sort_key(row[name]) for name in sort_columns])


def column(rows: list[dict], name: str) -> list:
    return [row[name] for row in rows]


def columns(rows: list[dict], *names: str) -> list[tuple]:
    return [tuple(row[name] for name in names) for row in rows]


def run_sql(data_dir: str, sql: str) -> pyarrow.Table:
    """Run a DuckDB SQL query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLE_SCHEMAS:
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pyarrow.Table, expected: DataFrame | pyarrow.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        for name, value in expected_row.items():
            assert _values_match(
                actual_row[name], value
            ), f"{name}: {actual_row[name]!r} is not {value!r} in {expected_row}"


def _schema_signature(pa_table: pyarrow.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in pa_table.schema
    ]


def _sorted_rows(pa_table: pyarrow.Table) -> list[dict]:
    scalar_fields = [
        field for field in pa_table.schema if not pyarrow.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pyarrow.types.is_floating(field.type)
    )
    return pa_table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _sort_key(value: object) -> tuple:
    return (value is None, value)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected
