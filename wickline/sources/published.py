"""Job outputs with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and an interrupted append
leaves partial output. Every write here therefore gets a generation number and ends with a commit
record, ``_commits/<generation>.json``. Files of an uncommitted generation are never read.

A ``Table`` is fully replaced on each write. A ``Log`` is an append-only partitioned dataset.
Both are read in a single scan and support one writer at a time. Nothing is deleted, so concurrent
readers are unaffected; old files are left to the storage's retention policy.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.functions.text import quoted
from wickline.operators.newest import get_latest_rows
from wickline.session import configured
from wickline.sources import files
from wickline.sources.tables import create_small_df

logger = logging.getLogger(__name__)

WRITE_ID = "write_id"
COMMITS_DIR = "_commits"
# By default Spark lists each partition directory in its own task, and the scheduling overhead far
# exceeds the cost of the listing itself.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass(frozen=True)
class Commit:
    """The record of a completed write, with job-supplied metadata in ``facts``.

    A table commit stores the row count. A log commit defines the log as all generations from
    ``appended_since`` through its own, excluding the incomplete writes listed in ``abandoned``.
    """

    generation: int
    schema: dict
    file_format: dict
    partition_by: list[str]
    written_at: str
    facts: dict[str, Any]
    rows_written: int | None = None
    appended_since: int | None = None
    abandoned: list[int] = field(default_factory=list)


@dataclass(frozen=True)
class Output:
    """An output location whose writes are tracked by commit records."""

    spark: SparkSession
    path: str
    file_format: FileFormat = PARQUET
    partition_by: Sequence[str] = ()

    def head(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been published."""
        latest_generation = self._last_generation("json")
        return self.commit(latest_generation) if latest_generation else None

    def commit(self, generation: int | None = None) -> Commit:
        """Read the commit record of a generation, by default the latest."""
        if not (generation := generation or self._last_generation("json")):
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return Commit(**files.read_record(self.spark, self._record(generation, "json")))

    def fact(self, name: str, default: Any = None) -> Any:
        """Return a metadata value from the latest commit, or ``default`` if it is missing."""
        head = self.head()
        return head.facts.get(name, default) if head else default

    def _record(self, generation: int, suffix: str) -> str:
        return f"{self.path}/{COMMITS_DIR}/{generation:010}.{suffix}"

    def _last_generation(self, suffix: str) -> int:
        file_name = files.find_last_name(
            self.spark, f"{self.path}/{COMMITS_DIR}/*.{suffix}"
        )
        return int(file_name.partition(".")[0]) if file_name else 0

    def _begin(self) -> int:
        """Reserve the next generation so that it is never reused, even if the write fails."""
        generation = self._last_generation("begun") + 1
        files.write_record(self.spark, self._record(generation, "begun"), {})
        return generation

    def _finish(self, generation: int, rows: DataFrame, **commit_fields: Any) -> Commit:
        layout = (
            rows.schema.jsonValue(),
            asdict(self.file_format),
            list(self.partition_by),
        )
        commit = Commit(
            generation, *layout, datetime.now(UTC).isoformat(), **commit_fields
        )
        files.write_record(self.spark, self._record(generation, "json"), asdict(commit))
        logger.info("published generation %d of %s", generation, self.path)
        return commit

    def _write(self, rows: DataFrame, path: str, **options: Any) -> None:
        files.write_rows(
            rows, path, self.file_format.name, **self.file_format.options, **options
        )

    def _load(self, paths: list[str], schema: StructType, **options: str) -> DataFrame:
        reader = self.spark.read.options(**self.file_format.options, **options)
        with configured(
            self.spark,
            {LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism},
        ):
            df = reader.load(paths, self.file_format.name, schema)
        return df.select(*map(quoted, schema.names))

    def _load_folders(
        self,
        root: str,
        partition_cols: list[str],
        schema: StructType,
        partitions: Mapping[str, Iterable],
    ) -> DataFrame:
        """Load the partitions matching the given values, without listing any other directory."""
        dir_globs = [
            f"{name}={{{','.join(map(str, partitions.get(name, '*')))}}}"
            for name in partition_cols[
                : max(map(partition_cols.index, partitions), default=-1) + 1
            ]
        ]
        pattern = "/".join([root, *dir_globs])
        paths = [pattern] if files.find_last_name(self.spark, pattern) else []
        return self._load(paths, schema, basePath=root)


class Table(Output):
    """A dataset that each write fully replaces, stored in ``<path>/generation-<n>``.

    The directories avoid Hive-style partition names so a plain reader cannot union generations.
    """

    def replace(self, rows: DataFrame, **facts: Any) -> Commit:
        generation = self._begin()
        row_count = self._write_and_count(rows, self.folder(generation))
        return self._finish(generation, rows, facts=facts, rows_written=row_count)

    def read(self, generation: int | None = None, **partitions: Iterable) -> DataFrame:
        """Read a generation, by default the latest. See ``Log.scan`` for ``partitions``."""
        commit = self.commit(generation)
        path = self.folder(commit.generation)
        schema = StructType.fromJson(commit.schema)
        if partitions:
            return self._load_folders(path, commit.partition_by, schema, partitions)
        return self._load([path], schema)

    def folder(self, generation: int | None = None) -> str:
        """Return the data directory of a generation, by default the latest."""
        return f"{self.path}/generation-{generation or self.commit().generation}"

    def _write_and_count(self, rows: DataFrame, path: str) -> int:
        """Write and count rows, using footers for Parquet and an ``Observation`` for text."""
        if self.file_format == PARQUET:
            self._write(rows, path, partitionBy=self.partition_by)
            return self._load([path], rows.schema).count()
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        self._write(observed_df, path, partitionBy=self.partition_by)
        return observation.get["rows"]


class Log(Output):
    """An append-only dataset. The last partition column, ``WRITE_ID``, holds the generation."""

    def append(self, rows: DataFrame, afresh: bool = False, **facts: Any) -> Commit:
        """Append rows. If ``afresh`` is set, logically truncate the log so only they remain."""
        head = None if afresh else self.head()
        generation = self._begin()
        tagged_df = rows.withColumn(WRITE_ID, F.lit(generation))
        self._write(
            tagged_df,
            self.path,
            mode="append",
            partitionBy=[*self.partition_by, WRITE_ID],
        )
        return self._finish(
            generation,
            tagged_df,
            facts=facts,
            appended_since=head.appended_since if head else generation,
            abandoned=(
                [*head.abandoned, *range(head.generation + 1, generation)]
                if head
                else []
            ),
        )

    def scan(self, generation: int | None = None, **partitions: Iterable) -> DataFrame:
        """Read the rows committed as of a generation, by default the latest.

        ``partitions`` maps partition columns to the values to read, written as they appear in
        directory names. Other partitions are not listed.
        """
        commit = self.commit(generation)
        partition_cols = [*commit.partition_by, WRITE_ID]
        df = self._load_folders(
            self.path, partition_cols, StructType.fromJson(commit.schema), partitions
        )
        write_id = F.col(WRITE_ID)
        in_range = write_id.between(commit.appended_since, commit.generation)
        return df.filter(in_range & ~write_id.isin(commit.abandoned))

    def added_by(self, commit: Commit) -> DataFrame:
        return self.scan(commit.generation, write_id=[commit.generation]).drop(WRITE_ID)


def get_latest_versions(
    log_df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest log row per key by ``order_by``, breaking ties by the most recent write."""
    return get_latest_rows(log_df, key, [*order_by, WRITE_ID]).drop(WRITE_ID)


def open_table(spark: SparkSession, path: str) -> Table:
    """Open a published table with the format that its writer recorded."""
    head = Output(spark, path).commit()
    if head.appended_since:
        raise FileNotFoundError(
            f"{path} holds no table but a log, which Log.scan reads"
        )
    return Table(spark, path, FileFormat(**head.file_format), head.partition_by)


def current_folders(spark: SparkSession, table: str) -> DataFrame:
    """Return a published table's current data directory and row count, for plain file readers."""
    published_table = open_table(spark, table)
    row = published_table.folder(), published_table.commit().rows_written
    return create_small_df(spark, [row], "folder string, rows bigint")
