"""Storage for snapshots: nested JSON documents partitioned by date and pair."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wickline.functions.times import utc_date
from wickline.operators.joins import semi_join_keys
from wickline.operators.responses import POLL_PAIR_KEY, filter_complete_snapshots
from wickline.settings import SHUFFLE_PARTITIONS
from wickline.sources import files
from wickline.sources.published import (
    WRITE_ID,
    FileFormat,
    Log,
    Table,
    get_latest_versions,
)
from wickline.sources.schemas import (
    SNAPSHOT_PART_SCHEMAS,
    parse_column_types,
    to_exchange_field_name,
)
from wickline.sources.tables import coalesce_small_files

PARTITION_COLUMNS = ("snapshot_date", "pair")
SNAPSHOT_DATES_KEY = "snapshot_dates"
COLLECTED_DIR = "gathered"
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
JSON_LINES = FileFormat("json", TIMESTAMP_OPTIONS | files.NO_CHECKSUM_OPTIONS)
# Keeps a partition directory name under the usual 255-byte limit even after Spark escapes it.
MAX_PARTITION_NAME_LENGTH = 80


def open_snapshot_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, JSON_LINES, PARTITION_COLUMNS)


def read_snapshot_table(
    table: Table, day: date | None = None, symbol: str | None = None
) -> DataFrame:
    """Read a table from ``open_snapshot_table``, listing only the given day and pair partitions."""
    partition_filters = _build_partition_filters(
        table.spark, None if day is None else [day], symbol
    )
    return from_documents(
        coalesce_small_files(table.read(**partition_filters)), day, symbol
    )


class PollStore:
    """Poll results, partitioned as ``snapshots/snapshot_date=<date>/pair=<pair>/write_id=<n>``.

    A poll's latest ledger row records the write that holds its snapshots, and their dates. That row
    is appended last, so the previous data stays current until its replacement is fully written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.documents = Log(spark, f"{path}/snapshots", JSON_LINES, PARTITION_COLUMNS)
        self.ledger = Log(spark, f"{path}/polls")

    def replace(self, reports: DataFrame, snapshots: DataFrame) -> None:
        """Upsert the polls in ``reports``, superseding any data already stored for them."""
        commit = self.documents.append(to_documents(snapshots))
        poll_dates = snapshots.groupBy("poll_id").agg(
            F.collect_set(utc_date(F.col("ts"))).alias(SNAPSHOT_DATES_KEY)
        )
        ledger_df = reports.drop(SNAPSHOT_DATES_KEY).join(poll_dates, "poll_id", "left")
        self.ledger.append(
            ledger_df.withColumn("snapshots_write", F.lit(commit.generation))
        )

    def reports(self) -> DataFrame:
        """Return each poll's listed, active, successful and failed pairs, and its ``digest``."""
        return get_latest_versions(self.ledger.scan(), ["poll_id"])

    def snapshots(
        self, days: Sequence[date] | None = None, symbol: str | None = None
    ) -> DataFrame:
        """Read the current snapshots in one scan, listing only the given day and pair partitions.

        Only polls from these days are joined, so reading a day needs no shuffle as the store grows.
        """
        polls, spark = self.reports(), self.ledger.spark
        if days is not None:
            requested_dates = F.lit([day.isoformat() for day in days]).cast(
                "array<date>"
            )
            polls = polls.filter(F.arrays_overlap(SNAPSHOT_DATES_KEY, requested_dates))
        current_writes = polls.select(
            "poll_id", F.col("snapshots_write").alias(WRITE_ID)
        )
        documents = self.documents.scan(**_build_partition_filters(spark, days, symbol))
        snapshots = from_documents(coalesce_small_files(documents), symbol=symbol)
        return semi_join_keys(snapshots, current_writes, "snapshot_id").drop(WRITE_ID)


def open_attempt_log(spark: SparkSession, path: str) -> Log:
    """Open the log of all versions of a stream's snapshots, each with a ``complete`` flag."""
    return Log(spark, f"{path}/attempts")


def read_assembled_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read the snapshots whose latest attempt is complete."""
    return filter_complete_snapshots(
        get_latest_versions(open_attempt_log(spark, path).scan(), POLL_PAIR_KEY)
    )


def read_collected_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ``file`` that a stream collected. Malformed files have a null date."""
    parts_ddl = ", ".join(
        f"{part} struct<{ddl}>" for part, ddl in SNAPSHOT_PART_SCHEMAS.items()
    )
    schema = (
        f"snapshot_id bigint, symbol string, ts timestamp, {parts_ddl}, file string"
    )
    return spark.read.schema(f"{schema}, snapshot_date date").parquet(
        f"{path}/{COLLECTED_DIR}"
    )


def pair_partition_value(symbol: Column) -> Column:
    """Return a path-safe partition value: the URL-encoded symbol, or its SHA-256 if too long."""
    encoded = F.url_encode(symbol)
    return F.when(F.length(encoded) <= MAX_PARTITION_NAME_LENGTH, encoded).otherwise(
        F.sha2(symbol, 256)
    )


def to_documents(snapshots: DataFrame) -> DataFrame:
    """Convert snapshots to documents with the exchange's field names, partitioned for writing.

    Range partitioning gives most directories a single file and splits a skewed pair across tasks.
    """
    part_structs = {
        part: F.col(part).cast(_document_struct_type(part))
        for part in SNAPSHOT_PART_SCHEMAS
    }
    partition_cols = {
        "snapshot_date": utc_date(F.col("ts")),
        "pair": pair_partition_value(F.col("symbol")),
    }
    documents = snapshots.withColumns(
        {**part_structs, **partition_cols}
    ).withColumnsRenamed(_document_field_names())
    num_partitions = SHUFFLE_PARTITIONS.get(snapshots.sparkSession)
    return documents.repartitionByRange(
        num_partitions, *PARTITION_COLUMNS, "snapshot_id"
    )


def from_documents(
    documents: DataFrame, day: date | None = None, symbol: str | None = None
) -> DataFrame:
    """Convert stored documents to snapshots, pruning partitions by ``day`` and ``symbol``."""
    if day is not None:
        documents = documents.filter(
            F.col("snapshot_date") == F.lit(day.isoformat()).cast("date")
        )
    if symbol is not None:
        in_partition = F.col("pair") == pair_partition_value(F.lit(symbol))
        documents = documents.filter(in_partition & (F.col("symbol") == symbol))
    renamed_df = documents.withColumnsRenamed(
        {v: k for k, v in _document_field_names().items()}
    )
    part_structs = {
        part: F.col(part).cast(f"struct<{ddl}>")
        for part, ddl in SNAPSHOT_PART_SCHEMAS.items()
    }
    return renamed_df.withColumns(part_structs).drop("pair")


def read_snapshot_files(
    spark: SparkSession, path: str, day: date | None = None, symbol: str | None = None
) -> DataFrame:
    """Read snapshots stored one per multiline JSON file under ``<path>/<date>/<symbol>/*.json``.

    These documents have no ID, so a hash of the file path is used. Malformed files are skipped.
    """
    if not files.list_names(spark, path, "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"):
        raise FileNotFoundError(
            f"{path} holds no snapshot store and no folders by date"
        )
    pattern = path if day is None else f"{path}/{day}"
    if symbol:
        pattern = f"{path}/{day or '*'}/{files.escape_glob(symbol)}"
    documents = load_documents(
        spark.read, [pattern] if files.find_last_name(spark, pattern) else []
    )
    return documents.dropna(subset="ts").drop("file")


def load_documents(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Load one snapshot per ``.json`` ``file`` under ``paths``; ``ts`` is null if malformed."""
    part_fields = (
        f"{to_exchange_field_name(part)} {_document_struct_type(part)}"
        for part in SNAPSHOT_PART_SCHEMAS
    )
    documents = reader.json(
        paths,
        schema=f"symbol string, timestamp timestamp, {', '.join(part_fields)}",
        multiLine=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
    )
    file_path = F.col("_metadata.file_path").alias("file")
    return from_documents(
        documents.select(F.xxhash64(file_path).alias("snapshot_id"), "*", file_path)
    )


def _build_partition_filters(
    spark: SparkSession, days: Sequence[date] | None, symbol: str | None
) -> dict[str, Sequence]:
    filters = {} if days is None else {"snapshot_date": days}
    if symbol is not None:
        (pair_value,) = (
            spark.range(1, numPartitions=1)
            .select(pair_partition_value(F.lit(symbol)))
            .first()
        )
        # Of the characters left after URL encoding, Spark escapes these two in partition paths.
        filters["pair"] = [pair_value.replace("%", "%25").replace("*", "%2A")]
    return filters


def _document_field_names() -> dict[str, str]:
    return {
        name: to_exchange_field_name(name) for name in ("ts", *SNAPSHOT_PART_SCHEMAS)
    }


def _document_struct_type(part: str) -> str:
    fields = parse_column_types(SNAPSHOT_PART_SCHEMAS[part]).items()
    return f"struct<{', '.join(f'{to_exchange_field_name(name)} {dtype}' for name, dtype in fields)}>"
