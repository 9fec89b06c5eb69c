"""Storage for crawl runs: bar files, per-coin status, and a ledger of run totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.bars import BAR_KEY
from wickline.operators.joins import Lookup, semi_join_keys
from wickline.operators.newest import get_latest_rows
from wickline.sources.bar_files import PIPE_SEPARATED, parse_bar_lines, read_lines
from wickline.sources.published import WRITE_ID, Log, get_latest_versions


class CrawlStore:
    """Crawl results, with bar files partitioned as ``bars/run_id=<run_id>/write_id=<n>``.

    A crawl's latest ledger row references the writes that hold its bars and coins. That row is
    appended last, so the previous data stays current until its replacement is fully written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.bar_files = Log(spark, f"{path}/bars", PIPE_SEPARATED, ["run_id"])
        self.coin_status = Log(spark, f"{path}/coins")
        self.ledger = Log(spark, f"{path}/crawls")

    def replace(self, reports: DataFrame, coins: DataFrame, bars: DataFrame) -> None:
        """Upsert the crawls in ``reports``, superseding any data already stored for them."""
        write_id_cols = {
            "coins_write": F.lit(self.coin_status.append(coins).generation),
            "bars_write": F.lit(self.bar_files.append(bars).generation),
        }
        self.ledger.append(reports.withColumns(write_id_cols))

    def reports(self) -> DataFrame:
        """Return each crawl's date, totals, collection time and ``digest``."""
        return get_latest_versions(self.ledger.scan(), ["run_id"])

    def coins(self) -> DataFrame:
        current_writes = self.reports().select(
            "run_id", F.col("coins_write").alias(WRITE_ID)
        )
        return semi_join_keys(
            self.coin_status.scan(), current_writes, "coin_rank"
        ).drop(WRITE_ID)

    def bars(self, crawls: DataFrame | None = None) -> DataFrame:
        """Return the bars of all crawls, or only those whose ``run_id`` is in ``crawls``.

        ``position`` increases monotonically within each file.
        """
        current_writes = self.reports().select(
            "run_id", F.col("bars_write").alias(WRITE_ID)
        )
        bars_df = self.bar_files.scan()
        if crawls is not None:
            current_writes = current_writes.join(crawls, "run_id", "left_semi")
            min_write_id = current_writes.agg(F.min(WRITE_ID)).first()[0]
            bars_df = bars_df.filter(F.col(WRITE_ID) >= min_write_id)
        indexed_df = bars_df.withColumn("position", F.monotonically_increasing_id())
        return semi_join_keys(indexed_df, current_writes, "timestamp").drop(WRITE_ID)

    def bars_of(self, run_id: int) -> DataFrame:
        """Return the nine bar fields for one crawl, reading only its partition."""
        return self._files_of(run_id).drop("run_id", WRITE_ID)

    def parsed_bars(self, run_id: int | None = None) -> DataFrame:
        """Parse one crawl's bar files, or all crawls' with duplicates resolved to the latest crawl.

        Bars with a null symbol or timestamp cannot be deduplicated and are all kept.
        """
        if run_id is not None:
            if not (paths := self._files_of(run_id).inputFiles()):
                raise FileNotFoundError(
                    f"crawl {run_id} has no bars in {self.bar_files.path}"
                )
            partition_dir = "/".join([self.bar_files.path, *paths[0].split("/")[-3:-1]])
            return parse_bar_lines(read_lines(self.spark, partition_dir))

        bars = parse_bar_lines(read_lines(self.spark, self.bar_files.path))
        file_dir = F.regexp_extract("file_name", r"run_id=([^/]+/[^/]+)/[^/]+$", 1)
        current_dir = F.concat_ws(f"/{WRITE_ID}=", "run_id", "bars_write").alias(
            "folder"
        )
        lookup = Lookup.of(
            self.reports().select(current_dir, "collected_at", "run_id"), "folder"
        )
        joined_df = lookup.join(bars.withColumn("folder", file_dir), "inner", "line_no")
        has_key = F.isnotnull("symbol") & F.isnotnull("ts")
        order_by = ["collected_at", "run_id", "file_name", "line_no"]
        latest_df = get_latest_rows(joined_df.filter(has_key), BAR_KEY, order_by)
        return latest_df.union(joined_df.filter(~has_key)).select(bars.columns)

    def _files_of(self, run_id: int) -> DataFrame:
        ledger_df = self.ledger.scan().filter(F.col("run_id") == run_id)
        write_id = ledger_df.agg(F.max("bars_write")).first()[0]
        return self.bar_files.scan(run_id=[run_id], write_id=[write_id])
