"""Publish the latest crawl's bars and features to stable paths for downstream consumers.

::

    <output>/current/bars, features   pipe-separated files of the latest completed crawl
    <output>/current/version.json     that crawl's id, date, row count and collection time
    <output>/replaced/                archived contents of ``current``, by crawl
    <output>/versions/                every crawl's bars and totals, as written by the ingest job
    <output>/log/                     added, lost, revised and unchanged counts per crawl
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.times import format_datetime
from wickline.operators.replacements import (
    CHANGE_TYPES,
    count_file_changes,
    add_unchanged_counts,
    build_file_lineage,
)
from wickline.plans.features import compute_features_from_files, in_file_order
from wickline.plans.ingest import ingest_history
from wickline.sources import files
from wickline.sources.bar_files import from_exchange_format, write_pipe_separated
from wickline.sources.crawl_store import CrawlStore
from wickline.sources.published import Log, get_latest_versions
from wickline.sources.scratch import materialize

logger = logging.getLogger(__name__)


def publish_crawls(
    spark: SparkSession, listings: str, payloads: str, output: str
) -> DataFrame:
    """Publish the latest crawl's bars and features to stable paths and log every replacement.

    A completed crawl fully overwrites both datasets, even if it has no bars; an incomplete crawl
    leaves them unchanged. The inputs may contain all crawls or only new ones. A rerun is a no-op,
    and a late or corrected crawl appends new versions of only the log entries it affects. Returns
    the full log.
    """
    store = ingest_history(spark, listings, payloads, f"{output}/versions")
    reports = materialize(store.reports(), "crawls")
    log = Log(spark, f"{output}/log")
    _publish_latest_crawl(store, reports, output)
    _log_replacements(store, reports, log)
    return read_replacement_log(spark, output)


def read_replacement_log(spark: SparkSession, output: str) -> DataFrame:
    """Return, per crawl, the run current after it, that run's ``records`` and key change counts."""
    return get_latest_versions(Log(spark, f"{output}/log").scan(), ["run_id"]).select(
        "run_id",
        "completed",
        F.col("after.run_id").alias("current_run_id"),
        F.zeroifnull("after.total_records").alias("records"),
        *CHANGE_TYPES,
    )


def _publish_latest_crawl(store: CrawlStore, reports: DataFrame, output: str) -> None:
    """Write bars and features to a staging directory, then swap both into place together."""
    spark = store.spark
    current_dir = f"{output}/current"
    version_struct = F.struct(
        "run_id",
        F.col("run_date").cast("string").alias("date"),
        F.col("total_records").alias("records"),
        format_datetime(F.col("collected_at")).alias("collected_at"),
        "digest",
    )
    completed_crawls = reports.filter("completed")
    latest_version = completed_crawls.agg(
        F.max_by(version_struct, F.struct("collected_at", "run_id"))
    ).first()[0]
    version_path = f"{current_dir}/version.json"
    current_version = (
        files.read_record(spark, version_path)
        if files.exists(spark, version_path)
        else {}
    )
    if latest_version is None or latest_version.asDict() == current_version:
        return

    attempt_id = uuid.uuid4().hex
    staging_dir = f"{output}/_drafts/{attempt_id}"
    write_pipe_separated(store.bars_of(latest_version.run_id), f"{staging_dir}/bars")
    features = compute_features_from_files(spark, f"{staging_dir}/bars")
    write_pipe_separated(in_file_order(features), f"{staging_dir}/features")
    files.write_record(spark, f"{staging_dir}/version.json", latest_version.asDict())
    files.replace_directory(
        spark,
        staging_dir,
        current_dir,
        f"{output}/replaced/{current_version.get('run_id')}-{attempt_id}",
    )
    logger.info(
        "published the %d bars of crawl %d",
        latest_version.records,
        latest_version.run_id,
    )


def _log_replacements(store: CrawlStore, reports: DataFrame, log: Log) -> None:
    pending = build_file_lineage(reports)
    existing_entries = (
        get_latest_versions(log.scan(), ["run_id"]) if log.head() else None
    )
    if existing_entries is not None:
        pending = pending.subtract(existing_entries.select(pending.columns))
    pending = materialize(pending, "pending")
    if existing_entries is not None and pending.isEmpty():
        return

    completed_crawls = pending.filter("completed")
    run_ids = completed_crawls.select(
        F.explode(F.array("before.run_id", "run_id")).alias("run_id")
    )
    change_counts = materialize(
        count_file_changes(completed_crawls, from_exchange_format(store.bars(run_ids))),
        "changes",
    )
    known_counts = change_counts
    if existing_entries is not None:
        known_counts = change_counts.unionByName(
            existing_entries.join(pending, "run_id", "left_anti")
        )
    log.append(
        change_counts.unionByName(
            add_unchanged_counts(pending.filter("NOT completed"), known_counts)
        )
    )
