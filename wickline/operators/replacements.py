"""Track bar file versions across crawls and count the bars each one adds, revises or loses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.joins import Lookup
from wickline.operators.segments import SeriesOrder
from wickline.operators.series import Recipe, Running, Shifted, apply_recipes
from wickline.sources.schemas import BAR_NUMERIC_COLUMNS

CHANGE_TYPES = ("added", "lost", "revised", "unchanged")


def build_file_lineage(reports: DataFrame) -> DataFrame:
    """Return each crawl with the file version that was current ``before`` and ``after`` it.

    A file version is the ``run_id``, ``total_records`` and ``digest`` of the last completed crawl
    in collection order. It is null until a crawl has completed.
    """
    file_version = F.when(
        F.col("completed"), F.struct("run_id", "total_records", "digest")
    )
    lineage_recipe = Recipe(
        first_pass={"_previous": Shifted(file_version, -1)},
        second_pass={
            "before": Running.last(F.col("_previous")),
            "after": Running.last(file_version),
        },
    )
    timeline = SeriesOrder(("timeline",), ("collected_at", "run_id"))
    lineage = apply_recipes(
        reports.withColumn("timeline", F.lit("crawls")), timeline, [lineage_recipe]
    )
    return lineage.select("run_id", "completed", "before", "after")


def count_file_changes(replacements: DataFrame, bars: DataFrame) -> DataFrame:
    """Add a count for each of ``CHANGE_TYPES`` to the completed crawls from ``build_file_lineage``.

    Bars are matched on symbol and epoch; those without an epoch are ignored. For duplicate keys in
    a file, the last ``position`` is used. All replacements share a single shuffle by bar key.
    """
    file_roles = replacements.select(
        F.col("run_id").alias("replacement"),
        F.posexplode(F.array("before.run_id", "after.run_id")).alias("side", "run_id"),
    )
    # A file appears in at most two replacements: the one that wrote it and the next.
    roles_by_file = file_roles.dropna().groupBy("run_id")
    file_roles = roles_by_file.agg(
        F.collect_list(F.struct("replacement", "side")).alias("roles")
    )
    bars_with_roles = Lookup.of(file_roles, "run_id").join(
        bars.dropna(subset="epoch_s"), "inner", "epoch_s"
    )

    def get_last_values(side: int) -> Column:
        return F.max_by(
            F.struct(*BAR_NUMERIC_COLUMNS),
            F.when(F.col("side") == side, F.col("position")),
        )

    paired_bars = (
        bars_with_roles.select(
            F.inline("roles"), "symbol", "epoch_s", "position", *BAR_NUMERIC_COLUMNS
        )
        .groupBy(F.col("replacement").alias("run_id"), "symbol", "epoch_s")
        .agg(get_last_values(0).alias("old"), get_last_values(1).alias("new"))
    )
    old, new = F.col("old"), F.col("new")
    conditions = zip(
        CHANGE_TYPES, (old.isNull(), new.isNull(), old != new, old == new), strict=True
    )
    counts = paired_bars.groupBy("run_id").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions)
    )
    return replacements.join(counts, "run_id", "left").fillna(0, list(CHANGE_TYPES))


def add_unchanged_counts(
    failed_crawls: DataFrame, change_counts: DataFrame
) -> DataFrame:
    """Add change counts to failed crawls, counting every bar in the current file as unchanged."""
    bar_count = F.col("added") + F.col("revised") + F.col("unchanged")
    file_bar_counts = change_counts.select(
        F.col("run_id").alias("standing"), bar_count.alias("unchanged")
    )
    crawls_with_counts = Lookup.of(file_bar_counts, "standing").join(
        failed_crawls.withColumn("standing", F.col("after.run_id")), "left", "run_id"
    )
    zero_counts = dict.fromkeys(("added", "lost", "revised"), F.lit(0).cast("bigint"))
    return (
        crawls_with_counts.withColumns(zero_counts)
        .fillna(0, "unchanged")
        .select(*failed_crawls.columns, *CHANGE_TYPES)
    )
