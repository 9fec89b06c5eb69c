"""Chained batch jobs: new bar files trigger the feature job, and new features trigger training."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.learning.folds import TrainingSet
from wickline.learning.labels import examples_from_features
from wickline.learning.models import SERVED_MODELS, ModelSpec, with_forests
from wickline.learning.store import ModelStore
from wickline.plans.features import build_feature_files, read_features
from wickline.plans.training import (
    evaluate_and_publish,
    has_both_directions,
    published_summary,
    training_facts,
)
from wickline.sources.published import Log, Table, get_latest_versions
from wickline.sources.tables import is_parquet, create_small_df
from wickline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamGroup,
    read_commit_stream,
    start,
)

logger = logging.getLogger(__name__)

RUN_REPORT_SCHEMA = "feature_generation int, version string, skipped_because string"


def read_training_runs(spark: SparkSession, store: str) -> DataFrame:
    """Return the trained model version, or the skip reason, for each feature generation."""
    return get_latest_versions(
        Log(spark, f"{store}/runs").scan(), ["feature_generation"]
    )


def triggered_training(
    spark: SparkSession,
    bar_files: str,
    features: str,
    store: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    specs: Sequence[ModelSpec] = SERVED_MODELS,
    forest_depth: int | None = None,
) -> StreamGroup:
    """Rerun the feature job when bar files arrive, and train on every generation it commits.

    Generations published to ``features`` by separate runs of the feature job also trigger training.
    """
    feature_query = _start_feature_refresh(spark, bar_files, features, pace)
    if not pace.interval:
        feature_query.awaitTermination()
    model_store = ModelStore(spark, store)

    def train_on_commits(commits_df: DataFrame, _: int) -> None:
        for (generation,) in sorted(commits_df.collect()):
            _train_on_feature_generation(
                model_store, with_forests(specs, forest_depth), features, generation
            )

    training_query = start(
        read_commit_stream(spark, features), train_on_commits, f"{store}/progress", pace
    )
    return StreamGroup(feature_query, training_query)


def read_latest_run(
    store: ModelStore, specs: Sequence[ModelSpec] = SERVED_MODELS
) -> DataFrame:
    """Return the latest model version's fold metrics and training metadata, or no rows if none exists."""
    manifest = store.manifest()
    count_fields = ("feature_rows", "training_rows", "symbols")
    metadata_columns = {
        name: F.lit(manifest.get(name)).cast("bigint") for name in count_fields
    }
    metadata_columns["last_ts"] = F.timestamp_micros(
        F.lit(manifest.get("last_ts_micros", 0))
    )
    if manifest:
        summary_df = published_summary(store, manifest["version"], specs).drop(
            "std_value"
        )
    else:
        schema = "model string, metric string, folds int, mean_value double"
        summary_df = create_small_df(store.spark, [], schema)
    return summary_df.withColumns(
        {"version": F.lit(manifest.get("version", "")), **metadata_columns}
    )


def _start_feature_refresh(
    spark: SparkSession, bar_files: str, output: str, pace: TriggerConfig
) -> StreamingQuery:
    def process_batch(_: DataFrame, batch_id: int) -> None:
        if Table(spark, output).fact("batch_id", -1) < batch_id:
            build_feature_files(spark, bar_files, output, batch_id=batch_id)

    if is_parquet(bar_files):
        stream_df = pace.read(spark, bar_files, "bar_lines")
    else:
        stream_df = spark.readStream.text(bar_files, recursiveFileLookup=True)
    return start(stream_df, process_batch, f"{output}/_progress", pace)


def _train_on_feature_generation(
    store: ModelStore, specs: Sequence[ModelSpec], features: str, generation: int
) -> None:
    if store.manifest().get("feature_generation", 0) > generation:
        return
    if store.manifest().get("feature_generation") != generation:
        features_df, series = read_features(store.spark, features, generation)
        training_set = TrainingSet.folded(
            examples_from_features(features_df, series), series
        )
        if has_both_directions(training_facts(training_set)):
            metadata = {
                "feature_generation": generation,
                "feature_rows": features_df.count(),
            }
            evaluate_and_publish(training_set, specs, store, run=generation, **metadata)
    store.announce_newest()

    if (manifest := store.manifest()).get("feature_generation") == generation:
        report = generation, manifest["version"], None
    else:
        report = generation, None, "there are no examples of both a rise and no rise"
    logger.info("feature output %d: %s", generation, report[1] or report[2])
    Log(store.spark, f"{store.path}/runs").append(
        create_small_df(store.spark, [report], RUN_REPORT_SCHEMA)
    )
