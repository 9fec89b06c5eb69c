"""End-to-end pipeline from raw provider responses to one forecast per coin."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.learning import scoring
from wickline.learning.folds import TrainingSet
from wickline.learning.labels import examples_from_features
from wickline.learning.models import SERVED_MODELS, ModelSpec
from wickline.learning.preparation import TooFewRowsError
from wickline.learning.store import ModelStore, NoModelError
from wickline.operators import history
from wickline.operators.features import TIME_SERIES, feature_table
from wickline.plans.training import fit_and_publish
from wickline.sources import files
from wickline.sources.published import Table
from wickline.sources.tables import read_table, repartition_small_scan

logger = logging.getLogger(__name__)

DISPLAY_FEATURES = ("close", "simple_return", "close_ma_20", "drawdown")


def forecast_coins(
    spark: SparkSession,
    listings: str,
    payloads: str,
    output: str,
    specs: Sequence[ModelSpec] = SERVED_MODELS,
) -> Table:
    """Publish bars, features, models and forecasts under ``output`` as consecutive stages.

    Every stage records the generation of the bars it was built from. If the previous run was
    interrupted, this run resumes at the first stage not built from that generation. If it
    finished, or failed because its bars produced no model, this run starts by rebuilding the bars.
    """
    bars = Table(spark, f"{output}/bars")
    forecasts = Table(spark, f"{output}/forecasts")

    def get_failure_path(run: int) -> str:
        return f"{output}/failures/{run}.json"

    run = head.generation if (head := bars.head()) else None
    if run == forecasts.fact("bars") or files.exists(spark, get_failure_path(run)):
        run = bars.replace(_extract_listed_bars(spark, listings, payloads)).generation
    else:
        logger.info("resuming the run on generation %d of the bars", run)
    try:
        scores = _score_run(bars, run, output, specs)
    except (TooFewRowsError, NoModelError) as error:
        files.write_record(spark, get_failure_path(run), {"error": str(error)})
        raise
    forecasts.replace(
        scoring.forecasts(scores.rows), bars=run, failed_models=scores.failures
    )
    return forecasts


def _score_run(
    bars: Table, run: int, output: str, specs: Sequence[ModelSpec]
) -> scoring.Scores:
    features = Table(bars.spark, f"{output}/features")
    store = ModelStore(bars.spark, f"{output}/store")
    if features.fact("bars") != run:
        features.replace(feature_table(bars.read(), TIME_SERIES), bars=run)
    if store.manifest().get("bars") != run:
        examples_df = examples_from_features(features.read(), TIME_SERIES)
        fit_and_publish(
            TrainingSet.whole(examples_df, TIME_SERIES), specs, store, run=run, bars=run
        )

    latest_features_df = scoring.newest_features(features.read(), TIME_SERIES)
    return scoring.score_all(store.load().models, latest_features_df, DISPLAY_FEATURES)


def _extract_listed_bars(
    spark: SparkSession, listings: str, payloads: str
) -> DataFrame:
    payloads_df = history.get_listed_final_payloads(
        read_table(spark, listings, "coin_listings"),
        repartition_small_scan(
            read_table(spark, payloads, "history_payloads"), "run_id", "symbol"
        ),
    )
    return history.get_latest_fetched_bars(payloads_df)
