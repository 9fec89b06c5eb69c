"""Run a job from the command line: ``python -m wickline <job> --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from wickline.learning.preparation import TooFewRowsError
from wickline.learning.store import NoModelError
from wickline.plans import features, forecast, ingest, market, serving, training
from wickline.plans.model_history import replay_training
from wickline.plans.publication import publish_crawls
from wickline.session import build_session
from wickline.sources.published import current_folders
from wickline.streaming import bars as bar_streams
from wickline.streaming import market as market_streams
from wickline.streaming import models as model_streams
from wickline.streaming.chain import forecast_stream
from wickline.streaming.documents import gathering_stream, unreadable_documents
from wickline.streaming.runner import TriggerConfig
from wickline.streaming.triggers import triggered_training

logger = logging.getLogger("wickline")

# Each required job parameter after the SparkSession is a path and is exposed as a CLI option.
JOBS: dict[str, Callable] = {
    "ingest-history": ingest.ingest_history,
    "publish-crawls": publish_crawls,
    "export-bars": ingest.export_bars,
    "compact-bars": ingest.compact_bars,
    "merge-bars": ingest.merge_fetched_bars,
    "restated-bars": bar_streams.restatements,
    "plan-backfill": ingest.plan_backfill,
    "feature-table": features.build_feature_table,
    "feature-files": features.build_feature_files,
    "train": training.train_models,
    "fit": training.fit_models_on_table,
    "study": training.study_models,
    "model-history": replay_training,
    "model-catalog": training.model_catalog,
    "input-drift": training.drift_since_training,
    "load-catalog": serving.load_catalog,
    "model-status": serving.model_status,
    "scoring-inputs": serving.prepare_scoring_inputs,
    "score-symbols": serving.score_symbols,
    "score-requests": serving.score_requests,
    "forecast-documents": serving.write_forecast_documents,
    "crawl-snapshots": market.crawl_snapshots,
    "store-snapshots": market.store_snapshots,
    "unreadable-documents": unreadable_documents,
    "recent-quotes": market.recent_quotes,
    "market-report": market.report_market,
    "forecast": forecast.forecast_coins,
    "current-folders": current_folders,
    "stream-ingest": bar_streams.ingest_stream,
    "stream-features": bar_streams.feature_stream,
    "stream-trades": bar_streams.trade_stream,
    "stream-snapshots": market_streams.snapshot_stream,
    "stream-documents": gathering_stream,
    "stream-movers": market_streams.mover_stream,
    "stream-market": market_streams.market_stream,
    "stream-bar-files": triggered_training,
    "stream-train": model_streams.training_stream,
    "stream-requests": model_streams.request_stream,
    "stream-forecast": forecast_stream,
}
NUMBER_OPTIONS = {
    "count": "snapshots to take of each pair and day",
    "crawl": "read only this crawl of an ingest output",
    "forest_depth": "fit the forests, down to this level (30 at most)",
    "request_days": "the most days that one history request may ask for",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wickline", description="Market time-series jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit names"
    )
    parser.add_argument(
        "--show", type=int, default=100, help="rows of a job's result to print"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            option = f"--{parameter.name.replace('_', '-')}"
            if (
                parameter.default is parameter.empty
                and parameter.kind != parameter.VAR_KEYWORD
            ):
                subparser.add_argument(option, required=True, metavar="PATH")
            elif parameter.name in NUMBER_OPTIONS:
                help_text = NUMBER_OPTIONS[parameter.name]
                subparser.add_argument(
                    option, type=int, default=parameter.default, help=help_text
                )
            elif parameter.name == "pair":
                subparser.add_argument("--pair", help="one pair, spelled exactly")
            elif parameter.name == "day":
                subparser.add_argument(
                    "--day", type=date.fromisoformat, help="one UTC date"
                )
            elif parameter.name == "pace":
                subparser.add_argument(
                    "--interval", help='keep running, e.g. every "1 minute"'
                )
                subparser.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    job = JOBS[options.pop("job")]
    master = options.pop("master")
    rows_to_show = options.pop("show")
    is_stream = "interval" in options
    if is_stream:
        options["pace"] = TriggerConfig(
            options.pop("interval"), options.pop("files_per_batch")
        )

    try:
        result = job(build_session(master), **options)
    except (
        AnalysisException,
        FileNotFoundError,
        NoModelError,
        TooFewRowsError,
    ) as error:
        logger.error("%s", error)
        return 1
    if is_stream:
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(rows_to_show, truncate=False)
    return 0
