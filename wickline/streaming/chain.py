"""End-to-end pipeline: one stream refreshes data and retrains while another serves requests."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.learning.models import SERVED_MODELS, ModelSpec
from wickline.learning.store import ModelStore
from wickline.operators.bars import BAR_KEY
from wickline.operators.features import TIME_SERIES
from wickline.operators.history import (
    FETCH_ORDER,
    get_listed_payloads,
    get_latest_fetched_bars,
)
from wickline.operators.joins import build_key_filter
from wickline.sources.published import Log, Table, get_latest_versions
from wickline.sources.tables import repartition_small_scan
from wickline.streaming.bars import open_feature_store
from wickline.streaming.models import request_stream, retrain
from wickline.streaming.runner import (
    AVAILABLE_NOW,
    POLL_INTERVAL_SECONDS,
    TriggerConfig,
    StreamGroup,
    arrivals,
    start,
)


class ForecastPipeline(StreamGroup):
    """The refresh and serving queries. ``answering`` is None if no model was ever published."""

    def __init__(
        self, refresh_query: StreamingQuery, serving_query: StreamingQuery | None
    ):
        super().__init__(*filter(None, (refresh_query, serving_query)))
        self.refreshing = refresh_query
        self.answering = serving_query


def read_listed_bars(spark: SparkSession, output: str) -> DataFrame:
    """Read the current bars maintained by ``forecast_stream``."""
    return get_latest_versions(
        Log(spark, f"{output}/bars").scan(), BAR_KEY, FETCH_ORDER
    )


def forecast_stream(
    spark: SparkSession,
    listings: str,
    payloads: str,
    requests: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    specs: Sequence[ModelSpec] = SERVED_MODELS,
) -> ForecastPipeline:
    """Start the pipeline: payloads refresh bars, features and models while requests are served.

    Only payloads for coins in their crawl's listing are processed; a payload that arrives before
    its listing is buffered. This call blocks, and requests stay in their landing directory, until
    the first model version is published. After that, requests never wait for a refresh.
    """
    bar_log = Log(spark, f"{output}/bars")
    feature_store = open_feature_store(spark, output)
    listing_log = Log(spark, f"{output}/listings")
    pending_table = Table(spark, f"{output}/waiting")
    model_store = ModelStore(spark, f"{output}/store")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        listing_log.append(arrivals(batch_df, "coin_listings"))
        payloads_df = repartition_small_scan(
            arrivals(batch_df, "history_payloads"), "payload_id"
        )
        if pending_table.head():
            payloads_df = payloads_df.unionByName(pending_table.read())
        listings_df = get_latest_versions(
            listing_log.scan().filter(build_key_filter(payloads_df, "run_id")),
            ["run_id"],
        )
        new_bars = bar_log.added_by(
            bar_log.append(
                get_latest_fetched_bars(get_listed_payloads(listings_df, payloads_df))
            )
        )
        if not new_bars.isEmpty():
            feature_store.refresh(new_bars, TIME_SERIES, FETCH_ORDER)
            retrain(model_store, specs, feature_store.read(), TIME_SERIES, batch_id)
        # Update the buffer last, so a retried batch still sees the pending payloads it consumed.
        pending_table.replace(
            payloads_df.join(listings_df, "run_id", "left_anti").dropDuplicates(
                ["payload_id"]
            )
        )

    input_df = pace.read_together(
        spark, coin_listings=listings, history_payloads=payloads
    )
    refresh_query = start(input_df, process_batch, f"{output}/progress", pace)
    with ExitStack() as cleanup:
        cleanup.callback(refresh_query.stop)
        while not model_store.versions():
            if (
                refresh_query.awaitTermination(POLL_INTERVAL_SECONDS)
                and not model_store.versions()
            ):
                return ForecastPipeline(refresh_query, None)
        serving_path = f"{output}/served"
        serving_query = request_stream(
            spark,
            requests,
            feature_store.log.path,
            model_store.path,
            serving_path,
            pace,
        )
        cleanup.pop_all()
    return ForecastPipeline(refresh_query, serving_query)
