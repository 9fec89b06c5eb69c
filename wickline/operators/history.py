"""Parse raw price-history responses into bars and report the ingest status of each crawl."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.documents import (
    parse_element,
    parse_object,
    parse_object_strict,
)
from wickline.functions.numbers import finite, parse_number, parse_whole_number
from wickline.functions.times import from_epoch_seconds, utc_date
from wickline.operators.joins import semi_join_keys
from wickline.operators.listings import flatten_coin_listing
from wickline.operators.newest import get_latest_rows

# Schema of a history response, and the provider's field name for each numeric bar column.
HISTORY_SCHEMA = "Data struct<Data array<string>>"
PROVIDER_FIELDS = {
    "high": "high",
    "low": "low",
    "open": "open",
    "close": "close",
    "volume": "volumefrom",
    "quote_volume": "volumeto",
}
PROVIDER_BAR_SCHEMA = ", ".join(
    ["time bigint", *(f"{name} double" for name in PROVIDER_FIELDS.values())]
)
TYPED_HISTORY_SCHEMA = f"Data struct<Data array<struct<{PROVIDER_BAR_SCHEMA}>>>"

FETCH_ORDER = ("fetched_at", "payload_id")


def _parse_bar_elements() -> Column:
    return parse_object(F.col("body"), HISTORY_SCHEMA)["Data"]["Data"]


def _parse_numeric_bars() -> Column:
    """Parse the body's bars, returning NULL unless every field is a finite JSON number."""

    def has_finite_fields(bar: Column) -> Column:
        total = sum(bar[name] for name in (*PROVIDER_FIELDS.values(), "time"))
        return F.abs(total) < math.inf

    bars = parse_object_strict(F.col("body"), TYPED_HISTORY_SCHEMA)["Data"]["Data"]
    return F.get(
        F.filter(
            F.array(bars), lambda bar_array: F.forall(bar_array, has_finite_fields)
        ),
        0,
    )


def flatten_history(payloads: DataFrame) -> DataFrame:
    """Explode each ``body`` into one row per bar, keeping the payload's other columns.

    A malformed body yields no rows. An invalid field becomes NULL and its bar is kept. Fully
    numeric bodies are parsed in a single pass; the rest fall back to per-element parsing.
    """
    carried = [name for name in payloads.columns if name != "body"]
    # Emitting the bars from a generator parses them once, however often they are referenced.
    parsed_payloads = payloads.select(
        "*", F.explode_outer(F.array(_parse_numeric_bars())).alias("_plain")
    )
    bars_or_elements = F.arrays_zip(
        F.coalesce("_plain", F.array()).alias("bar"),
        F.coalesce(F.when(F.isnull("_plain"), _parse_bar_elements()), F.array()).alias(
            "element"
        ),
    )
    elements = parsed_payloads.select(
        *carried, F.posexplode_outer(bars_or_elements)
    ).dropna(subset="pos")
    elements = elements.withColumns(
        {"_bar": F.col("col.bar"), "col": F.col("col.element")}
    )
    return _extract_bar_columns(
        elements, F.coalesce("_bar", parse_element("col", PROVIDER_BAR_SCHEMA)), carried
    )


def flatten_elements(payloads: DataFrame) -> DataFrame:
    """Like ``flatten_history``, for bodies that are already split into bar ``elements``."""
    carried = [name for name in payloads.columns if name != "elements"]
    # An outer explode stops the optimiser from inferring a filter that would re-parse each body.
    elements = payloads.select(*carried, F.posexplode_outer("elements")).dropna(
        subset="pos"
    )
    return _extract_bar_columns(
        elements, parse_element("col", PROVIDER_BAR_SCHEMA), carried
    )


def _extract_bar_columns(
    elements: DataFrame, bar: Column, carried: list[str]
) -> DataFrame:
    """Expand the ``bar`` at each ``pos``, filling missing fields from the raw JSON in ``col``."""
    typed_bars = elements.select("*", F.inline_outer(F.array(bar)))

    # Nearly every field is a plain JSON number. Only the rest are re-parsed as strings.
    def get_raw_field(path: Column) -> Column:
        # get_json_object accepts single quotes, so a plain string could be misread as an object.
        return F.call_function("get_json_object", F.translate("col", "'", "?"), path)

    epoch = F.coalesce("time", parse_whole_number(get_raw_field(F.lit("$.time"))))
    parsed_values = F.array(*PROVIDER_FIELDS.values())
    filled_values = F.zip_with(
        parsed_values,
        F.lit([f"$.{field}" for field in PROVIDER_FIELDS.values()]),
        lambda value, path: F.coalesce(
            finite(value), parse_number(get_raw_field(path))
        ),
    )
    values = F.when(F.isnull("col"), parsed_values).otherwise(filled_values)
    return typed_bars.withColumns({"epoch_s": epoch, "numbers": values}).select(
        *carried,
        (F.col("pos") + 1).alias("bar_no"),
        "epoch_s",
        from_epoch_seconds(F.col("epoch_s")).alias("ts"),
        *(
            F.col("numbers")[index].alias(name)
            for index, name in enumerate(PROVIDER_FIELDS)
        ),
    )


def get_latest_fetched_bars(payloads: DataFrame) -> DataFrame:
    """Return the latest fetched bar per symbol and timestamp; within a response, the last one."""
    return get_latest_bars(flatten_history(payloads).dropna(subset="ts"))


def get_latest_bars(flattened_bars: DataFrame) -> DataFrame:
    """Like ``get_latest_fetched_bars``, for bars that are already flattened."""
    bars = flattened_bars.select(
        "symbol", "ts", *PROVIDER_FIELDS, *FETCH_ORDER, "bar_no"
    )
    return get_latest_rows(bars, ["symbol", "ts"], [*FETCH_ORDER, "bar_no"]).drop(
        "bar_no"
    )


def get_final_payloads(payloads: DataFrame) -> DataFrame:
    """Return the last attempt per crawl and coin, even if an earlier attempt had better data."""
    return get_latest_rows(payloads, ["run_id", "symbol"], FETCH_ORDER)


def get_listed_final_payloads(listings: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the final payload of each listed coin that has one, once per listing entry."""
    coins = flatten_coin_listing(listings).select("run_id", "coin_rank", "symbol")
    return coins.join(get_final_payloads(payloads), ["run_id", "symbol"])


def get_listed_payloads(listings: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return all attempts for coins listed by their crawl, parsing only those crawls' listings."""
    coins = flatten_coin_listing(
        listings.join(payloads.select("run_id").distinct(), "run_id")
    )
    return semi_join_keys(
        payloads, coins.select("run_id", "symbol").distinct(), "payload_id"
    )


def parse_crawl_payloads(listings: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the bar ``elements``, bar count and body hash of each listed coin's final payload.

    Only final payloads are parsed, and each only once.
    """
    elements = F.inline(F.array(F.struct(_parse_bar_elements().alias("elements"))))
    body_hash = F.xxhash64("body").alias("body_hash")
    final_payloads = get_final_payloads(payloads).select(
        "run_id", "symbol", body_hash, elements
    )
    coins = flatten_coin_listing(listings).select("run_id", "coin_rank", "symbol")
    record_count = F.zeroifnull(F.array_size("elements")).cast("bigint")
    return coins.join(final_payloads, ["run_id", "symbol"], "left").withColumn(
        "records", record_count
    )


def build_ingest_status(listings: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return each listed coin's bar count and status, based on its final payload."""
    coins = flatten_coin_listing(listings)
    # Count before selecting the final payload to keep the bodies out of the shuffle.
    record_counts = payloads.withColumn(
        "records", F.array_size(_parse_bar_elements())
    ).drop("body")
    return coin_status(
        coins.join(get_final_payloads(record_counts), ["run_id", "symbol"], "left")
    )


def coin_status(record_counts: DataFrame) -> DataFrame:
    record_count = F.zeroifnull("records").cast("bigint")
    status = F.when(record_count > 0, "success").otherwise("error").alias("status")
    return record_counts.select(
        "run_id", "coin_rank", "symbol", status, record_count.alias("records")
    )


def build_ingest_summary(listings: DataFrame, status: DataFrame) -> DataFrame:
    """Aggregate totals per crawl. A crawl with no listed coins is not ``completed``."""
    totals = status.groupBy("run_id").agg(
        F.count("*").alias("total_coins"),
        F.count_if(F.col("records") > 0).alias("successful"),
        F.count_if(F.col("records") == 0).alias("failed"),
        F.sum("records").alias("total_records"),
    )
    count_columns = totals.columns[1:]
    crawls = listings.join(totals, "run_id", "left").fillna(0, count_columns)
    return crawls.select(
        "run_id",
        utc_date(F.col("fetched_at")).alias("run_date"),
        (F.col("total_coins") > 0).alias("completed"),
        *count_columns,
        F.col("fetched_at").alias("collected_at"),
    )
