"""Synthetic market data for tests. All symbols, prices and API responses are fictional."""

import json
import math
import random

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from tests.support import day
from wickline.learning.models import (
    BOOSTED,
    FOREST_REGRESSOR,
    FOREST_CLASSIFIER,
    LINEAR,
    LOGISTIC,
    FittedModel,
)
from wickline.sources.schemas import BAR_NUMERIC_COLUMNS

# Job wiring tests use small ensembles. Model quality is tested at full size.
FAST_MODEL_SPECS = (BOOSTED.tuned(maxIter=2), LOGISTIC.tuned(maxIter=5), LINEAR)
FAST_FOREST_SPECS = tuple(
    spec.tuned(numTrees=3, maxDepth=3) for spec in (FOREST_REGRESSOR, FOREST_CLASSIFIER)
)

INVALID_NUMBERS = (None, math.nan, math.inf, -math.inf, -1.0)


def make_stub_model(name: str, sql: str) -> FittedModel:
    """Build a stub fitted model whose prediction is the given SQL expression."""
    stage = SQLTransformer(
        statement=f"SELECT *, double({sql}) AS prediction FROM __THIS__"
    )
    return FittedModel(name, PipelineModel([stage]))


def bars(symbol: str | None, first_id: int = 1, /, **columns: list) -> list[dict]:
    """Build daily bars for one symbol from lists of column values."""
    count = len(next(iter(columns.values())))
    return [
        {
            "bar_id": first_id + i,
            "symbol": symbol,
            "ts": day(i),
            "fetched_at": day(i + 1),
        }
        | {name: values[i] for name, values in columns.items()}
        for i in range(count)
    ]


def make_random_walk_bars(
    lengths: dict[str | None, int], dirt: float = 0.0, momentum: float = 0.0
) -> list[dict]:
    """Generate a shuffled bar log with one random walk per symbol.

    ``dirt`` is the fraction of values and timestamps to corrupt. ``momentum`` is the weight
    of the previous log return in each new one.
    """
    rng, rows = random.Random(1), []
    for symbol, length in lengths.items():
        close, log_return = rng.uniform(1, 100), 0.0
        for i in range(length):
            log_return = momentum * log_return + (1 - momentum) * rng.gauss(0, 0.05)
            open_price = close
            close = close * math.exp(log_return)
            volume = float(rng.randrange(1000))
            bad_timestamps = [None, day(0), day(i - 1)]
            row = {
                "bar_id": 10**10 + len(rows),
                "symbol": symbol,
                "ts": rng.choice(bad_timestamps) if rng.random() < dirt else day(i),
                "high": max(open_price, close) * rng.uniform(1, 1.1),
                "low": min(open_price, close) * rng.uniform(0.9, 1),
                "open": open_price,
                "close": close,
                "volume": volume,
                "quote_volume": volume * close * rng.uniform(0.9, 1.1),
                "fetched_at": day(i + rng.randrange(1, 4)),
            }
            corrupt_columns = (
                name for name in BAR_NUMERIC_COLUMNS if rng.random() < dirt
            )
            rows.append(
                row | {name: rng.choice(INVALID_NUMBERS) for name in corrupt_columns}
            )
    rng.shuffle(rows)
    return rows


def make_coin_listing(run_id: int, *symbols: str) -> dict:
    coins = [
        {"CoinInfo": {"Name": symbol, "FullName": f"{symbol} coin"}}
        for symbol in symbols
    ]
    return {
        "run_id": run_id,
        "fetched_at": day(100 + run_id),
        "body": json.dumps({"Data": coins}),
    }


def make_history_payload(
    payload_id: int,
    symbol: str,
    closes: dict[int, float],
    fetched_day: float,
    run_id: int = 1,
) -> dict:
    """Build a price history API response with one bar per day offset in ``closes``."""
    history = [
        {
            "time": int(day(offset).timestamp()),
            "high": close + 1,
            "low": close / 2,
            "open": close,
        }
        | {"close": close, "volumefrom": 10 + offset, "volumeto": 10 * close}
        for offset, close in closes.items()
    ]
    return {
        "payload_id": payload_id,
        "run_id": run_id,
        "symbol": symbol,
        "fetched_at": day(fetched_day),
        "body": json.dumps({"Data": {"Data": history}}),
    }


def make_zigzag_closes(days: range, base_price: float) -> dict[int, float]:
    return {offset: base_price + offset * 7 % 5 for offset in days}


def make_exchange_listing(poll_id: int, **statuses: str) -> dict:
    pairs = [
        {"symbol": symbol, "status": status} for symbol, status in statuses.items()
    ]
    return {
        "poll_id": poll_id,
        "fetched_at": day(0),
        "body": json.dumps({"symbols": pairs}),
    }


def make_market_responses(
    first_id: int, symbol: str, price: str, fetched_day: float, poll_id: int = 1
) -> list[dict]:
    """Build the ticker, price and order book API responses for one trading pair."""
    bodies = {
        "ticker_24hr": {
            "symbol": symbol,
            "volume": "5",
            "quoteVolume": "50",
            "count": 3,
        },
        "ticker_price": {"symbol": symbol, "price": price},
        "order_book": {
            "lastUpdateId": 9,
            "bids": [["1", "2"], ["0.9", "4"]],
            "asks": [],
        },
    }
    return [
        {
            "response_id": first_id + i,
            "poll_id": poll_id,
            "symbol": symbol,
            "endpoint": endpoint,
        }
        | {"fetched_at": day(fetched_day), "body": json.dumps(body, indent=1)}
        for i, (endpoint, body) in enumerate(bodies.items())
    ]


def make_snapshot(
    snapshot_id: int, symbol: str | None, day_offset: float, price: str | None
) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "symbol": symbol,
        "ts": day(day_offset),
        "stored_at": day(day_offset + 1),
        "ticker_24hr": {
            "volume": f"{snapshot_id}",
            "quote_volume": "1e2",
            "trade_count": 4,
        },
        "ticker_price": {"symbol": symbol, "price": price},
        "order_book": {"last_update_id": 1, "bids": [["1", "2"]], "asks": None},
    }


def make_request(request_id: int, symbol: str | None, day_offset: float = 0) -> dict:
    return {"request_id": request_id, "symbol": symbol, "requested_at": day(day_offset)}
