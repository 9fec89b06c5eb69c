"""Test model publishing, loading and scoring, and the jobs that run them."""

import math
import re
from pathlib import Path

import pytest

from tests.samples import (
    FAST_FOREST_SPECS,
    FAST_MODEL_SPECS,
    bars,
    make_request,
    make_random_walk_bars,
)
from tests.support import (
    assert_same_rows,
    column,
    write_input_file,
    records,
    run_sql,
    table,
)
from wickline.learning.folds import TrainingSet
from wickline.learning.labels import examples_from_features
from wickline.learning.models import LINEAR, LOGISTIC, FittedModel, fit_final
from wickline.plans import forecast
from wickline.plans.features import build_feature_files, build_feature_table
from wickline.plans.ingest import ingest_history
from wickline.queries import serving_sql
from wickline.sources.published import Table
from wickline.sources.tables import table_path


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("serving")
    price_bars = make_random_walk_bars({"A": 60, "B": 50, "b": 30, None: 3}, dirt=0.05)
    price_bars += bars("NEW", close=[5]) + bars("UNTIMED", 5, ts=[None], close=[5])
    write_input_file(path / "price_bars.parquet", "price_bars", price_bars)
    raw_symbols = ["A", " a\t", "b", "new", "untimed", "x", " ", None]
    requests = [make_request(i, symbol) for i, symbol in enumerate(raw_symbols)]
    write_input_file(
        path / "predict_requests.parquet", "predict_requests", requests + requests[:2]
    )
    return path


@pytest.fixture(scope="module")
def features(spark, folder) -> Table:
    return build_feature_table(
        spark, str(folder / "price_bars.parquet"), str(folder / "features")
    )


@pytest.fixture(scope="module")
def models(features) -> list[FittedModel]:
    return fit_final(
        TrainingSet.whole(examples_from_features(features.read())), FAST_MODEL_SPECS
    )


def test_classifiers_handle_single_class_training_data(spark):
    downtrend_df = table(spark, "features", bars("A", close=[9, 8, 7, 6, 5]))
    training_set = TrainingSet.whole(examples_from_features(downtrend_df))
    for model in fit_final(training_set, [LOGISTIC, FAST_FOREST_SPECS[1]]):
        assert set(column(records(model.predict(downtrend_df)), "probability")) == {0}


def test_interrupted_pipeline_resumes_at_incomplete_stage(
    spark, small_data, tmp_path, monkeypatch
):
    def run_pipeline():
        input_paths = (
            table_path(small_data, name)
            for name in ("coin_listings", "history_payloads")
        )
        return forecast.forecast_coins(spark, *input_paths, str(tmp_path), [LINEAR])

    def raise_interrupted(*_, **__):
        raise InterruptedError

    def get_generations():
        stage_tables = (
            Table(spark, str(tmp_path / name)) for name in ("bars", "features")
        )
        return [stage_table.head().generation for stage_table in stage_tables]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(forecast, "fit_and_publish", raise_interrupted)
        run_pipeline()
    forecasts_df = run_pipeline().read().withColumnRenamed("rows_used", "bars")
    assert get_generations() == [1, 1]
    expected = run_sql(small_data, serving_sql.FORECAST_BARS)
    assert_same_rows(forecasts_df.select(expected.column_names), expected)
    assert None not in column(records(forecasts_df), "lin_close")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(forecast, "feature_table", raise_interrupted)
        run_pipeline()
    assert get_generations() == [2, 1]
