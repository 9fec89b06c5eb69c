"""Test the five full-size models against closed-form optima and holdout accuracy."""

import numpy
import pandas
import pytest

from tests.samples import (
    FAST_FOREST_SPECS,
    FAST_MODEL_SPECS,
    bars,
    make_random_walk_bars,
)
from tests.support import column, write_input_file, records, run_sql, table
from wickline.learning import models
from wickline.learning.folds import TrainingSet
from wickline.learning.labels import MODEL_INPUTS, examples_from_features
from wickline.learning.preparation import (
    InputForm,
    ModelInputs,
    Preparation,
    fit_preparations,
)
from wickline.queries import features_sql, learning, learning_sql
from wickline.session import run_concurrently

REGRESSION_JOBS = (
    learning.linear_regression,
    learning.gbt_regression,
    learning.forest_regression,
)
CLASSIFICATION_JOBS = (learning.logistic_direction, learning.forest_direction)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    """Write dirty price bars with injected momentum and a symbol seen only in the last fold."""
    price_bars = make_random_walk_bars(
        {f"C{i}": 200 for i in range(9)} | {"LATE": 200, None: 5},
        dirt=0.005,
        momentum=0.6,
    )
    timestamps = sorted({bar["ts"] for bar in price_bars} - {None})
    price_bars = [
        bar
        for bar in price_bars
        if bar["symbol"] != "LATE" or bar["ts"] in timestamps[-15:]
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    write_input_file(data_dir / "price_bars.parquet", "price_bars", price_bars)
    return str(data_dir)


@pytest.fixture(scope="module")
def labelled(data) -> pandas.DataFrame:
    """Return the labelled feature rows in chronological order, computed with DuckDB."""
    sql = f"""
        SELECT f.*, next_close, next_direction FROM ({features_sql.FEATURE_TABLE}) f
        JOIN ({learning_sql.TRAINING_LABELS}) USING (bar_id)
        ORDER BY f.ts NULLS LAST, f.symbol, bar_id"""
    return run_sql(data, sql).to_pandas()


@pytest.fixture(scope="module")
def predictions(spark, data) -> dict:
    queries = (*REGRESSION_JOBS, *CLASSIFICATION_JOBS)
    results = run_concurrently(
        spark, lambda query: query(spark, data).toArrow().to_pandas(), queries
    )
    return dict(zip(queries, results, strict=True))


def rmse(errors) -> float:
    return float(numpy.sqrt(numpy.mean(numpy.square(errors))))


def area_under_curve(df: pandas.DataFrame) -> float:
    is_positive = df.next_direction == 1
    u_statistic = (
        df.probability.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / (is_positive.sum() * (~is_positive).sum())


def splits(df: pandas.DataFrame) -> tuple[pandas.DataFrame, pandas.DataFrame]:
    return df[df.split == "train"], df[df.split == "test"]


def least_squares_predictions(
    train_df: pandas.DataFrame, scoring_df: pandas.DataFrame
) -> numpy.ndarray:
    """Fit ordinary least squares on ``train_df`` and return predictions for ``scoring_df``."""
    medians = train_df[list(MODEL_INPUTS)].median()

    def build_design_matrix(df):
        one_hot_symbols = df.symbol.to_numpy()[:, None] == train_df.symbol.unique()
        return numpy.c_[one_hot_symbols, df[list(MODEL_INPUTS)].fillna(medians)].astype(
            float
        )

    return (
        build_design_matrix(scoring_df)
        @ numpy.linalg.lstsq(build_design_matrix(train_df), train_df.next_close)[0]
    )


def test_every_labelled_bar_gets_a_finite_prediction(predictions, labelled):
    holdout_ids = set(labelled.bar_id[-(len(labelled) // 6) :])
    for predictions_df in predictions.values():
        assert sorted(predictions_df.bar_id) == sorted(labelled.bar_id)
        assert set(splits(predictions_df)[1].bar_id) == holdout_ids
        assert numpy.isfinite(predictions_df.prediction).all()


def test_linear_regression_reaches_minimum_training_rmse(predictions, labelled):
    fitted_df, _ = splits(predictions[learning.linear_regression])
    train_df = labelled[labelled.bar_id.isin(fitted_df.bar_id)]
    min_rmse = rmse(train_df.next_close - least_squares_predictions(train_df, train_df))
    assert rmse(fitted_df.next_close - fitted_df.prediction) == pytest.approx(
        min_rmse, rel=1e-6
    )


@pytest.mark.parametrize("query", REGRESSION_JOBS[1:])
def test_tree_regressors_beat_mean_baseline(predictions, query):
    train_df, test_df = splits(predictions[query])
    mean = train_df.next_close.mean()
    assert rmse(train_df.next_close - train_df.prediction) < 0.5 * rmse(
        train_df.next_close - mean
    )
    assert rmse(test_df.next_close - test_df.prediction) < 0.5 * rmse(
        test_df.next_close - mean
    )


def test_forest_predictions_stay_within_training_label_range(predictions):
    predictions_df = predictions[learning.forest_regression]
    labels = splits(predictions_df)[0].next_close
    assert predictions_df.prediction.between(labels.min(), labels.max()).all()


@pytest.mark.parametrize("query", CLASSIFICATION_JOBS)
def test_classifiers_detect_injected_momentum(predictions, query):
    predictions_df = predictions[query]
    assert predictions_df.probability.between(0, 1).all()
    assert (predictions_df.prediction == (predictions_df.probability > 0.5)).all()
    assert area_under_curve(splits(predictions_df)[1]) > 0.65


def test_logistic_probabilities_are_calibrated_on_average(predictions):
    train_df, _ = splits(predictions[learning.logistic_direction])
    assert train_df.probability.mean() == pytest.approx(
        train_df.next_direction.mean(), abs=0.01
    )


def test_logistic_weights_match_newton_method_optimum(spark, data, labelled, caplog):
    caplog.set_level("INFO", "wickline")
    terms = records(learning.logistic_weights(spark, data))
    assert "converged: True" in caplog.text

    def build_design_column(term):
        if term["kind"] == "input":
            imputed = labelled[term["term"]].fillna(term["fill_value"])
            return (imputed - term["center"]) / term["scale"]
        return (labelled.symbol == term["term"]) | (term["kind"] == "intercept")

    design_matrix = numpy.column_stack(
        [build_design_column(term) for term in terms]
    ).astype(float)
    penalty_mask = numpy.array([term["kind"] != "intercept" for term in terms], float)
    labels = labelled.next_direction.to_numpy()

    def objective(weights):
        margins = design_matrix @ weights
        return (
            numpy.logaddexp(0, margins) - labels * margins
        ).sum() + penalty_mask @ weights**2 / 2

    best_weights = fitted_weights = numpy.array([term["weight"] for term in terms])
    for _ in range(20):
        probs = numpy.exp(-numpy.logaddexp(0, -design_matrix @ best_weights))
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + numpy.diag(penalty_mask)
        step = numpy.linalg.solve(
            hessian, design_matrix.T @ (probs - labels) + penalty_mask * best_weights
        )
        best_weights = min(
            (best_weights - step / 2**halvings for halvings in range(10)), key=objective
        )
    assert objective(fitted_weights) <= 1.001 * objective(best_weights)


def test_rotation_drops_zero_variance_components(spark):
    closes = [10.0 + n * 7 % 5 for n in range(60)]
    features_df = table(
        spark, "features", bars("A", close=closes, open=closes, volume=[1.0] * 60)
    )
    training_set = TrainingSet.whole(examples_from_features(features_df))
    (model,) = models.fit_final(training_set, [models.LOGISTIC])
    assert model.pipeline.stages[-1].numFeatures == 2

    # Reference: minimise the same objective with Newton's method on the unrotated
    # intercept, symbol, close and open columns.
    scaled = (closes - numpy.mean(closes[:-1])) / numpy.std(closes[:-1])
    design_matrix = numpy.column_stack([numpy.ones((60, 2)), scaled, scaled])
    x_train = design_matrix[:-1]
    penalty = numpy.diag([0.0, 1, 1, 1])
    weights = numpy.zeros(4)
    for _ in range(20):
        probs = 1 / (1 + numpy.exp(-x_train @ weights))
        gradient = x_train.T @ (probs - (numpy.diff(closes) > 0)) + penalty @ weights
        weights -= numpy.linalg.solve(
            x_train.T * (probs * (1 - probs)) @ x_train + penalty, gradient
        )
    actual = column(
        records(model.predict(features_df, "bar_id"), "bar_id"), "probability"
    )
    assert actual == pytest.approx(
        1 / (1 + numpy.exp(-design_matrix @ weights)), abs=1e-3
    )


def test_walk_forward_folds_train_only_on_earlier_rows(
    spark, data, labelled, monkeypatch
):
    monkeypatch.setattr(models, "SERVED_MODELS", FAST_MODEL_SPECS)
    backtest_df = learning.walk_forward_predictions(spark, data).toArrow().to_pandas()
    fold_size = len(labelled) // 6
    assert backtest_df.groupby(["model", "fold"]).size().tolist() == [fold_size] * 15

    linear_df = backtest_df[backtest_df.model == "regressor_lin"].set_index("bar_id")
    for fold in range(5):
        start = len(labelled) - (5 - fold) * fold_size
        test_df = labelled[start : start + fold_size].query("symbol != 'LATE'")
        actual_df = linear_df.loc[test_df.bar_id]
        assert set(actual_df.fold) == {fold}
        expected = least_squares_predictions(labelled[:start], test_df)
        assert numpy.median(abs(actual_df.prediction.to_numpy() - expected)) < 0.01


def test_tree_models_one_hot_encode_high_cardinality_symbols(spark):
    features_df = table(
        spark, "features", make_random_walk_bars({f"C{i}": 3 for i in range(300)})
    ).fillna(1)
    training_set = TrainingSet.whole(examples_from_features(features_df))
    for model in models.fit_final(
        training_set, [FAST_MODEL_SPECS[0], *FAST_FOREST_SPECS]
    ):
        assert model.pipeline.stages[-1].numFeatures == 300 + len(MODEL_INPUTS)


def test_estimators_use_documented_hyperparameters(spark):
    preparation = Preparation(
        ["A"] * 40, "A", ModelInputs([None] * 36), rows=10_000, rises=1
    )
    forest_params = {
        "numTrees": 400,
        "bootstrap": True,
        "minInstancesPerNode": 1,
        "seed": 42,
    }
    for spec, expected in (
        (
            models.BOOSTED,
            {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "subsamplingRate": 1},
        ),
        (
            models.LOGISTIC,
            {"maxIter": 1000, "regParam": 1e-4, "standardization": False},
        ),
        (
            models.FOREST_REGRESSOR,
            forest_params | {"featureSubsetStrategy": "all", "maxDepth": 7},
        ),
        (
            models.FOREST_CLASSIFIER,
            forest_params | {"featureSubsetStrategy": "sqrt", "maxDepth": 10},
        ),
        (
            models.FOREST_CLASSIFIER.tuned(maxDepth=20),
            {"weightCol": "class_weight", "maxDepth": 20},
        ),
    ):
        estimator = spec.estimator(spark, preparation)
        assert {name: estimator.getOrDefault(name) for name in expected} == expected
    assert models.forest_depth(preparation, preparation.width, max_bytes=1 << 40) == 30


def test_class_weights_balance_the_classes(spark):
    features_df = table(spark, "features", bars("A", close=[1, 2, 3, 4, 0]))
    training_set = TrainingSet.whole(examples_from_features(features_df))
    preparation = fit_preparations(training_set, [0])[0]
    examples = models.Examples.of(training_set, 0, preparation, InputForm.FILLED, 1)
    weights = examples.rows.select("next_direction", "class_weight").collect()
    assert dict(weights) == {0: 2, 1: 2 / 3}


def test_models_meet_accuracy_thresholds_on_ten_thousand_rows(spark, medium_data):
    def run_and_split(query):
        return splits(query(spark, medium_data).toArrow().to_pandas())

    for train_df, test_df in run_concurrently(
        spark, run_and_split, (*REGRESSION_JOBS, *CLASSIFICATION_JOBS)
    ):
        assert len(train_df) + len(test_df) >= 10_000
        if "probability" in test_df:
            assert area_under_curve(test_df) > 0.55
        else:
            mean = train_df.next_close.mean()
            assert rmse(train_df.next_close - train_df.prediction) < 0.5 * rmse(
                train_df.next_close - mean
            )
            assert rmse(test_df.next_close - test_df.prediction) < rmse(
                test_df.next_close - mean
            )
