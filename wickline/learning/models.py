"""The five next-bar models. Each is a single Spark ML model, pooled over all symbols."""

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from typing import Any

import numpy
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import PCAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.learning.bagging import fit_forest
from wickline.learning.binning import (
    CACHE_STORAGE_LEVEL,
    BinnedRows,
    in_edge_sample,
    sampled_edges,
)
from wickline.learning.boosting import fit_boosted
from wickline.learning.folds import FIRST_FOLD, TEST_FOLD, TrainingSet
from wickline.learning.forests import (
    FOREST_BINS,
    FOREST_TREES,
    forest_depth,
    get_forest_stats,
    calibrate_forest_depth,
)
from wickline.learning.formulas import Predictor, Formula, make_linear_predictor
from wickline.learning.labels import LABELS
from wickline.learning.least_squares import fit_least_squares, fit_within_symbols
from wickline.learning.logistic import fit_logistic
from wickline.learning.numeric_rows import NumericRows, PreparedRows
from wickline.learning.preparation import (
    FEATURES_COL,
    InputForm,
    ModelInputs,
    Preparation,
    fit_preparations,
)
from wickline.learning.splits import MAX_BINS
from wickline.session import run_concurrently
from wickline.settings import MAX_FOREST_BYTES, PARALLEL_FITS
from wickline.sources.scratch import checkpoint, materialize, scratch_scope

REGRESSOR, CLASSIFIER = "regressor", "classifier"
LABEL_BY_MODEL_TYPE = {REGRESSOR: "next_close", CLASSIFIER: "next_direction"}
CLASS_WEIGHT = "class_weight"

SEED = 42
MAX_ITERATIONS = 1000
# Hyperparameters recorded in a version's manifest, for the models that define them.
LOGGED_PARAMETERS = (
    "maxDepth",
    "numTrees",
    "maxBins",
    "maxIter",
    "stepSize",
    "regParam",
)
FOREST_TYPES = (RandomForestRegressor, RandomForestClassifier)
# Spark's tree learners store a bin index per row and feature, including one-hot features.
MAX_CELLS_PER_TASK = 64_000_000
# Unbinned rows are shuffled in full, at about eight bytes per value.
MAX_SHUFFLED_VALUES = 8_000_000
# A forest task keeps all of its rows in memory, with one bit per row and candidate split.
MAX_FOREST_VALUES = 16_000_000
# Tree models that override any other parameter fall back to Spark's built-in learners.
BINNED_PARAMETERS = {"maxDepth", "numTrees", "maxBins", "maxIter", "stepSize", "seed"}
# The same fallback applies to linear models that override anything but these.
SUMMED_PARAMETERS = {"maxIter"}


def model_type(name: str) -> str:
    """Extract the type from a model name of the form ``<type>_<algorithm>``."""
    return name.partition("_")[0]


@dataclass(frozen=True)
class ModelSpec:
    """A model's estimator factory and the feature preprocessing it requires.

    An iterative fit runs hundreds of short stages, so a task needs ``min_rows_per_task`` rows to
    justify its overhead. This is None for single-pass solvers. ``state_per_row`` is the number of
    values kept per row during training, in addition to the features. For tree models, ``grow``
    trains on binned rows, at a per-row cost independent of the number of symbols. ``summed`` marks
    linear models that can be solved from aggregates over the rows, without feature vectors.
    """

    name: str
    build: Callable[[SparkSession, Preparation], Estimator]
    form: InputForm
    min_rows_per_task: int | None = 20_000
    state_per_row: int = 0
    overrides: Mapping[str, Any] = field(default_factory=dict)
    grow: (
        Callable[[SparkSession, Estimator, BinnedRows], tuple[Model, Predictor]] | None
    ) = None
    summed: bool = False

    @property
    def model_type(self) -> str:
        return model_type(self.name)

    @property
    def takes_bins(self) -> bool:
        bins_fit_in_byte = self.overrides.get("maxBins", MAX_BINS) in range(
            2, MAX_BINS + 1
        )
        return (
            self.grow is not None
            and self.overrides.keys() <= BINNED_PARAMETERS
            and bins_fit_in_byte
        )

    @property
    def takes_sums(self) -> bool:
        return self.summed and self.overrides.keys() <= SUMMED_PARAMETERS

    def tuned(self, **params: Any) -> "ModelSpec":
        """Return a copy with the given Spark ML parameter overrides, such as ``maxDepth=12``."""
        return replace(self, overrides={**self.overrides, **params})

    def tasks(self, preparation: Preparation, cores: float) -> int:
        """Return the partition count for the training rows; 0 keeps the existing partitioning."""
        if self.min_rows_per_task is None:
            return 0
        parallelism = min(
            preparation.rows // self.min_rows_per_task + 1, max(round(cores), 1)
        )
        is_dense = self.form == InputForm.FILLED and not self.takes_bins
        width = preparation.width if is_dense else len(preparation.inputs.used) + 1
        num_cells = preparation.rows * (
            width + (0 if self.takes_bins else self.state_per_row)
        )
        min_tasks = num_cells / MAX_CELLS_PER_TASK
        if not self.takes_bins:
            shuffled_values = preparation.rows * (len(preparation.inputs.used) + 1)
            min_tasks = max(min_tasks, shuffled_values / MAX_SHUFFLED_VALUES)
        elif self.grow is fit_forest:
            min_tasks = num_cells / MAX_FOREST_VALUES
        # Round up to full task waves so that no core is idle at the end of a stage.
        return parallelism * max(math.ceil(min_tasks / parallelism), 1)

    def estimator(self, spark: SparkSession, preparation: Preparation) -> Estimator:
        column_params = {
            "featuresCol": FEATURES_COL,
            "labelCol": LABEL_BY_MODEL_TYPE[self.model_type],
        }
        return self.build(spark, preparation).setParams(
            **column_params, **self.overrides
        )


def _build_linear_regression(*_: object) -> Estimator:
    return LinearRegression(
        solver="normal", standardization=False, maxIter=MAX_ITERATIONS
    )


def _build_gbt_regressor(*_: object) -> Estimator:
    return GBTRegressor(maxIter=100, maxDepth=3, stepSize=0.1, maxBins=64, seed=SEED)


def _build_logistic_regression(_: SparkSession, preparation: Preparation) -> Estimator:
    # Spark minimises the mean loss, so 1 / n gives the summed loss plus half the squared L2 norm.
    return LogisticRegression(
        family="binomial",
        regParam=1 / preparation.rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-5,
    )


def _build_forest_regressor(spark: SparkSession, preparation: Preparation) -> Estimator:
    return RandomForestRegressor(
        numTrees=FOREST_TREES,
        maxDepth=forest_depth(
            preparation, preparation.width, MAX_FOREST_BYTES.get(spark)
        ),
        maxBins=FOREST_BINS,
        cacheNodeIds=True,
        featureSubsetStrategy="all",
        seed=SEED,
    )


def _build_balanced_forest_classifier(
    spark: SparkSession, preparation: Preparation
) -> Estimator:
    return RandomForestClassifier(
        numTrees=FOREST_TREES,
        maxDepth=forest_depth(
            preparation, preparation.width**0.5, MAX_FOREST_BYTES.get(spark)
        ),
        maxBins=FOREST_BINS,
        cacheNodeIds=True,
        featureSubsetStrategy="sqrt",
        weightCol=CLASS_WEIGHT,
        seed=SEED,
    )


LINEAR = ModelSpec(
    "regressor_lin", _build_linear_regression, InputForm.SCALED, None, summed=True
)
BOOSTED = ModelSpec(
    "regressor_gbr", _build_gbt_regressor, InputForm.FILLED, 250_000, grow=fit_boosted
)
LOGISTIC = ModelSpec(
    "classifier_log", _build_logistic_regression, InputForm.ROTATED, summed=True
)
# Each row stores a bootstrap count and a current node ID per tree.
_FOREST_FIT_OPTIONS = {
    "min_rows_per_task": 4_000,
    "state_per_row": 2 * FOREST_TREES,
    "grow": fit_forest,
}
FOREST_REGRESSOR = ModelSpec(
    "regressor_rf", _build_forest_regressor, InputForm.FILLED, **_FOREST_FIT_OPTIONS
)
FOREST_CLASSIFIER = ModelSpec(
    "classifier_rf",
    _build_balanced_forest_classifier,
    InputForm.FILLED,
    **_FOREST_FIT_OPTIONS,
)

# Fits are submitted in this order, slowest first.
SERVED_MODELS = (BOOSTED, LOGISTIC, LINEAR)
FORESTS = (FOREST_REGRESSOR, FOREST_CLASSIFIER)
ALL_MODELS = (BOOSTED, *FORESTS, LOGISTIC, LINEAR)


def with_forests(specs: Sequence[ModelSpec], depth: int | None) -> list[ModelSpec]:
    """If ``depth`` is given, apply it to the forest specs, adding both if neither is present."""
    if depth is None:
        return list(specs)
    forest_names = {forest.name for forest in FORESTS}
    forests = [spec for spec in specs if spec.name in forest_names] or FORESTS
    other_specs = [spec for spec in specs if spec.name not in forest_names]
    return [*(forest.tuned(maxDepth=depth) for forest in forests), *other_specs]


@dataclass(frozen=True)
class FittedModel:
    """A model bundled with its preprocessing stages, so it can score feature rows directly.

    A loaded model has a ``version``; a newly fitted one may report its ``iterations``.
    ``parameters`` holds the training hyperparameters. A model newly fitted from bins or aggregates
    also has a ``formula``, which scores large batches faster than its pipeline.
    """

    name: str
    pipeline: PipelineModel
    version: str | None = None
    inputs: ModelInputs = field(default_factory=ModelInputs)
    iterations: int | None = None
    parameters: Mapping[str, Any] = field(default_factory=dict)
    formula: Formula | None = None

    @property
    def model_type(self) -> str:
        return model_type(self.name)

    def predict(self, rows: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
        """Return ``passthrough_cols``, ``prediction`` and the positive-class ``probability``.

        The positive class is a price rise. The probability is NULL for regressors.
        """
        prediction = F.col("prediction")
        probability = F.lit(None).cast("double")
        if self.model_type == CLASSIFIER:
            # A forest trained without positive examples has no probability entry for class 1.
            probability = F.coalesce(
                F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)
            )
            prediction = (probability > 0.5).cast("double")
        return self.pipeline.transform(rows).select(
            *passthrough_cols,
            prediction.alias("prediction"),
            probability.alias("probability"),
        )


@dataclass(frozen=True)
class Examples:
    """One fold's training data as vectors, bins or numeric blocks, and its preprocessing stages."""

    preparation: Preparation
    stages: list[Transformer]
    rows: DataFrame
    binned: BinnedRows | None = None
    numbers: PreparedRows | None = None

    @classmethod
    def of(
        cls,
        training: TrainingSet,
        fold: int,
        preparation: Preparation,
        form: InputForm,
        num_tasks: int,
    ) -> "Examples":
        """Encode the rows as vectors. If ``num_tasks`` is nonzero, repartition and checkpoint them.

        A deterministic row order makes a seeded fit reproducible, even after losing an executor.
        """
        train_df = training.train(fold)
        stages = cls.in_numbers(training, fold, preparation, form).stages
        if not num_tasks:
            return cls(preparation, stages, PipelineModel(stages).transform(train_df))

        repartitioned = train_df.repartition(num_tasks, *training.order)
        train_df = repartitioned.sortWithinPartitions("symbol", *training.order)
        negative_weight, positive_weight = _class_weights(preparation)
        weight = (
            F.when(F.col("next_direction") == 1, positive_weight)
            .otherwise(negative_weight)
            .alias(CLASS_WEIGHT)
        )
        encoded = (
            PipelineModel(stages)
            .transform(train_df)
            .select(FEATURES_COL, *LABELS, weight)
        )
        return cls(preparation, stages, checkpoint(encoded))

    @classmethod
    def in_numbers(
        cls,
        training: TrainingSet,
        fold: int,
        preparation: Preparation,
        form: InputForm,
        shared_rows: NumericRows | None = None,
    ) -> "Examples":
        """Build the fold's numeric blocks from ``shared_rows`` if given, or else from a scan."""
        preparation.require_rows()
        shared_rows = shared_rows or NumericRows.of(training, fold, preparation)
        train_df = training.train(fold)
        prepared = shared_rows.prepared(
            fold, preparation, scaled=form != InputForm.FILLED
        )
        gram_matrix = (
            prepared.squares()
            if form == InputForm.ROTATED and prepared.inputs
            else None
        )
        return cls(
            preparation,
            preparation.stages(train_df, form, gram_matrix),
            train_df,
            numbers=prepared,
        )

    @classmethod
    def in_bins(
        cls,
        training: TrainingSet,
        fold: int,
        preparation: Preparation,
        spec: ModelSpec,
        num_tasks: int,
        shared_rows: NumericRows | None = None,
        sample: TrainingSet | None = None,
    ) -> "Examples":
        """Bin the rows for one tree model. The caller must unpersist the blocks.

        Passing a ``sample`` that contains the rows used to compute bin edges avoids a full scan.
        """
        unbinned = cls.in_numbers(training, fold, preparation, spec.form, shared_rows)
        estimator = spec.estimator(unbinned.rows.sparkSession, preparation)
        max_bins = estimator.getMaxBins()
        label_col = estimator.getLabelCol()
        imputed_df = unbinned.stages[0].transform((sample or training).train(fold))
        numeric_cols = preparation.inputs.prepared_columns
        edges = sampled_edges(
            imputed_df,
            numeric_cols,
            F.xxhash64(*training.order),
            preparation.rows,
            max_bins,
        )
        weights = (
            _class_weights(preparation) if estimator.isSet("weightCol") else (1.0, 1.0)
        )
        binned = BinnedRows.of(
            unbinned.numbers, edges, max_bins, label_col, weights, num_tasks
        )
        return cls(preparation, unbinned.stages, unbinned.rows, binned)

    def settled(self, spec: ModelSpec, total_rows: int) -> ModelSpec:
        """Calibrate a forest's ``maxDepth``, unless overridden, for ``total_rows`` across folds."""
        estimator = spec.estimator(self.rows.sparkSession, self.preparation)
        if "maxDepth" in spec.overrides or not isinstance(estimator, FOREST_TYPES):
            return spec
        row_ratio = total_rows / self.preparation.rows
        spark = self.rows.sparkSession

        def fit_pilot(pilot: Estimator) -> Model:
            return self._model(spec, pilot)[0]

        return spec.tuned(
            maxDepth=calibrate_forest_depth(
                spark, estimator, fit_pilot, self.preparation, row_ratio
            )
        )

    def fit(self, spec: ModelSpec) -> FittedModel:
        estimator = spec.estimator(self.rows.sparkSession, self.preparation)
        inputs = self.preparation.inputs
        if self.numbers and isinstance(estimator, LogisticRegression):
            label_counts = self.preparation.rows, self.preparation.rises
            model, iterations = fit_logistic(
                estimator, self.numbers, self._axes(), *label_counts
            )
            predictor = self._linear_answer(model, logistic=True)
        else:
            (model, predictor), iterations = self._model(spec, estimator), None
        if getattr(model, "hasSummary", False):
            iterations = model.summary.totalIterations
            # Drop the summary so it is not serialised with every scoring task. It references the
            # session, which Spark 4.1 cannot serialise once it has been used with an Observation.
            model._java_obj.setSummary(self.rows.sparkSession._jvm.scala.Option.empty())
        param_names = filter(estimator.hasParam, LOGGED_PARAMETERS)
        parameters = {name: estimator.getOrDefault(name) for name in param_names}
        if isinstance(estimator, FOREST_TYPES):
            parameters |= get_forest_stats(spec.name, model)
        pipeline = PipelineModel([*self.stages, model])
        formula = predictor and Formula.of(
            self.preparation, spec.form != InputForm.FILLED, predictor
        )
        return FittedModel(
            spec.name, pipeline, None, inputs, iterations, parameters, formula
        )

    def _axes(self) -> numpy.ndarray:
        pca_matrices = (
            stage.pc.toArray() for stage in self.stages if isinstance(stage, PCAModel)
        )
        return next(pca_matrices, numpy.eye(self.numbers.inputs))

    def _linear_answer(self, model: Model, logistic: bool) -> Predictor:
        symbol_weights, feature_weights = numpy.split(
            model.coefficients.toArray(), [self.numbers.symbols]
        )
        return make_linear_predictor(
            symbol_weights, self._axes() @ feature_weights, model.intercept, logistic
        )

    def _model(
        self, spec: ModelSpec, estimator: Estimator
    ) -> tuple[Model, Predictor | None]:
        if self.binned:
            return spec.grow(self.rows.sparkSession, estimator, self.binned)
        if self.numbers:
            model = fit_least_squares(estimator, self.numbers)
            return model, self._linear_answer(model, logistic=False)
        if isinstance(estimator, LinearRegression):
            symbols = self.preparation.symbols
            inputs = self.preparation.inputs
            return (
                fit_within_symbols(
                    estimator, self.rows, symbols, inputs.prepared_columns
                ),
                None,
            )
        return estimator.fit(self.rows), None


def _class_weights(preparation: Preparation) -> list[float]:
    """Return balanced class weights for the negative and positive class, in that order."""
    total = preparation.rows
    positives = preparation.rises
    return [
        total / (2.0 * max(class_count, 1))
        for class_count in (total - positives, positives)
    ]


def _sample_for_bin_edges(
    training: TrainingSet, preparations: Mapping[int, Preparation]
) -> TrainingSet:
    """Materialize the union of all folds' bin-edge samples in a single scan."""
    row_hash = F.xxhash64(*training.order)
    is_sampled = F.lit(False)
    for fold, preparation in preparations.items():
        is_sampled |= in_edge_sample(row_hash, preparation.rows) & (
            F.col(FIRST_FOLD) <= fold
        )
    sample_df = training.rows.filter(is_sampled).drop(FIRST_FOLD, TEST_FOLD)
    return replace(training, labelled=materialize(sample_df, "edge-sample"))


def fit_models(
    training: TrainingSet, specs: Sequence[ModelSpec], folds: Sequence[int]
) -> dict[int, list[FittedModel]]:
    """Fit every model on the training rows of every fold, running fits concurrently."""
    if not folds:
        return {}
    spark = training.rows.sparkSession
    num_threads = PARALLEL_FITS.get(spark)
    preparations = fit_preparations(training, folds)
    fit_jobs = [(fold, spec) for spec in specs for fold in sorted(folds, reverse=True)]

    # Folds are fitted concurrently, so allocate cores in proportion to each fold's row count.
    total_rows = sum(preparation.rows for preparation in preparations.values())
    cores_per_row = spark.sparkContext.defaultParallelism / max(total_rows, 1)

    block_specs = {
        spec.name: spec for spec in specs if spec.takes_bins or spec.takes_sums
    }

    def get_dataset_key(fold: int, spec: ModelSpec) -> tuple[int, InputForm | str, int]:
        """Key vector datasets by input form so models share them, and blocks by model name."""
        preparation = preparations[fold]
        form_or_name = spec.name if spec.takes_bins or spec.takes_sums else spec.form
        return (
            fold,
            form_or_name,
            spec.tasks(preparation, preparation.rows * cores_per_row),
        )

    def encode(dataset_key: tuple[int, InputForm | str, int]) -> Examples:
        fold, form_or_name, num_tasks = dataset_key
        preparation = preparations[fold]
        spec = block_specs.get(form_or_name)
        if spec is None:
            return Examples.of(training, fold, preparation, form_or_name, num_tasks)
        if spec.takes_sums:
            return Examples.in_numbers(
                training, fold, preparation, spec.form, shared_rows
            )
        encoded = Examples.in_bins(
            training, fold, preparation, spec, num_tasks, shared_rows, sample
        )
        cleanup.callback(encoded.binned.blocks.unpersist)
        return encoded

    dataset_keys = list(dict.fromkeys(get_dataset_key(*job) for job in fit_jobs))
    largest_preparation = preparations[max(folds)]
    cores = spark.sparkContext.defaultParallelism
    linear_task_counts = [
        spec.tasks(largest_preparation, cores) for spec in specs if spec.takes_sums
    ]
    with scratch_scope(spark), ExitStack() as cleanup:
        shared_rows = NumericRows.of(
            training,
            max(folds),
            largest_preparation,
            max(linear_task_counts, default=0),
        )
        # Skip caching for a single tree fit, which reads the blocks only once to bin them.
        if linear_task_counts or len(block_specs) * len(folds) > 1:
            cleanup.callback(shared_rows.blocks.persist(CACHE_STORAGE_LEVEL).unpersist)
        has_multiple_binned_fits = sum(spec.takes_bins for _, spec in fit_jobs) > 1
        sample = (
            _sample_for_bin_edges(training, preparations)
            if has_multiple_binned_fits
            else None
        )
        datasets = dict(
            zip(
                dataset_keys,
                run_concurrently(spark, encode, dataset_keys, num_threads),
                strict=True,
            )
        )

        # Calibrate unset hyperparameters on the largest fold so all folds evaluate the same model.
        def calibrate(spec: ModelSpec) -> ModelSpec:
            return datasets[get_dataset_key(max(folds), spec)].settled(spec, total_rows)

        calibrated_specs = {
            spec.name: spec
            for spec in run_concurrently(spark, calibrate, specs, num_threads)
        }
        models = run_concurrently(
            spark,
            lambda job: datasets[get_dataset_key(*job)].fit(
                calibrated_specs[job[1].name]
            ),
            fit_jobs,
            num_threads,
        )

    models_by_fold = {fold: [] for fold in folds}
    for (fold, _), model in zip(fit_jobs, models, strict=True):
        models_by_fold[fold].append(model)
    return models_by_fold


def fit_final(
    training: TrainingSet, specs: Sequence[ModelSpec] = SERVED_MODELS
) -> list[FittedModel]:
    """Fit the models on all labelled rows."""
    return fit_models(training, specs, [training.final])[training.final]
