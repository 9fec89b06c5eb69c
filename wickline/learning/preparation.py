"""Feature preprocessing, with all statistics fitted on training rows only.

The symbol is one-hot encoded. Numeric features are imputed with their exact median and, for linear
models, standardised by their population standard deviation. Spark's ``Imputer`` and
``StandardScaler`` define these statistics differently, so they are fitted here and stored in a
``SQLTransformer``. A saved model therefore contains only built-in stages and loads without this
library.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

import numpy
from numpy import ndarray
from pyspark.ml import Transformer
from pyspark.ml.feature import (
    PCA,
    OneHotEncoder,
    PCAModel,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wickline.functions.text import quoted
from wickline.learning.folds import FIRST_FOLD, TrainingSet
from wickline.learning.stock import build_mllib_model, to_java_string_array
from wickline.operators.joins import Lookup
from wickline.operators.ranking import Ranking
from wickline.operators.statistics import compute_column_statistics
from wickline.session import configured, run_concurrently
from wickline.sources.files import CODEGEN_SETTINGS
from wickline.sources.scratch import materialize

FEATURES_COL = "features"
SYMBOL_INDEX_COL = "_index"
# A model stores a weight and a name per symbol, and is sent in full to every executor.
MAX_SYMBOLS = 1_000_000
# A principal component with a smaller sum of squares gets a negligible weight under
# regularisation, and would only stall the solver.
MIN_AXIS_SQUARES = 1e-3
ROUNDING_NOISE = 1e-13

# Pipeline stages and their output columns.
Encoding = tuple[list[Transformer], list[str]]


class InputForm(Enum):
    """Preprocessing level of numeric features: imputed, also standardised, or also PCA-rotated.

    Rotating standardised features onto their principal components changes neither the L2 penalty
    nor the optimal fit. However, the price columns are nearly collinear, and a gradient-based
    solver needs several times fewer passes over the data once they are decorrelated.
    """

    FILLED = auto()
    SCALED = auto()
    ROTATED = auto()


class TooFewRowsError(ValueError):
    """Raised when there are no labelled rows to train on."""


def input_medians(
    training: TrainingSet, folds: Sequence[int], exact: bool = True
) -> DataFrame:
    """Compute the training median (``fill_value``) and moments for each fold and feature."""
    return compute_column_statistics(
        training.rows,
        training.inputs,
        {"fill_value": 0.5},
        exact,
        F.col(FIRST_FOLD),
        folds,
    ).withColumnRenamed("scope", "fold")


def input_statistics(training: TrainingSet, folds: Sequence[int]) -> DataFrame:
    """Compute the ``missing`` count and imputed ``center`` and ``scale`` per fold and feature.

    The moments of an imputed column are derived from those of its non-null values, so imputation
    needs no extra pass.
    """
    fill_value = F.col("fill_value")
    mean = F.col("mean_value")
    non_null_ratio = F.try_divide("value_count", "row_count")
    variance = non_null_ratio * (
        F.col("variance") + (1 - non_null_ratio) * F.pow(mean - fill_value, 2)
    )
    is_constant = (F.col("min_value") == F.col("max_value")) | (variance == 0)
    return input_medians(training, folds).select(
        "fold",
        "feature",
        (F.col("row_count") - F.col("value_count")).alias("missing"),
        fill_value,
        F.when(is_constant, fill_value)
        .otherwise(non_null_ratio * mean + (1 - non_null_ratio) * fill_value)
        .alias("center"),
        F.when(is_constant, 1.0).otherwise(F.sqrt(variance)).alias("scale"),
    )


@dataclass(frozen=True)
class NumericInput:
    name: str
    fill_value: float
    center: float
    scale: float

    def sql(self, scaled: bool) -> str:
        imputed_sql = (
            f"coalesce(double({quoted(self.name)}), double('{self.fill_value}'))"
        )
        if not scaled:
            return imputed_sql
        if not (math.isfinite(self.center) and math.isfinite(self.scale)):
            return "double(0)"
        return f"({imputed_sql} - double('{self.center}')) / double('{self.scale}')"


@dataclass(frozen=True)
class ModelInputs:
    """A model's numeric features, and the columns dropped for having no training values."""

    used: Sequence[NumericInput] = ()
    dropped: Sequence[str] = ()

    @classmethod
    def from_record(cls, record: dict) -> "ModelInputs":
        used = [NumericInput(**entry) for entry in record.get("used", [])]
        return cls(used, record.get("dropped", []))

    @property
    def prepared_columns(self) -> list[str]:
        return [f"_input_{index}" for index in range(len(self.used))]


@dataclass(frozen=True)
class Preparation:
    """One fold's fitted preprocessing state: symbol vocabulary, feature stats and class counts."""

    symbols: list[str]
    commonest: str | None
    inputs: ModelInputs
    rows: int
    rises: int

    @property
    def width(self) -> int:
        return len(self.symbols) + len(self.inputs.used)

    def numbers(self, df: DataFrame, scaled: bool = True) -> DataFrame:
        """Replace numeric features with their preprocessed values; dropped features become NULL."""
        expressions = dict.fromkeys(self.inputs.dropped, "double(NULL)")
        expressions |= {
            feature.name: feature.sql(scaled) for feature in self.inputs.used
        }
        return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})

    def require_rows(self) -> None:
        if self.rows == 0:
            raise TooFewRowsError(
                "no bar has a next close, so there is nothing to learn from"
            )

    def stages(
        self, train_df: DataFrame, form: InputForm, gram_matrix: ndarray | None = None
    ) -> list[Transformer]:
        """Build the stages that add ``FEATURES_COL``: the one-hot symbol, then numeric features.

        PCA rotation requires the ``gram_matrix`` of the standardised features.
        """
        self.require_rows()
        symbol_sql = (
            f"coalesce(symbol, string(X'{self.commonest.encode().hex()}')) AS _symbol"
        )
        numeric_cols = self.inputs.prepared_columns
        expressions = (
            feature.sql(form != InputForm.FILLED) for feature in self.inputs.used
        )
        select_list = ", ".join(
            [symbol_sql, *map("{} AS {}".format, expressions, numeric_cols)]
        )
        imputer = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
        imputed_df = imputer.transform(train_df)

        one_hot_stages, symbol_cols = self._one_hot_symbols(imputed_df)
        pca_stages = []
        if form == InputForm.ROTATED and numeric_cols:
            pca_stages, numeric_cols = self._principal_axes(gram_matrix, numeric_cols)
        assembler = VectorAssembler(
            inputCols=symbol_cols + numeric_cols, outputCol=FEATURES_COL
        )
        return [imputer, *one_hot_stages, *pca_stages, assembler]

    def _one_hot_symbols(self, imputed_df: DataFrame) -> Encoding:
        indexer = StringIndexer(
            inputCol="_symbol", outputCol=SYMBOL_INDEX_COL, handleInvalid="keep"
        )
        labels = to_java_string_array(imputed_df.sparkSession, self.symbols)
        indexer_model = build_mllib_model(StringIndexerModel, indexer, labels)
        # Unseen symbols get the last index, so dropLast encodes them as all zeros.
        encoder = OneHotEncoder(
            inputCol=SYMBOL_INDEX_COL, outputCol="_one_hot", dropLast=True
        )
        return [indexer_model, encoder.fit(indexer_model.transform(imputed_df))], [
            "_one_hot"
        ]

    def _principal_axes(
        self, gram_matrix: ndarray, numeric_cols: list[str]
    ) -> Encoding:
        assembler = VectorAssembler(inputCols=numeric_cols, outputCol="_numbers")
        eigenvectors, eigenvalues, _ = numpy.linalg.svd(gram_matrix, hermitian=True)
        variance_ratios = eigenvalues / (eigenvalues.sum() or 1)
        min_variance_ratio = max(
            MIN_AXIS_SQUARES / (self.rows * len(numeric_cols)), ROUNDING_NOISE
        )
        num_components = max(int((variance_ratios > min_variance_ratio).sum()), 1)
        pca = PCA(k=num_components, inputCol="_numbers", outputCol="_rotated")
        components = DenseMatrix(
            len(numeric_cols),
            num_components,
            eigenvectors[:, :num_components].ravel("F"),
        )
        pca_model = build_mllib_model(
            PCAModel, pca, components, DenseVector(variance_ratios[:num_components])
        )
        return [assembler, pca_model], ["_rotated"]


def fit_preparations(
    training: TrainingSet, folds: Sequence[int]
) -> dict[int, Preparation]:
    """Fit the preprocessing state of several folds, sharing the scans between them."""
    summary_dfs = input_statistics(training, folds), *_symbol_summaries(training, folds)
    spark = training.rows.sparkSession
    with configured(spark, CODEGEN_SETTINGS):
        statistics, vocabulary, totals = run_concurrently(
            spark, lambda df: df.collect(), summary_dfs
        )
    if len(vocabulary) > MAX_SYMBOLS:
        raise ValueError(f"one model cannot encode more than {MAX_SYMBOLS} symbols")
    usable_inputs = {
        (row.fold, row.feature): NumericInput(
            row.feature, row.fill_value, row.center, row.scale
        )
        for row in statistics
        if row.fill_value is not None
    }

    def build_preparation(fold: int) -> Preparation:
        empty_totals = Row(commonest=None, rows=0, rises=0)
        fold_totals = next((row for row in totals if row.fold == fold), empty_totals)
        inputs = ModelInputs(
            [
                usable_inputs[fold, name]
                for name in training.inputs
                if (fold, name) in usable_inputs
            ],
            [name for name in training.inputs if (fold, name) not in usable_inputs],
        )
        symbols = sorted(
            symbol for symbol, first_fold in vocabulary if first_fold <= fold
        )
        return Preparation(
            symbols, fold_totals.commonest, inputs, fold_totals.rows, fold_totals.rises
        )

    return {fold: build_preparation(fold) for fold in folds}


def _symbol_summaries(
    training: TrainingSet, folds: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return each symbol's first training fold, and each fold's counts and most frequent symbol."""
    vocabulary = (
        training.rows.groupBy("symbol").agg(F.min(FIRST_FOLD)).limit(MAX_SYMBOLS + 1)
    )
    sum_exprs = F.sum("rows").alias("rows"), F.sum("rises").alias("rises")
    totals = (
        training.rows.groupBy("symbol", FIRST_FOLD)
        .agg(F.count("*").alias("rows"), F.sum("next_direction").alias("rises"))
        .withColumn("fold", F.explode(F.lit(list(folds)).cast("array<int>")))
        .filter(F.col(FIRST_FOLD) <= F.col("fold"))
        .groupBy("fold", "symbol")
        .agg(*sum_exprs)
        .groupBy("fold")
        .agg(
            *sum_exprs,
            F.min(F.struct(-F.col("rows"), "symbol"))["symbol"].alias("commonest"),
        )
    )
    return vocabulary, totals


def encode_symbols(df: DataFrame, train_df: DataFrame, row_id: str) -> DataFrame:
    """Add the symbol encoding as scalar columns, with no limit on the number of symbols.

    ``filled_symbol`` is the symbol, imputed with the most frequent one in ``train_df`` if NULL.
    ``hot_index`` is its index among the ``width`` sorted training symbols, or NULL if unseen.
    """
    counts = materialize(
        train_df.groupBy(F.col("symbol").alias("filled_symbol")).count(), "symbols"
    )
    most_frequent = counts.orderBy(F.desc("count"), "filled_symbol").first()
    ranking = Ranking.of(counts, ["filled_symbol"])
    index_df = ranking.numbered("hot_index").select(
        "filled_symbol", F.col("hot_index").cast("int")
    )
    fill_value = F.lit(most_frequent.filled_symbol if most_frequent else None)
    imputed_df = df.withColumn("filled_symbol", F.coalesce("symbol", fill_value))
    encoded_df = Lookup.of(index_df, "filled_symbol").join(imputed_df, "left", row_id)
    return encoded_df.withColumn("width", F.lit(ranking.total).cast("int"))
