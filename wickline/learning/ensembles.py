"""Convert trained trees to a standard MLlib model that scores, saves and loads without this library."""

import json
import time
from collections.abc import Sequence

import numpy
import pyarrow
from numpy import ndarray
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from wickline.learning.binning import BinnedRows
from wickline.learning.splits import LEAF, MIN_WEIGHT, label_means
from wickline.sources.scratch import create_scratch_dir, scratch_scope
from wickline.sources.tables import create_small_df

NODE_DATA_SQL = """named_struct(
    'id', int(id), 'prediction', {prediction}, 'impurity', {impurity},
    'impurityStats', {statistics}, 'rawCount', bigint(round(weight)),
    'gain', if(is_leaf, -1D, {gain}),
    'leftChild', if(is_leaf, -1, child), 'rightChild', if(is_leaf, -1, child + 1),
    'split', named_struct(
        'featureIndex', if(is_leaf, -1, int(feature)),
        'leftCategoriesOrThreshold', if(is_leaf, array(), array(threshold)),
        'numCategories', -1)) AS nodeData"""
# Sums of squared labels are not tracked, so regressor nodes report zero variance.
REGRESSOR_NODE_SQL = NODE_DATA_SQL.format(
    prediction="mean",
    impurity="0D",
    statistics="array(weight, weight * mean, weight * mean * mean)",
    gain="gain",
)
CLASSIFIER_NODE_SQL = NODE_DATA_SQL.format(
    prediction="if(mean > 0.5, 1D, 0D)",
    impurity="2 * mean * (1 - mean)",
    statistics="array(weight * (1 - mean), weight * mean)",
    gain="2 * gain",
)


def to_spark_model(
    spark: SparkSession,
    model_class: type[Model],
    estimator: Estimator,
    rows: BinnedRows,
    trees: Sequence[ndarray],
    weights: Sequence[float],
    bounds: tuple[float, float] = (-numpy.inf, numpy.inf),
) -> Model:
    """Write the trees in MLlib's persistence format and load them as a ``model_class``.

    The model inherits the estimator's params. Node predictions are clipped to ``bounds`` to guard
    against rounding error.
    """
    is_classifier = model_class is RandomForestClassificationModel
    package = "classification" if is_classifier else "regression"
    estimator_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def build_metadata(
        class_name: str, uid: str, params: dict, **extra_fields: int
    ) -> str:
        base_fields = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": uid,
        }
        metadata = {
            "class": f"org.apache.spark.ml.{package}.{class_name}",
            **base_fields,
            **extra_fields,
        }
        return json.dumps(metadata | {"paramMap": params, "defaultParamMap": {}})

    sizes = {"numFeatures": rows.symbols + len(rows.edges), "numTrees": len(trees)}
    sizes |= {"numClasses": 2} if is_classifier else {}
    model_metadata = build_metadata(
        model_class.__name__, estimator.uid, estimator_params, **sizes
    )
    tree_params = {
        name: estimator_params[name]
        for name in ("featuresCol", "labelCol", "maxDepth", "maxBins")
    }
    tree_class_name = f"DecisionTree{package.title()}Model"
    tree_metadata = [
        (
            tree_id,
            build_metadata(tree_class_name, f"{estimator.uid}_{tree_id}", tree_params),
            weight,
        )
        for tree_id, weight in enumerate(weights)
    ]
    nodes_df = spark.createDataFrame(_node_table(rows, trees, bounds)).selectExpr(
        "int(treeID) AS treeID",
        CLASSIFIER_NODE_SQL if is_classifier else REGRESSOR_NODE_SQL,
    )
    with scratch_scope(spark):
        model_dir = create_scratch_dir(spark, "trees")
        create_small_df(spark, [(model_metadata,)], "value string").coalesce(
            1
        ).write.text(f"{model_dir}/metadata")
        tree_metadata_df = create_small_df(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        )
        tree_metadata_df.coalesce(1).write.parquet(f"{model_dir}/treesMetadata")
        nodes_df.write.parquet(f"{model_dir}/data")
        return model_class.load(model_dir)


def _node_table(
    rows: BinnedRows, trees: Sequence[ndarray], bounds: tuple[float, float]
) -> pyarrow.Table:
    nodes = numpy.concatenate(trees)
    num_numeric = len(rows.edges)
    # The last row is for the one-hot symbol features, which split between 0 and 1.
    thresholds = numpy.full((num_numeric + 1, rows.bins), 0.5)
    for index, edges in enumerate(rows.edges):
        thresholds[index, : len(edges)] = edges
    feature_ids = nodes["input"]
    weight = nodes["tally"].real
    columns = {
        "treeID": numpy.repeat(numpy.arange(len(trees)), [len(tree) for tree in trees]),
        "id": numpy.concatenate([numpy.arange(len(tree)) for tree in trees]),
        "is_leaf": feature_ids == LEAF,
        "child": nodes["left"].copy(),
        "feature": numpy.where(
            feature_ids < num_numeric,
            feature_ids + rows.symbols,
            feature_ids - num_numeric,
        ),
        "threshold": thresholds[numpy.minimum(feature_ids, num_numeric), nodes["cut"]],
        "gain": nodes["gain"] / numpy.maximum(weight, MIN_WEIGHT),
        "weight": weight.copy(),
        "mean": label_means(nodes["tally"]).clip(*bounds),
    }
    return pyarrow.table(columns)
