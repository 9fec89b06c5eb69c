"""Wrap fitted values in standard MLlib models, which score, save and load without this library."""

import uuid
from collections.abc import Sequence
from typing import TypeVar

from py4j.java_collections import JavaArray
from pyspark.ml import Estimator
from pyspark.ml.wrapper import JavaModel, JavaWrapper
from pyspark.sql import SparkSession

Stock = TypeVar("Stock", bound=JavaModel)


def build_mllib_model(
    model_cls: type[Stock], estimator: Estimator, *model_args: object
) -> Stock:
    """Build an MLlib model from fitted values, copying the estimator's UID and explicit params."""
    package = model_cls.__module__.rpartition(".")[2]
    java_class = f"org.apache.spark.ml.{package}.{model_cls.__name__}"
    model = model_cls(JavaWrapper._new_java_obj(java_class, estimator.uid, *model_args))
    for param in filter(estimator.isSet, estimator.params):
        model.set(model.getParam(param.name), estimator.getOrDefault(param))
    return model


def to_java_string_array(spark: SparkSession, strings: Sequence[str]) -> JavaArray:
    """Send one or more strings to the JVM in bulk, avoiding PySpark's Py4J call per element."""
    separator = f"<{uuid.uuid4().hex}>"
    return spark._jvm.java.util.regex.Pattern.compile(separator).split(
        separator.join(strings), -1
    )
