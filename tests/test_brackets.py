"""Tests for computing exact quantiles over multiple scopes at once."""

import numpy
import pytest
from pyspark.sql import functions as F

from tests.support import records
from wickline.learning.drift import EDGE_QUANTILES
from wickline.operators.statistics import compute_column_statistics


def test_octiles_of_nested_scopes_are_exact_without_exploding_rows(spark):
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "int(id % 4) AS since",
        "if(id % 9 = 0, NULL, sin(id) * id) AS spread",
        "id % 3 AS tied",
        "double(NULL) AS empty",
    )
    stats = compute_column_statistics(
        df, df.columns[1:], EDGE_QUANTILES, True, F.col("since"), range(3)
    )
    assert "Generate" not in stats._jdf.queryExecution().optimizedPlan().toString()
    input_pdf = df.toArrow().to_pandas()
    stats = records(stats)
    assert len(stats) == 9
    for row in stats:
        values = input_pdf[input_pdf.since <= row["scope"]][row["feature"]].dropna()
        edges = [row[edge] for edge in EDGE_QUANTILES]
        if values.empty:
            assert edges == [None] * 7
        else:
            assert edges == pytest.approx(
                numpy.quantile(values, list(EDGE_QUANTILES.values())), rel=1e-12
            )
