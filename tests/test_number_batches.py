"""Test that numeric columns reach training tasks without redundant conversions."""

import numpy
import pytest

from tests.test_boosting import make_synthetic_training_set
from wickline.learning.numeric_rows import NumericRows
from wickline.learning.preparation import fit_preparations
from wickline.operators.column_batches import pack_numeric_columns, iter_column_arrays


@pytest.mark.parametrize("names", [[], ["a.b"], ["count", "a.b"]])
def test_packs_any_number_of_columns_into_one(spark, names):
    rows = [(i, None if i % 3 else i / 2, i * 2) for i in range(23)]
    df = spark.createDataFrame(rows, "place int, `a.b` double, count int")
    packed_table = df.select("place", pack_numeric_columns(names)).toArrow()
    assert packed_table.num_columns == 2
    actual = numpy.hstack(list(iter_column_arrays(packed_table.to_batches(2))))
    source_table = df.toArrow()
    numpy.testing.assert_array_equal(
        actual, [source_table[name].to_numpy() for name in ("place", *names)]
    )


def test_packed_rows_are_cached_without_a_second_python_worker(spark):
    training_set = make_synthetic_training_set(spark, 900, 5)
    blocks_rdd = NumericRows.of(
        training_set, 0, fit_preparations(training_set, [0])[0]
    ).blocks
    assert b"PythonRDD" not in blocks_rdd.toDebugString()
    feature_values = numpy.concatenate(blocks_rdd.collect())["numbers"]
    assert sorted(feature_values.tolist()) == sorted(
        [i % 7, i % 11] for i in range(900)
    )
