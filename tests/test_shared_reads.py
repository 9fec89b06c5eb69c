"""Test that model fitting avoids redundant scans and shuffles of the training data."""

import pytest

from tests.test_boosting import make_synthetic_training_set
from wickline.learning.numeric_rows import NumericRows
from wickline.learning.preparation import fit_preparations
from wickline.session import configured


@pytest.mark.parametrize("tasks", [1, 2, 3])
def test_skips_shuffle_when_scan_has_enough_partitions(spark, tasks):
    training_set = make_synthetic_training_set(spark, 900, 5)
    preparation = fit_preparations(training_set, [0])[0]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        blocks_rdd = NumericRows.of(training_set, 0, preparation, tasks).blocks
    assert b"Shuffled" not in blocks_rdd.toDebugString()
    assert (blocks_rdd.getNumPartitions(), blocks_rdd.map(len).sum()) == (tasks, 900)
