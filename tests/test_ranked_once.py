"""Test exact ROC AUC when scores are range-partitioned into segments."""

import pytest

from wickline.learning.metrics import roc_auc


def test_segmented_scores_are_scanned_and_ranked_once(spark, as_if_large):
    labelled_scores = [
        (float(i * 7 % 5 < 2 or i > 1200), i % 1300 / 1300) for i in range(1500)
    ]
    rows = [
        ("up", 0, *label_and_score)
        for label_and_score in (*labelled_scores, (1.0, None))
    ]
    rows += [(None, 0, 0.0, 0.1), (None, 0, 1.0, 0.2)]
    schema = "model string, fold int, label double, score double"
    auc_df = roc_auc(spark.createDataFrame(rows, schema))
    plan = auc_df._jdf.queryExecution().executedPlan().toString()
    assert ("Generate" in plan, plan.count("FileScan")) == (True, 1)

    negatives, positives = (
        [score for label, score in labelled_scores if label == class_label]
        for class_label in (0, 1)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    expected = pytest.approx(u_statistic / (len(positives) * len(negatives)), abs=1e-15)
    assert {row.model: row.auc for row in auc_df.collect()} == {
        "up": expected,
        None: None,
    }
