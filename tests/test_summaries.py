"""Column summaries have a fixed size and bounded rank error regardless of partitioning."""

import numpy
import pytest

from wickline.operators import summaries
from wickline.operators.statistics import BRACKET_MARGIN
from wickline.session import configured


def test_summary_has_fixed_size_and_bounded_rank_error(spark, monkeypatch):
    monkeypatch.setattr(summaries, "MAX_HELD", 2)
    monkeypatch.setattr(summaries, "TASKS_PER_MERGE", 2)
    df = spark.range(150_000, numPartitions=5).selectExpr(
        "int(id % 2) AS since",
        "exp(id / 1e4) AS rising",
        "if(id % 9 > 0, sin(id), NULL) AS mixed",
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1300}):
        summary_rows = summaries.summarize_columns(df, [0, 1]).collect()
    input_pdf = df.toArrow().to_pandas()
    midpoints = numpy.arange(0.5, summaries.SUMMARY_POINTS)
    assert len(summary_rows) == 4
    for row in summary_rows:
        column = input_pdf[input_pdf.since <= row.scope].iloc[:, row.place + 1]
        values = numpy.sort(column.dropna())
        assert (row.row_count, row.value_count) == (len(column), len(values))
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        assert (row.mean_value, row.variance) == pytest.approx(
            (values.mean(), values.var())
        )
        ranks = values.searchsorted(row.points) / len(values)
        assert ranks == pytest.approx(
            midpoints / summaries.SUMMARY_POINTS, abs=BRACKET_MARGIN / 2
        )
