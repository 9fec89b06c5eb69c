"""Model versions are published atomically with their metrics and listed in one catalog table."""

import json
from itertools import count
from pathlib import Path

import numpy
import pytest

from tests.samples import bars, make_random_walk_bars
from tests.support import column, columns, day, records, table
from wickline.learning.folds import TrainingSet
from wickline.learning.labels import examples_from_bars, examples_from_features
from wickline.learning.models import FORESTS, LINEAR, fit_final
from wickline.plans import features
from wickline.session import configured
from wickline.settings import MAX_FOREST_BYTES, MAX_FOREST_SPLITS
from wickline.sources import files
from wickline.sources.published import Table
from wickline.sources.tables import load


def fail_after_write(patch: pytest.MonkeyPatch, should_fail) -> None:
    """Raise ``InterruptedError`` right after the first write to a path matching ``should_fail``."""

    def wrap_writer(write):
        def write_then_fail(source, path, *args, **kwargs):
            write(source, path, *args, **kwargs)
            if should_fail(path):
                raise InterruptedError(path)

        return write_then_fail

    for name in ("write_rows", "write_record", "update_record"):
        patch.setattr(files, name, wrap_writer(getattr(files, name)))


def test_split_series_preserves_order_of_tied_rows_across_files(
    spark, tmp_path, as_if_large
):
    lines = [f"A|{day(0):%F %T}|0|1|1|1|{close}|1|1" for close in range(1, 3001)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "A.csv").write_text("\n".join(["header", *lines]))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        output_table = features.build_feature_files(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert len(list(Path(output_table.folder()).glob("*.csv"))) > 3
    labelled_df = examples_from_features(
        *features.read_features(spark, output_table.path)
    )
    actual = labelled_df.select("close", "next_close").collect()
    assert sorted(map(tuple, actual)) == [
        (close, close + 1) for close in range(1, 3000)
    ]


def test_forests_are_unpruned_within_budget_and_report_depth_limit_otherwise(
    spark, small_data
):
    examples = TrainingSet.whole(
        examples_from_bars(load(spark, small_data, "price_bars"))
    )
    # Use 1% of the trees, so scale the split budget down to 1% as well.
    specs = [spec.tuned(numTrees=4) for spec in FORESTS]
    max_splits = MAX_FOREST_SPLITS.default // 100
    with configured(spark, {MAX_FOREST_SPLITS.key: max_splits}):
        for model in fit_final(examples, specs):
            assert model.parameters["maxDepth"] == 30
            assert model.parameters["deepestTree"] > 12

    with configured(spark, {MAX_FOREST_SPLITS.key: 0, MAX_FOREST_BYTES.key: 1}):
        for model in fit_final(examples, specs):
            assert (model.parameters["maxDepth"], model.parameters["treesAtLimit"]) == (
                6,
                4,
            )
