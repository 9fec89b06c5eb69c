"""The input size of each training task stays bounded as the table grows."""

import pytest

from wickline.learning.models import LOGISTIC
from wickline.learning.preparation import ModelInputs, Preparation


@pytest.mark.parametrize("rows", [10**6, 10**7, 10**8, 10**9])
def test_logistic_regression_rows_per_task_are_bounded(rows):
    preparation = Preparation(
        ["A"] * 40, "A", ModelInputs([None] * 36), rows=rows, rises=1
    )
    assert rows / LOGISTIC.tasks(preparation, cores=12) < 220_000
