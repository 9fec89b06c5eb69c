import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from wickline.session import build_session, configured
from wickline.settings import MAX_BROADCAST_BYTES, MIN_SEGMENT_ROWS

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a non-UTC session, since results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths (segmented series and salted joins) on small inputs."""
    with configured(spark, {MIN_SEGMENT_ROWS.key: 1, MAX_BROADCAST_BYTES.key: 0}):
        yield
