"""Intermediate results in the cluster's shared checkpoint directory, safe from executor loss.

A scratch directory is deleted when its ``scratch_scope`` exits, or otherwise on application exit.
These are the only paths that the library ever deletes.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wickline.session import configured
from wickline.sources.files import CODEGEN_SETTINGS, locate, write_rows

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which is optional in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="wickline-")
        fs, hadoop_path = locate(spark, root)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique, empty directory under the scratch root and return its path."""
    path = f"{get_scratch_root(spark).rstrip('/')}/wickline-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)
    scoped_dirs = _scoped_scratch_dirs.get()
    if scoped_dirs is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_dirs.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that streams do not accumulate them."""
    scoped_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for path in scoped_dirs:
            fs, hadoop_path = locate(spark, path)
            fs.delete(hadoop_path, True)


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating lineage and allowing column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    write_rows(df, path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage, preserving partitioning and row order.

    The checkpoint files are deleted when the current ``scratch_scope`` exits, if there is one.
    """
    get_scratch_root(df.sparkSession)
    with configured(df.sparkSession, CODEGEN_SETTINGS):
        checkpointed_df = df.checkpoint()
    if (scoped_dirs := _scoped_scratch_dirs.get()) is not None:
        scoped_dirs.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df
