"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured by ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory.

    Only local sessions may omit the setting; they use a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="staymart-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    path = f"{get_app_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def clearing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch paths created in the block, invalidating their DataFrames."""
    created_paths: list[str] = []
    token = _scoped_folders.set(created_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, created_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to Parquet and read it back.

    Unlike a checkpoint, this allows column pruning and gives join planning accurate sizes.
    """
    return materialize_and_clean_up(df.sparkSession, lambda: df)


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "rows")
    with clearing_scratch(spark):
        df = job()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
