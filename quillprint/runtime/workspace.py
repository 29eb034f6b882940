"""Storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quillprint.runtime import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, initializing it if needed.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that executors share."
                )
            sc.setCheckpointDir(configured_dir or _create_temp_folder(spark))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Write ``table`` to Parquet and read it back. The files are deleted on application exit."""
    spark = table.sparkSession
    scratch_path = new_scratch_path(spark, "scratch")
    table.write.parquet(scratch_path)
    fs, hadoop_path = filesystem.resolve_path(spark, scratch_path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(table.schema).parquet(scratch_path)


def truncate_lineage(table: DataFrame) -> DataFrame:
    """Checkpoint one iteration's result. Faster than ``materialize`` for data read only once."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist ``table`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def _create_temp_folder(spark: SparkSession) -> str:
    temp_dir = tempfile.mkdtemp(prefix="quillprint-")
    fs, hadoop_path = filesystem.resolve_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir
