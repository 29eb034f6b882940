"""Intermediate tables in the shared work directory, deleted as a job runs to free disk space."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from quillprint.runtime import filesystem
from quillprint.runtime.workspace import new_scratch_path

# Delete shuffle files when a query finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchSpace:
    """Materializes each step of a job, so losing an executor recomputes at most one step.

    Tables created by ``write`` are deleted when the ``with`` block exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._paths)

    def write(self, df: DataFrame) -> DataFrame:
        materialized, path = _store(df)
        self._paths[materialized] = path
        return materialized

    def drop(self, *dfs: DataFrame) -> None:
        """Delete tables created by ``write``. They must not be read again."""
        for df in dfs:
            fs, hadoop_path = filesystem.resolve_path(self._spark, self._paths.pop(df))
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def keep(df: DataFrame) -> DataFrame:
    """Materialize a table that a job's result depends on, retaining it until the application exits."""
    return _store(df)[0]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config for queries that run inside the ``with`` block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _store(df: DataFrame) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    fs, hadoop_path = filesystem.resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path), path
