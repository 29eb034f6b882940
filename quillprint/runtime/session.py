"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs repeat the same stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A single session needs no artifact isolation, which would add a request per class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
}

_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
_CLUSTER_PARTITIONS_PER_CORE = 4


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session for the ``spark-submit`` master, sizing shuffle partitions if unset."""
    options = {**_DEFAULTS, **(settings or {})}
    spark = SparkSession.builder.appName("quillprint").config(map=options).getOrCreate()
    if spark.conf.get(_SHUFFLE_SETTING, None) is None:
        spark.conf.set(_SHUFFLE_SETTING, _shuffle_partitions(spark))
    return spark


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session."""
    local_settings = {"spark.master": f"local[{cores}]", "spark.driver.memory": memory}
    return create_session({**local_settings, **(settings or {})})


def _shuffle_partitions(spark: SparkSession) -> int:
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    # Executors may still be registering, so use Spark's default as a lower bound.
    min_partitions = int(spark.conf.get(_SHUFFLE_SETTING))
    return max(min_partitions, _CLUSTER_PARTITIONS_PER_CORE * sc.defaultParallelism)
