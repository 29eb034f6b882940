"""Run streaming queries and write each micro-batch exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillprint.runtime.parallel import get_parallelism
from quillprint.runtime.workspace import cached
from quillprint.sources.versions import VersionedFolder

# Keep state on disk in RocksDB, and upload only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark uses 200 state partitions on any cluster, and lists each file in its own task.
_PER_CORE_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

# Compaction interval in batches: how often running totals are written as a snapshot, not a delta.
FOLD_EVERY = 32


@dataclass(frozen=True)
class Inbox:
    """The input directory of a file stream.

    A job processes the available files and returns or, if ``poll_seconds`` is set, keeps polling
    until it is stopped.
    """

    folder: str
    files_per_batch: int = 1000
    poll_seconds: int | None = None

    def read(
        self, spark: SparkSession, kind: str, schema: str, **options: str
    ) -> DataFrame:
        """Return a streaming DataFrame over the incoming files, read in the format ``kind``."""
        # By default Spark would ignore a file that is a week older than the newest.
        options |= {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        with _stream_settings(spark):
            return spark.readStream.load(self.folder, kind, schema, **options)


def append_batches(
    stream: DataFrame,
    inbox: Inbox,
    output_dir: str,
    process_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
    result_table: str,
) -> DataFrame:
    """Append each ``process_batch`` output to the table of its name; return ``result_table``."""
    store = VersionedFolder(stream.sparkSession, output_dir)
    _run_stream(stream, inbox, store, lambda batch, _: process_batch(batch))
    return (
        store.read_all(result_table)
        if store.versions()
        else process_batch(_empty_like(stream))[result_table]
    )


def aggregate_batches(
    stream: DataFrame,
    inbox: Inbox,
    output_dir: str,
    keys: Sequence[str],
    count: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``count`` to each micro-batch, and return the running totals grouped by ``keys``.

    A batch writes only its own ``counts``, so its cost does not grow with the totals, and late
    rows need no watermark. These deltas are compacted periodically to keep reads cheap.
    """
    store = VersionedFolder(stream.sparkSession, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        counts = count(batch)
        if batch_id and batch_id % FOLD_EVERY == 0:
            counts = _sum_counts(
                counts.unionByName(_read_counts_up_to(store, batch_id - 1)), keys
            )
        return {"counts": counts}

    _run_stream(stream, inbox, store, process_batch)
    return (
        read_running_totals(store, keys)
        if store.versions()
        else count(_empty_like(stream))
    )


def read_running_totals(store: VersionedFolder, keys: Sequence[str]) -> DataFrame:
    """Return ``aggregate_batches`` totals as of the last committed batch, even while it runs."""
    return _sum_counts(_read_counts_up_to(store, store.newest()), keys)


def _read_counts_up_to(store: VersionedFolder, batch_id: int) -> DataFrame:
    return store.read("counts", *range(batch_id - batch_id % FOLD_EVERY, batch_id + 1))


def _sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in counts.columns if name not in keys]
    return counts.groupBy(*keys).agg(*sum_exprs)


def _run_stream(
    stream: DataFrame,
    inbox: Inbox,
    store: VersionedFolder,
    process_batch: Callable[[DataFrame, int], Mapping[str, DataFrame]],
) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has(batch_id):
            # Already committed before a restart. The batch must still run to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        with cached(batch):
            store.write(batch_id, **process_batch(batch, batch_id))

    writer = stream.writeStream.foreachBatch(write_batch)
    if inbox.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{inbox.poll_seconds} seconds")
    with _stream_settings(store.spark):
        query = writer.start(checkpointLocation=f"{store.folder}/_checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults for any config keys the session has not set."""
    settings = _STATE_SETTINGS | dict.fromkeys(
        _PER_CORE_SETTINGS, str(get_parallelism(spark))
    )
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def _empty_like(stream: DataFrame) -> DataFrame:
    return stream.sparkSession.createDataFrame([], stream.schema)
