"""Backfill by replaying historical data through the streaming jobs in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from quillprint.runtime.workspace import new_scratch_path
from quillprint.sources.corpus_csv import unpack_archive
from quillprint.sources.tables import read_path
from quillprint.streaming.batches import Inbox

N_BATCHES = 3


def replay_feed(spark: SparkSession, path: str, n_batches: int = N_BATCHES) -> Inbox:
    """Return an ``Inbox`` over a stored feed, copied only if it has fewer files than batches."""
    feed = read_path(spark, path, "passage_feed")
    n_files = len(feed.inputFiles())
    if n_files < n_batches:
        n_files = n_batches * max(feed.rdd.getNumPartitions(), 1)
        path = new_scratch_path(spark, "feed")
        feed.repartition(n_files).write.parquet(path)
    return Inbox(path, math.ceil(n_files / n_batches))


def replay_archive(files: DataFrame, n_batches: int = N_BATCHES) -> Inbox:
    """Unpack an archive's CSV files into a scratch directory, and return an ``Inbox`` over it."""
    folder = new_scratch_path(files.sparkSession, "inbox")
    unpack_archive(files, folder)
    return Inbox(folder, max(1, math.ceil(files.count() / n_batches)))
