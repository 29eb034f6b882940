"""Skew-aware lookup joins, for data where a few hot keys, such as common words, dominate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.operators.ranking import top_k_by_frequency
from quillprint.runtime.sizing import (
    get_broadcast_threshold,
    is_broadcastable,
    measure_table_size,
)
from quillprint.runtime.workspace import materialize


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner-join ``df`` to ``lookup_df``, which must be unique on ``join_keys``.

    A small lookup table is broadcast. For a larger one, only the entries for the most frequent
    keys are broadcast, so that only the long tail, which has no hot keys, is shuffled.

    ``counts`` optionally provides the precomputed ``frequency`` of each key in ``df``.
    """
    join_keys = list(join_keys)
    size = measure_table_size(lookup_df)
    threshold = get_broadcast_threshold(df.sparkSession)
    if size.bytes <= threshold:
        return df.join(F.broadcast(lookup_df), join_keys)

    if counts is None:
        counts = df.groupBy(*join_keys).agg(F.count("*").alias("frequency"))
    n_hot = max(1, size.rows * threshold // (2 * size.bytes))
    hot_keys = top_k_by_frequency(
        counts.select(*join_keys, "frequency"), n_hot, join_keys, "place"
    ).select(*join_keys)
    hot_lookup = materialize(lookup_df.join(hot_keys, join_keys, "semi"))
    if not is_broadcastable(hot_lookup):
        # Even the hot entries are too large to broadcast, so let Spark split the skewed partitions.
        return df.join(lookup_df.hint("merge"), join_keys)
    tail_df = df.join(
        F.broadcast(hot_lookup.select(*join_keys)), join_keys, "anti"
    ).join(lookup_df.hint("merge"), join_keys)
    return df.join(F.broadcast(hot_lookup), join_keys).unionByName(tail_df)
