"""Top-k selection and row numbering that never sort a large table in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillprint.runtime.workspace import cached, materialize

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index in these low bits, the partition ID above.
_ROW_BITS = 33

# Prune candidates before sorting if they outnumber ``k`` by more than this factor.
_PRUNING_RATIO = 4
# The sample used for pruning contains about this many of the top ``k`` rows.
_TOP_K_SAMPLE_SIZE = 1_024


def top_k(df: DataFrame, k: int, order: SortOrder) -> DataFrame:
    """Return the first ``k`` rows with a 1-based ``rank``. Only those rows are ranked."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, k: int, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return each group's first ``k`` rows with a 1-based ``rank``.

    Spark limits each group to ``k`` rows before the shuffle, so a large group does not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def number_rows(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a 0-based row number in the given total order, for a DataFrame of any size.

    Each range partition is numbered independently, then offset by the sizes of the earlier ones.
    The sorted data is materialized because a retry could sample different range boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    local_index = F.col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(name, F.lit(list(offsets))[partition_id] + local_index)


def top_k_by_frequency(
    counts: DataFrame, k: int, key: Sequence[str], name: str
) -> DataFrame:
    """Return the top ``k`` rows by ``frequency``, then ``key``, with a 0-based rank in ``name``.

    Intended for a large ``k``, where a plain limit would send ``k`` rows of every partition to one
    task. Instead, a histogram of the frequencies determines the cutoff frequency. It runs as a
    subquery, so it reuses the shuffle that produced the counts, and only the candidates are cached.
    """
    candidates = counts.filter(F.col("frequency") >= _frequency_cutoff(counts, k))
    with cached(candidates):
        numbered = number_rows(
            _prune_candidates(candidates, k, key), [F.desc("frequency"), *key], name
        )
    return numbered.filter(F.col(name) < k)


def _frequency_cutoff(counts: DataFrame, k: int) -> Column:
    # N occurrences give at most sqrt(2N) distinct frequencies, so the histogram is small.
    frequency_desc = F.desc("frequency")
    histogram = counts.groupBy("frequency").count().orderBy(frequency_desc).limit(k)
    n_above = F.sum("count").over(Window.orderBy(frequency_desc)) - F.col("count")
    top_frequencies = histogram.withColumn("n_above", n_above).filter(
        F.col("n_above") < k
    )
    return top_frequencies.agg(F.min("frequency")).scalar()


def _prune_candidates(candidates: DataFrame, k: int, key: Sequence[str]) -> DataFrame:
    """Drop most of the tied rows outside the top ``k``, without dropping any row inside it.

    A sample estimates the sort key of row ``2 * k``. That bound is applied only if it keeps at
    least ``k`` rows.
    """
    if candidates.count() <= _PRUNING_RATIO * k:
        return candidates
    sort_key = F.struct(-F.col("frequency"), *key)
    step = max(1, k // _TOP_K_SAMPLE_SIZE)
    sample = candidates.filter(F.pmod(F.xxhash64(*key), step) == 0).select(
        sort_key.alias("bound")
    )
    bound = sample.orderBy("bound").limit(2 * k // step).agg(F.max("bound")).scalar()
    pruned = candidates.filter(sort_key <= bound)
    return pruned if pruned.count() >= k else candidates
