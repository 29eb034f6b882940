"""Joins and running totals that stay parallel on skewed data."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillprint.llm.support.scratch import ScratchSpace

MAX_HOT_KEYS = 1 << 16
MIN_HOT_ROWS = 128


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int:039d}"


def total(df: DataFrame, column: Column | str) -> int | float:
    """Return the sum of a column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` table with one row per ``key``, salting hot keys.

    ``count_col`` is the lookup column that holds each key's row count. Rows with a hot key are
    hashed into buckets by ``salt``, and the lookup row is replicated for each bucket. Only the
    list of hot keys is broadcast. A hot key must account for more than ``1 / MAX_HOT_KEYS`` of
    all rows, which bounds the size of that list.
    """
    bucket_size = max(MIN_HOT_ROWS, total(lookup, count_col) // MAX_HOT_KEYS + 1)
    n_buckets = F.ceil(F.col(count_col) / bucket_size)
    n_buckets_col = temp_column_name("ways")
    bucket_col = temp_column_name("way")
    hot_keys = lookup.filter(F.col(count_col) > bucket_size).select(
        key, n_buckets.alias(n_buckets_col)
    )
    salted = df.join(F.broadcast(hot_keys), key, "left").withColumn(
        bucket_col, F.pmod(F.xxhash64(salt), F.coalesce(n_buckets_col, F.lit(1)))
    )
    replicated = lookup.withColumn(
        bucket_col, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        salted.drop(n_buckets_col)
        .join(replicated.hint("merge"), [key, bucket_col], how)
        .drop(bucket_col)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a running total column for each entry in ``values``, including the current row.

    Rows are range-partitioned by ``order_by``. Each partition is summed independently, then offset
    by the total of the preceding partitions. Only the offsets table, which has one row per shuffle
    partition, is broadcast.
    """
    partition_col = temp_column_name("range")
    offset_cols = {name: temp_column_name("lift") for name in values}
    partitioned = scratch.write(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )

    offset_window = Window.orderBy(partition_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = partitioned.groupBy(partition_col).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = sums.select(
        partition_col,
        *(
            F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(
                offset_cols[name]
            )
            for name in values
        ),
    )

    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(offset_cols[name]) + F.sum(values[name]).over(running_window)
        for name in values
    }
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = partitioned.repartitionById(n_partitions, partition_col).join(
        F.broadcast(offsets), partition_col
    )
    return joined.withColumns(totals).drop(partition_col, *offset_cols.values())
