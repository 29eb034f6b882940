"""Size checks that guard every broadcast and collect."""

from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_SETTING = "spark.quillprint.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20

# Model parameter size during training depends on the vocabulary cap, not on the corpus size.
MAX_PARAMETER_BYTES = 900 << 20

_WORD_BYTES = 8


class TableSize(NamedTuple):
    rows: int
    bytes: int


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a lookup table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def measure_table_size(df: DataFrame) -> TableSize:
    """Return the row count and uncompressed size in bytes of ``df``."""
    row_bytes = sum(
        _value_size_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    [(n_rows, size_bytes)] = df.agg(F.count("*"), F.sum(row_bytes)).collect()
    return TableSize(n_rows, size_bytes or 0)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits within the broadcast threshold."""
    return measure_table_size(df).bytes <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, and a sort-merge join otherwise."""
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows:,} {description}, but there are more."
        )
    return rows


def check_parameter_bytes(size_bytes: int) -> None:
    """Fail fast if a model's parameters would be too large to broadcast."""
    if size_bytes > MAX_PARAMETER_BYTES:
        raise ValueError(
            f"The model would take {size_bytes >> 20:,} MiB, over the limit of "
            f"{MAX_PARAMETER_BYTES >> 20:,} MiB. Use fewer terms, components or tree levels."
        )


def broadcast_parameters(spark: SparkSession, *arrays: np.ndarray) -> Broadcast:
    """Broadcast a model's parameter arrays as a tuple after checking their total size."""
    check_parameter_bytes(sum(array.nbytes for array in arrays))
    return spark.sparkContext.broadcast(arrays)


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    fixed_bytes = F.lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _value_size_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            _value_size_bytes(value[field.name], field.dataType) for field in data_type
        )
    else:
        return fixed_bytes
    return fixed_bytes + F.coalesce(content_bytes, F.lit(0))
