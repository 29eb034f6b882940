"""The passage-by-term matrix ``X`` and the distributed matrix product used in training.

A regression gradient and a covariance product both have the form ``X' F``, where each passage's
row of ``F`` depends only on that passage and on the model. Each task computes a partial sum, and
the partial sums are tree-aggregated by term range. Each task multiplies a bounded number of cells
or merges a bounded number of partial sums, so a larger corpus means more tasks, not longer ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.functions.arrays import l2_norm
from quillprint.functions.sparse import SparseRows
from quillprint.operators.vocabulary import explode_vectors
from quillprint.runtime.parallel import Batches, get_parallelism
from quillprint.runtime.sizing import get_broadcast_threshold, broadcast_parameters

# Takes a batch and the model's arrays. Returns the batch's vectors, their rows of ``F``, and any
# additional statistics to sum over all passages.
RowFactors = Callable[..., tuple[SparseRows, np.ndarray, np.ndarray]]

# Coalesce partitions into tasks of up to this many cells, as each task emits a full partial sum.
TASK_CELLS = 32_000_000

# Maximum number of partial sums that one task merges for a term range.
FAN_IN = 256

_TASKS_PER_CORE = 2
_BLOCK_VALUES = 1 << 16
_BLOCK_SCHEMA = "block long, terms binary, sums binary"
_TOTALS_BLOCK = -1


class TermMatrix:
    """A cached DataFrame with a ``vector`` column.

    ``typical_length`` is the geometric mean of the rows' L2 norms, which is robust to a few very
    long passages.
    """

    def __init__(self, vectors: DataFrame, n_terms: int):
        self.vectors = vectors
        self.n_terms = n_terms
        [(self.n_rows, self.n_cells, self.typical_length)] = vectors.agg(
            F.count("*"),
            F.coalesce(F.sum(F.size("vector.values")), F.lit(0)),
            F.coalesce(
                F.exp(F.avg(F.log(l2_norm(F.col("vector.values"))))), F.lit(1.0)
            ),
        ).collect()
        target_tasks = max(
            _TASKS_PER_CORE * get_parallelism(vectors.sparkSession),
            self.n_cells // TASK_CELLS + 1,
        )
        self.n_tasks = min(vectors.rdd.getNumPartitions(), target_tasks)

    def term_moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's sum and sum of squares."""
        value = F.col("value").cast("double")
        by_term = explode_vectors(self.vectors).groupBy("term_index")
        moments = by_term.agg(F.sum(value), F.sum(value * value)).toArrow()
        terms, *totals = (column.to_numpy() for column in moments.columns)
        sums, sums_of_squares = (
            np.bincount(terms, total, self.n_terms) for total in totals
        )
        return sums, sums_of_squares

    def transposed_product(
        self, row_factors: RowFactors, width: int, *model: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``X' F``, one row per term, and the summed additional statistics, in one pass."""
        spark = self.vectors.sparkSession
        shape = (self.n_terms, width)
        broadcast_model = broadcast_parameters(spark, *model)

        def compute_partials(batches: Batches) -> Batches:
            acc = _TermAccumulator(shape)
            for batch in batches:
                rows, factors, stats = row_factors(batch, *broadcast_model.value)
                terms, columns = rows.transposed()
                acc.add(terms, columns.dot(factors))
                acc.add_totals(stats)
            return acc.blocks()

        def merge_partials(batches: Batches) -> Batches:
            return _TermAccumulator(shape).absorb(batches).blocks()

        partials = self.vectors.coalesce(max(self.n_tasks, 1)).mapInArrow(
            compute_partials, _BLOCK_SCHEMA
        )
        # Collect unmerged partial sums only for a tiny corpus, since every pass repeats that cost.
        if self.n_cells * width * 8 > get_broadcast_threshold(spark):
            n_ranges = min(
                get_parallelism(spark), math.ceil(self.n_terms * width / _BLOCK_VALUES)
            )
            n_partials = self.n_tasks
            partial_id = F.spark_partition_id()
            while n_partials > 1:
                n_partials = math.ceil(n_partials / FAN_IN)
                reducer_id = (
                    partial_id % n_partials * n_ranges + F.pmod("block", n_ranges)
                ).cast("int")
                keyed = partials.withColumn("adder", reducer_id)
                shuffled = keyed.repartitionById(n_partials * n_ranges, "adder")
                partials = shuffled.drop("adder").mapInArrow(
                    merge_partials, _BLOCK_SCHEMA
                )
                partial_id = F.floor(F.spark_partition_id() / n_ranges)
        try:
            result = _TermAccumulator(shape).absorb(partials.toArrow().to_batches())
        finally:
            broadcast_model.destroy()
        return result.matrix, result.totals


class _TermAccumulator:
    """Running sums per term, serialized as blocks that contain only the updated terms."""

    def __init__(self, shape: tuple[int, int]):
        self.matrix = np.zeros(shape)
        self.touched = np.zeros(shape[0], bool)
        self.totals = None

    def add(self, terms: np.ndarray, sums: np.ndarray) -> None:
        self.matrix[terms] += sums
        self.touched[terms] = True

    def add_totals(self, stats: np.ndarray) -> None:
        self.totals = (
            stats.astype(np.float64) if self.totals is None else self.totals + stats
        )

    def absorb(self, batches: Iterable[pa.RecordBatch]) -> _TermAccumulator:
        for batch in batches:
            for block, terms, sums in zip(*batch.columns):
                if block.as_py() == _TOTALS_BLOCK:
                    self.add_totals(np.frombuffer(sums.as_buffer(), np.float64))
                else:
                    term_indices = np.frombuffer(terms.as_buffer(), np.int64)
                    values = np.frombuffer(sums.as_buffer(), np.float64)
                    self.add(term_indices, values.reshape(len(term_indices), -1))
        return self

    def blocks(self) -> Batches:
        if self.totals is not None:
            yield _to_block_batch(_TOTALS_BLOCK, np.empty(0), self.totals)
        block_size = 1 + _BLOCK_VALUES // self.matrix.shape[1]
        for start in range(0, len(self.matrix), block_size):
            terms = start + np.flatnonzero(self.touched[start : start + block_size])
            if len(terms):
                yield _to_block_batch(start // block_size, terms, self.matrix[terms])


def _to_block_batch(block: int, terms: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"block": [block], "terms": [terms.tobytes()], "sums": [sums.tobytes()]}
    )
