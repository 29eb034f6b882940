"""Products of the passage-term matrix with weights distributed as ``TermBlocks``.

Passages are split into partitions. Each block sends each partition only the weight rows for the
terms it uses, and receives that partition's partial sums for those terms. Both transfers are
shuffles, so the weights never pass through the driver, and each task streams its passages in
batches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from quillprint.functions.arranged import HybridSparseRows
from quillprint.functions.sparse import SparseRows, dense_to_arrow
from quillprint.models.term_blocks import (
    BlockLayout,
    TermBlocks,
    map_blocks,
    zip_partitions,
)
from quillprint.models.term_matrix import TASK_CELLS, RowFactors, TermMatrix
from quillprint.runtime.parallel import Batches, get_parallelism

# A partition's partial sums use float64 up to this size, and the weights' dtype above it.
_FULL_PRECISION_MAX_BYTES = 128 << 20


class BlockedTermMatrix:
    """Context manager that partitions a ``TermMatrix`` for weights of up to ``width`` columns."""

    def __init__(self, matrix: TermMatrix, width: int):
        vectors = matrix.vectors
        spark = matrix.vectors.sparkSession
        self.n_parts = math.ceil(
            (matrix.n_cells + 1) / TASK_CELLS / get_parallelism(spark)
        ) * get_parallelism(spark)
        # With one block per partition, a block's partial sums total at most one full weight matrix.
        self.layout = BlockLayout(spark, matrix.n_terms, width, self.n_parts)

        # Sort for reproducibility: shuffle order is nondeterministic and affects floating-point sums.
        repartitioned = vectors.repartition(self.n_parts).sortWithinPartitions(
            F.xxhash64(*vectors.columns)
        )
        batches = _to_packed_rdd(repartitioned).map(_unpack_hybrid_batch)
        keyed_batches = batches.mapPartitionsWithIndex(
            lambda i, partition: ((i, x) for x in partition)
        )
        self._parts = keyed_batches.partitionBy(self.n_parts).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        routes = _routes(
            self._parts, self.layout, lambda batch: batch["vector"].terms()
        )
        self._routes = routes.persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> BlockedTermMatrix:
        return self

    def __exit__(self, *_) -> None:
        self._parts.unpersist()
        self._routes.unpersist()
        self._routes.cleanShuffleDependencies()
        self.layout.sweep()

    def transposed_product(
        self,
        row_factors: RowFactors,
        width: int,
        weights: TermBlocks,
        *small_arrays: np.ndarray,
    ) -> tuple[TermBlocks, np.ndarray]:
        """Return ``X' F`` as checkpointed blocks, along with the summed auxiliary statistics."""
        with self.sums(row_factors, width, weights, *small_arrays, n_told=1) as sums:
            product, totals = self.layout.checkpoint(sums)
        return product, totals[0]

    def term_sums(
        self, row_weights: RowFactors
    ) -> tuple[TermBlocks, float, np.ndarray]:
        """Return checkpointed per-term weighted sums, their total, and the summed statistics."""
        n_terms = self.layout.n_terms
        n_blocks = self.layout.n_blocks

        def make_empty_block(routes: list[_BlockRoute]) -> np.ndarray:
            return np.empty((len(range(routes[0].block, n_terms, n_blocks)), 0))

        def with_total(
            block: tuple[np.ndarray, np.ndarray],
        ) -> tuple[np.ndarray, tuple]:
            sums, stats = block
            return sums.ravel(), (sums.sum(), stats)

        empty_weights = map_blocks(
            make_empty_block, TermBlocks.of(self.layout, self._routes)
        )
        with self.sums(
            lambda batch, _: row_weights(batch), 1, empty_weights
        ) as block_sums:
            sums, block_summaries = self.layout.checkpoint(
                map_blocks(with_total, block_sums)
            )
        totals, (stats, *_) = zip(*block_summaries)
        return sums, math.fsum(totals), stats

    @contextmanager
    def sums(
        self,
        row_factors: RowFactors,
        width: int,
        weights: TermBlocks,
        *small_arrays: np.ndarray,
        n_told: float = math.inf,
    ) -> Iterator[TermBlocks]:
        """Yield the blocks of ``X' F``, pairing the first ``n_told`` with the summed statistics.

        The remaining blocks are paired with 0. Shuffle files are deleted on exit, so checkpoint
        any result that must outlive the ``with`` block.
        """
        n_terms = self.layout.n_terms
        n_blocks = self.layout.n_blocks
        use_float64 = n_terms * width * 8 <= _FULL_PRECISION_MAX_BYTES

        def compute_partial_sums(
            local_weights: _PartitionWeights, batches: Iterator[dict]
        ) -> Iterator[tuple]:
            dtype = np.float64 if use_float64 else local_weights.values.dtype
            partial_sums = np.zeros((len(local_weights.values), width), dtype)
            totals = 0
            for batch in batches:
                batch["vector"] = batch["vector"].renumbered(local_weights.places)
                rows, factors, stats = row_factors(
                    batch, local_weights.values, *small_arrays
                )
                rows.add_transposed_product(factors, partial_sums)
                totals = totals + stats
            del local_weights.values
            for route in local_weights.routes:
                partial = (
                    route.rows,
                    partial_sums[route.places],
                    totals if route.block < n_told else 0,
                )
                yield route.block, (route.part, partial)

        def merge_partial_sums(
            block_id: int, partials: list[tuple]
        ) -> tuple[np.ndarray, np.ndarray]:
            merged = np.zeros((len(range(block_id, n_terms, n_blocks)), width))
            for rows, sums, _ in partials:
                merged[rows] += sums
            return merged.astype(sums.dtype, copy=False), sum(
                totals for *_, totals in partials
            )

        partials = _map_with_weights(
            self._parts, self.n_parts, self._routes, weights, compute_partial_sums
        )
        block_sums = self.layout.assembled(partials, merge_partial_sums)
        try:
            yield TermBlocks.of(self.layout, block_sums)
        finally:
            block_sums.cleanShuffleDependencies()


def with_product(
    vectors: DataFrame, weights: TermBlocks, intercepts: np.ndarray, output_col: str
) -> DataFrame:
    """Add ``output_col``, computed for each row as ``vector @ weights + intercepts``."""
    n_partitions = weights.layout.n_blocks

    def assign_round_robin(
        partition_id: int, batches: Iterator[bytes]
    ) -> Iterator[tuple[int, bytes]]:
        return (
            (i % n_partitions, batch)
            for i, batch in enumerate(batches, start=partition_id)
        )

    def multiply(
        local_weights: _PartitionWeights, batches: Iterator[bytes]
    ) -> Iterator[tuple[bytes]]:
        for batch in map(_unpack_batch, batches):
            rows = SparseRows.from_arrow(batch["vector"])
            rows.indices = local_weights.places[rows.indices]
            product = dense_to_arrow(rows.dot(local_weights.values) + intercepts)
            yield (_pack_batch(batch.append_column(output_col, product)),)

    def unpack(batches: Batches) -> Batches:
        return (
            _unpack_batch(packed.as_buffer())
            for batch in batches
            for packed in batch["batch"]
        )

    partitions = (
        _to_packed_rdd(vectors)
        .mapPartitionsWithIndex(assign_round_robin)
        .partitionBy(n_partitions)
    )
    routes = _routes(partitions, weights.layout, _unpack_term_indices)
    products = _map_with_weights(partitions, n_partitions, routes, weights, multiply)
    schema = StructType(list(vectors.schema)).add(output_col, ArrayType(DoubleType()))
    return vectors.sparkSession.createDataFrame(products, "batch binary").mapInArrow(
        unpack, schema
    )


class _BlockRoute(NamedTuple):
    """Routing entry from one weight block to one partition.

    ``rows`` are the block rows that the partition uses, and ``places`` are their local indices
    among the partition's ``n_used`` terms.
    """

    block: int
    part: int
    rows: np.ndarray
    places: np.ndarray
    n_used: int


class _PartitionWeights:
    """Weights for the terms used by one partition. ``places`` maps each term to its local row."""

    def __init__(self, weight_slices: Iterator[tuple], n_terms: int, n_blocks: int):
        self.routes = []
        self.places = np.zeros(n_terms, np.int32)
        for route, values in weight_slices:
            if not self.routes:
                self.values = np.empty((route.n_used, values.shape[1]), values.dtype)
            self.routes.append(route)
            self.values[route.places] = values
            self.places[route.block + n_blocks * route.rows] = route.places


def _routes(partitions: RDD, layout: BlockLayout, get_terms: Callable) -> RDD:
    """Build each block's routing table, covering partition 0 and every non-empty partition."""
    n_terms = layout.n_terms
    n_blocks = layout.n_blocks

    def build_partition_routes(
        partition_id: int, entries: Iterator[tuple]
    ) -> Iterator[tuple]:
        has_route = partition_id == 0
        is_used = np.zeros(n_terms, bool)
        for _, batch in entries:
            has_route = True
            is_used[get_terms(batch)] = True
        if not has_route:
            return
        local_indices = np.cumsum(is_used, dtype=np.int32) - 1
        for block_id in range(n_blocks):
            rows = np.flatnonzero(is_used[block_id::n_blocks]).astype(np.int32)
            route = _BlockRoute(
                block_id,
                partition_id,
                rows,
                local_indices[block_id::n_blocks][rows],
                local_indices[-1] + 1,
            )
            yield block_id, (partition_id, route)

    return layout.assembled(
        partitions.mapPartitionsWithIndex(build_partition_routes),
        lambda _, routes: routes,
    )


def _map_with_weights(
    partitions: RDD, n_partitions: int, routes: RDD, weights: TermBlocks, func: Callable
) -> RDD:
    """Call ``func`` with each partition's weight rows and batches. Only weights are shuffled."""
    n_terms = weights.layout.n_terms
    n_blocks = weights.layout.n_blocks

    def slice_block(
        block: np.ndarray, block_routes: list[_BlockRoute]
    ) -> Iterator[tuple]:
        return ((route.part, (route, block[route.rows])) for route in block_routes)

    def process_partition(entries: Iterator[tuple]) -> Iterator:
        values = (value for _, value in entries)
        local_weights = _PartitionWeights(islice(values, n_blocks), n_terms, n_blocks)
        return func(local_weights, values) if local_weights.routes else iter(())

    slices_by_block = map_blocks(
        slice_block, weights, TermBlocks.of(weights.layout, routes)
    ).rdd()
    weight_slices = slices_by_block.flatMap(lambda entry: entry[1]).partitionBy(
        n_partitions
    )
    return zip_partitions([weight_slices, partitions]).mapPartitions(process_partition)


def _unpack_hybrid_batch(packed: bytes) -> dict:
    batch = _unpack_batch(packed)
    rows = HybridSparseRows.of(SparseRows.from_arrow(batch["vector"]))
    return dict(zip(batch.schema.names, batch.columns), vector=rows)


def _unpack_term_indices(packed: bytes) -> np.ndarray:
    return SparseRows.from_arrow(_unpack_batch(packed)["vector"]).indices


def _to_packed_rdd(df: DataFrame) -> RDD:
    def pack(batches: Batches) -> Batches:
        return (pa.record_batch({"batch": [_pack_batch(batch)]}) for batch in batches)

    return df.mapInArrow(pack, "batch binary").rdd.map(lambda row: row.batch)


def _pack_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack_batch(packed: bytes | pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()
