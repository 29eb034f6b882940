"""Dense matrices with one row per term, distributed across the executors in blocks.

Term ``t`` is row ``t // n`` of block ``t % n``, which spreads frequent terms evenly over blocks.
Block ``i`` is in partition ``i``, so matrices with the same layout are combined without a shuffle.
"""

from __future__ import annotations

import math
import weakref
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter, matmul, mul, sub

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from quillprint.runtime import filesystem
from quillprint.runtime.parallel import get_parallelism
from quillprint.runtime.workspace import get_shared_folder

# Parameters with at least this many values stay on the executors during training.
BLOCKED_VALUES = 1 << 20

# A trained model up to this size is broadcast to avoid shuffling the passages.
BROADCAST_MODEL_BYTES = 48 << 20

# Target values per block. A task holds one block of each matrix that it combines.
_BLOCK_VALUES = 1 << 20

# Dense values compress poorly, and every pass rereads the cached blocks.
_UNCOMPRESSED = StorageLevel(
    useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
)


def zip_partitions(rdds: Sequence[RDD]) -> RDD:
    """Concatenate the corresponding partitions of co-partitioned RDDs."""
    combined = rdds[0].context.union(list(rdds))
    if combined.getNumPartitions() != rdds[0].getNumPartitions():
        raise ValueError("The tables are not partitioned alike.")
    return combined


class BlockLayout:
    """Defines how terms are partitioned into blocks, and owns the checkpoints of its matrices."""

    def __init__(
        self, spark: SparkSession, n_terms: int, width: int, min_blocks: int = 1
    ):
        self.spark = spark
        self.n_terms = n_terms
        target_blocks = max(n_terms * width / _BLOCK_VALUES, min_blocks)
        self.n_blocks = min(
            math.ceil(target_blocks / get_parallelism(spark)) * get_parallelism(spark),
            n_terms,
        )
        self._checkpoints: list[tuple[weakref.ref, RDD]] = []

    def gather(
        self, chunks: RDD, assemble: Callable[[int, list], object]
    ) -> TermBlocks:
        """Build each block from its ``(block_id, (sender, chunk))`` entries, sorted by sender."""
        return TermBlocks.of(self, self.assembled(chunks, assemble))

    def assembled(self, chunks: RDD, assemble: Callable[[int, list], object]) -> RDD:
        """Like ``gather``, but return an RDD of ``(block_id, block)`` pairs."""

        def assemble_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
            if sorted_entries := sorted(entries, key=lambda entry: entry[1][0]):
                block_id = sorted_entries[0][0]
                yield block_id, assemble(
                    block_id, [chunk for _, (_, chunk) in sorted_entries]
                )

        return chunks.partitionBy(self.n_blocks).mapPartitions(
            assemble_partition, preservesPartitioning=True
        )

    def deal(self, by_term: np.ndarray) -> TermBlocks:
        """Distribute a local array with one entry per term across the blocks."""
        n = self.n_blocks
        chunks = self.spark.sparkContext.parallelize(
            [(i, (0, by_term[i::n])) for i in range(n)], 1
        )
        return kept(self.gather(chunks, lambda _, block_chunks: block_chunks[0]))

    def checkpoint(self, pairs: TermBlocks) -> tuple[TermBlocks, list]:
        """Checkpoint blocks of ``(rows, stats)``; return the matrix and the collected stats."""
        self.sweep()
        get_shared_folder(self.spark)
        rdd = pairs.rdd().persist(_UNCOMPRESSED)
        rdd.checkpoint()
        stats = rdd.map(lambda entry: entry[1][1]).collect()
        checkpointed = TermBlocks.of(self, rdd)
        self._checkpoints.append((weakref.ref(checkpointed.sources[rdd.id()]), rdd))
        return map_blocks(itemgetter(0), checkpointed), stats

    def sweep(self) -> None:
        """Unpersist and delete this layout's checkpoints that no matrix references any more."""
        checkpoints, self._checkpoints = self._checkpoints, []
        for source_ref, rdd in checkpoints:
            if source_ref() is None:
                rdd.unpersist()
                fs, checkpoint_path = filesystem.resolve_path(
                    self.spark, rdd.getCheckpointFile()
                )
                fs.delete(checkpoint_path, True)
            else:
                self._checkpoints.append((source_ref, rdd))


class _BlockSource:
    """An RDD of ``(block_id, block)`` pairs, kept alive by the matrices derived from it."""

    def __init__(self, rdd: RDD):
        self.rdd = rdd


class TermBlocks:
    """A lazily evaluated matrix whose blocks ``compute`` derives from those of its ``sources``."""

    # Make NumPy defer ``array * blocks`` to this class.
    __array_ufunc__ = None

    def __init__(
        self, layout: BlockLayout, sources: dict[int, _BlockSource], compute: Callable
    ):
        self.layout = layout
        self.sources = sources
        self.compute = compute

    @classmethod
    def of(cls, layout: BlockLayout, rdd: RDD) -> TermBlocks:
        return cls(layout, {rdd.id(): _BlockSource(rdd)}, itemgetter(rdd.id()))

    def rdd(self) -> RDD:
        """Return an RDD of ``(block_id, block)`` pairs."""
        source_ids = list(self.sources)
        compute = self.compute

        def compute_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
            if pairs := list(entries):
                blocks = {
                    source_id: block
                    for source_id, (_, block) in zip(source_ids, pairs, strict=True)
                }
                yield pairs[0][0], compute(blocks)

        zipped = zip_partitions([source.rdd for source in self.sources.values()])
        return zipped.mapPartitions(compute_partition, preservesPartitioning=True)

    def to_numpy(self) -> np.ndarray:
        """Collect the matrix one block at a time, so that the driver holds only one copy."""
        matrix = None
        for block_id, block in self.rdd().toLocalIterator(prefetchPartitions=True):
            if matrix is None:
                matrix = np.empty((self.layout.n_terms, *block.shape[1:]), block.dtype)
            matrix[block_id :: self.layout.n_blocks] = block
        return matrix

    def astype(self, kind: type) -> TermBlocks:
        return map_blocks(lambda block: block.astype(kind, copy=False), self)

    def __matmul__(self, other: np.ndarray) -> TermBlocks:
        return map_blocks(matmul, self, other)

    def __mul__(self, other: TermParameters) -> TermBlocks:
        return map_blocks(mul, self, other)

    __rmul__ = __mul__

    def __sub__(self, other: TermParameters) -> TermBlocks:
        return map_blocks(sub, self, other)


# The functions below treat a plain array as a single-block matrix.
TermParameters = np.ndarray | TermBlocks


def map_blocks(func: Callable, *operands: object) -> TermParameters:
    """Apply ``func`` to corresponding blocks. Other operands are passed as is to every call."""
    matrices = [operand for operand in operands if isinstance(operand, TermBlocks)]
    if not matrices:
        return func(*operands)
    getters = [
        x.compute if isinstance(x, TermBlocks) else (lambda _, x=x: x) for x in operands
    ]
    sources = {
        source_id: source
        for matrix in matrices
        for source_id, source in matrix.sources.items()
    }
    return TermBlocks(
        matrices[0].layout,
        sources,
        lambda blocks: func(*(getter(blocks) for getter in getters)),
    )


def collect_per_block(func: Callable, *operands: object) -> list:
    """Apply ``func`` to each block and collect the results, which should be small."""
    results = map_blocks(func, *operands)
    return (
        results.rdd().values().collect()
        if isinstance(results, TermBlocks)
        else [results]
    )


def sum_over_blocks(func: Callable, *operands: object) -> np.ndarray:
    """Sum the per-block results of ``func`` in block order, and collect only the total."""
    results = map_blocks(func, *operands)
    if not isinstance(results, TermBlocks):
        return results
    single_partition = results.rdd().repartition(1).glom()
    return single_partition.map(
        lambda pairs: sum(x for _, x in sorted(pairs))
    ).collect()[0]


def kept(matrix: TermParameters) -> TermParameters:
    """Checkpoint ``matrix`` eagerly, truncating its lineage so that its sources can be released."""
    if not isinstance(matrix, TermBlocks):
        return matrix
    return matrix.layout.checkpoint(map_blocks(lambda block: (block, None), matrix))[0]


def needs_blocks(n_terms: int, width: int) -> bool:
    """Return whether the parameters are too large to collect and broadcast every training pass."""
    return n_terms * width >= BLOCKED_VALUES


def can_broadcast(model_bytes: int) -> bool:
    """Return whether a trained model is small enough to collect and broadcast once."""
    return model_bytes <= BROADCAST_MODEL_BYTES


def interleave_blocks(blocks: Sequence[np.ndarray]) -> np.ndarray:
    """Merge the rows of all blocks into one array in term order."""
    matrix = np.empty((sum(map(len, blocks)), *blocks[0].shape[1:]), blocks[0].dtype)
    for block_id, block in enumerate(blocks):
        matrix[block_id :: len(blocks)] = block
    return matrix
