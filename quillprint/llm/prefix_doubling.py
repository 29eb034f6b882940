"""Distributed prefix doubling, which ranks the suffixes of many byte strings by their prefixes.

After each step, two positions have the same rank if and only if their suffixes share the first
``width`` bytes. The next step pairs each rank with the rank ``offset`` bytes later, sorts the pairs
across the cluster, and assigns a new rank to each run of equal pairs. A position in a run of length
one is unique and is excluded from later steps.

A run is a suffix array interval. Finding repeats requires the intervals but not their order, so a
run's rank is its minimum position. This avoids global numbering, and ranks within a repeated
passage are consecutive, so they compress well between steps.

Positions are stored in blocks. Each block deduplicates its pairs before the shuffle, which limits
skew: a passage found in a third of all documents adds only one pair per block to each of its runs.

Pairs are sorted by hash, then by rank. Spark shuffles and sorts them by bucket (a hash range), and
each task sorts within its buckets. A block's pairs for one bucket are packed into a single request
row, because Spark's per-row overhead is many times the cost of sorting a pair.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.llm.support.arrays import (
    extend_hash,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    runs,
)
from quillprint.llm.support.frames import total
from quillprint.llm.support.scratch import ScratchSpace, configured
from quillprint.llm.support.texts import ddl_to_arrow_schema, as_bytes, slice_batches
from quillprint.runtime.parallel import get_parallelism

BLOCK_BYTES = 1 << 19
TASK_BYTES = 1 << 22

# Minimum number of pairs to sort and rerank at a time. Buckets are never split across chunks.
CHUNK_PAIRS = 1 << 17
_BUCKETS_PER_TASK = 4

# Limit the Arrow batch size so that a task does not receive all of its requests at once.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

# The initial rank is a 7-byte prefix read as an integer, leaving the sign bit for ``_FINISHED``.
_INITIAL_PREFIX_BYTES = 7
_FINISHED = -1

# A global position packs the partition id, the block index and the offset within the block.
_POSITION_BITS = 24
_BLOCK_BITS = 12

_BLOCK_SCHEMA = (
    "block long, state binary, "
    "text_id array<long>, owner array<long>, start array<long>, length array<long>"
)
# A block indexes its distinct pairs in sorted order. A request has ``count`` pairs from ``first``.
_REQUEST_SCHEMA = "bucket int, block long, first int, count int, pairs binary"
_RESPONSE_SCHEMA = "block long, answers binary"
_RESPONSE_DTYPE = np.dtype([("number", "<i4"), ("smallest", "<i8")])
_SPAN_SCHEMA = "text_id long, start long, end long"


def find_repeated_spans(
    segments: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Find every substring of ``length`` bytes that also occurs under a smaller ``owner``.

    ``segments`` is a table in ``scratch`` with columns ``text_id, owner, start, data, anchor``, and
    is dropped by this function. ``data`` holds a text's bytes from offset ``start``. Segments with
    the same ``anchor`` are co-located, which saves work when they are similar. Returns
    ``text_id, start, end`` spans, which may overlap.
    """
    n_positions = total(segments, F.octet_length("data"))
    n_tasks = max(
        get_parallelism(segments.sparkSession), math.ceil(n_positions / TASK_BYTES)
    )
    blocks = scratch.write(_pack_segments(segments, n_tasks))
    scratch.drop(segments)

    width = min(_INITIAL_PREFIX_BYTES, length)
    with configured(blocks.sparkSession, _SMALL_BATCH_CONF):
        while 2 * width < length and not blocks.isEmpty():
            step = _DoublingStep(width, offset=width, named_by="position")
            reranked = scratch.write(
                step.run(blocks, n_tasks, _RankPairs.rerank, _BLOCK_SCHEMA)
            )
            scratch.drop(blocks)
            blocks, width = reranked, 2 * width
        last_step = _DoublingStep(width, offset=length - width, named_by="owner")
        return scratch.write(
            last_step.run(blocks, n_tasks, _RankPairs.later_occurrences, _SPAN_SCHEMA)
        )


def _pack_segments(segments: DataFrame, n_tasks: int) -> DataFrame:
    """Concatenate segments into blocks, with one padding byte after each segment."""
    schema = ddl_to_arrow_schema(_BLOCK_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << _BLOCK_BITS
        for index, batch in enumerate(slice_batches(batches, "data", BLOCK_BYTES)):
            if index >> _BLOCK_BITS:
                raise OverflowError(
                    "A task holds more blocks than positions can tell apart."
                )
            data = batch["data"].to_pylist()
            metadata = [
                [batch[name].to_numpy()] for name in ("text_id", "owner", "start")
            ]
            columns = [
                [base_id + index],
                [b"\0".join(data) + b"\0"],
                *metadata,
                [[*map(len, data)]],
            ]
            yield pa.record_batch(columns, schema)

    sort_keys = ("anchor", "text_id", "start")
    partitioned = segments.repartitionByRange(n_tasks, *sort_keys)
    return partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        pack_partition, _BLOCK_SCHEMA
    )


@dataclass(frozen=True)
class _DoublingStep:
    """One distributed sort of rank pairs, labelling each with the minimum ``named_by`` in its run."""

    width: int
    offset: int
    named_by: str

    def run(
        self, blocks: DataFrame, n_tasks: int, finalize: Callable, result_ddl: str
    ) -> DataFrame:
        """Sort the pairs, then call ``finalize`` on each block with its cross-block runs resolved."""
        schema = ddl_to_arrow_schema(result_ddl)
        request_schema = ddl_to_arrow_schema(_REQUEST_SCHEMA)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_struct_array():
                    columns = _RankPairs(block, self).parcels(
                        n_tasks * _BUCKETS_PER_TASK
                    )
                    yield pa.record_batch(columns, request_schema)

        def apply_responses(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            pairs = _RankPairs(block.to_struct_array()[0], self)
            updates = _from_binary(block_responses["answers"], _RESPONSE_DTYPE)
            min_labels = pairs.names + self.base(block["block"][0].as_py())
            min_labels[updates["number"]] = updates["smallest"]
            return pa.table(
                finalize(pairs, min_labels, updates["number"]), schema=schema
            )

        partitioned = blocks.repartition(n_tasks, "block")
        requests = partitioned.mapInArrow(build_requests, _REQUEST_SCHEMA)
        sorted_requests = requests.repartitionById(
            n_tasks, "bucket"
        ).sortWithinPartitions("bucket")
        responses = sorted_requests.mapInArrow(
            self._answer, _RESPONSE_SCHEMA
        ).repartition(n_tasks, "block")
        grouped_blocks = partitioned.groupBy("block")
        grouped_responses = responses.groupBy("block")
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            apply_responses, result_ddl
        )

    @property
    def record(self) -> np.dtype:
        """The dtype of a serialized pair. ``name`` is its label, relative to the block's ``base``."""
        label_dtype = "<i4" if self.named_by == "position" else "<i8"
        return np.dtype([("rank", "<i8"), ("next_rank", "<i8"), ("name", label_dtype)])

    def base(self, block: int | np.ndarray) -> int | np.ndarray:
        return (
            block << _POSITION_BITS
            if self.named_by == "position"
            else np.zeros_like(block)
        )

    def _answer(
        self, sorted_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield, per block, the pairs that also occur in other blocks and their new ranks."""
        for requests in _rebatch_by_bucket(sorted_batches):
            blocks, first_indices, counts = (
                requests[x].to_numpy() for x in ("block", "first", "count")
            )
            pairs = _from_binary(requests["pairs"], self.record)
            offsets = lengths_to_offsets(counts)
            labels = pairs["name"] + np.repeat(self.base(blocks), counts)

            order, starts, lengths, _ = _sort_pairs(
                pairs["rank"].copy(), pairs["next_rank"].copy()
            )
            tied_runs = np.flatnonzero(lengths > 1)
            tied = order[concat_ranges(starts[tied_runs], lengths[tied_runs])]
            lengths = lengths[tied_runs]
            min_labels = np.minimum.reduceat(
                labels[tied], lengths_to_offsets(lengths)[:-1]
            )
            labels[tied] = np.repeat(min_labels, lengths)

            tied.sort()
            n_tied = np.diff(np.searchsorted(tied, offsets))
            pair_indices = tied + np.repeat(first_indices - offsets[:-1], n_tied)
            responses = _to_binary(
                [pair_indices, labels[tied]], _RESPONSE_DTYPE, n_tied[n_tied > 0]
            )
            yield pa.record_batch([blocks[n_tied > 0], responses], ["block", "answers"])


class _PairRuns(NamedTuple):
    """The sort ``order`` of the pairs, and the start, length and top 32 hash bits of each run."""

    order: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


def _sort_pairs(left: np.ndarray, right: np.ndarray) -> _PairRuns:
    """Group equal pairs into runs, preserving the input order within each run."""
    # Pack the index into the low bits of the hash so that a plain sort yields the permutation.
    n_bits = len(left).bit_length()
    hashes = extend_hash(left.view(np.uint64), right.view(np.uint64))
    hashes &= ~np.uint64((1 << n_bits) - 1)
    hashes |= np.arange(len(left), dtype=np.uint64)
    hashes.sort()
    order = hashes.view(np.int64) & ((1 << n_bits) - 1)
    hashes >>= np.uint64(n_bits)

    is_run_start = run_start_mask(left.take(order), right.take(order))
    if len(collisions := np.unique(hashes[is_run_start & ~run_start_mask(hashes)])):
        low, high = (
            np.searchsorted(hashes, collisions, side) for side in ("left", "right")
        )
        colliding = concat_ranges(low, high - low)
        indices = order[colliding]
        order[colliding] = indices = indices[
            np.lexsort((right[indices], left[indices], hashes[colliding]))
        ]
        is_run_start[colliding] = run_start_mask(left[indices], right[indices])
    starts = np.flatnonzero(is_run_start)
    top_bits = hashes.take(starts) >> np.uint64(32 - n_bits)
    return _PairRuns(
        order, starts, np.diff(starts, append=len(left)), top_bits.view(np.int64)
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine sorted requests into chunks without splitting a bucket."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for bucket_slice in map(batch.slice, *runs(batch["bucket"].to_numpy())):
            if (
                n_buffered >= CHUNK_PAIRS
                and bucket_slice["bucket"][0] != buffer[-1]["bucket"][0]
            ):
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
            buffer.append(bucket_slice)
            n_buffered += bucket_slice["count"].to_numpy().sum()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _to_binary(
    fields: list[np.ndarray], dtype: np.dtype, counts: np.ndarray
) -> pa.BinaryArray:
    """Serialize ``fields`` as records, packing ``counts[i]`` of them into the i-th binary value."""
    data = np.rec.fromarrays(fields, dtype).view(np.uint8)
    offsets = pa.array(
        lengths_to_offsets(counts) * dtype.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(data)]
    )


def _from_binary(values: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(as_bytes(values)), dtype)


class _RankPairs:
    """The sorted rank pairs of one block at one step. ``names`` holds each run's minimum label."""

    def __init__(self, block: pa.StructScalar, step: _DoublingStep):
        self.block, self.step = block, step
        self.lengths = self._labels("length")
        self.offsets = lengths_to_offsets(self.lengths + 1)

        self.ranks = ranks = self._ranks()
        is_active = ranks != _FINISHED
        positions = np.flatnonzero(
            is_active[: len(ranks) - step.offset] & is_active[step.offset :]
        )
        self.runs = _sort_pairs(
            ranks.take(positions), ranks[step.offset :].take(positions)
        )
        self.places = positions.take(self.runs.order)
        self.names = self.first_places = self.places.take(self.runs.starts)
        if step.named_by == "owner":
            self.owners = np.repeat(self._labels("owner"), self.lengths + 1).take(
                self.places
            )
            self.names = np.minimum.reduceat(self.owners, self.runs.starts)

    def parcels(self, n_buckets: int) -> list:
        """Return the distinct pairs as request columns, with one row per non-empty bucket."""
        buckets = self.runs.hashes * n_buckets >> 32
        first_indices, counts = runs(buckets)
        rank_columns = (
            self.ranks[offset:].take(self.first_places)
            for offset in (0, self.step.offset)
        )
        pairs = _to_binary([*rank_columns, self.names], self.step.record, counts)
        blocks = np.full(len(first_indices), self.block["block"].as_py())
        return [buckets[first_indices], blocks, first_indices, counts, pairs]

    def rerank(self, new_ranks: np.ndarray, cross_block_runs: np.ndarray) -> list:
        """Return the block with updated ranks, or no rows if all of its positions are unique."""
        is_tied = self.runs.lengths > 1
        is_tied[cross_block_runs] = True
        ranks = np.full(self.offsets[-1], _FINISHED)
        ranks[self.places] = np.repeat(
            np.where(is_tied, new_ranks, _FINISHED), self.runs.lengths
        )
        state = zstandard.compress(np.diff(ranks, prepend=0).tobytes(), level=1)
        metadata = map(self._labels, ("text_id", "owner", "start", "length"))
        row = [self.block["block"].as_py(), state, *metadata]
        return [[value] if is_tied.any() else [] for value in row]

    def later_occurrences(self, min_owners: np.ndarray, _: np.ndarray) -> list:
        """Return the spans of substrings that also occur under a smaller owner."""
        is_duplicate = np.zeros(self.offsets[-1], bool)
        is_duplicate[self.places] = (
            np.repeat(min_owners, self.runs.lengths) < self.owners
        )
        positions = np.flatnonzero(is_duplicate)
        run_starts, run_lengths = runs(positions - np.arange(len(positions)))
        segments = np.searchsorted(self.offsets, positions[run_starts], "right") - 1
        starts = (
            self._labels("start")[segments]
            + positions[run_starts]
            - self.offsets[segments]
        )
        ends = starts + run_lengths - 1 + self.step.width + self.step.offset
        return [self._labels("text_id")[segments], starts, ends]

    def _labels(self, name: str) -> np.ndarray:
        return self.block[name].values.to_numpy()

    def _ranks(self) -> np.ndarray:
        """Decode ranks from the block state: raw bytes in the first step, compressed ranks later."""
        state = self.block["state"].as_py()
        width = self.step.width
        if width > _INITIAL_PREFIX_BYTES:
            return np.cumsum(np.frombuffer(zstandard.decompress(state), np.int64))
        words = np.ndarray(len(state), "<i8", state + bytes(8), strides=(1,))
        ranks = words & ((1 << 8 * width) - 1)
        ranks[
            concat_ranges(self.offsets[1:] - width, np.full(len(self.lengths), width))
        ] = _FINISHED
        return ranks
