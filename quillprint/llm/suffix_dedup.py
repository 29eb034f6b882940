"""Exact substring deduplication, which removes passages that occur in an earlier document.

Suffixes are ranked by prefix doubling. Two optimizations keep the sorts small without missing any
match: identical texts are ranked only once, and a suffix is skipped if no other text has its
minimizer (the minimum hash over the k-grams of its prefix), which guarantees that it is unique.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillprint.llm.prefix_doubling import find_repeated_spans
from quillprint.llm.support.arrays import lengths_to_offsets, run_start_mask
from quillprint.llm.support.copies import join_to_documents, distinct_texts, id_sort_key
from quillprint.llm.support.frames import temp_column_name, total
from quillprint.llm.support.scratch import ScratchSpace, keep
from quillprint.llm.support.sieve import SharedKeyFinder
from quillprint.llm.support.texts import (
    Columns,
    ddl_to_arrow_schema,
    as_bytes,
    flatten_bytes,
    slice_batches,
    with_computed_columns,
)

# Number of substrings hashed at a time, which is also the maximum per segment.
CHUNK = 1 << 15

# Base of the polynomial k-gram hash. A collision only causes a few extra suffixes to be ranked.
_HASH_BASE = 0xBF58476D1CE4E5B9

_SEGMENT_SCHEMA = "text_id long, owner long, start long, data binary, anchor long"
_RESULT_SCHEMA = (
    "removed array<struct<start: long, end: long>>, kept_bytes binary, kept_text string"
)


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Substrings are matched against the original input and never span documents. Adds three columns:

    - ``removed``: the maximal spans of removed bytes, as end-exclusive offsets into the UTF-8 text.
    - ``kept_bytes``: the remaining bytes, concatenated.
    - ``kept_text``: the remaining bytes as text, dropping partial characters at span boundaries.

    Nothing is removed from texts that are null, empty or shorter than ``min_bytes``. Rows with the
    same ``doc_id``, including duplicate rows, are not deduplicated against each other. Null ids
    sort last.
    """
    if not 1 <= min_bytes <= 1 << 20:
        raise ValueError("min_bytes must be between 1 and 1,048,576.")
    with ScratchSpace(docs.sparkSession) as scratch:
        texts = scratch.write(
            distinct_texts(docs.filter(F.octet_length("text") >= min_bytes))
        )
        text_metadata = scratch.write(
            texts.select("text_id", "digest", "first_id", "n_copies")
        )
        segments = _write_candidate_segments(texts, min_bytes, scratch)
        scratch.drop(texts)

        spans = find_repeated_spans(segments, min_bytes, scratch).groupBy("text_id")
        text_spans = spans.agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        )
        matches = text_metadata.join(text_spans.hint("merge"), "text_id", "left")
        matches = keep(
            matches.filter(F.col("spans").isNotNull() | (F.col("n_copies") > 1))
        )
    return _remove_document_spans(docs, matches)


class _MinimizerRuns(NamedTuple):
    """Runs of substrings sharing a minimizer: text index, hash, start offset and run length."""

    owners: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def _minimizer_window_size(length: int) -> int:
    """Return the number of overlapping k-grams from which a substring's minimizer is chosen."""
    return length // 5 + 1


def _find_minimizers(texts: list[bytes], length: int) -> _MinimizerRuns:
    """Find the minimizer of every ``length``-byte substring. Texts must be at least that long."""
    data, sizes = flatten_bytes(texts)
    offsets = lengths_to_offsets(sizes)
    limits = offsets[1:] - length + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[limits] = True

    positions, hashes = [], []
    for start in range(0, limits[-1], CHUNK):
        min_hashes = _sliding_min_hashes(
            data[start : start + CHUNK + length - 1].tobytes(), length
        )
        run_starts = np.flatnonzero(
            run_start_mask(min_hashes) | is_boundary[start : start + len(min_hashes)]
        )
        positions.append(start + run_starts)
        hashes.append(min_hashes[run_starts])
    positions = np.concatenate(positions)
    hashes = np.concatenate(hashes)

    text_indices = np.searchsorted(offsets, positions, "right") - 1
    columns = (
        text_indices,
        hashes,
        positions - offsets[text_indices],
        np.diff(positions, append=limits[-1]),
    )
    within_text = positions < limits[text_indices]
    return _MinimizerRuns(*(column[within_text] for column in columns))


def _sliding_min_hashes(data: bytes, length: int) -> np.ndarray:
    window_size = _minimizer_window_size(length)
    kgram_bytes = length - window_size + 1
    seed_bytes = min(8, kgram_bytes)
    words = np.ndarray(len(data) - seed_bytes + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = words & np.uint64((1 << 8 * seed_bytes) - 1)
    hashes *= np.uint64(_HASH_BASE)
    hashes ^= hashes >> np.uint64(29)
    for offset in _doubling_offsets(seed_bytes, kgram_bytes):
        shifted = hashes[:-offset] * np.uint64(pow(_HASH_BASE, offset, 1 << 64))
        hashes = np.add(shifted, hashes[offset:], shifted)
    for offset in _doubling_offsets(1, window_size):
        hashes = np.minimum(hashes[:-offset], hashes[offset:])
    return hashes


def _doubling_offsets(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _write_candidate_segments(
    texts: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Write the text segments in which every substring's minimizer also occurs in another text."""
    n_minimizers = 2 * total(texts, "n_bytes") / (_minimizer_window_size(length) + 1)
    key_finder = SharedKeyFinder.sized_for(texts.sparkSession, n_minimizers)
    schema = ddl_to_arrow_schema(_SEGMENT_SCHEMA)

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data = as_bytes(batch["text"])
            minimizers = _find_minimizers(data, length)
            is_shared = np.asarray(
                pc.is_in(key_finder.keys(minimizers.hashes), batch["shared"].flatten())
            )
            text_indices, hashes, starts, counts = (
                column[is_shared] for column in minimizers
            )

            n_skipped = starts - lengths_to_offsets(counts)[:-1]
            first_runs = np.flatnonzero(
                run_start_mask(text_indices, n_skipped, starts // CHUNK)
            )
            text_indices, starts = text_indices[first_runs], starts[first_runs]
            ends = starts + np.add.reduceat(counts, first_runs) + length - 1
            segment_data = [
                data[i][a:b] for i, a, b in zip(text_indices, starts, ends, strict=True)
            ]
            anchors = np.minimum.reduceat(hashes, first_runs).view(np.int64)
            metadata = [batch[name].take(text_indices) for name in ("text_id", "owner")]
            yield pa.record_batch([*metadata, starts, segment_data, anchors], schema)

    shared_keys = key_finder.shared_keys(
        texts, lambda batch: _find_minimizers(as_bytes(batch), length)[:2]
    )
    shared_keys = scratch.write(
        shared_keys.filter(F.col("n_shared") > 0).select("text_id", "shared")
    )
    texts_with_owner = texts.select(
        "text_id", id_sort_key("first_id").alias("owner"), "text"
    )
    candidates = texts_with_owner.join(shared_keys.hint("merge"), "text_id")
    segments = scratch.write(candidates.mapInArrow(extract_segments, _SEGMENT_SCHEMA))
    scratch.drop(shared_keys)
    return segments


def _remove_document_spans(docs: DataFrame, matches: DataFrame) -> DataFrame:
    spans_col = temp_column_name("spans")

    def select_spans(match: Column) -> dict[str, Column]:
        is_duplicate = match["first_id"] < id_sort_key("doc_id")
        full_span = F.array(
            F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("end"))
        )
        return {spans_col: F.when(is_duplicate, full_span).otherwise(match["spans"])}

    def remove_batch_spans(batch: pa.RecordBatch) -> Columns:
        rows = map(
            _remove_spans,
            as_bytes(batch["text"].fill_null("")),
            batch[spans_col].to_pylist(),
        )
        return [*map(list, zip(*rows, strict=True))]

    docs_with_spans = join_to_documents(docs, matches, select_spans)
    return with_computed_columns(
        docs_with_spans, remove_batch_spans, _RESULT_SCHEMA, "text"
    ).drop(spans_col)


def _remove_spans(
    text: bytes, spans: Iterable[dict] | None
) -> tuple[list[dict], bytes, str]:
    """Merge ``spans``, which must be sorted by start offset, and remove them from ``text``."""
    merged, kept_parts, cursor = [], [], 0
    for span in spans or ():
        if not merged or span["start"] > cursor:
            kept_parts.append(text[cursor : span["start"]])
            merged.append(span)
        cursor = merged[-1]["end"] = max(cursor, span["end"])
    kept_parts.append(text[cursor:])
    return (
        merged,
        b"".join(kept_parts),
        "".join(part.decode(errors="ignore") for part in kept_parts),
    )
