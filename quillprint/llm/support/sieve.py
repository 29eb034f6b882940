"""Find the hashed features of each text that also occur in another, using five bytes per feature.

Most of a corpus is unique, so the deduplicators use this as a prefilter before their expensive
steps. There are no false negatives, and the false positive rate is about 1 in 2,000.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quillprint.llm.support.arrays import (
    gather_row_indices,
    lengths_to_offsets,
    run_start_mask,
    row_sums,
    runs,
    to_list_array,
)
from quillprint.llm.support.texts import ddl_to_arrow_schema, slice_batches
from quillprint.runtime.parallel import get_parallelism

KEYS_PER_BUCKET = 2_000_000
_SLICE_BYTES = 4 << 20

# A message holds packed keys and one header per text (the ``labels`` column), and is shuffled by
# ``address``. Requests are routed to a hash bucket; responses are routed back by text ID, with
# this many texts per address.
_TEXTS_PER_DESTINATION = 256
_MESSAGE_SCHEMA = "address long, settled boolean, labels binary, keys binary"
_HEADER_DTYPE = np.dtype([("text_id", "<i8"), ("n_keys", "<i4"), ("n_here", "<i4")])
_SHARED_KEYS_SCHEMA = "text_id long, n_keys int, n_shared int, shared array<long>"
_MULTIPLE_TEXTS_ID = -1

# Given texts, returns each feature's text index (in ascending order) and its 64-bit hash.
FeatureExtractor = Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SharedKeyFinder:
    """Reduces hashes to a bucket ID plus 32 bits. The bucket count scales with the corpus size."""

    n_buckets: int

    @classmethod
    def sized_for(cls, spark: SparkSession, n_features: float) -> Self:
        return cls(max(get_parallelism(spark), math.ceil(n_features / KEYS_PER_BUCKET)))

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.n_buckets << 32)).view(np.int64)

    def shared_keys(
        self, texts: DataFrame, extract_features: FeatureExtractor, listed: bool = True
    ) -> DataFrame:
        """Return ``text_id, n_keys, n_shared, shared`` for every text.

        ``n_keys`` counts all of the text's features, and ``n_shared`` those that also occur in
        another text. ``shared`` holds the shared keys if ``listed`` is true, and is otherwise empty.
        """
        message_schema = ddl_to_arrow_schema(_MESSAGE_SCHEMA)
        result_schema = ddl_to_arrow_schema(_SHARED_KEYS_SCHEMA)

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, size=_SLICE_BYTES):
                text_indices, hashes = extract_features(batch["text"])
                messages = _build_requests(
                    batch["text_id"].to_numpy(), text_indices, self.keys(hashes)
                )
                yield pa.record_batch(_messages_to_columns(messages), message_schema)

        def process_bucket(messages: pa.Table) -> pa.Table:
            return pa.table(
                _messages_to_columns(_build_responses(messages, listed)),
                schema=message_schema,
            )

        def merge_responses(messages: pa.Table) -> pa.Table:
            headers, keys = _sort_by_text(*_unpack_messages(messages, np.int64))
            starts, n_headers = runs(headers["text_id"])
            n_shared = row_sums(headers["n_here"], n_headers)
            first_headers = headers[starts]
            columns = [
                first_headers["text_id"],
                first_headers["n_keys"],
                n_shared,
                to_list_array(keys, n_shared * listed),
            ]
            return pa.table(columns, schema=result_schema)

        requests = texts.select("text_id", "text").mapInArrow(
            emit_requests, _MESSAGE_SCHEMA
        )
        requests = requests.withColumn("address", requests["address"].cast("int"))
        buckets = requests.repartitionById(self.n_buckets, "address").groupBy("address")
        responses = buckets.applyInArrow(process_bucket, _MESSAGE_SCHEMA)
        return responses.groupBy("address").applyInArrow(
            merge_responses, _SHARED_KEYS_SCHEMA
        )


def _build_requests(
    text_ids: np.ndarray, text_indices: np.ndarray, keys: np.ndarray
) -> Iterator[tuple]:
    """Pack the keys of one batch of texts into request messages.

    A key shared by two texts in the batch is resolved locally (``settled``). It is sent to its
    bucket only once, under ``_MULTIPLE_TEXTS_ID``, so that a hot key cannot skew the bucket.
    """
    headers = np.zeros(len(text_ids) + 1, _HEADER_DTYPE)
    headers["text_id"] = np.append(text_ids, _MULTIPLE_TEXTS_ID)
    headers["n_keys"] = np.bincount(text_indices, minlength=len(headers))

    is_resolved = _shared_key_mask(keys, text_indices)
    headers["n_here"] = np.bincount(text_indices[is_resolved], minlength=len(headers))
    arbitrary_bucket = int(keys[len(keys) // 2] >> 32) if len(keys) else 0
    yield arbitrary_bucket, True, headers[:-1].tobytes(), keys[is_resolved].tobytes()

    resolved_keys = np.sort(keys[is_resolved])
    resolved_keys = resolved_keys[run_start_mask(resolved_keys)]
    keys = np.concatenate((keys[~is_resolved], resolved_keys))
    text_indices = np.concatenate(
        (text_indices[~is_resolved], np.full(len(resolved_keys), len(text_ids)))
    )
    buckets = keys >> 32
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    text_indices = text_indices[order]
    keys = keys[order].astype(np.uint32)

    starts, lengths = runs(buckets, text_indices)
    headers = headers[text_indices[starts]]
    headers["n_here"] = lengths
    yield from _pack_messages(buckets[starts], False, headers, keys)


def _build_responses(messages: pa.Table, listed: bool) -> Iterator[tuple]:
    """Find a bucket's shared keys and route them back by text ID with the locally resolved keys."""
    is_resolved = messages["settled"].to_numpy()
    resolved_headers, resolved_keys = _unpack_messages(
        messages.filter(is_resolved), np.int64
    )
    headers, keys = _unpack_messages(messages.filter(~is_resolved), np.uint32)
    text_ids = np.repeat(headers["text_id"], headers["n_here"])
    is_shared = _shared_key_mask(keys, text_ids) & (text_ids != _MULTIPLE_TEXTS_ID)
    headers["n_here"] = row_sums(is_shared, headers["n_here"])
    keys = keys[is_shared].astype(np.int64) | (messages["address"][0].as_py() << 32)

    headers = np.concatenate((resolved_headers, headers[headers["n_here"] > 0]))
    headers, keys = _sort_by_text(
        headers, np.concatenate((resolved_keys, keys)) if listed else keys[:0]
    )
    return _pack_messages(
        headers["text_id"] // _TEXTS_PER_DESTINATION, True, headers, keys
    )


def _sort_by_text(
    headers: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(headers["text_id"])
    if len(keys):
        keys = keys[gather_row_indices(lengths_to_offsets(headers["n_here"]), order)[0]]
    return headers[order], keys


def _pack_messages(
    addresses: np.ndarray, is_resolved: bool, headers: np.ndarray, keys: np.ndarray
) -> Iterator[tuple]:
    """Yield one message for each run of headers with the same address."""
    offsets = lengths_to_offsets(headers["n_here"])
    for start, count in zip(*runs(addresses), strict=True):
        message_keys = keys[offsets[start] : offsets[start + count]]
        yield addresses[start], is_resolved, headers[
            start : start + count
        ].tobytes(), message_keys.tobytes()


def _messages_to_columns(messages: Iterator[tuple]) -> list[list]:
    return [*map(list, zip(*messages, strict=True))] or [[], [], [], []]


def _unpack_messages(
    messages: pa.Table, key_dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    headers, keys = (
        b"".join(messages[name].to_pylist()) for name in ("labels", "keys")
    )
    return np.frombuffer(headers, _HEADER_DTYPE).copy(), np.frombuffer(keys, key_dtype)


def _shared_key_mask(keys: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    order, keys = _sort_with_indices(keys)
    duplicates = np.flatnonzero(keys[:-1] == keys[1:])
    left = order[duplicates]
    right = order[duplicates + 1]
    group_ids = np.cumsum(run_start_mask(keys[duplicates]))
    is_shared_group = np.zeros(len(group_ids) + 1, bool)
    is_shared_group[group_ids[text_ids[left] != text_ids[right]]] = True
    mask = np.zeros(len(keys), bool)
    mask[left] = mask[right] = is_shared_group[group_ids]
    return mask


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and the sorted keys.

    When it fits, each index is packed into its key's low bits, which is faster than ``argsort``.
    """
    n_bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - n_bits):
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys.astype(np.int64) << n_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << n_bits) - 1), packed >> n_bits
