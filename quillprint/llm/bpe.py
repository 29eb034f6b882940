"""Byte-level BPE encoding and decoding from a rank file.

Encoding has two paths. Most pre-tokens match a vocabulary entry exactly and are resolved with a
single minimal perfect hash lookup. The rest fall back to heap-based BPE merging of their bytes.
"""

import base64
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quillprint.llm.heap_merge import HeapMerger
from quillprint.llm.perfect_hash import MISSING, PerfectHash
from quillprint.llm.support.arrays import flatten_list_array, row_sums, to_list_array
from quillprint.llm.support.pretokens import SPLIT_PATTERN, Pretokenizer
from quillprint.llm.support.texts import (
    Columns,
    as_strings,
    map_texts,
    with_computed_columns,
)

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long"


class BytePairCodec:
    """BPE tokenizer that matches ``tiktoken`` without special tokens. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("Every single byte must be a token.")
        self.merger = HeapMerger(ranks)
        self.ranks = self.merger.ranks
        self.pretokenizer = Pretokenizer(pattern)
        self.whole = PerfectHash(list(ranks))
        self.ids = np.fromiter(ranks.values(), np.int32)
        self.n_ids = int(self.ids.max()) + 1
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(id_to_token.get, range(self.n_ids)), pa.binary())

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        pretokens = self.pretokenizer.split(texts)
        vocab_indices = self.whole.find(pretokens.distinct)
        misses = np.flatnonzero(vocab_indices == MISSING)
        merged = self.merger.merge(
            [pretokens.distinct[miss] for miss in misses.tolist()]
        )

        lookup_ids = to_list_array(
            self.ids[vocab_indices], np.ones(len(vocab_indices), np.int64)
        )
        encodings = pa.concat_arrays([lookup_ids, merged])
        encoding_indices = np.arange(len(vocab_indices))
        encoding_indices[misses] = len(vocab_indices) + np.arange(len(misses))
        ids, lengths = flatten_list_array(
            encodings.take(encoding_indices[pretokens.ids])
        )
        return to_list_array(ids, row_sums(lengths, pretokens.lengths))

    def decode(self, sequences: pa.ListArray) -> pa.BinaryArray:
        """Decode each sequence to bytes: empty for a null list, and null if any id is unknown."""
        ids = sequences.flatten().fill_null(MISSING).to_numpy()
        tokens = self.tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= self.n_ids)))
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        return pc.binary_join(to_list_array(tokens, lengths), b"")


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. A null or empty text has no tokens."""
    return map_texts(docs, lambda texts: _encode_batch(codec, texts), _ENCODED_SCHEMA)


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``: empty for a null list, null for an unknown id."""
    return with_computed_columns(
        df,
        lambda batch: [codec.decode(batch["token_ids"])],
        "decoded binary",
        "token_ids",
    )


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, to show that the round trip is lossless."""

    def round_trip(texts: pa.StringArray) -> Columns:
        ids, n_tokens = _encode_batch(codec, texts)
        return ids, n_tokens, codec.decode(ids)

    return map_texts(docs, round_trip, f"{_ENCODED_SCHEMA}, decoded binary")


def _encode_batch(codec: BytePairCodec, texts: pa.StringArray) -> Columns:
    ids = codec.encode(as_strings(texts))
    return ids, ids.value_lengths()
