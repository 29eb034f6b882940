"""Vocabulary fitting and encoding of passages as sparse count vectors.

A *vector* is a ``struct<indices, values>`` with indices in ascending order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillprint.functions.batch_text import WhitespaceTokenizer
from quillprint.functions.sparse import SparseRows
from quillprint.functions.text import ngrams
from quillprint.operators.lookup import join_lookup
from quillprint.operators.ranking import top_k_by_frequency
from quillprint.operators.terms import count_terms, count_terms_per_passage
from quillprint.runtime.parallel import Batches
from quillprint.runtime.sizing import (
    TableSize,
    get_broadcast_threshold,
    measure_table_size,
)

MAX_TERMS = 262_144

Tokens = Column | WhitespaceTokenizer

# Approximate chunk size for processing a batch, as tokens use many times the memory of the text.
_PIECE_BYTES = 8 << 20


def index_terms(counts: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Assign a zero-based ``term_index`` to the ``max_terms`` most frequent terms.

    Ties are broken by code point, so the index does not depend on how the corpus is partitioned.
    """
    indexed = top_k_by_frequency(counts, max_terms, ["term"], "term_index")
    return indexed.select(F.col("term_index").cast("int"), *counts.columns)


class Vocabulary:
    """A table of ``term`` and ``term_index``, both unique."""

    def __init__(self, table: DataFrame):
        self.table = table.select("term", "term_index")

    @classmethod
    def learn(
        cls,
        corpus: DataFrame,
        tokens: Tokens,
        ngram: int = 1,
        max_terms: int = MAX_TERMS,
    ) -> Vocabulary:
        """Build a vocabulary of the most frequent n-grams of order ``ngram`` in ``corpus``."""
        count_fn = count_terms if isinstance(tokens, Column) else _count_terms_by_batch
        return cls(index_terms(count_fn(corpus, tokens, ngram), max_terms))

    @property
    def n_terms(self) -> int:
        return self._size.rows

    def first(self, n_terms: int) -> Vocabulary:
        """Truncate a learned vocabulary to its ``n_terms`` most frequent terms."""
        return Vocabulary(self.table.filter(F.col("term_index") < n_terms))

    def encode(self, corpus: DataFrame, tokens: Tokens, ngram: int = 1) -> DataFrame:
        """Add each passage's ``vector`` of raw counts. Out-of-vocabulary terms are dropped.

        No shuffle is needed unless the vocabulary is too large to broadcast.
        """
        if self._size.bytes <= get_broadcast_threshold(corpus.sparkSession):
            return corpus.withColumn("vector", self._count_in_place(tokens, ngram))
        tokens_col = tokens if isinstance(tokens, Column) else tokens.column()
        return self._count_by_join(corpus, ngrams(tokens_col, ngram))

    @cached_property
    def _size(self) -> TableSize:
        return measure_table_size(self.table)

    @cached_property
    def _shared(self) -> Broadcast:
        entries = self.table.toArrow().sort_by("term_index")
        lookup = (entries["term"].combine_chunks(), entries["term_index"].to_numpy())
        return self.table.sparkSession.sparkContext.broadcast(lookup)

    def _count_in_place(self, tokens: Tokens, ngram: int) -> Column:
        bc_vocab = self._shared
        input_col, tokenize = (
            (tokens, None)
            if isinstance(tokens, Column)
            else (tokens.lowered(), tokens.cut)
        )
        index_type = self.table.schema["term_index"].dataType.simpleString()

        @F.arrow_udf(f"struct<indices: array<{index_type}>, values: array<int>>")
        def count_vector(passages: pa.Array) -> pa.Array:
            chunks = (
                map(tokenize, _iter_chunks(passages))
                if tokenize
                else _iter_chunks(passages)
            )
            vectors = [
                _vectorize_batch(chunk, ngram, *bc_vocab.value).to_arrow()
                for chunk in chunks
            ]
            return pa.concat_arrays(vectors)

        return count_vector(input_col)

    def _count_by_join(self, corpus: DataFrame, terms: Column) -> DataFrame:
        counts = join_lookup(
            count_terms_per_passage(corpus, terms, "passage_id"), self.table, ["term"]
        )
        sorted_entries = F.sort_array(
            F.collect_list(F.struct("term_index", "occurrences"))
        )
        per_passage = counts.groupBy("passage_id").agg(sorted_entries.alias("vector"))
        entries = F.coalesce("vector", F.array())
        vector = F.struct(
            entries["term_index"].alias("indices"),
            entries["occurrences"].alias("values"),
        )
        return corpus.join(per_passage, "passage_id", "left").withColumn(
            "vector", vector
        )


def explode_vectors(vectors: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one ``term_index, value`` row per non-zero entry of each ``vector``."""
    pairs = F.arrays_zip("vector.indices", "vector.values")
    return vectors.select(*keep_cols, F.inline(pairs).alias("term_index", "value"))


def _count_terms_by_batch(
    corpus: DataFrame, tokens: WhitespaceTokenizer, n: int
) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for texts in (chunk for batch in batches for chunk in _iter_chunks(batch[0])):
            candidates, _, is_valid = _build_ngrams(tokens.cut(texts), n)
            counts = pc.value_counts(candidates.filter(is_valid))
            yield pa.record_batch(counts.flatten(), ["term", "frequency"])

    partial_counts = corpus.select(tokens.lowered()).mapInArrow(
        count_partition, "term string, frequency long"
    )
    return partial_counts.groupBy("term").agg(F.sum("frequency").alias("frequency"))


def _iter_chunks(passages: pa.Array) -> Iterator[pa.Array]:
    chunk_size = 1 + len(passages) * _PIECE_BYTES // max(passages.nbytes, _PIECE_BYTES)
    # Concatenating a single slice forces a copy, so the chunk's buffers hold no other rows.
    starts = range(0, max(len(passages), 1), chunk_size)
    return (pa.concat_arrays([passages.slice(start, chunk_size)]) for start in starts)


def _build_ngrams(
    passages: pa.ListArray, n: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return candidate n-grams, their start rows, and a mask of those contained in one row."""
    tokens = passages.flatten()
    row_ids = np.repeat(
        np.arange(len(passages)), passages.value_lengths().fill_null(0).to_numpy()
    )
    n_candidates = max(len(tokens) - n + 1, 0)
    shifted = [tokens.slice(min(i, len(tokens)), n_candidates) for i in range(n)]
    candidates = (
        tokens
        if n == 1
        else pc.binary_join_element_wise(*shifted, pa.scalar(" ", tokens.type))
    )
    return (
        candidates,
        row_ids[:n_candidates],
        row_ids[:n_candidates] == row_ids[n - 1 :],
    )


def _vectorize_batch(
    passages: pa.ListArray, n: int, terms: pa.Array, term_indices: np.ndarray
) -> SparseRows:
    candidates, row_ids, is_valid = _build_ngrams(passages, n)
    vocab_pos = pc.index_in(candidates, value_set=terms).fill_null(-1).to_numpy()
    packed_keys, counts = np.unique(
        (row_ids << 32 | vocab_pos)[is_valid & (vocab_pos >= 0)], return_counts=True
    )
    offsets = np.searchsorted(packed_keys, np.arange(len(passages) + 1) << 32)
    return SparseRows(
        offsets, term_indices[packed_keys & 0xFFFFFFFF], counts.astype(np.int32)
    )
