"""TF-IDF vectors with supervised feature selection.

A label such as toxicity depends on only a few percent of a text's words. With the full vocabulary,
a text's nearest neighbors share its topic regardless of label. The vocabulary is therefore limited
to terms significantly associated with the label, as is standard for nearest-neighbor text
classifiers. The rest of the text is pooled into one extra term, which distinguishes a single match
in a long text from a high density of matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillprint.llm.support.arrays import (
    gather_row_indices,
    lengths_to_offsets,
    lengths_to_row_indices,
    runs,
    to_list_array,
)
from quillprint.llm.support.scratch import ScratchSpace
from quillprint.llm.support.texts import (
    TokenizedTexts,
    ddl_to_arrow_schema,
    slice_batches,
    split_words,
)

# A stem is a prefix that matches any longer word, so unseen word forms map to labeled ones.
STEM_LENGTHS = range(3, 9)
_STEM_WILDCARD = "*"

# A term is selected if its G statistic reaches MIN_SIGNIFICANCE (a p-value of about 1e-4) and its
# odds ratio for the label exceeds MIN_ODDS_RATIO.
MIN_SIGNIFICANCE = 15.0
MIN_ODDS_RATIO = 10.0

# The pooled term's weight is this factor times the square root of the text's word count.
POOLED_WEIGHT = 0.4

_SLICE_BYTES = 4 << 20

# ``marked`` and ``unmarked`` are counts for positive and negative examples. ``low`` and ``high``
# are the min and max hash of the positive texts that contain the word.
_WORD_COUNTS_SCHEMA = "word string, marked long, unmarked long, low long, high long"
_INT64_INFO = np.iinfo(np.int64)


class SparseVectors(NamedTuple):
    """Sparse row vectors stored as ragged arrays."""

    terms: np.ndarray
    values: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class TermSpace:
    """The selected terms, most significant first, and their inverse document frequencies."""

    terms: pa.StringArray
    idf: np.ndarray

    def vectors(self, texts: pa.StringArray) -> SparseVectors:
        """Return L2-normalized vectors of ``(1 + ln count) * idf`` weights plus the pooled term.

        The pooled term comes last. A text with no selected terms produces an empty row.
        """
        words = split_words(texts)
        term_ids, counts, lengths = count_terms(words, self.terms)
        has_terms = lengths > 0
        row_ends = np.cumsum(lengths)[has_terms]
        pooled_weights = POOLED_WEIGHT * np.sqrt(
            np.bincount(words.owners, minlength=len(texts))[has_terms]
        )
        weights = np.insert(
            (1 + np.log(counts)) * self.idf[term_ids], row_ends, pooled_weights
        )
        text_indices = lengths_to_row_indices(lengths + has_terms)
        weights /= np.sqrt(np.bincount(text_indices, weights**2))[text_indices]
        return SparseVectors(
            np.insert(term_ids, row_ends, len(self.terms)), weights, lengths + has_terms
        )

    def names(self, vectors: SparseVectors) -> pa.ListArray:
        """Return the selected terms in each row, excluding the pooled term."""
        term_ids = vectors.terms[vectors.terms < len(self.terms)]
        return to_list_array(
            self.terms.take(term_ids), np.maximum(vectors.lengths - 1, 0)
        )


def fit_term_space(examples: DataFrame, corpus: DataFrame, max_terms: int) -> TermSpace:
    """Select terms from all ``examples`` (``text, label``) and compute their IDF on ``corpus``."""
    terms = pa.array(_select_significant_terms(examples, max_terms), pa.string())

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot at the end holds the total document count.
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            term_counts = count_terms(split_words(batch["text"]), terms)
            counts += np.append(
                np.bincount(term_counts.terms, minlength=len(terms)), len(batch)
            )
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = corpus.select("text").mapInArrow(
        count_doc_frequencies, "slot long, n long"
    )
    counts = np.zeros(len(terms) + 1)
    for slot, n in partial_counts.groupBy("slot").agg(F.sum("n")).collect():
        counts[slot] = n
    return TermSpace(terms, 1 + np.log((1 + counts[-1]) / (1 + counts[:-1])))


def count_terms(words: TokenizedTexts, terms: pa.StringArray) -> SparseVectors:
    """Count terms per text, mapping each word to its first exact or stem match in ``terms``, if any."""
    words = _normalize_words(words)
    candidates = [words.distinct]
    word_ids = [np.arange(len(words.distinct))]
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.distinct.filter(word_lengths > length), 0, length
        )
        candidates.append(pc.binary_join_element_wise(stems, _STEM_WILDCARD, ""))
        word_ids.append(np.flatnonzero(word_lengths > length))

    matches = (
        pc.index_in(pa.concat_arrays(candidates), terms)
        .fill_null(len(terms))
        .to_numpy()
    )
    first_matches = np.full(len(words.distinct), len(terms), matches.dtype)
    np.minimum.at(first_matches, np.concatenate(word_ids), matches)
    term_ids = first_matches[words.ids]
    is_known = term_ids < len(terms)
    return _build_count_vectors(
        words.owners[is_known], term_ids[is_known], words.n_texts
    )


def _normalize_words(words: TokenizedTexts) -> TokenizedTexts:
    """Lowercase each word and split it into alphanumeric tokens."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", " "
    )
    tokens = split_words(normalized)
    word_offsets = lengths_to_offsets(
        np.bincount(tokens.owners, minlength=tokens.n_texts)
    )
    token_indices, n_tokens = gather_row_indices(word_offsets, words.ids)
    text_indices = np.repeat(words.owners, n_tokens)
    return TokenizedTexts(
        text_indices, tokens.ids[token_indices], tokens.distinct, words.n_texts
    )


def _build_count_vectors(
    text_indices: np.ndarray, term_ids: np.ndarray, n_texts: int
) -> SparseVectors:
    packed = np.sort(text_indices.astype(np.int64) << 32 | term_ids)
    starts, counts = runs(packed)
    lengths = np.bincount(packed[starts] >> 32, minlength=n_texts)
    return SparseVectors(packed[starts].astype(np.int32), counts, lengths)


def _select_significant_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the terms associated with the positive label, most significant first."""
    positive = F.col("marked")
    negative = F.col("unmarked")
    with ScratchSpace(examples.sparkSession) as scratch:
        term_counts = scratch.write(_count_terms_by_label(examples))
        totals = term_counts.filter(F.col("term") == _STEM_WILDCARD).first()
        if totals is None or not totals.unmarked:
            return []
        n_positive = F.lit(totals.marked)
        n_negative = F.lit(totals.unmarked)
        other_counts = n_positive - positive, n_negative - negative
        split_log_likelihood = _log_likelihood(positive, negative) + _log_likelihood(
            *other_counts
        )
        g_statistic = 2 * (
            split_log_likelihood - _log_likelihood(n_positive, n_negative)
        )
        has_high_odds_ratio = (
            positive * other_counts[1] > MIN_ODDS_RATIO * negative * other_counts[0]
        )
        significant = term_counts.filter(
            has_high_odds_ratio & (g_statistic >= MIN_SIGNIFICANCE)
        )

        # Break ties between a word and its stems in favor of the longest.
        ranked = significant.orderBy(g_statistic.desc(), F.desc("term")).limit(
            max_terms
        )
        return [row.term for row in ranked.collect()]


def _count_terms_by_label(examples: DataFrame) -> DataFrame:
    """Count each term's positive (``marked``) and negative (``unmarked``) occurrences.

    Only terms found in at least two distinct positive texts are returned. An occurrence is a
    distinct (text, word) pair, so a long text is not more predictive just for having more words,
    and a stem is counted once for each of its word forms. The empty stem holds the overall totals.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            words = _normalize_words(split_words(batch["text"]))
            word_ids, _, lengths = _build_count_vectors(
                words.owners, words.ids, words.n_texts
            )
            text_indices, n_words = lengths_to_row_indices(lengths), len(words.distinct)
            is_positive = batch["label"].to_numpy()[text_indices] == 1
            counts = [
                np.bincount(word_ids[mask], minlength=n_words)
                for mask in (is_positive, ~is_positive)
            ]
            text_hashes = batch["name"].to_numpy()[text_indices[is_positive]]
            min_hash = np.full(n_words, _INT64_INFO.max)
            max_hash = np.full(n_words, _INT64_INFO.min)
            np.minimum.at(min_hash, word_ids[is_positive], text_hashes)
            np.maximum.at(max_hash, word_ids[is_positive], text_hashes)
            yield pa.record_batch([words.distinct, *counts, min_hash, max_hash], schema)

    def aggregate_counts(df: DataFrame, key: str) -> DataFrame:
        sums = (
            F.sum(name).cast("double").alias(name) for name in ("marked", "unmarked")
        )
        hash_bounds = F.min("low").alias("low"), F.max("high").alias("high")
        return df.groupBy(key).agg(*sums, *hash_bounds)

    schema = ddl_to_arrow_schema(_WORD_COUNTS_SCHEMA)
    word = F.col("word")
    hashed = examples.select("text", "label", F.xxhash64("text").alias("name"))
    word_counts = aggregate_counts(
        hashed.mapInArrow(count_words, _WORD_COUNTS_SCHEMA), "word"
    )
    stems = (
        F.when(
            F.length(word) > length,
            F.concat(word.substr(1, length), F.lit(_STEM_WILDCARD)),
        )
        for length in (0, *STEM_LENGTHS)
    )
    terms = word_counts.withColumn("term", F.explode(F.array(word, *stems))).dropna(
        subset="term"
    )
    return (
        aggregate_counts(terms, "term")
        .filter(F.col("low") < F.col("high"))
        .drop("low", "high")
    )


def _log_likelihood(count_a: Column, count_b: Column) -> Column:
    """Return the log-likelihood of two counts under their observed proportions."""
    return sum(
        F.when(n > 0, n * F.log(n / (count_a + count_b))).otherwise(0)
        for n in (count_a, count_b)
    )
