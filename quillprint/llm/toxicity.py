"""Toxicity scoring by weighted k-nearest-neighbour voting over labelled examples."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.llm.block_max import BlockMaxIndex
from quillprint.llm.support.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    to_list_array,
)
from quillprint.llm.support.copies import text_digest
from quillprint.llm.support.frames import with_running_totals
from quillprint.llm.support.scratch import ScratchSpace
from quillprint.llm.support.texts import Columns, map_texts, with_computed_columns
from quillprint.llm.tfidf import TermSpace, SparseVectors, fit_term_space
from quillprint.runtime.sizing import broadcast_if_small

N_EVIDENCE = 3

# Each neighbour's vote is weighted by its cosine similarity raised to this power. A small non-toxic
# prior is always added so that distant neighbours alone cannot flag a text as toxic.
_VOTE_POWER = 2
_CLEAN_PRIOR = 0.1

_VOTE_STEPS = 1_000
_SCORED_SCHEMA = (
    "score double, matched_terms array<string>, "
    "evidence array<struct<example_id: long, cosine: double, toxic_share: double>>"
)


@dataclass(frozen=True)
class ExampleIndex:
    """Index of labelled examples, with one entry and its label counts per distinct vector."""

    index: BlockMaxIndex
    ids: np.ndarray
    n_toxic: np.ndarray
    n_texts: np.ndarray
    k: int

    def neighbours(
        self, vectors: SparseVectors
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the row index, nearest entries and cosine similarities for each non-empty row."""
        offsets = lengths_to_offsets(vectors.lengths)
        for row in np.flatnonzero(vectors.lengths):
            span = slice(offsets[row], offsets[row + 1])
            yield row, *self.index.nearest(
                vectors.terms[span], vectors.values[span], self.k
            )

    def vote(
        self, entries: np.ndarray, cosines: np.ndarray, own_label: int | None = None
    ) -> float:
        """Return the toxic fraction of weighted votes, excluding an indexed example's own vote."""
        weights = cosines**_VOTE_POWER
        toxic_votes = weights @ self.n_toxic[entries]
        total_votes = weights @ self.n_texts[entries]
        if own_label is not None:
            toxic_votes = toxic_votes - own_label
            total_votes = total_votes - 1
        return min(max(toxic_votes, 0) / (max(total_votes, 0) + _CLEAN_PRIOR), 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN toxicity classifier with logistic calibration from votes to probabilities."""

    space: TermSpace
    examples: ExampleIndex
    slope: float
    intercept: float

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score, matched_terms, evidence``, and ``predicted`` (1 if score >= ``threshold``).

        ``evidence`` lists the nearest examples. Only the text column is used. A text with no
        vocabulary terms, such as a null or empty one, has no neighbours and is scored as non-toxic
        with a vote of zero.
        """
        scored = map_texts(docs, self._score, _SCORED_SCHEMA)
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def _score(self, texts: pa.StringArray) -> Columns:
        examples = self.examples
        vectors = self.space.vectors(texts)
        votes = np.zeros(len(texts))
        evidence = [[]] * len(texts)
        for row, entries, cosines in examples.neighbours(vectors):
            votes[row] = examples.vote(entries, cosines)
            top = entries[:N_EVIDENCE]
            toxic_shares = examples.n_toxic[top] / examples.n_texts[top]
            evidence[row] = list(
                zip(examples.ids[top], cosines[:N_EVIDENCE], toxic_shares, strict=True)
            )
        return (
            _sigmoid(self.slope * votes + self.intercept),
            self.space.names(vectors),
            evidence,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_terms: int = 50_000,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on the documents that have a ``doc_id, toxic`` row in ``labels``.

    Term selection and score calibration use all labelled texts; document frequencies come from
    all ``docs``. The index is sent to every executor, so it is capped at ``max_postings`` term
    weights. If the examples exceed the cap, a hash-based sample of them is indexed.

    Duplicate texts are merged into one example, which is toxic if any of its labels is. Null labels
    and ids are ignored. Unless both classes are present, every text gets the same score, close to
    the fraction of toxic examples.
    """
    label = (F.max("toxic") > 0).cast("int").alias("label")
    doc_labels = labels.groupBy("doc_id").agg(label).dropna()
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_labels = broadcast_if_small(scratch.write(doc_labels))
        labelled = (
            docs.select("doc_id", "text")
            .fillna({"text": ""})
            .join(doc_labels, "doc_id")
        )
        texts = labelled.groupBy(text_digest().alias("digest")).agg(
            F.first("text").alias("text"),
            F.max("label").alias("label"),
            F.min("doc_id").cast("long").alias("id"),
        )
        texts = scratch.write(texts.drop("digest"))
        space = fit_term_space(texts, docs, max_terms)
        entries = _entries(texts, space, max_postings, scratch)

        # Sort similar vectors into the same blocks to tighten the block-max bounds.
        pooled_weight = F.round(F.element_at("weights", -1), 1)
        indexed = (
            entries.filter("is_indexed")
            .orderBy(pooled_weight, "terms", "weights")
            .toArrow()
        )
        index = BlockMaxIndex(*_extract_vectors(indexed), len(space.terms) + 1)
        entry_columns = (
            indexed[name].to_numpy() for name in ("id", "n_toxic", "n_texts")
        )
        examples = ExampleIndex(index, *entry_columns, k)
        return ToxicityModel(space, examples, *_calibrate(entries, examples))


def _entries(
    texts: DataFrame, space: TermSpace, max_postings: int, scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate the example vectors and flag those that fit within ``max_postings``."""

    def vectorize(batch: pa.StringArray) -> Columns:
        terms, weights, lengths = space.vectors(batch)
        return to_list_array(terms, lengths), to_list_array(weights.round(12), lengths)

    vectors = map_texts(texts, vectorize, "terms array<int>, weights array<double>")
    entries = vectors.groupBy("terms", "weights").agg(
        F.min("id").alias("id"),
        F.sum("label").alias("n_toxic"),
        F.count("*").alias("n_texts"),
    )
    hashed = scratch.write(entries.withColumn("draw", F.xxhash64("terms", "weights")))
    with_totals = with_running_totals(
        hashed, ["draw", "id"], {"n_postings": F.size("terms")}, scratch
    )
    is_indexed = (F.size("terms") > 0) & (F.col("n_postings") <= max_postings)
    return scratch.write(with_totals.withColumn("is_indexed", is_indexed))


def _extract_vectors(entries: pa.Table | pa.RecordBatch) -> SparseVectors:
    return SparseVectors(
        flatten_list_array(entries["terms"])[0], *flatten_list_array(entries["weights"])
    )


def _calibrate(entries: DataFrame, examples: ExampleIndex) -> tuple[float, float]:
    """Fit Platt scaling to the examples' leave-one-out votes (Platt, 1999)."""

    def compute_leave_one_out_votes(batch: pa.RecordBatch) -> Columns:
        is_indexed = batch["is_indexed"].to_pylist()
        votes = np.zeros((2, len(batch)))
        for row, *neighbours in examples.neighbours(_extract_vectors(batch)):
            for label in (0, 1):
                votes[label, row] = examples.vote(
                    *neighbours, label if is_indexed[row] else None
                )
        return np.rint(votes * _VOTE_STEPS).astype(np.int64)

    with_votes = with_computed_columns(
        entries, compute_leave_one_out_votes, "if_clean long, if_toxic long", "terms"
    )
    votes_by_label = with_votes.selectExpr(
        "stack(2, 0, if_clean, n_texts - n_toxic, 1, if_toxic, n_toxic) AS (label, step, n)"
    )
    histogram = np.zeros((2, _VOTE_STEPS + 1))
    for label, bucket, n in (
        votes_by_label.groupBy("label", "step").agg(F.sum("n")).collect()
    ):
        histogram[label, bucket] = n
    return _fit_logistic(histogram)


def _fit_logistic(histogram: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method, smoothing labels by their class counts."""
    n_clean, n_toxic = histogram.sum(axis=1)
    targets = np.array([1 / (n_clean + 2), (n_toxic + 1) / (n_toxic + 2)]) @ histogram
    totals = histogram.sum(axis=0)
    inputs = np.column_stack((np.linspace(0, 1, len(totals)), np.ones(len(totals))))
    params = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(inputs @ params)
        hessian = (inputs.T * totals * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - totals * probs))
        params += step / max(1, np.abs(step).max())
    return float(params[0]), float(params[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
