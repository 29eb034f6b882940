"""Document quality filtering with two base rules and an isolation forest over rule statistics."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillprint.llm.isolation_forest import IsolationForest
from quillprint.llm.rule_statistics import (
    STATISTIC_COLUMNS,
    compute_ratios,
    with_statistics,
)
from quillprint.llm.support.scratch import ScratchSpace
from quillprint.llm.support.texts import with_computed_columns

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Fallback threshold for when the labels cannot determine one, and the size of the search grid.
DEFAULT_THRESHOLD = 0.7
_THRESHOLD_STEPS = 1_000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add ``anomaly``, ``base_failed`` and ``kept`` columns to rows with rule statistics.

        ``base_failed`` flags texts with too few words (including null and empty texts) or too many
        repeated words.
        """
        is_kept = ~_fails_base_rules() & (F.col("anomaly") <= self.threshold)
        scored = _with_anomaly_score(stats_df, self.forest)
        return scored.withColumns({"base_failed": _fails_base_rules(), "kept": is_kept})

    def apply(self, docs: DataFrame) -> DataFrame:
        """Compute the rule statistics of each document, then score and classify it."""
        return self.judge(with_statistics(docs))


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    sample_rows: int = 32_768,
    n_trees: int = 200,
    tree_rows: int = 64,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on rows with ``doc_id`` and rule statistics, and ``doc_id, quality`` labels.

    Only labelled rows that pass the base rules are used. The forest is trained without labels on a
    hash-based sample of at most ``sample_rows`` of them. Trees are kept small so that clusters of
    similar low-quality documents do not mask each other. The threshold minimizes misclassifications
    over all labelled rows, and falls back to ``DEFAULT_THRESHOLD`` unless both good (1) and bad (0)
    labels are present. Null labels and ids are ignored. If an id has several labels, the lowest is
    used.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("is_good")).dropna()
    )
    candidates = stats_df.select("doc_id", *STATISTIC_COLUMNS).filter(
        ~_fails_base_rules()
    )
    with ScratchSpace(stats_df.sparkSession) as scratch:
        labelled = scratch.write(candidates.join(doc_labels.hint("merge"), "doc_id"))
        hash_ordered = labelled.orderBy(
            F.xxhash64(F.lit(seed), "doc_id", *STATISTIC_COLUMNS), *STATISTIC_COLUMNS
        )
        features = compute_ratios(
            hash_ordered.select(*STATISTIC_COLUMNS).limit(sample_rows).toArrow()
        )
        forest = IsolationForest(features, n_trees, tree_rows, seed)
        return QualityModel(
            forest, _select_threshold(_with_anomaly_score(labelled, forest))
        )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _with_anomaly_score(stats_df: DataFrame, forest: IsolationForest) -> DataFrame:
    return with_computed_columns(
        stats_df,
        lambda batch: [forest.score(compute_ratios(batch))],
        "anomaly double",
        "n_words",
    )


def _select_threshold(scored: DataFrame) -> float:
    """Return the median of the thresholds with the fewest errors, using a score histogram."""
    histogram = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    score_bin = F.ceil(F.col("anomaly") * _THRESHOLD_STEPS)
    for is_good, bin_index, count in (
        scored.groupBy("is_good", score_bin).count().collect()
    ):
        histogram[int(is_good), bin_index] = count
    if not histogram.any(axis=1).all():
        return DEFAULT_THRESHOLD
    false_positives, true_positives = np.cumsum(histogram, axis=1)
    errors = false_positives - true_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _THRESHOLD_STEPS)
