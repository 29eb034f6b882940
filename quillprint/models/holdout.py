"""Holdout evaluation. Vocabularies, projections and classifiers are fit on training rows only."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.functions.arrays import truncate_sparse_vector
from quillprint.models.attributor import Classifier, Learner, Releasable, vectorized
from quillprint.models.features import TextFeatures, scale_to_unit_length
from quillprint.operators.corpus import filter_labelled
from quillprint.operators.evaluation import SplitScores, score_splits
from quillprint.operators.sampling import (
    SEED,
    filter_training_rows,
    with_fold_split,
    with_split,
)
from quillprint.operators.vocabulary import Vocabulary
from quillprint.runtime.parallel import run_concurrently
from quillprint.runtime.workspace import cached, materialize
from quillprint.sources.literal import literal_table

_TEST_SCORE_SCHEMA = "n_total long, n_test long, n_correct long, accuracy double"


@dataclass(frozen=True)
class Holdout:
    """Cached vectors with a ``split`` column, reusable for evaluating multiple learners."""

    vocabulary: Vocabulary
    vectors: DataFrame

    def fit(self, learner: Learner) -> Classifier:
        return learner.fit(filter_training_rows(self.vectors), self.vocabulary.n_terms)

    def score(self, classifier: Classifier) -> SplitScores:
        return score_splits(classifier.predict(self.vectors))

    def evaluate(self, learner: Learner) -> SplitScores:
        """Fit and score a model, then release it so that repeated runs do not leak resources."""
        classifier = self.fit(learner)
        try:
            return self.score(classifier)
        finally:
            if isinstance(classifier, Releasable):
                classifier.release()

    @contextmanager
    def at_unit_length(self) -> Iterator[Holdout]:
        """Normalize the raw counts to unit length without rereading the text."""
        with cached(scale_to_unit_length(self.vectors)) as vectors:
            yield replace(self, vectors=vectors)

    @contextmanager
    def with_first_terms(self, n_terms: int) -> Iterator[Holdout]:
        """Truncate the raw counts to the most frequent terms without rereading the text."""
        truncated = self.vectors.withColumn(
            "vector", truncate_sparse_vector(F.col("vector"), n_terms)
        )
        with cached(truncated) as vectors:
            yield Holdout(self.vocabulary.first(n_terms), vectors)


def split_labelled(corpus: DataFrame, seed: int = SEED) -> DataFrame:
    """Filter to labelled passages and assign an 80/20 train/test split."""
    return with_split(filter_labelled(corpus), seed)


@contextmanager
def holdout(split_corpus: DataFrame, features: TextFeatures) -> Iterator[Holdout]:
    """Vectorize a corpus with a ``split`` column and yield it as a ``Holdout``."""
    with vectorized(split_corpus, features, filter_training_rows(split_corpus)) as (
        vectorizer,
        vectors,
    ):
        yield Holdout(vectorizer.vocabulary, vectors)


def evaluate(
    corpus: DataFrame, features: TextFeatures, learner: Learner, seed: int = SEED
) -> SplitScores:
    """Fit on 80% of the labelled passages, and score both the training and test splits."""
    with holdout(split_labelled(corpus, seed), features) as dataset:
        return dataset.evaluate(learner)


def holdout_predictions(
    corpus: DataFrame, features: TextFeatures, learner: Learner, seed: int = SEED
) -> DataFrame:
    """Fit on 80% of the labelled passages, and return ``split`` and ``prediction`` for all."""
    with holdout(split_labelled(corpus, seed), features) as dataset:
        return materialize(
            dataset.fit(learner).predict(dataset.vectors).drop("vector", "features")
        )


def compare_scalings(
    corpus: DataFrame, features: TextFeatures, learner: Learner, seeds: Sequence[int]
) -> DataFrame:
    """Compare raw ``counts`` with ``unit_counts`` on one split per seed, with mean accuracies."""

    def evaluate_seed(seed: int) -> dict[str, SplitScores]:
        with holdout(
            split_labelled(corpus, seed), replace(features, unit_length=False)
        ) as raw:
            raw_scores = raw.evaluate(learner)
            with raw.at_unit_length() as scaled:
                return {"counts": raw_scores, "unit_counts": scaled.evaluate(learner)}

    runs = run_concurrently(corpus.sparkSession, evaluate_seed, seeds)
    rows = []
    for model in runs[0]:
        accuracies = [scores[model].test.accuracy for scores in runs]
        mean = None if None in accuracies else fmean(accuracies)
        rows += [
            (model, seed, *_to_test_score_row(scores[model]), mean)
            for seed, scores in zip(seeds, runs)
        ]
    schema = f"model string, seed int, {_TEST_SCORE_SCHEMA}, mean_accuracy double"
    return literal_table(corpus.sparkSession, rows, schema)


def compare_vocabulary_sizes(
    corpus: DataFrame, features: TextFeatures, learner: Learner, sizes: Sequence[int]
) -> DataFrame:
    """Evaluate raw counts at several vocabulary size limits, vectorizing the text only once."""
    full_features = replace(features, max_terms=max(sizes), unit_length=False)
    with holdout(split_labelled(corpus), full_features) as full_dataset:

        def evaluate_size(size: int) -> tuple:
            with full_dataset.with_first_terms(size) as dataset:
                return (
                    size,
                    dataset.vocabulary.n_terms,
                    *_to_test_score_row(dataset.evaluate(learner)),
                )

        rows = run_concurrently(corpus.sparkSession, evaluate_size, sizes)
    schema = f"max_terms int, n_terms int, {_TEST_SCORE_SCHEMA}"
    return literal_table(corpus.sparkSession, rows, schema)


def cross_validate(
    corpus: DataFrame,
    features: TextFeatures,
    learners: Mapping[str, Learner],
    n_folds: int = 3,
) -> DataFrame:
    """Score each named ``model`` on each fold, and flag the ``best``; ties go to the later one."""

    def evaluate_fold(fold: int) -> dict[str, SplitScores]:
        with holdout(
            with_fold_split(filter_labelled(corpus), fold, n_folds), features
        ) as dataset:
            return {
                name: dataset.evaluate(learner) for name, learner in learners.items()
            }

    fold_scores = run_concurrently(
        corpus.sparkSession, evaluate_fold, range(1, n_folds + 1)
    )
    best_model = max(
        reversed(learners),
        key=lambda name: sum(scores[name].test.n_correct for scores in fold_scores),
    )
    rows = [
        (name, fold, *_to_test_score_row(scores[name]), name == best_model)
        for name in learners
        for fold, scores in enumerate(fold_scores, start=1)
    ]
    schema = f"model string, fold int, {_TEST_SCORE_SCHEMA}, best boolean"
    return literal_table(corpus.sparkSession, rows, schema)


def _to_test_score_row(scores: SplitScores) -> tuple:
    return scores.n_total, *scores.test, scores.test.accuracy
