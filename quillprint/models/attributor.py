"""Train, apply, save and load an end-to-end authorship attribution model."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession

from quillprint.models.features import WORD_COUNTS, TextFeatures, Vectorizer
from quillprint.models.linear import LinearModel
from quillprint.models.tree import TreeModel
from quillprint.operators.corpus import filter_labelled
from quillprint.operators.vocabulary import Vocabulary
from quillprint.runtime.workspace import cached
from quillprint.sources.literal import literal_table
from quillprint.sources.versions import VersionedFolder


class Classifier(Protocol):
    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, and optionally others."""


@runtime_checkable
class Releasable(Protocol):
    def release(self) -> None:
        """Free the scoring broadcasts. DataFrames returned earlier can no longer be evaluated."""


class Learner(Protocol):
    def fit(self, vectors: DataFrame, n_terms: int) -> Classifier:
        """Fit a classifier on a cached DataFrame with ``author`` and ``vector`` columns."""


@dataclass(frozen=True)
class Attributor:
    """Predicts the most likely author of a text."""

    vectorizer: Vectorizer
    classifier: Classifier

    @classmethod
    def train(
        cls, corpus: DataFrame, features: TextFeatures | Vectorizer, learner: Learner
    ) -> Attributor:
        """Fit the classifier, and the vocabulary if needed, on all labelled passages."""
        with vectorized(filter_labelled(corpus), features) as (vectorizer, vectors):
            return cls(vectorizer, learner.fit(vectors, vectorizer.vocabulary.n_terms))

    @classmethod
    def on_word_counts(cls, terms: DataFrame, classes: DataFrame) -> Attributor:
        """Build a linear model over raw word counts from its vocabulary and class table."""
        return cls(
            Vectorizer(WORD_COUNTS, Vocabulary(terms)), LinearModel.from_table(classes)
        )

    @property
    def terms(self) -> DataFrame:
        """The vocabulary, with ``term`` and ``term_index`` columns."""
        return self.vectorizer.vocabulary.table

    def predict(self, corpus: DataFrame) -> DataFrame:
        """Add ``prediction`` and any other output columns of the classifier."""
        return self.classifier.predict(self.vectorizer.transform(corpus))

    def save(self, folder: str) -> None:
        """Save a linear or tree model as a new version in ``folder``."""
        if not isinstance(self.classifier, LinearModel | TreeModel):
            raise TypeError("Only linear models and trees can be saved.")
        spark = self.terms.sparkSession
        model_type = "tree" if isinstance(self.classifier, TreeModel) else "linear"
        settings = [(model_type, json.dumps(asdict(self.vectorizer.features)))]
        VersionedFolder(spark, folder).append(
            settings=literal_table(spark, settings, "kind string, features string"),
            terms=self.terms,
            classifier=self.classifier.table,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Attributor:
        """Load the latest fully written model version from ``folder``."""
        store = VersionedFolder(spark, folder)
        version = store.newest()
        model_type, features_json = store.read("settings", version).first()
        options = json.loads(features_json)
        vectorizer = Vectorizer(
            TextFeatures(**{**options, "stop_words": tuple(options["stop_words"])}),
            Vocabulary(store.read("terms", version)),
        )
        table = store.read("classifier", version)
        classifier = (
            TreeModel(table) if model_type == "tree" else LinearModel.from_table(table)
        )
        return cls(vectorizer, classifier)


@contextmanager
def vectorized(
    corpus: DataFrame,
    features: TextFeatures | Vectorizer,
    learn_from: DataFrame | None = None,
) -> Iterator[tuple[Vectorizer, DataFrame]]:
    """Fit the vocabulary if needed, and cache the vectorized corpus for the ``with`` block.

    The cache is materialized on entry, so any cached text can then be unpersisted.
    """
    vectorizer = features
    if isinstance(features, TextFeatures):
        vectorizer = features.fit(corpus if learn_from is None else learn_from)
    # Sort for reproducibility: shuffle order is nondeterministic and affects floating-point sums.
    sorted_vectors = (
        vectorizer.transform(corpus).drop("text").sortWithinPartitions("passage_id")
    )
    with cached(sorted_vectors) as vectors:
        vectors.count()
        yield vectorizer, vectors
