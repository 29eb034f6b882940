"""Feature extraction: convert text to term vectors."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillprint.functions.arrays import unit_length
from quillprint.functions.batch_text import WhitespaceTokenizer
from quillprint.functions.text import whitespace_tokens, without_stop_words, words
from quillprint.operators.vocabulary import MAX_TERMS, Tokens, Vocabulary

# Artifact left when UTF-8 quotes and dashes are decoded as Latin-1.
MOJIBAKE_TOKEN = "â"

_TOKENIZERS = {"whitespace": whitespace_tokens, "words": words}


def english_stop_words() -> tuple[str, ...]:
    """Return MLlib's English stop words plus ``MOJIBAKE_TOKEN``. Needs an active SparkSession."""
    return (*StopWordsRemover.loadDefaultStopWords("english"), MOJIBAKE_TOKEN)


@dataclass(frozen=True)
class TextFeatures:
    """Settings for which terms are counted and whether the counts are normalized.

    N-grams are generated after stop words are removed.
    """

    stop_words: tuple[str, ...] = ()
    tokenizer: Literal["whitespace", "words"] = "whitespace"
    ngram: int = 1
    max_terms: int = MAX_TERMS
    unit_length: bool = False

    def tokens(self) -> Column:
        """Tokenize the ``text`` column and remove stop words."""
        return without_stop_words(
            _TOKENIZERS[self.tokenizer](F.col("text")), self.stop_words
        )

    def tokens_to_count(self) -> Tokens:
        """Return the equivalent of ``tokens()`` in the form ``Vocabulary`` counts fastest."""
        use_batch_tokenizer = self.tokenizer == "whitespace"
        return (
            WhitespaceTokenizer(self.stop_words)
            if use_batch_tokenizer
            else self.tokens()
        )

    def fit(self, corpus: DataFrame) -> Vectorizer:
        """Learn the vocabulary of ``corpus``."""
        tokens = self.tokens_to_count()
        return Vectorizer(
            self, Vocabulary.learn(corpus, tokens, self.ngram, self.max_terms)
        )


WORD_COUNTS = TextFeatures(tokenizer="words")


@dataclass(frozen=True)
class Vectorizer:
    """Converts text to term vectors using feature settings and a fitted vocabulary."""

    features: TextFeatures
    vocabulary: Vocabulary

    def transform(self, corpus: DataFrame) -> DataFrame:
        """Add a ``vector`` column with each passage's term vector."""
        tokens = self.features.tokens_to_count()
        counts = self.vocabulary.encode(corpus, tokens, self.features.ngram)
        return scale_to_unit_length(counts) if self.features.unit_length else counts


def scale_to_unit_length(vectors: DataFrame) -> DataFrame:
    """Normalize each ``vector`` to unit length so that passage length does not bias the model."""
    return vectors.withColumn("vector", unit_length(F.col("vector")))
