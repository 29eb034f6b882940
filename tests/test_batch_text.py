from itertools import product
from unittest.mock import Mock

import pyarrow as pa
import pytest

from quillprint.functions.batch_text import WhitespaceTokenizer
from quillprint.models.features import TextFeatures
from quillprint.operators import vocabulary
from quillprint.operators.vocabulary import Vocabulary
from tests.helpers import (
    assert_same_rows,
    make_corpus,
    measure_peak_memory,
    physical_plan,
)

# Synthetic data: all short combinations of words, whitespace and whitespace-like characters.
TEXT_FRAGMENTS = [
    "",
    " ",
    "\t\n",
    "\x0b\f\r",
    "The",
    "ΟΔΟΣ",
    "İ\xa0é",
    "\x1c\x85 ",
    "\x00😀",
]
TEXTS = [
    None,
    *map("".join, product(TEXT_FRAGMENTS, repeat=3)),
    "a the b  c a b the c ",
]


@pytest.mark.parametrize("stop_words", [(), ("THE", ""), ("οδος",)])
def test_batch_tokenization_matches_spark_tokenization(spark, stop_words):
    tokenizer = WhitespaceTokenizer(stop_words)
    corpus = make_corpus(spark, [(text, 1) for text in TEXTS])
    lowercased, expected = map(
        list, zip(*corpus.select(tokenizer.lowered(), tokenizer.column()).collect())
    )
    row_slices = [slice(None), slice(90, 400), slice(0), slice(1), slice(1, 2)]
    for arrow_type, row_slice in product([pa.string(), pa.large_string()], row_slices):
        assert (
            tokenizer.cut(pa.array(lowercased, arrow_type)[row_slice]).to_pylist()
            == expected[row_slice]
        )


@pytest.mark.parametrize("ngram", [1, 3])
def test_batch_counting_matches_spark_vocabulary_and_vectors(spark, ngram):
    corpus = make_corpus(spark, [(text, 1) for text in TEXTS]).repartition(2)
    features = TextFeatures(("the",), ngram=ngram, max_terms=25)
    vectorizer = features.fit(corpus)
    expected = Vocabulary.learn(corpus, features.tokens(), ngram, 25)

    vectors = vectorizer.transform(corpus)
    assert "split(" not in physical_plan(vectors)
    assert_same_rows(vectorizer.vocabulary.table.collect(), expected.table.collect())
    assert_same_rows(
        vectors.collect(), expected.encode(corpus, features.tokens(), ngram).collect()
    )


@pytest.mark.parametrize("tokenizer", ["whitespace", "words"])
def test_vectors_are_independent_of_chunk_size(spark, monkeypatch, tokenizer):
    corpus = make_corpus(spark, [(text, 1) for text in TEXTS])
    features = TextFeatures(tokenizer=tokenizer, ngram=2)
    expected = features.fit(corpus).transform(corpus).collect()
    monkeypatch.setattr(vocabulary, "_PIECE_BYTES", 100)
    assert_same_rows(features.fit(corpus).transform(corpus).collect(), expected)


def test_long_texts_are_counted_in_bounded_memory(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "_PIECE_BYTES", 100_000, raising=False)
    corpus = Mock()
    batch = pa.record_batch({"text": ["moor fog " * 1_000] * 1_000})
    vocabulary._count_terms_by_batch(corpus, WhitespaceTokenizer(), 1)
    count_terms, _ = corpus.select().mapInArrow.call_args.args

    assert (
        sum(sum(counts["frequency"].to_pylist()) for counts in count_terms([batch]))
        == 2_000_000
    )
    assert measure_peak_memory(lambda: list(count_terms([batch]))) < batch.nbytes / 4
