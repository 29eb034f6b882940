import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.ml import Pipeline
from pyspark.ml.feature import NGram, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from quillprint.functions.arrays import truncate_sparse_vector, unit_length
from quillprint.functions.numbers import is_finite, parse_author, plain_decimal
from quillprint.functions.sparse import SparseRows
from quillprint.functions.text import ngrams, whitespace_tokens, words
from quillprint.models.features import TextFeatures, english_stop_words
from quillprint.operators.terms import count_terms_per_passage
from quillprint.sources.literal import literal_table
from tests.helpers import make_corpus, make_noisy_counts, reference_tokens, make_vectors

TEXT_FRAGMENTS = [
    "The",
    "the,",
    "Â",
    "don't",
    "moor",
    "ÉLAN",
    " ",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\xa0",
    "\x85",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=50
)


def apply_column_function(
    spark, function, values: list, data_type: str = "string"
) -> list:
    df = literal_table(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(function(F.col("x"))).collect()]


def test_whitespace_tokens_drops_only_trailing_empty_tokens(spark):
    cases = {
        "A  b\tC\nd ": ["a", "", "b", "c", "d"],
        " x": ["", "x"],
        "": [""],
        "  ": [],
        None: [],
    }
    assert apply_column_function(spark, whitespace_tokens, list(cases)) == list(
        cases.values()
    )


def test_words_are_runs_of_two_or_more_code_points(spark):
    cases = {
        "I don't x_y 42": ["don", "x_y", "42"],
        "𝔞 𝔞𝔯 e\u0301tat": ["𝔞𝔯", "tat"],
        None: [],
    }
    assert apply_column_function(spark, words, list(cases)) == list(cases.values())


@given(texts=TEXTS)
@example(texts=["", " ", "a", " a b  c "])
def test_ngrams_match_mllib_pipeline(spark, texts):
    stop_words = english_stop_words()
    stages = [
        Tokenizer(inputCol="text", outputCol="pieces"),
        StopWordsRemover(inputCol="pieces", outputCol="1", stopWords=list(stop_words)),
        *(NGram(n=n, inputCol="1", outputCol=str(n)) for n in (2, 3)),
    ]
    corpus = make_corpus(spark, [(text, 1) for text in texts])
    ngram_columns = [ngrams(TextFeatures(stop_words).tokens(), n) for n in (1, 2, 3)]
    mllib_df = Pipeline(stages=stages).fit(corpus).transform(corpus)
    for row in mllib_df.select("1", "2", "3", *ngram_columns).collect():
        assert row[:3] == row[3:]


def test_ngrams_rejects_zero_length(spark):
    with pytest.raises(ValueError):
        ngrams(F.col("tokens"), 0)


@given(texts=TEXTS)
def test_term_counts_per_passage_match_reference(spark, texts):
    corpus = make_corpus(spark, [(text, 1) for text in texts])
    rows = count_terms_per_passage(
        corpus, whitespace_tokens(F.col("text")), "passage_id"
    ).collect()
    expected = [Counter(reference_tokens(text)) for text in texts]
    assert sorted(rows) == sorted(
        (i, *item) for i, counts in enumerate(expected) for item in counts.items()
    )


def test_normalizes_and_truncates_sparse_vectors(spark):
    vectors = make_vectors(
        spark, np.array([[3, 0, 4], [0, 0, 0], [0, 100_000, 0]]), [1, 1, 1]
    )
    result_df = vectors.select(
        unit_length(F.col("vector")), truncate_sparse_vector(F.col("vector"), 2)
    )
    assert result_df.collect() == [
        (([0, 2], [0.6, 0.8]), ([0], [3])),
        (([], []), ([], [])),
        (([1], [1.0]), ([1], [100_000])),
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_author_accepts_only_32_bit_integers(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        " 7": 7,
        "007": 7,
        "+7": 7,
        "-1\r": -1,
        "0" * 30 + "7": 7,
        "2147483647": 2**31 - 1,
    }
    invalid = [
        None,
        "",
        "7.0",
        "1e1",
        "1 3",
        "unknown",
        "2147483648",
        "٧",
        "7\x85",
        "\x007",
        "+",
    ]
    assert apply_column_function(spark, parse_author, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_finite_check_and_decimal_formatting(spark):
    numbers = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert apply_column_function(spark, is_finite, numbers, "double") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    formatted = {
        0.0: "0.0",
        0.5: "0.5",
        10.0: "10.0",
        0.1: "0.1",
        1e-5: "0.00001",
        1e7: "10000000.0",
    }
    assert apply_column_function(
        spark, plain_decimal, list(formatted), "double"
    ) == list(formatted.values())


def test_sparse_products_match_dense_products(spark):
    counts, authors = make_noisy_counts(60, 9, [1, 2])
    counts[:, 4] = 0
    column = make_vectors(spark, counts, authors).toArrow()["vector"].combine_chunks()
    rng = np.random.default_rng(0)

    for start in (0, 7):
        rows = SparseRows.from_arrow(column[start:])
        dense = counts[start:]
        right = rng.normal(size=(9, 5))
        left = rng.normal(size=(len(dense), 5))
        terms, columns = rows.transposed()
        np.testing.assert_allclose(rows.dot(right), dense @ right, atol=1e-12)
        np.testing.assert_allclose(
            columns.dot(left), (dense.T @ left)[terms], atol=1e-12
        )
        assert 4 not in terms
