"""Queries for each stage of feature extraction, from passage text to vectors."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillprint.functions import text
from quillprint.models.features import WORD_COUNTS
from quillprint.operators.terms import (
    count_terms,
    count_terms_and_passages,
    build_document_term_matrix,
)
from quillprint.operators.vocabulary import index_terms, explode_vectors
from quillprint.plans import inputs
from quillprint.plans.sql_parts import (
    NGRAM_ROWS_CTE,
    WHITESPACE_TOKENS_EXPR,
    TOKEN_ROWS_CTE,
    VOCABULARIES_CTE,
    WORD_ROWS_CTE,
    WORDS_EXPR,
)
from quillprint.runtime.parallel import run_concurrently
from quillprint.runtime.workspace import cached

_NGRAM_ORDERS = (2, 3)

_SPARSE_LISTS = """
coalesce(list(term_index ORDER BY term_index) FILTER (occurrences > 0), []) AS indices,
coalesce(list(occurrences ORDER BY term_index) FILTER (occurrences > 0), []) AS counts"""


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each passage on whitespace into lowercase tokens, as the training jobs do."""
    tokens = text.whitespace_tokens(F.col("text"))
    return inputs.passages(spark, data_dir).select("passage_id", tokens.alias("tokens"))


TOKENIZE_WHITESPACE_SQL = (
    f"SELECT passage_id, {WHITESPACE_TOKENS_EXPR} AS tokens FROM passages"
)


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each passage's words, as the exploratory study does."""
    words = text.words(F.col("text"))
    return inputs.passages(spark, data_dir).select("passage_id", words.alias("words"))


TOKENIZE_WORDS_SQL = f"SELECT passage_id, {WORDS_EXPR} AS words FROM passages"


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each passage's tokens and count how many were removed."""
    tokens = F.col("tokens")
    filtered = text.without_stop_words(tokens, inputs.load_stop_words(spark, data_dir))
    return (
        tokenize_whitespace(spark, data_dir)
        .select(
            "passage_id", filtered.alias("tokens"), F.size(tokens).alias("n_pieces")
        )
        .select(
            "passage_id",
            "tokens",
            (F.col("n_pieces") - F.size("tokens")).alias("n_removed"),
        )
    )


REMOVE_STOP_WORDS_SQL = f"""
WITH {TOKEN_ROWS_CTE},
kept AS (SELECT passage_id, list(token ORDER BY place) AS kept FROM token_rows GROUP BY ALL)
SELECT passage_id, coalesce(kept, []) AS tokens, (len(pieces) - len(tokens))::INTEGER AS n_removed
FROM pieces LEFT JOIN kept USING (passage_id)"""


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each passage's bigrams and trigrams after stop word removal."""
    tokens = F.col("tokens")
    return remove_stop_words(spark, data_dir).select(
        "passage_id",
        text.ngrams(tokens, 2).alias("bigrams"),
        text.ngrams(tokens, 3).alias("trigrams"),
    )


NGRAMS_SQL = f"""
WITH {NGRAM_ROWS_CTE}
SELECT passage_id, coalesce(list(ngram ORDER BY place) FILTER (n = 2), []) AS bigrams,
       coalesce(list(ngram ORDER BY place) FILTER (n = 3), []) AS trigrams
FROM passages LEFT JOIN ngram_rows USING (passage_id) GROUP BY passage_id"""


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training jobs' vocabulary: at most 262,144 tokens, most frequent first."""
    terms = inputs.build_token_features(spark, data_dir).tokens()
    counts = count_terms_and_passages(inputs.passages(spark, data_dir), terms)
    # Cache because the frequency cutoff query needs only one of the two aggregates, so it cannot
    # reuse their shuffle.
    with cached(counts):
        return index_terms(counts).withColumnRenamed("n_passages", "doc_frequency")


VOCABULARY_SQL = f"""
WITH {VOCABULARIES_CTE}
SELECT term_index, ngram AS term, frequency, doc_frequency FROM vocabularies WHERE n = 1"""


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each passage as a sparse vector of raw counts over the learned vocabulary."""
    corpus = inputs.passages(spark, data_dir)
    vectorizer = inputs.build_token_features(spark, data_dir).fit(corpus)
    vocab_size = F.lit(vectorizer.vocabulary.n_terms).alias("vocabulary_size")
    return _flatten_vectors(
        vectorizer.transform(corpus).select("passage_id", vocab_size, "vector")
    )


COUNT_VECTORS_SQL = f"""
WITH {VOCABULARIES_CTE}
SELECT passage_id, (SELECT count(*)::INTEGER FROM vocabularies WHERE n = 1) AS vocabulary_size,
       {_SPARSE_LISTS}
FROM passages LEFT JOIN (SELECT * FROM cells WHERE n = 1) USING (passage_id) GROUP BY passage_id"""


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each passage's term counts to unit L2 norm."""
    corpus = inputs.passages(spark, data_dir)
    vectors = (
        inputs.build_token_features(spark, data_dir, unit_length=True)
        .fit(corpus)
        .transform(corpus)
    )
    return explode_vectors(vectors, "passage_id").withColumnRenamed("value", "weight")


L2_NORMALIZE_SQL = f"""
WITH {VOCABULARIES_CTE}
SELECT passage_id, term_index,
       occurrences / sqrt(sum(pow(occurrences, 2)) OVER (PARTITION BY passage_id)) AS weight
FROM cells WHERE n = 1"""


def word_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full document-term matrix, with an uncapped alphabetical word index."""
    matrix = build_document_term_matrix(
        inputs.passages(spark, data_dir), WORD_COUNTS.tokens()
    )
    return matrix.withColumnsRenamed({"term_index": "word_index", "term": "word"})


WORD_COUNT_MATRIX_SQL = f"""
WITH {WORD_ROWS_CTE}
SELECT passage_id, dense_rank() OVER (ORDER BY word) - 1 AS word_index, word,
       count(*) AS occurrences
FROM word_rows GROUP BY passage_id, word"""


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate size-capped bigram and trigram vocabularies."""
    corpus = inputs.passages(spark, data_dir)
    tokens = inputs.build_token_features(spark, data_dir).tokens()

    def build_vocab(n: int) -> DataFrame:
        indexed = index_terms(count_terms(corpus, tokens, n))
        return indexed.select(F.lit(n).alias("n"), "*").withColumnRenamed(
            "term", "ngram"
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, build_vocab, _NGRAM_ORDERS)
    )


NGRAM_VOCABULARY_SQL = f"""
WITH {VOCABULARIES_CTE} SELECT n, term_index, ngram, frequency FROM vocabularies WHERE n > 1"""


def ngram_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each passage as sparse bigram and trigram count vectors."""
    corpus = inputs.passages(spark, data_dir)
    features = inputs.build_token_features(spark, data_dir)

    def vectorize(n: int) -> DataFrame:
        vectors = replace(features, ngram=n).fit(corpus).transform(corpus)
        return _flatten_vectors(
            vectors.select("passage_id", F.lit(n).alias("n"), "vector")
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, vectorize, _NGRAM_ORDERS)
    )


NGRAM_COUNT_VECTORS_SQL = f"""
WITH {VOCABULARIES_CTE}
SELECT passage_id, n, {_SPARSE_LISTS}
FROM (SELECT passage_id, unnest([2, 3]) AS n FROM passages) LEFT JOIN cells USING (passage_id, n)
GROUP BY passage_id, n"""


def _flatten_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select("*", "vector.*")
        .drop("vector")
        .withColumnRenamed("values", "counts")
    )
