"""Exact and approximate word and n-gram statistics for the corpus."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.models.features import WORD_COUNTS
from quillprint.operators import sketches, terms
from quillprint.plans import inputs
from quillprint.plans.sql_parts import NGRAM_ROWS_CTE, WORD_ROWS_CTE
from quillprint.sources.tables import read_table


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total frequency and document frequency of each word."""
    counts = terms.count_terms_and_passages(
        inputs.passages(spark, data_dir), WORD_COUNTS.tokens()
    )
    return counts.withColumnRenamed("term", "word")


TERM_FREQUENCY_SQL = f"""
WITH {WORD_ROWS_CTE}
SELECT word, count(*) AS frequency, count(DISTINCT passage_id) AS n_passages
FROM word_rows GROUP BY word"""


def top_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words."""
    counts = terms.count_terms(inputs.passages(spark, data_dir), WORD_COUNTS.tokens())
    return terms.top_terms(counts).withColumnRenamed("term", "word")


TOP_FREQUENT_TERMS_SQL = f"""
SELECT row_number() OVER (ORDER BY frequency DESC, word)::INTEGER AS rank, word, frequency
FROM ({TERM_FREQUENCY_SQL}) QUALIFY rank <= 100"""


def matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the document-term matrix's rows, terms, non-zero entries and classes before fitting."""
    corpus = read_table(spark, data_dir, "passages")
    return terms.matrix_shape(corpus, term_frequency(spark, data_dir))


MATRIX_SUMMARY_SQL = f"""
WITH counts AS ({TERM_FREQUENCY_SQL})
SELECT count(*) AS n_documents, (SELECT count(*) FROM counts) AS n_terms,
       (SELECT coalesce(sum(n_passages), 0)::BIGINT FROM counts) AS n_nonzero,
       count(DISTINCT author) AS n_classes
FROM passages"""


def author_word_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's usage rate of the 100 most frequent words."""
    rates = terms.term_rates_by_author(
        inputs.passages(spark, data_dir), WORD_COUNTS.tokens()
    )
    return rates.withColumnRenamed("term", "word")


AUTHOR_WORD_RATES_SQL = f"""
WITH {WORD_ROWS_CTE},
grid AS (
    SELECT author, unnest((SELECT list(word) FROM ({TOP_FREQUENT_TERMS_SQL}))) AS word
    FROM (SELECT DISTINCT author FROM passages WHERE author IS NOT NULL))
SELECT author, word, coalesce(n, 0) AS occurrences, coalesce(n / total, 0) AS rate
FROM grid
LEFT JOIN (SELECT author, word, count(*) AS n FROM word_rows GROUP BY ALL) USING (author, word)
LEFT JOIN (SELECT author, count(*) AS total FROM word_rows GROUP BY ALL) USING (author)"""


def author_top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 bigrams and top 10 trigrams for each author."""
    tokens = inputs.build_token_features(spark, data_dir).tokens()
    return terms.top_ngrams_by_author(
        inputs.passages(spark, data_dir), tokens, orders=(2, 3)
    )


AUTHOR_TOP_NGRAMS_SQL = f"""
WITH {NGRAM_ROWS_CTE}
SELECT author, n,
       row_number() OVER (PARTITION BY author, n ORDER BY count(*) DESC, ngram)::INTEGER AS rank,
       ngram, count(*) AS frequency
FROM ngram_rows WHERE author IS NOT NULL AND n > 1 GROUP BY author, n, ngram QUALIFY rank <= 10"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored linear model's out-of-vocabulary rate for each author."""
    vocabulary = read_table(spark, data_dir, "linear_terms")
    return terms.vocabulary_coverage_by_author(
        inputs.passages(spark, data_dir), WORD_COUNTS.tokens(), vocabulary
    )


VOCABULARY_COVERAGE_SQL = f"""
WITH {WORD_ROWS_CTE}
SELECT author, count(word) AS n_words, count(word) FILTER (term IS NULL) AS n_unknown,
       count(DISTINCT word) FILTER (term IS NULL) AS n_unknown_distinct,
       n_unknown / nullif(n_words, 0) AS unknown_share
FROM passages LEFT JOIN word_rows USING (passage_id, author) LEFT JOIN linear_terms ON word = term
WHERE author IS NOT NULL GROUP BY author"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct unigram, bigram and trigram counts, to help choose a vocabulary cap."""
    tokens = inputs.build_token_features(spark, data_dir).tokens()
    return sketches.estimate_distinct_ngrams(
        inputs.passages(spark, data_dir), tokens, orders=(1, 2, 3)
    )


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter bigrams and trigrams, with a count error within 1/10,000 of the total."""
    tokens = inputs.build_token_features(spark, data_dir).tokens()
    return sketches.find_heavy_hitter_ngrams(
        inputs.passages(spark, data_dir), tokens, orders=(2, 3)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate passage length quantiles per author, to help decide whether counts need scaling."""
    return sketches.length_quantiles(
        inputs.passages(spark, data_dir), WORD_COUNTS.tokens()
    )
