"""Exploratory analysis: profile a CSV corpus and find each author's most distinctive words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillprint.jobs.options import JobOptions
from quillprint.models.attributor import vectorized
from quillprint.models.features import TextFeatures, Vectorizer
from quillprint.models.regression import RIDGE
from quillprint.operators import coefficients as explain
from quillprint.operators.corpus import class_size_summary, class_sizes
from quillprint.operators.terms import (
    TOP_TERMS,
    count_terms_and_passages,
    matrix_shape,
    top_terms,
)
from quillprint.operators.vocabulary import Vocabulary, index_terms
from quillprint.runtime.parallel import run_concurrently
from quillprint.sources.sinks import write_table


def run_corpus_study(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Fit a ridge model on the word counts of all records, including stop words.

    Writes one table per step, from ``class_distribution`` to ``term_set_difference``, and returns
    the table ``author_words``: each author's ten highest and ten lowest coefficients.
    """

    def write_tables(**tables: DataFrame) -> list[DataFrame]:
        return run_concurrently(
            spark,
            lambda name: write_table(tables[name], f"{output_dir}/{name}"),
            tables,
        )

    features = TextFeatures(tokenizer="words", max_terms=options.max_terms)
    with options.corpus(spark, input_path) as corpus:
        n_total = corpus.count()
        frequencies, class_counts, _ = write_tables(
            term_frequency=_rename_term_to_word(
                count_terms_and_passages(corpus, features.tokens())
            ),
            class_distribution=class_sizes(corpus),
            class_balance=class_size_summary(corpus),
        )
        write_tables(matrix_summary=matrix_shape(corpus, frequencies))
        term_counts = frequencies.select(F.col("word").alias("term"), "frequency")
        vocabulary = Vocabulary(index_terms(term_counts, options.max_terms))
        with vectorized(corpus, Vectorizer(features, vocabulary)) as (_, vectors):
            corpus.unpersist()
            model = RIDGE.fit(vectors, vocabulary.n_terms)

    weights = explain.name_weights(model.table, vocabulary.table).drop("term_index")
    [coefficients] = write_tables(coefficients=_rename_term_to_word(weights))
    coefficients = coefficients.withColumnRenamed("word", "term")
    # The vocabulary is a prefix of the same frequency ranking, so no broadcast join is needed.
    frequent_terms = top_terms(term_counts, min(TOP_TERMS, options.max_terms))
    extreme_terms, term_spread, discriminative_terms, *_ = write_tables(
        class_top_terms=explain.extreme_terms(coefficients),
        frequent_term_spread=explain.frequent_spread(coefficients, frequent_terms),
        discriminative_terms=explain.most_discriminative(coefficients),
        class_contrast_terms=explain.contrast_terms(coefficients),
        coefficient_heatmap=explain.heatmap(coefficients, frequent_terms),
    )

    enriched_terms = _rename_term_to_word(
        extreme_terms.join(term_counts, "term").join(class_counts, "author")
    )
    author_words, _ = write_tables(
        author_words=enriched_terms.select(
            *_rename_term_to_word(extreme_terms).columns,
            "frequency",
            F.col("n_rows").alias("n_passages"),
            F.lit(n_total).cast("long").alias("n_total"),
        ),
        term_set_difference=explain.set_difference(term_spread, discriminative_terms),
    )
    return author_words


def _rename_term_to_word(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("term", "word")
