"""Exact term statistics.

``terms`` is always an array column, such as ``words(col("text"))``. Counts are partially
aggregated before the shuffle, so frequent words and prolific authors do not cause partition skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillprint.functions.text import ngram_at
from quillprint.operators.corpus import filter_labelled
from quillprint.operators.lookup import join_lookup
from quillprint.operators.ranking import number_rows, top_k, top_k_per_group
from quillprint.runtime.sizing import broadcast_if_small
from quillprint.runtime.workspace import materialize

TOP_TERMS = 100


def explode_terms(corpus: DataFrame, terms: Column, *keep_cols: str) -> DataFrame:
    """Return one row per ``term`` of a passage, with its position ``place`` in the ``terms`` array.

    Spark's generated code reads the array in place, so accessing adjacent terms does not copy it.
    """
    # An inner explode would make Spark tokenize each text again to filter out empty arrays.
    tokenized = corpus.select(*keep_cols, terms.alias("terms"))
    exploded = tokenized.select("*", F.posexplode_outer("terms").alias("place", "term"))
    return exploded.filter(F.col("place").isNotNull())


def count_terms_per_passage(
    corpus: DataFrame, terms: Column, *keep_cols: str
) -> DataFrame:
    """Return one row per passage and distinct ``term`` in it, with its ``occurrences``.

    Run-length encodes each passage's sorted terms, so no shuffle is needed.
    """
    sorted_terms = F.col("ordered")
    run_starts = F.col("starts")
    run_index = F.col("run")
    positions = F.sequence(F.lit(0), F.size(sorted_terms))
    return (
        corpus.select(*keep_cols, F.sort_array(terms).alias("ordered"))
        .withColumn(
            "starts", F.filter(positions, lambda pos: _is_run_start(sorted_terms, pos))
        )
        .select("*", F.posexplode_outer(run_starts).alias("run", "start"))
        .filter(run_index + 1 < F.size(run_starts))
        .select(
            *keep_cols,
            sorted_terms[run_starts[run_index]].alias("term"),
            (run_starts[run_index + 1] - run_starts[run_index]).alias("occurrences"),
        )
    )


def count_terms(corpus: DataFrame, tokens: Column, n: int = 1) -> DataFrame:
    """Return each n-gram of order ``n`` as a ``term`` with its ``frequency``."""
    term = F.col("term") if n == 1 else ngram_at(F.col("terms"), F.col("place"), n)
    ngram_starts = explode_terms(corpus, tokens).filter(
        F.col("place") + n <= F.size("terms")
    )
    return ngram_starts.groupBy(term.alias("term")).agg(F.count("*").alias("frequency"))


def count_terms_and_passages(corpus: DataFrame, terms: Column) -> DataFrame:
    """Return each ``term`` with its ``frequency`` and its document frequency, ``n_passages``."""
    is_first = _is_run_start(F.col("terms"), F.col("place"))
    by_term = explode_terms(corpus, F.sort_array(terms)).groupBy("term")
    return by_term.agg(
        F.count("*").alias("frequency"), F.count_if(is_first).alias("n_passages")
    )


def count_known_terms(
    corpus: DataFrame, terms: Column, vocabulary: DataFrame
) -> DataFrame:
    """Like ``count_terms``, but restricted to the terms in ``vocabulary``."""
    occurrences = corpus.select(F.explode(terms).alias("term"))
    matched = join_lookup(occurrences, vocabulary.select("term"), ["term"])
    return matched.groupBy("term").agg(F.count("*").alias("frequency"))


def flag_known_terms(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a ``known`` flag to aggregated ``counts``, true for terms in ``vocabulary``."""
    flags = broadcast_if_small(vocabulary.select("term", F.lit(True).alias("known")))
    return counts.join(flags, "term", "left").withColumn(
        "known", F.col("known").isNotNull()
    )


def top_terms(counts: DataFrame, n: int = TOP_TERMS) -> DataFrame:
    """Rank the ``n`` most frequent terms, breaking ties by code point order."""
    return top_k(counts, n, [F.desc("frequency"), "term"])


def matrix_shape(corpus: DataFrame, counts: DataFrame) -> DataFrame:
    """Return document-term matrix dimensions, given ``count_terms_and_passages`` output."""
    row_stats = corpus.agg(
        F.count("*").alias("n_documents"), F.count_distinct("author").alias("n_classes")
    )
    col_stats = counts.agg(
        F.count("*").alias("n_terms"), F.sum("n_passages").alias("n_nonzero")
    )
    metrics = ("n_documents", "n_terms", "n_nonzero", "n_classes")
    return row_stats.unionByName(col_stats, allowMissingColumns=True).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics)
    )


def build_document_term_matrix(corpus: DataFrame, terms: Column) -> DataFrame:
    """Return every non-zero matrix entry, with an uncapped ``term_index`` in code point order."""
    index = number_rows(count_terms(corpus, terms), ["term"], "term_index")
    entries = count_terms_per_passage(corpus, terms, "passage_id")
    return join_lookup(
        entries, index.select("term", "term_index"), ["term"], counts=index
    ).select("passage_id", "term_index", "term", F.col("occurrences").cast("long"))


def term_rates_by_author(
    corpus: DataFrame, terms: Column, n: int = TOP_TERMS
) -> DataFrame:
    """Return each author's ``occurrences`` and ``rate`` for the corpus's top ``n`` terms."""
    counts = materialize(_count_by_author(corpus, terms))
    overall = (
        counts.dropna(subset="term").groupBy("term").agg(F.sum("n").alias("frequency"))
    )
    most_frequent = [row.term for row in top_terms(overall, n).collect()]

    entry = F.when(F.col("term").isin(most_frequent), F.struct("term", "n"))
    authors = (
        filter_labelled(counts)
        .groupBy("author")
        .agg(
            F.sum("n").alias("total"),
            F.map_from_entries(F.collect_list(entry)).alias("used"),
        )
        .withColumn("term", F.explode(F.lit(most_frequent).cast("array<string>")))
    )
    occurrences = F.coalesce(F.try_element_at("used", F.col("term")), F.lit(0))
    rate = F.coalesce(F.try_divide(occurrences, "total"), F.lit(0.0))
    return authors.select(
        "author", "term", occurrences.alias("occurrences"), rate.alias("rate")
    )


def vocabulary_coverage_by_author(
    corpus: DataFrame, terms: Column, vocab: DataFrame
) -> DataFrame:
    """Compute each author's out-of-vocabulary counts and rate against ``vocab``."""
    counts = flag_known_terms(_count_by_author(filter_labelled(corpus), terms), vocab)
    oov_count = F.when(F.col("known"), 0).otherwise(F.col("n"))
    totals = counts.groupBy("author").agg(
        F.sum("n").alias("n_words"),
        F.sum(oov_count).alias("n_unknown"),
        F.count_if(oov_count > 0).alias("n_unknown_distinct"),
    )
    return totals.withColumn("unknown_share", F.try_divide("n_unknown", "n_words"))


def top_ngrams_by_author(
    corpus: DataFrame, tokens: Column, orders: Sequence[int], k: int = 10
) -> DataFrame:
    """Rank each author's ``k`` most frequent n-grams of each order."""
    ngram_cols = {str(n): ngram_at(F.col("terms"), F.col("place"), n) for n in orders}
    counts = (
        explode_terms(filter_labelled(corpus), tokens, "author")
        .withColumns(ngram_cols)
        .unpivot("author", list(ngram_cols), "n", "ngram")
        .filter(F.col("ngram").isNotNull())
        .groupBy("author", F.col("n").cast("int").alias("n"), "ngram")
        .agg(F.count("*").alias("frequency"))
    )
    ranked = top_k_per_group(counts, k, ["author", "n"], [F.desc("frequency"), "ngram"])
    return ranked.select("author", "n", "rank", "ngram", "frequency")


def _is_run_start(sorted_terms: Column, pos: Column) -> Column:
    return ~F.get(sorted_terms, pos).eqNullSafe(F.get(sorted_terms, pos - 1))


def _count_by_author(corpus: DataFrame, terms: Column) -> DataFrame:
    # The outer explode preserves authors with no terms, as a null term with a count of zero.
    occurrences = corpus.select("author", F.explode_outer(terms).alias("term"))
    return occurrences.groupBy("author", "term").agg(F.count("term").alias("n"))
