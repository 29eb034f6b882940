"""Corpus statistics from mergeable sketches, computed in one scan with minimal shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillprint.functions.text import ngram_at
from quillprint.operators.corpus import filter_labelled
from quillprint.operators.terms import explode_terms
from quillprint.sources.literal import literal_table

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_DISTINCT_BUCKET_BITS = 14

# A frequent-items sketch with m counters overestimates by at most 3.5 / m of all occurrences. Eight
# counters per unit of resolution keep that below half of the allowed error.
_COUNTERS_PER_UNIT = 8

# Per-task sketches are first merged in this many groups, so that no single task receives them all.
_MERGE_GROUPS = 512


def estimate_distinct_ngrams(
    corpus: DataFrame, tokens: Column, orders: Sequence[int]
) -> DataFrame:
    """Return the exact ``n_occurrences`` and an estimated ``n_distinct`` for each order ``n``."""

    def build(ngram: Column) -> Column:
        # Append a suffix because the sketch ignores empty strings, which are valid tokens.
        return F.hll_sketch_agg(
            F.concat(ngram, F.lit(".")).cast("binary"), _DISTINCT_BUCKET_BITS
        )

    sketches = _build_ngram_sketches(corpus, tokens, orders, build, F.hll_union_agg)
    estimates = sketches.withColumn("n_distinct", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )
    orders_df = literal_table(corpus.sparkSession, [(n,) for n in orders], "n int")
    return orders_df.join(estimates, "n", "left").fillna(0)


def find_heavy_hitter_ngrams(
    corpus: DataFrame, tokens: Column, orders: Sequence[int], resolution: int = 10_000
) -> DataFrame:
    """Find frequent n-grams without shuffling the long tail of rare ones.

    With ``e = n_occurrences / resolution``, every n-gram that occurs at least ``2e`` times is
    reported, none that occurs fewer than ``e`` times is, and each ``estimate`` is within ``e`` of
    the true count.
    """
    n_counters = F.lit(_COUNTERS_PER_UNIT * resolution)
    sketches = _build_ngram_sketches(
        corpus,
        tokens,
        orders,
        build=lambda ngram: F.call_function(
            "approx_top_k_accumulate", ngram, n_counters
        ),
        merge=lambda sketch: F.call_function(
            "approx_top_k_combine", sketch, n_counters
        ),
    )
    top_ngrams = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(resolution)
    )
    return (
        sketches.select(
            "n", F.inline(top_ngrams).alias("ngram", "estimate"), "n_occurrences"
        )
        .filter(F.col("ngram").isNotNull())
        .filter(F.col("estimate") >= 1.5 * F.col("n_occurrences") / resolution)
    )


def length_quantiles(
    corpus: DataFrame, tokens: Column, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the percentiles ``p50``, ``p90`` and so on of each author's passage lengths.

    Lengths have low cardinality, so a histogram summarizes them compactly and exactly.
    """
    histogram = (
        filter_labelled(corpus)
        .groupBy("author", F.size(tokens).alias("length"))
        .count()
    )
    author_window = Window.partitionBy("author")
    cumulative_count = F.sum("count").over(author_window.orderBy("length"))
    cdf = histogram.withColumn(
        "percent", 100 * cumulative_count / F.sum("count").over(author_window)
    )
    return cdf.groupBy("author").agg(
        F.sum("count").alias("n_passages"),
        *(
            F.min(F.when(F.col("percent") >= p, F.col("length"))).alias(f"p{p}")
            for p in percentiles
        ),
    )


def _build_ngram_sketches(
    corpus: DataFrame,
    tokens: Column,
    orders: Sequence[int],
    build: Callable[[Column], Column],
    merge: Callable[[Column], Column],
) -> DataFrame:
    """Return ``n``, ``n_occurrences`` and ``sketch`` per order; empty if there are no tokens."""
    ngrams = explode_terms(corpus, tokens).select(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        *(
            ngram_at(F.col("terms"), F.col("place"), n).alias(f"ngram_{n}")
            for n in orders
        ),
    )
    aggs_by_order = [
        F.struct(F.lit(n), F.count(f"ngram_{n}"), build(F.col(f"ngram_{n}")))
        for n in orders
    ]
    return (
        ngrams.groupBy("group")
        .agg(F.array(*aggs_by_order).alias("orders"))
        .select(F.inline("orders").alias("n", "count", "sketch"))
        .groupBy("n")
        .agg(
            F.sum("count").alias("n_occurrences"),
            merge(F.col("sketch")).alias("sketch"),
        )
    )
