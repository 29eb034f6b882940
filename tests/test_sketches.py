from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillprint.operators.sketches import find_heavy_hitter_ngrams
from quillprint.plans import features, statistics
from tests.helpers import ngram_counts, read_stored_rows


def totals(data_dir: str, n: int) -> Counter:
    counts = Counter()
    for passage_counts in ngram_counts(data_dir, n).values():
        counts.update(passage_counts)
    return counts


def assert_within_error(
    estimates: list, exact_counts: Counter, resolution: int
) -> None:
    error_bound = exact_counts.total() / resolution
    assert {term for term, n in exact_counts.items() if n >= 2 * error_bound} <= {
        row.ngram for row in estimates
    }
    for row in estimates:
        assert row.n_occurrences == exact_counts.total()
        assert (
            exact_counts[row.ngram]
            >= error_bound
            >= abs(row.estimate - exact_counts[row.ngram])
        )


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows = statistics.approx_vocabulary_size(spark, data_dir).collect()
    assert sorted(row.n for row in rows) == [1, 2, 3]
    for row in rows:
        exact_counts = totals(data_dir, row.n)
        assert row.n_occurrences == exact_counts.total()
        assert row.n_distinct == pytest.approx(len(exact_counts), rel=0.03)


def test_approx_frequent_ngrams_are_within_error_bound(spark, data_dir):
    rows = statistics.approx_frequent_ngrams(spark, data_dir).collect()
    for n in (2, 3):
        assert_within_error(
            [row for row in rows if row.n == n], totals(data_dir, n), 10_000
        )


def test_error_bound_holds_when_sketch_exceeds_capacity(spark):
    token = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(
        -F.floor(F.sqrt("id") / 10)
    )
    tokens = spark.range(60_000, numPartitions=6).select(
        token.cast("string").alias("token")
    )
    exact_counts = Counter(token for (token,) in tokens.collect())

    estimates = find_heavy_hitter_ngrams(
        tokens, F.array("token"), orders=[1], resolution=100
    ).collect()
    assert estimates
    assert_within_error(estimates, exact_counts, 100)


def test_approx_length_quantiles_are_within_rank_tolerance(spark, data_dir):
    words_by_passage = dict(features.tokenize_words(spark, data_dir).collect())
    lengths_by_author = defaultdict(list)
    for row in read_stored_rows(data_dir, "passages"):
        lengths_by_author[row["author"]].append(
            len(words_by_passage[row["passage_id"]])
        )

    rows = statistics.approx_length_quantiles(spark, data_dir).collect()
    assert {row.author for row in rows} == set(lengths_by_author) - {None}
    for row in rows:
        lengths = np.array(lengths_by_author[row.author])
        assert row.n_passages == len(lengths)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in lengths
            assert (
                (lengths < estimate).sum() - 1
                <= quantile * len(lengths)
                <= (lengths <= estimate).sum() + 1
            )
