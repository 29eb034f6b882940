import pytest
from pyspark.sql import functions as F

from quillprint.models.features import TextFeatures
from quillprint.operators import ranking
from quillprint.operators.lookup import join_lookup
from quillprint.operators.ranking import top_k_by_frequency, number_rows
from quillprint.operators.vocabulary import Vocabulary
from quillprint.runtime.sizing import BROADCAST_SETTING
from tests.helpers import make_corpus, physical_plan

PASSAGES = [
    ("The moor wind and the moor", 1),
    ("Wind moor â", 1),
    ("Fog the river fog", 2),
    ("River fog", 2),
    ("ship, storm", 5),
    ("moor", 1),
    (None, None),
]
STOP_WORDS = ("the", "and", "Â")


@pytest.mark.parametrize("partitions", [1, 5])
def test_max_terms_breaks_ties_by_code_point(spark, partitions):
    corpus_df = make_corpus(spark, PASSAGES).repartition(partitions)
    vectorizer = TextFeatures(STOP_WORDS, max_terms=3).fit(corpus_df)

    assert dict(vectorizer.vocabulary.table.collect()) == {
        "moor": 0,
        "fog": 1,
        "river": 2,
    }
    vectors = dict(
        vectorizer.transform(corpus_df).select("passage_id", "vector").collect()
    )
    assert [vectors[i] for i in (0, 2, 4, 6)] == [
        ([0], [2]),
        ([1, 2], [2, 1]),
        ([], []),
        ([], []),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    unsorted_df = spark.range(5_000).select((F.col("id") * 7 % 5_000).alias("key"))
    numbered_df = number_rows(unsorted_df, ["key"], "number")

    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(numbered_df.collect()) == [(i, i) for i in range(5_000)]


@pytest.mark.parametrize("k", [1, 25, 30, 1_000])
def test_top_k_matches_full_sort(spark, k):
    counts_df = spark.range(100).select("id", (F.col("id") % 10).alias("frequency"))
    expected = sorted(counts_df.collect(), key=lambda row: (-row.frequency, row.id))[:k]
    top_rows = (
        top_k_by_frequency(counts_df, k, ["id"], "place").orderBy("place").collect()
    )
    assert top_rows == [(*row, rank) for rank, row in enumerate(expected)]


def test_top_k_prunes_tied_rows_before_sorting(spark, monkeypatch):
    sort_input_counts = []

    def number_rows_spy(df, *args):
        sort_input_counts.append(df.count())
        return number_rows(df, *args)

    monkeypatch.setattr(ranking, "number_rows", number_rows_spy)
    frequency = F.when(F.col("id") >= 99_990, 2).otherwise(1).alias("frequency")
    counts_df = spark.range(100_000).select(
        F.nullif("id", F.lit(0)).alias("key"), frequency
    )
    top_rows = (
        top_k_by_frequency(counts_df, 3_000, ["key"], "place")
        .orderBy("place")
        .collect()
    )

    assert [row.key for row in top_rows] == [
        *range(99_990, 100_000),
        None,
        *range(1, 2_990),
    ]
    assert sort_input_counts[0] < 9_000


def test_vocabulary_learn_scans_corpus_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    corpus_df = make_corpus(spark, PASSAGES)
    instrumented_df = corpus_df.mapInArrow(count_rows, corpus_df.schema)
    assert (
        Vocabulary.learn(
            instrumented_df, F.split("text", " "), ngram=2, max_terms=2
        ).n_terms
        == 2
    )
    assert rows_read.value == len(PASSAGES)


def test_join_lookup_avoids_shuffling_hot_key(spark, configure):
    configure(BROADCAST_SETTING, 1_000)
    join_key = (
        F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id") % 1_200).alias("key")
    )
    skewed_df = spark.range(6_000).select("id", join_key)
    lookup_df = spark.range(1_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("entry")
    )

    joined_df = join_lookup(skewed_df, lookup_df, ["key"])
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key").collect()
    )
    assert all(
        operator in physical_plan(joined_df)
        for operator in ("LeftAnti, BuildRight", "SortMergeJoin")
    )
