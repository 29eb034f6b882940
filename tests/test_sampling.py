import math

from pyspark.sql import functions as F

from quillprint.operators import sampling

N_ROWS = 200_000


def keys(spark, n_partitions: int = 4):
    return spark.range(10**10, 10**10 + 3 * N_ROWS, 3, n_partitions).toDF("passage_id")


def is_within_sampling_error(count: int, n: int, fraction: float) -> bool:
    return abs(count - n * fraction) <= 5 * math.sqrt(n * fraction * (1 - fraction)) + 1


def test_nested_samples_have_expected_size_and_train_fraction(spark):
    samples = sampling.with_split(
        sampling.nested_samples(keys(spark), (10_000, 100, 10, 1))
    )
    sizes = samples.groupBy("one_in").agg(
        F.count("*"), F.count_if(F.col("split") == "train")
    )
    assert sizes.count() == 4
    for one_in, size, n_train in sizes.collect():
        assert is_within_sampling_error(size, N_ROWS, 1 / one_in)
        assert is_within_sampling_error(n_train, size, 0.8)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed):
        return set(sampling.sample(df, 0.01, seed).collect())

    baseline = collect_sample(keys(spark, 1), 100)
    assert baseline == collect_sample(keys(spark, 7).orderBy(F.desc("passage_id")), 100)
    assert is_within_sampling_error(
        len(baseline & collect_sample(keys(spark), 101)), len(baseline), 0.01
    )


def test_every_row_is_held_out_in_exactly_one_fold(spark):
    df = keys(spark).limit(9_000)
    folds = [
        set(sampling.with_fold_split(df, fold, 3).filter("split = 'test'").collect())
        for fold in (1, 2, 3)
    ]
    assert sum(map(len, folds)) == len(set().union(*folds)) == 9_000
    assert all(is_within_sampling_error(len(fold), 9_000, 1 / 3) for fold in folds)
