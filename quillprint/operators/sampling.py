"""Deterministic sampling, train/test splits and cross-validation folds.

Each row is assigned by hashing its key, so no shuffle is needed and the result is independent of
row order and partitioning. Keying on ``text`` keeps duplicate passages together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillprint.functions.numbers import keyed_uniform

SEED = 100
TRAIN_FRACTION = 0.8
TRIAL_FRACTION = 0.0001

TRAIN = "train"
TEST = "test"


def sample(
    df: DataFrame, fraction: float | Column, seed: int = SEED, key: str = "passage_id"
) -> DataFrame:
    """Keep each row with probability ``fraction``, without replacement."""
    return df.filter(keyed_uniform(F.col(key), seed, "sample") < fraction)


def nested_samples(
    df: DataFrame, one_in: Sequence[int], seed: int = SEED, key: str = "passage_id"
) -> DataFrame:
    """Draw several samples in one scan, tagged by ``one_in``. Each contains the smaller ones."""
    largest_sample = sample(df, 1 / min(one_in), seed, key)
    tagged = largest_sample.select(F.explode(F.lit(list(one_in))).alias("one_in"), "*")
    return sample(tagged, 1 / F.col("one_in"), seed, key)


def with_split(
    df: DataFrame,
    seed: int = SEED,
    key: str = "passage_id",
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add ``split``: ``train`` with probability ``train_fraction``, else ``test``."""
    random_value = keyed_uniform(F.col(key), seed, "split")
    return df.withColumn(
        "split", F.when(random_value < train_fraction, TRAIN).otherwise(TEST)
    )


def assign_fold(key: str, n_folds: int, seed: int = SEED) -> Column:
    """Return a 1-based fold number for each value of the ``key`` column."""
    return (F.floor(keyed_uniform(F.col(key), seed, "fold") * n_folds) + 1).cast("int")


def with_fold_split(
    df: DataFrame, fold: int, n_folds: int, seed: int = SEED, key: str = "passage_id"
) -> DataFrame:
    """Add ``split``: ``test`` for the rows in ``fold`` (1-based), else ``train``."""
    assigned_fold = assign_fold(key, n_folds, seed)
    return df.withColumn("split", F.when(assigned_fold == fold, TEST).otherwise(TRAIN))


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Keep the rows in the training split."""
    return df.filter(F.col("split") == TRAIN)


def count_leaked_passages(corpus: DataFrame) -> DataFrame:
    """Count, per author, the test passages whose exact text also appears in the training split.

    A model can memorize these passages, so they inflate test accuracy.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    digest_stats = corpus.groupBy(digest, "author").agg(
        F.count_if(F.col("split") == TEST).alias("n_test"),
        F.bool_or(F.col("split") == TRAIN).alias("trained"),
    )
    in_train = F.bool_or("trained").over(Window.partitionBy("digest"))
    return (
        digest_stats.withColumn(
            "n_seen", F.when(in_train, F.col("n_test")).otherwise(0)
        )
        .groupBy("author")
        .agg(F.sum("n_test").alias("n_test"), F.sum("n_seen").alias("n_seen"))
        .withColumn("seen_share", F.try_divide("n_seen", "n_test"))
    )
