"""Corpus preparation and author profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.operators.ranking import number_rows


def as_corpus(
    df: DataFrame, key: str = "passage_id", text: str = "text", label: str = "author"
) -> DataFrame:
    """Map a DataFrame of labelled texts to the corpus schema. ``key`` must be unique."""
    return df.select(
        F.col(key).alias("passage_id"),
        F.col(text).alias("text"),
        F.col(label).alias("author"),
    )


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null author."""
    return df.filter(F.col("author").isNotNull())


def preview(corpus: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` passages, ordered by ``passage_id``."""
    return corpus.orderBy("passage_id").limit(n)


def authors_by_appearance(corpus: DataFrame) -> DataFrame:
    """Return each author's ``first_passage_id`` and 1-based order of ``appearance``."""
    first_passages = (
        filter_labelled(corpus)
        .groupBy("author")
        .agg(F.min("passage_id").alias("first_passage_id"))
    )
    numbered = number_rows(first_passages, ["first_passage_id"], "appearance")
    return numbered.withColumn("appearance", (F.col("appearance") + 1).cast("int"))


def class_sizes(corpus: DataFrame) -> DataFrame:
    """Return each author's row count as ``n_rows``."""
    return filter_labelled(corpus).groupBy("author").agg(F.count("*").alias("n_rows"))


def class_size_summary(corpus: DataFrame) -> DataFrame:
    """Return the number of authors, and the mean and population stddev of their row counts."""
    return class_sizes(corpus).agg(
        F.count("*").alias("n_classes"),
        F.avg("n_rows").alias("mean_size"),
        F.stddev_pop("n_rows").alias("std_dev"),
    )
