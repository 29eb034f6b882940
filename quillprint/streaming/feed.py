"""Streaming jobs over Parquet files of deliveries.

Deliveries are deduplicated by ``delivery_id``, however often or late they arrive. A watermark
cannot guarantee that, so the state store retains every ID seen so far, and nothing else.

The aggregation jobs end each run by writing their cumulative result to the ``totals`` table.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillprint.functions.numbers import parse_author
from quillprint.functions.text import words
from quillprint.models.attributor import Attributor
from quillprint.operators.evaluation import accuracy_by, with_accuracy
from quillprint.operators.terms import count_terms_and_passages, flag_known_terms
from quillprint.runtime.parallel import Batches
from quillprint.sources.sinks import write_table
from quillprint.sources.tables import SCHEMAS
from quillprint.streaming.batches import Inbox, append_batches, aggregate_batches


def attribute_deliveries(
    spark: SparkSession, inbox: Inbox, output_dir: str, model: Attributor
) -> DataFrame:
    """Predict each delivery's author with a linear ``model``, and append to ``predictions``."""

    def predict_batch(batch: DataFrame) -> dict[str, DataFrame]:
        passages = batch.withColumnRenamed("passage_id", "revised_id")
        predictions = model.predict(_key_by_delivery_id(passages)).select(
            "delivery_id",
            F.col("revised_id").alias("passage_id"),
            "prediction",
            "score",
        )
        return {"predictions": predictions}

    deliveries = _deduplicate_deliveries(
        _read_feed(spark, inbox).select("delivery_id", "passage_id", "text")
    )
    return append_batches(deliveries, inbox, output_dir, predict_batch, "predictions")


def count_words(
    spark: SparkSession, inbox: Inbox, output_dir: str, known_terms: DataFrame
) -> DataFrame:
    """Track ``frequency`` and ``n_deliveries`` per ``word``, and flag those in ``known_terms``."""

    def count_batch(batch: DataFrame) -> DataFrame:
        counts = count_terms_and_passages(batch, words(F.col("text")))
        return counts.withColumnRenamed("n_passages", "n_deliveries")

    deliveries = _deduplicate_deliveries(
        _read_feed(spark, inbox).select("delivery_id", "text")
    )
    totals = aggregate_batches(deliveries, inbox, output_dir, ["term"], count_batch)
    return _write_totals(
        flag_known_terms(totals, known_terms).withColumnRenamed("term", "word"),
        output_dir,
    )


def count_daily_classes(
    spark: SparkSession, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Maintain running counts of labelled deliveries by ``day`` sent and ``author``."""

    def count_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("day", "author").agg(F.count("*").alias("n_rows"))

    deliveries = _deduplicate_deliveries(
        _filter_dated_and_labelled(_read_feed(spark, inbox)).drop("text")
    )
    totals = aggregate_batches(
        deliveries, inbox, output_dir, ["day", "author"], count_batch
    )
    return _write_totals(totals, output_dir)


def track_daily_accuracy(
    spark: SparkSession, inbox: Inbox, output_dir: str, model: Attributor
) -> DataFrame:
    """Track a model's accuracy on labelled deliveries by ``day`` sent."""

    def count_batch(batch: DataFrame) -> DataFrame:
        return accuracy_by(model.predict(_key_by_delivery_id(batch)), "day").drop(
            "accuracy"
        )

    deliveries = _deduplicate_deliveries(
        _filter_dated_and_labelled(_read_feed(spark, inbox))
    )
    totals = aggregate_batches(deliveries, inbox, output_dir, ["day"], count_batch)
    return _write_totals(with_accuracy(totals), output_dir)


def _write_totals(totals: DataFrame, output_dir: str) -> DataFrame:
    return write_table(totals, f"{output_dir}/totals")


def _read_feed(spark: SparkSession, inbox: Inbox) -> DataFrame:
    return inbox.read(spark, "parquet", SCHEMAS["passage_feed"])


def _filter_dated_and_labelled(feed: DataFrame) -> DataFrame:
    day = F.col("sent_at").cast("date")
    author = parse_author(F.col("author"))
    parsed_df = feed.select(
        "delivery_id", day.alias("day"), author.alias("author"), "text"
    )
    return parsed_df.dropna(subset=["day", "author"])


def _key_by_delivery_id(batch: DataFrame) -> DataFrame:
    # Models need a unique key, and one passage may have several deliveries.
    return batch.withColumn("passage_id", F.col("delivery_id"))


def _deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    # The stateful operator shuffles every input row, so deduplicate within each Arrow batch first.
    return feed.mapInArrow(_deduplicate_within_batches, feed.schema).dropDuplicates(
        ["delivery_id"]
    )


def _deduplicate_within_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield batch.take(
            np.unique(batch["delivery_id"].to_numpy(), return_index=True)[1]
        )
