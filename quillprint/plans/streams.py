"""Streaming queries that replay a data directory's stored history in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.plans.inputs import load_linear_model
from quillprint.plans.sql_parts import (
    AUTHOR_EXPR,
    WORDS_EXPR,
    csv_records_cte,
    linear_ranking_cte,
)
from quillprint.runtime.workspace import new_scratch_path
from quillprint.sources.tables import read_table, table_path
from quillprint.streaming import feed
from quillprint.streaming.batches import Inbox
from quillprint.streaming.files import ingest_files
from quillprint.streaming.replay import replay_archive, replay_feed

_DELIVERIES_CTE = f"""
deliveries AS (
    SELECT DISTINCT delivery_id, passage_id, text, {AUTHOR_EXPR} AS author, sent_at::DATE AS day
    FROM passage_feed)"""

_RANKED_DELIVERIES_CTE = (
    f"{_DELIVERIES_CTE}, {linear_ranking_cte('deliveries', 'delivery_id')}"
)


def stream_corpus_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest CSV files into the corpus table and aggregate it by author."""
    inbox = replay_archive(read_table(spark, data_dir, "corpus_files"))
    return ingest_files(spark, inbox, new_scratch_path(spark, "stream"))


STREAM_CORPUS_INGEST_SQL = f"""
WITH {csv_records_cte()}
SELECT author, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
       coalesce(sum(length(text)), 0)::BIGINT AS n_chars
FROM records WHERE author IS NOT NULL GROUP BY author"""


def stream_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the author of each incoming delivery with the stored linear model."""
    model = load_linear_model(spark, data_dir)
    return feed.attribute_deliveries(spark, *_prepare_stream_io(spark, data_dir), model)


STREAM_ATTRIBUTION_SQL = f"""
WITH {_RANKED_DELIVERIES_CTE}
SELECT delivery_id, passage_id, candidate AS prediction, score
FROM deliveries JOIN ranking USING (delivery_id) WHERE rank = 1"""


def stream_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts for the feed and flag words in the stored model's vocabulary."""
    vocabulary = read_table(spark, data_dir, "linear_terms")
    return feed.count_words(spark, *_prepare_stream_io(spark, data_dir), vocabulary)


STREAM_TERM_FREQUENCY_SQL = f"""
WITH {_DELIVERIES_CTE}
SELECT word, count(*) AS frequency, count(DISTINCT delivery_id) AS n_deliveries,
       word IN (SELECT term FROM linear_terms) AS known
FROM (SELECT delivery_id, unnest({WORDS_EXPR}) AS word FROM deliveries) GROUP BY word"""


def stream_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming labelled passages by day and author to monitor class balance."""
    return feed.count_daily_classes(spark, *_prepare_stream_io(spark, data_dir))


STREAM_CLASS_DISTRIBUTION_SQL = f"""
WITH {_DELIVERIES_CTE}
SELECT day, author, count(*) AS n_rows FROM deliveries
WHERE day IS NOT NULL AND author IS NOT NULL GROUP BY ALL"""


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the stored linear model's daily accuracy on incoming labelled passages."""
    model = load_linear_model(spark, data_dir)
    return feed.track_daily_accuracy(spark, *_prepare_stream_io(spark, data_dir), model)


STREAM_DAILY_ACCURACY_SQL = f"""
WITH {_RANKED_DELIVERIES_CTE}
SELECT day, count(*) AS n_rows, count(*) FILTER (candidate = author) AS n_correct,
       n_correct / n_rows AS accuracy
FROM deliveries JOIN ranking USING (delivery_id)
WHERE rank = 1 AND day IS NOT NULL AND author IS NOT NULL GROUP BY day"""


def _prepare_stream_io(spark: SparkSession, data_dir: str) -> tuple[Inbox, str]:
    return replay_feed(spark, table_path(data_dir, "passage_feed")), new_scratch_path(
        spark, "stream"
    )
