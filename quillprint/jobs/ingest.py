"""Batch job that ingests raw CSV files into a typed corpus table."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillprint.operators.lookup import join_lookup
from quillprint.sources.corpus_csv import read_records
from quillprint.sources.encodings import file_encodings, in_own_encoding
from quillprint.sources.sinks import write_table


def run_corpus_ingest(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Read each file with its detected encoding and quarantine invalid records.

    Writes the tables ``files``, ``corpus`` and ``quarantine``, the last with a ``reason`` of
    ``missing_column``, ``field_count`` or ``bad_author``. Reruns overwrite them, so the job is
    idempotent. Returns one row of counts per file, computed from the written tables. Files that
    Spark treats as hidden are listed with a null encoding and trigger a warning.
    """
    files_df = write_table(file_encodings(spark, input_path), f"{output_dir}/files")
    if hidden_file := files_df.filter(F.isnull("encoding")).first():
        warnings.warn(
            f"Hidden files such as {hidden_file.file} were not read.", stacklevel=2
        )
    files_df = files_df.select("file_id", "encoding")
    reason = F.coalesce("fault", F.when(F.isnull("author"), "bad_author"))
    decoded_df = join_lookup(
        read_records(spark, input_path), files_df, ["file_id"]
    ).select(
        "file_id",
        *(
            in_own_encoding(F.col(c), F.col("encoding")).alias(c)
            for c in ("text", "raw_author")
        ),
        "author",
        reason.alias("reason"),
    )
    valid_df = decoded_df.filter(F.isnull("reason")).select("file_id", "text", "author")
    invalid_df = decoded_df.filter(F.isnotnull("reason")).select(
        "file_id", "reason", "text", "raw_author"
    )
    corpus_df = write_table(valid_df, f"{output_dir}/corpus")
    quarantine_df = write_table(invalid_df, f"{output_dir}/quarantine")

    loaded_counts = corpus_df.groupBy("file_id").agg(
        F.count("*").alias("n_loaded"), F.sum(F.length("text")).alias("n_chars")
    )
    quarantine_counts = quarantine_df.groupBy("file_id").agg(
        F.count("*").alias("n_quarantined")
    )
    counts = (
        files_df.join(loaded_counts, "file_id", "left")
        .join(quarantine_counts, "file_id", "left")
        .fillna(0)
    )
    n_records = (F.col("n_loaded") + F.col("n_quarantined")).alias("n_records")
    return counts.select(
        "file_id", "encoding", n_records, "n_loaded", "n_quarantined", "n_chars"
    )
