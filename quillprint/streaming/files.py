"""Streaming job that ingests CSV files into the corpus as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillprint.operators.corpus import filter_labelled
from quillprint.runtime.filesystem import escape_glob
from quillprint.sources.corpus_csv import read_records
from quillprint.sources.literal import literal_table
from quillprint.streaming.batches import Inbox, append_batches

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_RECORD_SCHEMA = "file_id long, text string, raw_author string, author int"


def ingest_files(spark: SparkSession, inbox: Inbox, output_dir: str) -> DataFrame:
    """Ingest each incoming file exactly once, decoded as Latin-1.

    Records with an author go to the ``corpus`` table and the rest to ``quarantine``. Returns
    each author's ``n_rows``, ``n_files`` and ``n_chars`` in the corpus so far.
    """

    # The stream carries only file paths, at most ``files_per_batch`` at a time. Each micro-batch
    # then reads its files in input splits, just as the batch jobs do.
    def route_records(new_files: DataFrame) -> dict[str, DataFrame]:
        records = literal_table(spark, [], _RECORD_SCHEMA)
        if files := [escape_glob(path) for (path,) in new_files.collect()]:
            records = read_records(spark, inbox.folder, files).select(*records.columns)
        return {
            "corpus": filter_labelled(records).drop("raw_author"),
            "quarantine": records.filter(F.isnull("author")).drop("author"),
        }

    listing = inbox.read(
        spark, "binaryFile", _LISTING_SCHEMA, recursiveFileLookup="true"
    )
    corpus = append_batches(
        listing.select("path"), inbox, output_dir, route_records, "corpus"
    )
    return corpus.groupBy("author").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("file_id").alias("n_files"),
        F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("n_chars"),
    )
