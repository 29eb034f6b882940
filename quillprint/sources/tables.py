"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from quillprint.runtime.sizing import collect_bounded

MAX_STOP_WORDS = 100_000

_COMPONENTS = ", ".join(f"pc{i} double" for i in range(1, 21))

SCHEMAS = {
    "passages": "passage_id long, text string, author int",
    "passage_feed": (
        "delivery_id long, passage_id long, text string, author string, "
        "sent_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "corpus_files": "file_id long, file_name string, arrived_at timestamp_ntz, content binary",
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "component_lines": "line_id long, ngram int, k int, csv_line string",
    "component_rows": f"row_id long, ngram int, k int, author int, {_COMPONENTS}",
    "stop_words": "word string",
    "linear_terms": "term string, term_index long",
    "linear_classes": "class_index long, author int, intercept double, weights array<double>",
    "tree_terms": "term string, term_index long",
    "tree_nodes": (
        "node_id long, left_id long, right_id long, term_index long, threshold double, author int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def is_parquet_table(path: str) -> bool:
    """Return whether ``path`` names a Parquet table rather than a CSV file or directory."""
    return path.rstrip("/").endswith(".parquet")


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the declared schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_path(spark, table_path(data_dir, name), name)


def read_stop_words(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read stop words from a table with a ``word`` column, or a text file with one per line."""
    words = (
        read_path(spark, path, "stop_words")
        if is_parquet_table(path)
        else spark.read.text(path)
    )
    return tuple(
        sorted(word for (word,) in collect_bounded(words, MAX_STOP_WORDS, "stop words"))
    )
