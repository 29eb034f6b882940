"""Deduplicate texts so each is processed once, then join the results back to the documents."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillprint.llm.support.frames import temp_column_name, salted_join


def text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def id_sort_key(column_name: str) -> Column:
    """Cast an ID column to a long sort key that orders nulls last."""
    return F.coalesce(F.col(column_name).cast("long"), F.lit((1 << 63) - 1))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return ``digest, text, n_bytes, first_id, n_copies, text_id`` for each distinct text.

    ``text_id`` is unique but non-deterministic, so the result must be materialized before use.
    """
    keyed = docs.select(text_digest().alias("digest"), "doc_id", "text")
    texts = keyed.groupBy("digest").agg(
        F.coalesce(F.first("text"), F.lit("")).alias("text"),
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("n_copies"),
    )
    return texts.withColumns(
        {"n_bytes": F.octet_length("text"), "text_id": F.monotonically_increasing_id()}
    )


def join_to_documents(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join per-text ``results`` to ``docs`` and add the columns built by ``derive_columns``.

    ``results`` must be a materialized table with ``digest`` and ``n_copies`` columns.
    ``derive_columns`` receives the matching row as a struct, which is null if there is no match.
    """
    digest_col = temp_column_name("digest")
    result_col = temp_column_name("finding")
    lookup = results.select(
        F.col("digest").alias(digest_col), F.struct("*").alias(result_col)
    )
    keyed = docs.withColumn(digest_col, text_digest())
    joined = salted_join(
        keyed, lookup, digest_col, f"{result_col}.n_copies", F.col("doc_id"), "left"
    )
    return joined.withColumns(dict(derive_columns(F.col(result_col)))).drop(
        digest_col, result_col
    )
