"""Incremental updates to a stored corpus and its word counts from a change feed.

Each update writes a new version to the store's directory. Reapplying a feed is a no-op, and an
interrupted update leaves the previous version intact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.functions.text import words
from quillprint.operators.revisions import (
    adjust_word_counts,
    apply_changes,
    as_revisions,
    pending_changes,
)
from quillprint.operators.terms import count_terms
from quillprint.sources.versions import VersionedFolder

# Revisions are compacted into the base table once they reach this fraction of its row count.
COMPACTION_THRESHOLD = 0.05


class CorpusStore:
    """A versioned, merge-on-read corpus table. A new ``path`` is initialized from ``corpus``.

    To avoid rewriting a large table for a few corrections, revisions are stored separately and
    merged at read time until they reach the compaction threshold.
    """

    def __init__(
        self,
        path: str,
        corpus: DataFrame,
        compaction_threshold: float = COMPACTION_THRESHOLD,
    ):
        self._bases = VersionedFolder(corpus.sparkSession, path)
        self._rewrite_share = compaction_threshold
        if not self._bases.versions():
            self._bases.append(corpus=as_revisions(corpus))

    def read(self) -> DataFrame:
        """Return each passage with its ``origin``: ``kept``, ``updated`` or ``inserted``."""
        base_df, deltas = self._open()
        merged_df = (
            apply_changes(base_df, deltas.read("revisions"))
            if deltas.versions()
            else base_df
        )
        return merged_df.select("passage_id", "text", "author", "origin")

    def upsert(self, feed: DataFrame) -> DataFrame:
        """Upsert passages that have a newer record in ``feed``, and return the full corpus."""
        base_df, deltas = self._open()
        revisions_df = (
            deltas.read("revisions") if deltas.versions() else base_df.limit(0)
        )
        changes_df = pending_changes(apply_changes(base_df, revisions_df), feed)
        if not changes_df.isEmpty():
            revisions_df = apply_changes(revisions_df, changes_df)
            if revisions_df.count() >= self._rewrite_share * base_df.count():
                self._bases.append(corpus=apply_changes(base_df, revisions_df))
            else:
                deltas.append(revisions=revisions_df)
        return self.read()

    def _open(self) -> tuple[DataFrame, VersionedFolder]:
        version = self._bases.newest()
        deltas = VersionedFolder(
            self._bases.spark, f"{self._bases.folder}/over-{version}"
        )
        return self._bases.read("corpus", version), deltas


class WordCountStore:
    """Persisted word counts for ``corpus``, which must be the same each time the store is opened.

    Applied revisions are stored alongside the counts, so a refresh only has to tokenize the texts
    that changed.
    """

    def __init__(self, path: str, corpus: DataFrame):
        self._original = as_revisions(corpus)
        self._store = VersionedFolder(corpus.sparkSession, path)
        if not self._store.versions():
            counts_df = count_terms(corpus, words(F.col("text")))
            self._store.append(counts=counts_df, revisions=self._original.limit(0))

    def read(self) -> DataFrame:
        """Return a snapshot of the current ``term, frequency``, unaffected by later refreshes."""
        return self._store.read("counts")

    def refresh(self, feed: DataFrame) -> DataFrame:
        """Apply ``feed``, and return each term's ``frequency_before`` and ``frequency_after``."""
        before_df = self.read()
        revisions_df = self._store.read("revisions")
        replaced_text = F.col("text").alias("replaced_text")
        changes_df = pending_changes(
            apply_changes(self._original, revisions_df), feed, replaced_text
        )
        if not changes_df.isEmpty():
            self._store.append(
                counts=adjust_word_counts(before_df, changes_df),
                revisions=apply_changes(revisions_df, changes_df),
            )
        after_df = self.read().toDF("term", "frequency_after")
        return (
            before_df.toDF("term", "frequency_before")
            .join(after_df, "term", "full")
            .fillna(0)
        )
