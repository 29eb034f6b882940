import pytest
from pyspark.sql import functions as F

from quillprint.jobs.maintenance import CorpusStore, WordCountStore
from quillprint.plans import jobs
from quillprint.runtime import filesystem
from quillprint.sources.tables import read_table
from tests.helpers import assert_same_rows


@pytest.fixture
def corpus(spark, awkward_dir):
    return read_table(spark, awkward_dir, "passages")


@pytest.fixture
def feeds(spark, awkward_dir):
    """Return the feed as two batches, with stale deliveries arriving late, then the full feed."""
    feed = read_table(spark, awkward_dir, "passage_feed")
    in_first_batch = F.col("delivery_id").isin(2, 4, 5)
    return feed.filter(in_first_batch), feed.filter(~in_first_batch), feed


@pytest.mark.parametrize(
    ("rewrite_share", "n_rewrites"), [(0.0, 2), (0.4, 1), (1.0, 0)]
)
def test_upsert_handles_out_of_order_and_replayed_feeds(
    spark, awkward_dir, corpus, feeds, tmp_path, rewrite_share, n_rewrites
):
    for feed in feeds:
        merged = CorpusStore(str(tmp_path), corpus, rewrite_share).upsert(feed)
    assert_same_rows(merged.collect(), jobs.corpus_upsert(spark, awkward_dir).collect())
    assert len(list((tmp_path / "corpus").iterdir())) == 1 + n_rewrites
    assert len(list(tmp_path.rglob("version=*"))) == 3


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_incremental_refresh_matches_full_recount(
    spark, awkward_dir, corpus, feeds, tmp_path, order
):
    for batch_index in order:
        WordCountStore(str(tmp_path), corpus).refresh(feeds[batch_index])
    counts_after_replay = (
        WordCountStore(str(tmp_path), corpus).refresh(feeds[2]).collect()
    )

    expected = jobs.term_frequency_refresh(spark, awkward_dir).collect()
    assert_same_rows(
        counts_after_replay,
        [(word, after, after) for word, _, after in expected if after],
    )


def test_interrupted_upsert_leaves_previous_version_intact(
    corpus, feeds, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    store = CorpusStore(str(tmp_path), corpus)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_marker", raise_interrupted)
        store.upsert(feeds[2])

    assert_same_rows(store.read().drop("origin").collect(), corpus.collect())
    assert store.upsert(feeds[2]).count() == corpus.count() + 4
