"""A stream restarted at any point must produce the same result as an uninterrupted run."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from quillprint.plans import inputs, streams
from quillprint.runtime import filesystem
from quillprint.sources.tables import read_table
from quillprint.sources.versions import VersionedFolder
from quillprint.streaming import batches, feed
from quillprint.streaming.batches import Inbox
from quillprint.streaming.files import ingest_files
from quillprint.streaming.replay import replay_feed
from tests import folders
from tests.helpers import assert_same_rows, read_stored_rows, write_csv

INPUT_BATCHES = folders.EDGE_CASE_TABLES["passage_feed"]


def write_input_file(input_dir, name: str, rows: list[tuple]) -> Inbox:
    folders.write_rows(input_dir / f"{name}.parquet", "passage_feed", rows)
    return Inbox(str(input_dir), files_per_batch=1)


def test_incremental_runs_deduplicate_and_compact_totals(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected = streams.stream_term_frequency(spark, awkward_dir).collect()
    terms_df = read_table(spark, awkward_dir, "linear_terms")
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(batches, "FOLD_EVERY", 2)

    feed.count_words(
        spark,
        write_input_file(tmp_path / "in", "a", INPUT_BATCHES[4:]),
        output_dir,
        terms_df,
    )
    for name, rows in {
        "b": INPUT_BATCHES[:2],
        "c": INPUT_BATCHES[:1] * 500,
        "d": INPUT_BATCHES,
    }.items():
        inbox = write_input_file(tmp_path / "in", name, rows)
    assert_same_rows(
        feed.count_words(spark, inbox, output_dir, terms_df).collect(), expected
    )


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before storing", "after storing"]
)
def test_restart_after_mid_batch_failure_writes_rows_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch, stored
):
    create_marker = filesystem.create_marker

    def fail_on_second_batch(session, path):
        if stored or not path.endswith("/1"):
            create_marker(session, path)
        if path.endswith("/1"):
            raise InterruptedError

    for i in range(3):
        inbox = write_input_file(tmp_path / "in", str(i), INPUT_BATCHES[: 4 * i + 2])
    model = inputs.load_linear_model(spark, awkward_dir)
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "create_marker", fail_on_second_batch)
        feed.attribute_deliveries(spark, inbox, output_dir, model)

    resumed_df = feed.attribute_deliveries(spark, inbox, output_dir, model)
    assert sorted(row.delivery_id for row in resumed_df.collect()) == list(range(1, 10))


def test_totals_are_readable_while_stream_is_running(spark, tmp_path):
    inbox = replace(
        write_input_file(tmp_path / "in", "a", INPUT_BATCHES), poll_seconds=1
    )
    store = VersionedFolder(spark, str(tmp_path / "out"))
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(feed.count_daily_classes, spark, inbox, store.folder)
        try:
            while not (store.has(0) or job.done()):
                time.sleep(0.1)
            running_totals = batches.read_running_totals(
                store, ["day", "author"]
            ).collect()
        finally:
            for query in spark.streams.active:
                query.stop()

    assert sum(row.n_rows for row in running_totals) == 4
    assert_same_rows(job.result().collect(), running_totals)


def test_each_csv_file_is_ingested_once(spark, tmp_path):
    inbox = Inbox(str(tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    (tmp_path / "in").mkdir()
    assert ingest_files(spark, inbox, output_dir).collect() == []

    records = [("café\nmoor", 1), (None, 1), ("fog", "unknown")]
    write_csv(tmp_path / "in" / "a.csv", records)
    assert ingest_files(spark, inbox, output_dir).collect() == [(1, 2, 1, 9)]
    write_csv(tmp_path / "in" / "again" / "a.csv", records)
    assert ingest_files(spark, inbox, output_dir).collect() == [(1, 4, 2, 18)]
    quarantined_rows = read_stored_rows(tmp_path / "out" / "quarantine")
    assert [(row["text"], row["raw_author"]) for row in quarantined_rows] == [
        ("fog", "unknown")
    ] * 2


def test_large_and_small_csv_files_are_ingested_consistently(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    write_csv(tmp_path / "in" / "short.csv", [("a\nb", 1), ("c", None)])
    write_csv(tmp_path / "in" / "very [long].csv", [("a\nb", 1), ("c", None)] * 100)
    (tmp_path / "in" / "slips.csv").write_text(
        '\ntext,author\nhe stood 6",2\n' + "moor,2\n" * 99
    )
    inbox = Inbox(str(tmp_path / "in"), files_per_batch=2)

    totals_df = ingest_files(spark, inbox, str(tmp_path / "out"))
    assert sorted(totals_df.collect()) == [(1, 101, 2, 303), (2, 100, 1, 407)]
    assert len(read_stored_rows(tmp_path / "out" / "quarantine")) == 101


def test_multi_file_feed_is_replayed_in_place(spark, tmp_path):
    for i in range(7):
        write_input_file(tmp_path, str(i), INPUT_BATCHES[i : i + 1])
    assert replay_feed(spark, str(tmp_path)) == Inbox(str(tmp_path), files_per_batch=3)


def test_stream_preserves_session_config_and_leaves_no_active_queries(spark, empty_dir):
    original_conf = spark.conf.getAll
    assert streams.stream_class_distribution(spark, empty_dir).collect() == []
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
