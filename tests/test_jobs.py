"""End-to-end tests for the batch jobs, from synthetic CSV input to the written output."""

import csv
import re
from dataclasses import replace

import numpy as np
import pytest
from quillprint.jobs.ingest import run_corpus_ingest
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    make_synthetic_passages,
    read_stored_rows,
    write_csv,
)

PASSAGES = [*make_synthetic_passages(149), (None, 1)]


@pytest.fixture(scope="module")
def inbox(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("inbox")
    write_csv(folder / "first.csv", [*PASSAGES[:100], ("moor", "unknown")])
    write_csv(folder / "second file.csv", PASSAGES[100:])
    return str(folder)


def read_log_lines(output_dir) -> list[str]:
    [file] = list_data_files(output_dir / "logs")
    return file.read_text("utf-8").splitlines()


def test_ingest_detects_encoding_per_file_and_is_idempotent(spark, tmp_path):
    write_csv(tmp_path / "in" / "old.csv", [("café", 1), ("alone",), ("a", 1, "extra")])
    write_csv(
        tmp_path / "in" / "new.csv", [("“café”", 2), ("ünknown", "n/a")], "utf-8-sig"
    )
    for _ in range(2):
        counts = run_corpus_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    assert set(counts.drop("file_id").collect()) == {
        ("latin1", 3, 1, 2, 4),
        ("utf-8", 2, 1, 1, 6),
    }
    loaded, quarantined = (
        read_stored_rows(tmp_path / "out" / name) for name in ("corpus", "quarantine")
    )
    assert sorted((row["text"], row["author"]) for row in loaded) == [
        ("café", 1),
        ("“café”", 2),
    ]
    assert {row["text"]: row["reason"] for row in quarantined} == {
        "alone": "field_count",
        "a": "field_count",
        "ünknown": "bad_author",
    }


def test_ingest_lists_empty_and_hidden_files(spark, tmp_path):
    for name in ("a b.csv", "_b.csv"):
        write_csv(tmp_path / "in" / name, [("moor", 1)])
    (tmp_path / "in" / "empty.csv").touch()
    with pytest.warns(UserWarning, match="_b.csv"):
        counts = run_corpus_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    rows = counts.select("encoding", "n_records").collect()
    assert_same_rows(rows, [("utf-8", 1), ("utf-8", 0), (None, 0)])
