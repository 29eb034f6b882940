"""Archive, whole-file and split reads must match Python's csv module. All data is synthetic."""

import csv
import io
import re
from itertools import cycle

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from quillprint.operators.sampling import with_split
from quillprint.runtime.parallel import get_parallelism
from quillprint.sources import csv_records
from quillprint.sources.corpus_csv import read_by_header, read_corpus, read_records
from quillprint.sources.tables import read_table
from tests import folders
from tests.helpers import assert_same_rows, make_synthetic_passages, write_csv

FIELDS = st.text(' ,"\\#\n\r\t\0\x85éa7', max_size=6) | st.sampled_from(
    ["7", " 12", "+3", "text"]
)
FILES = st.tuples(
    st.lists(st.lists(FIELDS, max_size=3), min_size=20, max_size=40),
    st.sampled_from([["\n"], ["\r\n"], ["\n", "\r\n"], ["\r\n", "\n", "\n"]]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL, csv.QUOTE_NONE]),
    st.booleans(),
)
EDGE_CASE_ROWS = [
    ["text", "author"],
    [" "],
    [""],
    [],
    [],
    ["\r"],
    ['"\r\n"\n', "1", ""],
    ["a"],
    ["b"],
]
READ_MODES = ["archive", "whole files", "in splits"]


def barely_quoted(field: str) -> str:
    """Quote a field only when required for parsing; embedded quotes alone do not require it."""
    return (
        '"' + field.replace('"', '""') + '"'
        if re.search(r'^"|[,\r\n]|^$', field)
        else field
    )


def file_bytes(
    records: list, line_endings: list[str], quoting: int, unterminated: bool
) -> bytes:
    content = line_endings[0] * unterminated
    for fields, line_ending in zip([["text", "author"], *records], cycle(line_endings)):
        if quoting == csv.QUOTE_NONE:
            content += ",".join(map(barely_quoted, fields)) + line_ending
        else:
            csv.writer(line := io.StringIO(), quoting=quoting).writerow(fields)
            content += line.getvalue().removesuffix("\r\n") + line_ending
    return content.removesuffix(line_ending if unterminated else "").encode("latin1")


def write_input_files(folder, read_mode: str, contents: list[bytes], configure) -> str:
    if read_mode == "archive":
        rows = [
            (i, "x.csv", folders.march_datetime(1), content)
            for i, content in enumerate(contents)
        ]
        folders.write_rows(folder / "files.parquet", "corpus_files", rows)
        return str(folder / "files.parquet")
    if read_mode == "in splits":
        configure("spark.sql.files.maxPartitionBytes", 100)
    for i, content in enumerate(contents):
        (folder / f"file_id={i}").mkdir()
        (folder / f"file_id={i}" / "a b.csv").write_bytes(content)
    return str(folder)


def build_expected_record(file_id: int, fields: list[str]) -> tuple:
    is_number = len(fields) > 1 and re.fullmatch(r"\s*[+-]?\d+\s*", fields[1], re.ASCII)
    return (
        file_id,
        fields[0] or None,
        int(fields[1]) if is_number else None,
        len(fields) == 2,
    )


@pytest.mark.parametrize("way", READ_MODES)
@given(files=st.lists(FILES, min_size=4, max_size=6))
@example(
    files=[
        (EDGE_CASE_ROWS, endings, 0, True)
        for endings in (["\n"], ["\n", "\r\n"], ["\r\n", "\n"])
    ]
)
def test_records_match_the_csv_module(spark, tmp_path_factory, configure, way, files):
    contents = [file_bytes(*file) for file in files]
    records = read_records(
        spark,
        write_input_files(tmp_path_factory.mktemp("csv"), way, contents, configure),
    )
    assert_same_rows(
        records.selectExpr("file_id", "text", "author", "fault IS NULL").collect(),
        [
            build_expected_record(i, row)
            for i, (rows, *_) in enumerate(files)
            for row in rows
            if row
        ],
    )


def test_reads_large_and_small_files_together(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    large_file_rows = [
        (f'line {i}\n"goes"\n\non' if i % 3 else f"line {i}", i) for i in range(200)
    ]
    write_csv(tmp_path / "long.csv", large_file_rows)
    write_csv(tmp_path / "deeper" / "short.csv", [("café", 7)])

    records = read_records(spark, str(tmp_path)).collect()
    assert_same_rows(
        [(row.text, row.author) for row in records], [*large_file_rows, ("café", 7)]
    )
    assert len({(row.file_id, row.position) for row in records}) == len(records)


@pytest.mark.parametrize("way", READ_MODES)
def test_unbalanced_quote_does_not_drop_subsequent_records(
    spark, tmp_path, configure, way
):
    unescaped_quotes = (
        b'\ntext,author\na 5" nail,1\nhe stood 6",2\n'
        + b"moor,3\n" * 50
        + b'"fog\nbank",4\n'
    )
    unclosed_quote = b'text,author\n"open,5\n' + b"heath,6\n" * 50
    path = write_input_files(
        tmp_path, way, [unescaped_quotes, unclosed_quote], configure
    )
    record_counts = (
        read_corpus(spark, path).groupBy("author", "text").count().orderBy("author")
    )
    assert record_counts.collect() == [
        (1, 'a 5" nail', 1),
        (2, 'he stood 6"', 1),
        (3, "moor", 50),
        (4, "fog\nbank", 1),
        (6, "heath", 50),
    ]


@pytest.mark.parametrize("way", READ_MODES[1:])
def test_multiline_records_are_limited_to_max_record_bytes(
    spark, tmp_path, configure, monkeypatch, way
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 500)
    within_limit, over_limit = (b'"' + b"moor,1\n" * n + b'end",2\n' for n in (60, 80))
    path = write_input_files(
        tmp_path, way, [b"text,author\n" + within_limit + over_limit], configure
    )
    assert dict(read_corpus(spark, path).groupBy("text").count().collect()) == {
        "moor,1\n" * 60 + "end": 1,
        "moor": 79,
        'end"': 1,
    }


def test_columns_are_resolved_by_header_name(spark, tmp_path, configure):
    contents = [
        b'author,text\r\n1,"a,\nb"\r\n2, c \r\n',
        b'\xef\xbb\xbf"id, old",text,"author"\n9,d,3\n',
        b"text,writer\ne,4\nf,5\n",
        b"",
        b"text,author",
    ]
    path = write_input_files(tmp_path, "whole files", contents, configure)
    assert_same_rows(
        read_by_header(spark, path).collect(),
        [(0, "ok", "a,\nb", 1), (0, "ok", " c ", 2), (1, "ok", "d", 3)]
        + [(file_id, "missing_column", None, None) for file_id in (2, 3)],
    )
    with pytest.raises(ValueError, match="text,writer"):
        read_corpus(spark, path)


def test_train_test_split_is_independent_of_input_path(spark, tmp_path):
    input_dirs = [tmp_path / "here", tmp_path / "some where" / "else"]
    for input_dir in input_dirs:
        write_csv(input_dir / "corpus.csv", make_synthetic_passages(100))
    paths = [*input_dirs, input_dirs[0] / "corpus.csv", input_dirs[0] / "*.csv"]
    first, *others = (
        sorted(with_split(read_corpus(spark, str(p))).collect()) for p in paths
    )
    assert len(first) == 100 and all(other == first for other in others)


def test_passage_ids_are_independent_of_partitioning(spark, tmp_path, configure):
    for name in "abcdef":
        write_csv(tmp_path / f"{name}.csv", make_synthetic_passages(5))
    expected = read_corpus(spark, str(tmp_path)).collect()
    configure("spark.sql.files.maxPartitionBytes", 100)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)

    assert sorted(read_corpus(spark, str(tmp_path)).collect()) == sorted(expected)
    assert len({row.passage_id for row in expected}) == 30


def test_single_file_is_partitioned_evenly_across_cores(spark, tmp_path):
    write_csv(tmp_path / "corpus.csv", make_synthetic_passages(400))
    partition_sizes = (
        read_corpus(spark, str(tmp_path / "corpus.csv")).rdd.glom().map(len).collect()
    )
    assert max(partition_sizes) < 1.5 * 400 / get_parallelism(spark)
