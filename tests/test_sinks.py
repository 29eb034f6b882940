import csv

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from quillprint.runtime import filesystem
from quillprint.sources.literal import literal_table
from quillprint.sources.sinks import (
    read_named_csv,
    read_report,
    write_named_csv,
    write_report,
)
from quillprint.sources.versions import VersionedFolder
from tests.helpers import list_data_files

USAGE_SCHEMA = "feature_name string, count long"


def test_write_report_preserves_line_order_in_single_file(spark, tmp_path, configure):
    shuffled_df = (
        spark.range(300)
        .repartition(5)
        .selectExpr("id AS line_no", "'  é' || id AS line")
    )
    lines = ["first", "", *(f"  é{i}" for i in range(300)), "last"]
    write_report(
        spark, [["first", ""], shuffled_df, ["last"]], str(tmp_path / "report")
    )

    [file] = list_data_files(tmp_path / "report")
    assert file.read_text("utf-8").splitlines() == lines
    configure("spark.sql.files.maxPartitionBytes", 400)
    assert sorted(read_report(spark, str(tmp_path / "report")).collect()) == [
        *enumerate(lines, 1)
    ]


def test_write_report_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "earlier.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        write_report(spark, [["new"]], str(tmp_path))
    assert [file.read_text() for file in tmp_path.iterdir()] == ["keep"]


def test_replace_refuses_to_overwrite_non_output_files(spark, tmp_path):
    (tmp_path / "corpus.csv").write_text("keep")
    for target in (tmp_path, tmp_path / "corpus.csv"):
        with pytest.raises(FileExistsError):
            write_report(spark, [["new"]], str(target), replace=True)
    assert [file.read_text() for file in tmp_path.iterdir()] == ["keep"]


def test_write_named_csv_overwrites_and_round_trips_special_characters(spark, tmp_path):
    folder = tmp_path / "usage"
    rows = [
        (term, i)
        for i, term in enumerate(["", "a,b", '"fog', "p\\q", "café", " x ", "#"])
    ]
    write_named_csv(literal_table(spark, [], USAGE_SCHEMA), str(folder), "usage.csv")
    assert (folder / "usage.csv").read_text() == "feature_name,count\n"

    write_named_csv(literal_table(spark, rows, USAGE_SCHEMA), str(folder), "usage.csv")
    assert list_data_files(folder) == [folder / "usage.csv"]
    actual = read_named_csv(spark, str(folder), USAGE_SCHEMA).collect()
    assert sorted(actual) == sorted((*row, "usage.csv") for row in rows)
    with (folder / "usage.csv").open(encoding="utf-8") as file:
        assert {row["feature_name"] for row in csv.DictReader(file)} == {
            term for term, _ in rows
        }


def test_failed_rename_raises_os_error(spark, tmp_path):
    with pytest.raises(OSError):
        filesystem.rename(spark, str(tmp_path / "missing"), str(tmp_path / "target"))


def test_version_is_committed_only_after_all_tables_are_written(spark, tmp_path):
    store = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.newest()
    store.append(a=spark.range(1), b=spark.range(1))

    failing_df = spark.range(2).select(
        F.raise_error("stopped").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        store.append(a=spark.range(2), b=failing_df)
    assert store.versions() == [0]
    assert store.read("a").count() == 1

    store.append(a=spark.range(3), b=spark.range(3))
    assert store.read("a").count() == 3
    with pytest.raises(FileExistsError):
        store.write(0, a=spark.range(4))
