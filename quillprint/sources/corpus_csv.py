"""Reader for corpora delivered as CSV files with ``text`` and ``author`` header columns.

The input is a CSV file, a directory of CSV files, or an *archive*: a Parquet table with the bytes
of one file per row. Quoted fields may contain doubled quotes and line breaks, and backslash is not
an escape character. Every record is parsed by Spark's CSV parser with an explicit schema. Each file
has its own header, which may list the two required columns in any order and include extra columns.

Each record has ``file_id``, ``position`` (increasing within the file), ``text``, ``raw_author``,
``author`` and ``fault``. ``fault`` is ``field_count`` if the number of fields differs from the
header, or ``missing_column`` if the header lacks a required column. In the latter case, ``text``
contains the raw record.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillprint.functions.arrays import let
from quillprint.functions.numbers import parse_author
from quillprint.operators.corpus import filter_labelled
from quillprint.runtime import filesystem
from quillprint.runtime.parallel import repartition_if_few_splits, repartition_if_skewed
from quillprint.runtime.sizing import collect_bounded
from quillprint.sources.csv_records import (
    LATIN_1,
    RECORD_PATTERN,
    summarize_csv_splits,
    assemble_records,
)
from quillprint.sources.lines import parse_header, read_lines, relative_path
from quillprint.sources.literal import literal_table
from quillprint.sources.tables import is_parquet_table, read_path

MISSING_COLUMN = "missing_column"
MAX_LAYOUTS = 256

_CSV_DIALECT = {
    "escape": '"',
    # Outside Latin-1, so it never occurs in the input. The default would drop NUL bytes.
    "charToEscapeQuoteEscaping": "\u2400",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled records as a corpus, keyed by file ID and position.

    Raises ``ValueError`` if any file's header lacks ``text`` or ``author``.
    """
    records, _ = _scan_records(spark, path, strict=True)
    passage_id = F.struct("file_id", "position").alias("passage_id")
    return filter_labelled(records).select(passage_id, "text", "author")


def read_records(
    spark: SparkSession, path: str, files: list[str] | None = None
) -> DataFrame:
    """Read Latin-1 records from ``path`` or the given ``files`` in it, skipping headers and empty lines."""
    return _scan_records(spark, path, files)[0]


def read_by_header(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``file_id, status, text, author``, with one ``ok`` row per record in files with a
    valid header and one ``missing_column`` row for every other file, including empty files.
    """
    records, headers = _scan_records(spark, input_dir)
    valid_headers = headers.filter(_has_required_columns(F.col("header")))
    invalid_files = (
        list_files(spark, input_dir)
        .filter(~F.col("is_hidden"))
        .join(valid_headers, "file_id", "anti")
    )
    parsed_records = records.filter(~F.col("fault").eqNullSafe(MISSING_COLUMN))
    return parsed_records.select(
        "file_id", F.lit("ok").alias("status"), "text", "author"
    ).unionByName(
        invalid_files.select("file_id", F.lit(MISSING_COLUMN).alias("status")),
        allowMissingColumns=True,
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files as ``file_id``, ``file`` (relative to ``root``) and ``is_hidden`` (Spark skips it)."""
    uris = literal_table(spark, zip(filesystem.list_files(spark, root)), "uri string")
    relative_paths = uris.select(relative_path(spark, root, F.col("uri")).alias("file"))
    is_hidden = F.col("file").rlike(r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_$")
    return relative_paths.select(
        derive_file_id(F.col("file")), "file", is_hidden.alias("is_hidden")
    )


def unpack_archive(archive_df: DataFrame, output_dir: str) -> None:
    """Write each archived file, byte for byte, to a new ``<output_dir>/file_id=<id>`` partition.

    A trailing line feed is appended, which does not produce an extra record.
    """
    contents = repartition_if_skewed(
        archive_df.select("file_id", F.col("content").cast("string")), "file_id"
    )
    contents.write.partitionBy("file_id").text(output_dir)


def derive_file_id(file_path: Column) -> Column:
    """Extract the ID from a ``file_id=<id>`` parent directory, falling back to a hash of the path."""
    partition_value = F.regexp_extract(
        file_path, r"(?:^|/)file_id=(-?\d+)/[^/]+$", 1
    ).try_cast("long")
    return F.coalesce(partition_value, F.xxhash64(file_path)).alias("file_id")


def _scan_records(
    spark: SparkSession, path: str, files: list[str] | None = None, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed records and at least one ``file_id, header`` row per file with a header."""
    if is_parquet_table(path):
        scan_df = read_path(spark, path, "corpus_files")
        content = F.decode("content", LATIN_1)
        header = F.regexp_extract(content, r"\A(?:\r?\n)*+([^\n]*+)", 1).alias("header")
        headers = scan_df.select("file_id", header).filter(
            ~F.col("header").isin("", "\r")
        )
        exploded = F.posexplode(
            F.regexp_extract_all("content", F.lit(RECORD_PATTERN), 0)
        )
        records = scan_df.select("file_id", header, content.alias("content"))
        records = records.select(
            "file_id", "header", exploded.alias("position", "record")
        )
        records = records.filter(F.col("position") > 0)
    else:
        scan_df = read_lines(spark, path, files)
        split_files = summarize_csv_splits(scan_df)
        file_id = derive_file_id(F.col("file"))
        headers = split_files.splits.select(file_id, "header").dropna()
        records = assemble_records(split_files).filter(
            F.col("line_no") > F.col("header_no")
        )
        records = records.select(
            file_id, "header", F.col("line_no").alias("position"), "record"
        )

    layouts = _collect_header_layouts(headers)
    if (invalid_header := layouts.pop(None, None)) and strict:
        raise ValueError(
            f"A header in {path} lacks text or author: {','.join(invalid_header)[:200]!r}."
        )
    return (
        _parse_records(
            repartition_if_few_splits(records, scan_df, "file_id", "position"), layouts
        ),
        headers,
    )


def _collect_header_layouts(headers: DataFrame) -> dict[str | None, list[str]]:
    """Map each valid header to its column names, and ``None`` to those of one invalid header."""
    header = F.col("header")
    layouts = headers.groupBy(F.when(_has_required_columns(header), header)).agg(
        F.min(parse_header(header))
    )
    return dict(collect_bounded(layouts, MAX_LAYOUTS, "different headers"))


def _has_required_columns(header: Column) -> Column:
    return (
        F.size(F.array_intersect(parse_header(header), F.lit(["text", "author"]))) == 2
    )


def _parse_records(records: DataFrame, layouts: dict[str, list[str]]) -> DataFrame:
    record = _strip_carriage_return(F.col("record"))
    parsed = (
        F.when(F.col("header") == header, _parse_with_layout(record, layouts[header]))
        for header in layouts
    )
    unparsed = _build_record_struct(
        record, F.lit(None).cast("string"), F.lit(MISSING_COLUMN)
    )

    # A generator expression parses each record once, however many downstream filters use its fields.
    fields = F.inline(F.array(F.coalesce(*parsed, unparsed)))
    return (
        records.filter(record != "")
        .select("file_id", F.col("position").cast("long"), fields)
        .withColumn("author", parse_author(F.col("raw_author")))
    )


def _parse_with_layout(record: Column, column_names: list[str]) -> Column:
    schema = (
        "".join(f"c{i} string, " for i in range(len(column_names))) + "malformed string"
    )

    def extract_fields(row: Column) -> Column:
        text, author = (
            row[f"c{column_names.index(name)}"] for name in ("text", "author")
        )
        return _build_record_struct(
            text, author, F.when(row["malformed"].isNotNull(), "field_count")
        )

    return let(F.from_csv(record, schema, _CSV_DIALECT), extract_fields)


def _build_record_struct(text: Column, author: Column, fault: Column) -> Column:
    text_or_null = F.when(text != "", text)
    return F.struct(
        text_or_null.alias("text"), author.alias("raw_author"), fault.alias("fault")
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
