"""Output writers. Only human-readable reports are written from a single partition."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from quillprint.runtime import filesystem
from quillprint.sources.lines import read_lines, summarize_splits
from quillprint.sources.literal import literal_table

# A report section: either a DataFrame of ``line_no`` and ``line``, or a sequence of lines.
Section = DataFrame | Sequence[str]

_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_SPARK_OUTPUT_PATTERNS = ("part-*", "_*", ".*.crc", ".spark-staging-*")


def safe_overwrite_writer(
    df: DataFrame, folder: str, *allowed_files: str
) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``folder`` holds more than previous output."""
    if not filesystem.contains_only(
        df.sparkSession, folder, (*_SPARK_OUTPUT_PATTERNS, *allowed_files)
    ):
        raise FileExistsError(
            f"{folder} holds files that are not the result of an earlier run."
        )
    return df.write.mode("overwrite")


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in ``folder``, and return a DataFrame that reads from it."""
    safe_overwrite_writer(df, folder).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_report(
    spark: SparkSession, sections: Sequence[Section], folder: str, replace: bool = False
) -> None:
    """Write the sections in order as one UTF-8 text file.

    Unless ``replace`` is set, an existing ``folder`` raises an error and is left unchanged.
    """
    section_dfs = [
        _section_to_df(spark, section).select(
            F.lit(index).alias("section"), "line_no", "line"
        )
        for index, section in enumerate(sections)
    ]
    lines = reduce(DataFrame.unionByName, section_dfs).repartition(1)
    sorted_lines = lines.sortWithinPartitions("section", "line_no").select("line")
    writer = (
        safe_overwrite_writer(sorted_lines, folder) if replace else sorted_lines.write
    )
    writer.text(folder, compression="none")


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a report into a DataFrame of ``line_no`` and ``line``."""
    lines = summarize_splits(read_lines(spark, folder)).numbered()
    return lines.select(F.col("line_no").cast("int"), "line")


def write_named_csv(df: DataFrame, folder: str, file_name: str) -> None:
    """Overwrite ``folder`` with a summary table, written as a single CSV named ``file_name``."""
    spark = df.sparkSession
    writer = safe_overwrite_writer(df.repartition(1), folder, file_name)
    writer.options(**_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=0).csv(
        folder, compression="none"
    )
    [part_file] = (
        name
        for name in filesystem.list_names(spark, folder)
        if name.startswith("part-")
    )
    filesystem.rename(spark, f"{folder}/{part_file}", f"{folder}/{file_name}")


def read_named_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read ``write_named_csv`` output, adding ``file_name``. Empty fields become empty strings."""
    df = (
        spark.read.options(**_LOSSLESS_CSV_OPTIONS, multiLine=True)
        .schema(schema)
        .csv(folder)
    )
    return df.select("*", "_metadata.file_name").fillna("")


def _section_to_df(spark: SparkSession, section: Section) -> DataFrame:
    if isinstance(section, DataFrame):
        return section
    return literal_table(spark, enumerate(section), "line_no int, line string")
