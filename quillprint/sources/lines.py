"""Read text files in parallel while tracking each line's number within its file.

A first scan computes a summary of each input split. Only these summaries, one row per split, are
shuffled. A second scan then assigns line numbers, so even a single huge file is spread over many
tasks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quillprint.runtime import filesystem
from quillprint.runtime.sizing import broadcast_if_small
from quillprint.runtime.workspace import truncate_lineage

SPLIT_KEYS = ["file", "split_start"]

# The UTF-8 byte order mark, decoded as Latin-1.
_BYTE_ORDER_MARK = "ï»¿"
_UNQUOTED_COMMA_PATTERN = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
_MAX_HEADER_BYTES = 1 << 16


class SplitFiles(NamedTuple):
    """The ``lines`` of a set of files, and a materialized summary of their input ``splits``."""

    lines: DataFrame
    splits: DataFrame

    def numbered(self, splits: DataFrame | None = None) -> DataFrame:
        """Join lines to all or the given split summaries, and add a 1-based ``line_no``."""
        splits = self.splits if splits is None else splits
        line_no = F.col("lines_before") + F.col("serial") - F.col("first_serial") + 1
        return self.lines.join(broadcast_if_small(splits), SPLIT_KEYS).withColumn(
            "line_no", line_no
        )


def read_lines(
    spark: SparkSession, root: str, files: list[str] | None = None
) -> DataFrame:
    """Read each undecoded ``line`` of all files under ``root``, or of only the given ``files``.

    ``file`` is the path relative to ``root``, so it is stable when a corpus is moved.
    """
    return spark.read.text(
        files or root, lineSep="\n", recursiveFileLookup=True
    ).select(
        relative_path(spark, root, F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.file_size").alias("file_bytes"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def relative_path(spark: SparkSession, root: str, uri: Column) -> Column:
    depth = filesystem.folder_depth(spark, root)
    return F.regexp_replace(uri, rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]*+){{{depth}}}/", "")


def summarize_splits(lines: DataFrame, **extra_aggs: Column) -> SplitFiles:
    """Summarize each input split, including any ``extra_aggs`` over its lines and their ``serial``.

    Each summary includes ``header``, the first non-empty line of the split's file, and
    ``header_no``, its line number.
    """
    lines = _pin_splits(lines).withColumn("serial", F.monotonically_increasing_id())
    non_empty_serial = F.when(~F.col("line").isin("", "\r"), F.col("serial"))
    line_prefix = F.substring(F.col("line").cast("binary"), 1, _MAX_HEADER_BYTES)
    splits = lines.groupBy(*SPLIT_KEYS).agg(
        F.count("*").alias("n_lines"),
        F.min("serial").alias("first_serial"),
        F.min(non_empty_serial).alias("first_filled"),
        F.min_by(line_prefix, non_empty_serial).alias("header"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    splits = splits.withColumn(
        "lines_before",
        F.coalesce(F.sum("n_lines").over(preceding_splits_window()), F.lit(0)),
    )
    first_non_empty_no = (
        F.col("lines_before") + F.col("first_filled") - F.col("first_serial") + 1
    )
    file_window = Window.partitionBy("file")
    header = F.decode(
        F.min_by("header", first_non_empty_no).over(file_window), "ISO-8859-1"
    )
    summaries = splits.withColumns(
        {"header": header, "header_no": F.min(first_non_empty_no).over(file_window)}
    )
    return SplitFiles(lines, truncate_lineage(summaries))


def preceding_splits_window() -> WindowSpec:
    window = Window.partitionBy("file").orderBy("split_start")
    return window.rowsBetween(Window.unboundedPreceding, -1)


def parse_header(header: Column) -> Column:
    """Split a Latin-1 header line into column names, stripping any BOM, quotes and padding."""
    names = F.split(
        F.regexp_replace(header, f"^{_BYTE_ORDER_MARK}", ""), _UNQUOTED_COMMA_PATTERN
    )
    return F.transform(names, lambda name: F.btrim(name, F.lit('" \t\r')))


def _pin_splits(scan: DataFrame) -> DataFrame:
    """Pin a scan's input splits, which Spark would otherwise replan when the cluster resizes."""
    spark = scan.sparkSession
    jdf = scan.withColumn("line", F.col("line").cast("binary"))._jdf
    pinned = DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
    return pinned.withColumn("line", F.col("line").cast("string"))
