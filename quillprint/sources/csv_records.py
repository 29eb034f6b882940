"""Parallel detection of CSV record boundaries across input splits of any size.

Spark's multiline CSV reader processes each file in a single task. Here, a record ends at the first
unquoted line feed, and a quote opens a quoted field only at the start of the field. Each line, or
sequence of lines, is a transition on the quote state (open or closed): it sets the state
(``settles``), toggles it (``flips``) or leaves it unchanged. Transitions are aggregated per split,
and a prefix scan over these summaries gives the initial state of each split.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quillprint.functions.arrays import let
from quillprint.runtime.sizing import broadcast_if_small
from quillprint.runtime.workspace import truncate_lineage
from quillprint.sources.lines import (
    SPLIT_KEYS,
    SplitFiles,
    preceding_splits_window,
    summarize_splits,
)

LATIN_1 = "ISO-8859-1"

# A record that exceeds this size or never closes its quote is malformed; its lines are not merged.
MAX_RECORD_BYTES = 64 << 20

_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_FIELD_PATTERN = rf'{_QUOTED_PATTERN}(?!")[^,\n]*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+{_QUOTED_PATTERN}"[^"]*+\z'

# Applied to a whole file: matches a record with all quotes closed, falling back to a single line.
RECORD_PATTERN = (
    rf"(?!\r?(?:\n|\z))(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?=\n|\z)|[^\n]++)"
)

_PASSTHROUGH_COLUMNS = ("file", "header", "header_no")


def summarize_csv_splits(lines: DataFrame) -> SplitFiles:
    """Summarize each CSV input split, including whether it starts inside a quoted field."""
    serial = F.col("serial")
    flips = F.col("flips")
    settles = F.col("settles")
    files = summarize_splits(
        _with_quote_transitions(lines),
        settles=F.max_by(settles, F.when(settles.isNotNull(), serial)),
        flips=_count_after(
            F.collect_list(F.when(flips == 1, serial)),
            F.max(F.when(settles.isNotNull(), serial)),
        ),
        may_open=F.bool_or((flips == 1) | settles.eqNullSafe(1)),
    )
    starts_open = _is_quote_open_after(preceding_splits_window(), F.lit(0))
    splits = files.splits.withColumn("starts_open", starts_open).drop(
        "settles", "flips"
    )
    return files._replace(splits=splits)


def assemble_records(files: SplitFiles) -> DataFrame:
    """Return each Latin-1 ``record`` with its ``file``, first ``line_no`` and the file's header.

    Only splits that may contain multiline records are shuffled.
    """
    needs_merge = F.col("may_open") | (F.col("starts_open") == 1)
    record = F.decode(F.col("line").cast("binary"), LATIN_1).alias("record")
    single_line_records = files.numbered(files.splits.filter(~needs_merge)).select(
        *_PASSTHROUGH_COLUMNS, "line_no", record
    )
    multiline_splits = files.splits.filter(needs_merge)
    return (
        single_line_records
        if multiline_splits.isEmpty()
        else single_line_records.union(
            _merge_multiline_records(files.numbered(multiline_splits), record)
        )
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add ``flips`` (the line toggles the quote state) and ``settles`` (sets it: 1 open, 0 closed)."""
    has_quote = F.col("line").contains('"')
    line = F.decode(F.col("line").cast("binary"), LATIN_1)
    end_states = {
        "if_closed": has_quote & line.rlike(_UNCLOSED_QUOTE_PATTERN),
        "if_open": ~has_quote
        | F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN),
    }
    if_closed, if_open = map(F.col, end_states)
    transitions = {
        "flips": (if_closed & ~if_open).cast("int"),
        "settles": F.when(if_closed == if_open, if_open.cast("int")),
    }
    return lines.withColumns(end_states).withColumns(transitions).drop(*end_states)


def _count_after(serials: Column, lower_bound: Column) -> Column:
    def count_greater(args: Column) -> Column:
        return F.size(F.filter(args["serials"], lambda serial: serial > args["last"]))

    return let(
        F.struct(
            serials.alias("serials"), F.coalesce(lower_bound, F.lit(-1)).alias("last")
        ),
        count_greater,
    )


def _is_quote_open_after(window: WindowSpec, initial_state: Column) -> Column:
    """Return the quote state after applying ``settles``, then ``flips``, for each row in ``window``."""
    n_flips = F.coalesce(F.sum("flips").over(window), F.lit(0))
    base_state = F.last(F.col("settles") + n_flips, ignorenulls=True).over(window)
    return (F.coalesce(base_state, initial_state) + n_flips) % 2


def _merge_multiline_records(lines: DataFrame, record: Column) -> DataFrame:
    split_window = Window.partitionBy(*SPLIT_KEYS).orderBy("line_no")
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn(
        "was_open", _is_quote_open_after(preceding_window, F.col("starts_open"))
    )
    is_open = (F.coalesce("settles", "was_open") + F.col("flips")) % 2 == 1
    start_line_no = F.max(F.when(F.col("was_open") == 0, F.col("line_no")))
    lines = lines.select(
        *(*_PASSTHROUGH_COLUMNS, "split_start", "line_no", record),
        is_open.alias("is_open"),
        (is_open | (F.col("was_open") == 1)).alias("is_piece"),
        start_line_no.over(
            split_window.rowsBetween(Window.unboundedPreceding, 0)
        ).alias("begun"),
    )

    # A record continued from an earlier split inherits its start line number from that split. Its
    # size is checked before its lines are collected, so that an unclosed quote cannot send the
    # rest of the file to a single task.
    fragments = lines.filter("is_piece").fillna({"begun": 0})
    segments = fragments.groupBy(*SPLIT_KEYS, "begun").agg(
        F.sum(F.length("record") + 1).alias("size"),
        F.bool_and("is_open").alias("stays_open"),
    )
    last_starts = segments.groupBy(*SPLIT_KEYS).agg(F.max("begun").alias("last"))
    previous_start = F.max("last").over(preceding_splits_window())
    segments = segments.join(
        last_starts.select(*SPLIT_KEYS, previous_start.alias("carried")), SPLIT_KEYS
    ).withColumn(
        "first", F.when(F.col("begun") > 0, F.col("begun")).otherwise(F.col("carried"))
    )
    record_window = Window.partitionBy("file", "first")
    is_malformed = F.bool_and("stays_open").over(record_window) | (
        F.sum("size").over(record_window) > MAX_RECORD_BYTES
    )
    overrides = segments.select(
        *SPLIT_KEYS, "begun", "first", is_malformed.alias("is_slip")
    )
    overrides = truncate_lineage(
        overrides.filter(F.col("is_slip") | (F.col("begun") == 0))
    )

    record_key = F.when(F.col("is_slip"), F.col("line_no")).otherwise(
        F.coalesce("first", "begun")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "record")))["record"]
    resolved_fragments = fragments.join(
        broadcast_if_small(overrides), [*SPLIT_KEYS, "begun"], "left"
    )
    merged_records = resolved_fragments.groupBy(*_PASSTHROUGH_COLUMNS, record_key).agg(
        F.array_join(sorted_lines, "\n")
    )
    return (
        lines.filter(~F.col("is_piece"))
        .select(*_PASSTHROUGH_COLUMNS, "line_no", "record")
        .union(merged_records)
    )
