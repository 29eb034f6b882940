"""Format conversations as token sequences with a loss mask, and parse them back into turns.

Roles and texts are encoded separately, with special token ids inserted between them. As a result,
no token spans a boundary, the mask is exact, and content can never encode to a control token.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.llm.bpe import BytePairCodec
from quillprint.llm.support.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_list_array,
)
from quillprint.llm.support.frames import with_running_totals, salted_join
from quillprint.llm.support.scratch import ScratchSpace, keep
from quillprint.llm.support.texts import Columns, as_strings, with_computed_columns
from quillprint.runtime.sizing import broadcast_if_small

MAX_TURNS = 512

_FORMATTED_SCHEMA = (
    "n_turns long, formatted string, token_ids array<int>, loss_mask array<boolean>"
)
_PARSED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    Content is escaped by doubling backslashes and inserting one after the first character of every
    marker and every ``foreign`` control string (those that other chat templates would interpret).
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    foreign: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control
            for control in self.markers + self.foreign
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, contents: list[str]) -> list[str]:
        control_strings = self.markers + self.foreign
        prefix_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in control_strings
        )
        pattern = re.compile("|".join((r"\\", *prefix_patterns)))
        return [pattern.sub(r"\g<0>\\", content) for content in contents]

    def unescape(self, contents: list[str]) -> list[str]:
        return [re.sub(r"(?s)\\(.)", r"\1", content) for content in contents]


def format_conversations(
    turns: DataFrame,
    codec: BytePairCodec,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Assemble rows of ``conv_id, turn, role, text`` into training sequences.

    Returns ``conv_id, part, n_turns, formatted, token_ids, loss_mask``. The three markers use the
    first ids after the codec's vocabulary. The loss mask covers the texts of ``learned_role`` and
    their end markers. Conversations longer than ``max_turns`` are split into consecutive parts,
    numbered from 0.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    parts = _assign_parts(
        turns.select(F.struct("conv_id").alias("key"), turn.alias("turn")), max_turns
    )

    # Nest part in the key: as a separate key it is constant-folded, and Spark then shuffles twice.
    keyed = parts.withColumn("key", F.struct("key.conv_id", "part"))
    grouped = keyed.repartition("key").groupBy("key")
    ordered = grouped.agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.sum(F.octet_length("turn.text") + 1).alias("size"),
    )
    assembled = with_computed_columns(
        ordered,
        lambda batch: _assemble_sequences(batch["turns"], codec, template),
        _FORMATTED_SCHEMA,
        "size",
    )
    return assembled.select("key.*", "n_turns", "formatted", "token_ids", "loss_mask")


def parse_sequences(
    sequences: DataFrame, codec: BytePairCodec, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``token_ids`` into ``turns``, and add the text under ``loss_mask`` as ``loss_text``."""

    def decode_content(ids: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        escaped = as_strings(codec.decode(to_list_array(ids, lengths)))
        return pa.array(template.unescape(escaped), pa.string())

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        ids, lengths = flatten_list_array(batch["token_ids"])
        starts, separators, ends = (
            np.flatnonzero(ids == codec.n_ids + i) for i in range(3)
        )
        roles, texts = (
            decode_content(
                ids[concat_ranges(left + 1, right - left - 1)], right - left - 1
            )
            for left, right in ((starts, separators), (separators, ends))
        )
        turns = pa.StructArray.from_arrays([roles, texts], ["role", "text"])
        in_loss = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False) & (
            ids < codec.n_ids
        )
        n_turns = row_sums(ids == codec.n_ids, lengths)
        return to_list_array(turns, n_turns), decode_content(
            ids[in_loss], row_sums(in_loss, lengths)
        )

    return with_computed_columns(sequences, parse_batch, _PARSED_SCHEMA, "token_ids")


def _assign_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's ``part``. Long conversations are range-partitioned to avoid skew."""
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1.")
    long_convs = keep(turns.groupBy("key").count().filter(F.col("count") > max_turns))
    first_part = F.lit(0).cast("long")
    if long_convs.isEmpty():
        return turns.withColumn("part", first_part)

    long_keys = broadcast_if_small(long_convs.select("key"))
    with ScratchSpace(turns.sparkSession) as scratch:
        to_split = turns.join(long_keys, "key", "semi")
        to_split = scratch.write(
            to_split.withColumn("row", F.monotonically_increasing_id())
        )
        ranked = with_running_totals(
            to_split, ["key", "turn", "row"], {"place": F.lit(1)}, scratch
        )
        end_offsets = scratch.write(
            with_running_totals(long_convs, ["key"], {"end": F.col("count")}, scratch)
        )
        part = F.expr(f"(place - 1 - (end - count)) div {max_turns:d}").alias("part")
        numbered = salted_join(ranked, end_offsets, "key", "count", F.col("place"))
        numbered = keep(numbered.select("key", "turn", part))
    return (
        turns.join(long_keys, "key", "anti")
        .withColumn("part", first_part)
        .union(numbered)
    )


def _assemble_sequences(
    conversations: pa.ListArray, codec: BytePairCodec, template: ChatTemplate
) -> Columns:
    turns = conversations.flatten()
    n_turns = conversations.value_lengths().to_numpy()
    roles, texts = (
        template.escape(as_strings(turns.field(name))) for name in ("role", "text")
    )
    role_ids, role_lengths = flatten_list_array(codec.encode(roles))
    text_ids, text_lengths = flatten_list_array(codec.encode(texts))

    lengths = role_lengths + text_lengths + len(template.markers)
    starts = lengths_to_offsets(lengths)[:-1]
    separators = starts + 1 + role_lengths
    ends = starts + lengths - 1
    ids = np.empty(lengths.sum(), np.int32)
    ids[starts], ids[separators], ids[ends] = codec.n_ids + np.arange(3)
    ids[concat_ranges(starts + 1, role_lengths)] = role_ids
    ids[concat_ranges(separators + 1, text_lengths)] = text_ids

    # The mask is a prefix sum: +1 where a learned_role text starts, -1 after its end marker.
    in_loss = pc.equal(turns.field("role"), template.learned_role).to_numpy(
        zero_copy_only=False
    )
    deltas = np.zeros(len(ids) + 1, np.int8)
    deltas[separators[in_loss] + 1], deltas[ends[in_loss] + 1] = 1, -1
    mask = np.cumsum(deltas[:-1]) > 0

    start, sep, end = template.markers
    rendered = [
        f"{start}{role}{sep}{text}{end}"
        for role, text in zip(roles, texts, strict=True)
    ]
    formatted = pc.binary_join(
        to_list_array(pa.array(rendered, pa.string()), n_turns), ""
    )
    n_tokens = row_sums(lengths, n_turns)
    return (
        n_turns,
        formatted,
        to_list_array(ids, n_tokens),
        to_list_array(mask, n_tokens),
    )
