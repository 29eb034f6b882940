"""Text statistics for common quality rules, and the ratio features derived from them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quillprint.llm.support.arrays import factorize_rows
from quillprint.llm.support.texts import TokenizedTexts, map_texts, split_words

# The characters that count as symbols.
SYMBOL_PATTERN = r"[#*$%&|<>]"

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_letterless_words",
    "n_non_letters",
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTIC_COLUMNS`` computed by ``measure``. All are 0 for a null text."""
    return map_texts(
        docs, measure, ", ".join(f"{name} long" for name in STATISTIC_COLUMNS)
    )


def measure(texts: pa.StringArray) -> list[np.ndarray]:
    """Compute the following counts for each text, in ``STATISTIC_COLUMNS`` order:

    words; code points in words; symbols; non-blank lines that duplicate an earlier line; words in a
    repeated trigram; uppercase words; words with no letters; and non-letter code points in words.
    """
    words = split_words(texts)

    def sum_per_text(distinct_word_values: np.ndarray | pa.Array) -> np.ndarray:
        values = np.asarray(distinct_word_values)[words.ids]
        return np.bincount(words.owners, values, len(texts)).astype(np.int64)

    lengths = pc.utf8_length(words.distinct).to_numpy()
    non_letters = pc.count_substring_regex(words.distinct, r"[^\pL\pM]").to_numpy()
    return [
        np.bincount(words.owners, minlength=len(texts)),
        sum_per_text(lengths),
        sum_per_text(pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)),
        _count_duplicate_lines(texts),
        np.bincount(words.owners[_repeated_window_mask(words)], minlength=len(texts)),
        sum_per_text(pc.utf8_is_upper(words.distinct)),
        sum_per_text(non_letters == lengths),
        sum_per_text(non_letters),
    ]


def compute_ratios(counts: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert ``STATISTIC_COLUMNS`` into one row of length-normalized ratios per text.

    Repetition is left to the base rule: a repeated heading is rare but does not imply low quality.
    """
    ratio_columns = (
        ("word_chars", "n_words"),
        ("n_symbols", "word_chars"),
        ("n_non_letters", "word_chars"),
        ("n_upper_words", "n_words"),
        ("n_letterless_words", "n_words"),
    )
    return np.column_stack(
        [
            counts[num].to_numpy() / np.maximum(counts[denom].to_numpy(), 1)
            for num, denom in ratio_columns
        ]
    )


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = lines.value_parent_indices().filter(is_non_blank).to_numpy()
    line_ids = (
        lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    _, first_indices = factorize_rows(text_indices, line_ids)
    return np.bincount(np.delete(text_indices, first_indices), minlength=len(texts))


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    text_indices = words.owners[starts].astype(np.int32)
    window_ids, _ = factorize_rows(
        text_indices, *(words.ids[starts + i] for i in range(3))
    )
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(words.ids), bool)
    mask[repeat_starts] = mask[repeat_starts + 1] = mask[repeat_starts + 2] = True
    return mask
