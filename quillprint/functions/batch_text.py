"""Vectorized tokenization of Arrow text batches, for tasks that count tokens."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quillprint.functions.text import (
    WHITESPACE_CHARS,
    whitespace_tokens,
    without_stop_words,
)

_WHITESPACE_TO_SPACE = bytes.maketrans(
    WHITESPACE_CHARS.encode(), b" " * len(WHITESPACE_CHARS)
)


@dataclass(frozen=True)
class WhitespaceTokenizer:
    """Splits the ``text`` column into ``whitespace_tokens`` and removes ``stop_words``.

    ``column`` tokenizes in the JVM. ``cut`` produces the same tokens in Arrow from the output of
    ``lowered``, without allocating an object per token. Spark lowercases the text in both cases.
    """

    stop_words: tuple[str, ...] = ()

    def column(self) -> Column:
        return without_stop_words(whitespace_tokens(F.col("text")), self.stop_words)

    def lowered(self) -> Column:
        return F.lower("text")

    def cut(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.fill_null(" ")
        *layout_buffers, data_buffer = texts.buffers()
        normalized = pa.py_buffer(
            bytes(data_buffer or b"").translate(_WHITESPACE_TO_SPACE)
        )
        texts = pa.Array.from_buffers(
            texts.type, len(texts), [*layout_buffers, normalized], 0, texts.offset
        )
        trimmed = pc.ascii_rtrim(texts, " ")
        is_blank = pc.and_(pc.equal(trimmed, ""), pc.not_equal(texts, ""))
        token_lists = pc.split_pattern(pc.if_else(is_blank, None, trimmed), " ")

        tokens = token_lists.flatten()
        stop_tokens = pa.array([word.lower() for word in self.stop_words], tokens.type)
        keep_mask = pc.invert(pc.is_in(tokens, stop_tokens))
        keep_indices = np.flatnonzero(keep_mask.to_numpy(zero_copy_only=False))
        offsets = np.searchsorted(keep_indices, token_lists.offsets.to_numpy()).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, tokens.filter(keep_mask))
