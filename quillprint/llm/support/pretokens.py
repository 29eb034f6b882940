"""Pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently."""

import os
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from quillprint.llm.support.arrays import lengths_to_offsets, run_start_mask
from quillprint.llm.support.texts import as_bytes

# Standard byte-level BPE pattern: contractions, letters, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_SIGN, _LETTER, _NUMBER, _SPACE, _TEXT_END = range(5)


class Pretokens(NamedTuple):
    """A batch's pre-tokens in order, as indices into ``distinct``, with the count per text."""

    ids: np.ndarray
    lengths: np.ndarray
    distinct: list[bytes]


class Pretokenizer:
    """Splits texts into the matches of a regex pattern.

    The default pattern uses a vectorized fast path that finds boundaries for a whole batch from
    the classes of adjacent characters. Any other pattern falls back to the ``regex`` module.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.kinds = _build_character_classes()

    def split(self, texts: Sequence[str]) -> Pretokens:
        if self.pattern == SPLIT_PATTERN:
            pretokens = self._usual_pieces(texts)
        else:
            matches = [regex.findall(self.pattern, text) for text in texts]
            pretokens = pa.array(matches, pa.list_(pa.string()))
        encoded = pretokens.flatten().dictionary_encode()
        lengths = pretokens.value_lengths().to_numpy()
        return Pretokens(
            encoded.indices.to_numpy(), lengths, as_bytes(encoded.dictionary)
        )

    def _usual_pieces(self, texts: Sequence[str]) -> pa.ListArray:
        # Append a sentinel to each text so that no rule matches across text boundaries.
        code_points = np.frombuffer(
            "\0".join([*texts, "\0"]).encode("utf-32-le"), "<u4"
        )
        text_offsets = lengths_to_offsets([*map(len, texts)])
        char_classes = self.kinds[code_points]
        char_classes[text_offsets[1:] + np.arange(len(texts))] = char_classes[-1] = (
            _TEXT_END
        )

        is_start = run_start_mask(char_classes)
        last_spaces = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & (char_classes[1:] < _SPACE)
        )
        is_start[last_spaces] = True
        is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        data = "".join(texts).encode()
        char_byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        starts = np.flatnonzero(is_start[char_classes != _TEXT_END])
        offsets = np.append(char_byte_offsets[starts], len(data)).astype(np.int32)
        pretokens = pa.StringArray.from_buffers(
            len(starts), *map(pa.py_buffer, (offsets, data))
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, text_offsets), pretokens
        )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _build_character_classes() -> np.ndarray:
    """Classify every code point the same way the tokenizer libraries do.

    The ``regex`` module may support a newer Unicode version than those libraries and Arrow, so
    code points that Arrow treats as unassigned are classified as ``_SIGN``.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(code_points), _SIGN, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matches = pa.array(regex.findall(pattern, all_chars))
        assigned = matches.filter(
            pc.or_(pc.utf8_is_printable(matches), pc.utf8_is_space(matches))
        )
        char_classes[[*map(ord, assigned.to_pylist())]] = char_class
    return char_classes
