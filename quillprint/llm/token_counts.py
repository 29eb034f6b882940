"""Count byte-level BPE tokens using vectorized merges over all pre-tokens in a batch."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.llm.support.arrays import lengths_to_offsets, row_sums, runs
from quillprint.llm.support.pair_ranks import NO_MERGE, PairRankTable
from quillprint.llm.support.pretokens import Pretokenizer
from quillprint.llm.support.texts import as_strings, flatten_bytes, map_texts

# Tokenizer config values that ``TokenCounter`` supports, by section.
_REQUIRED_SETTINGS = {
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    },
    "model": {"type": "BPE", "dropout": None, "ignore_merges": False},
}


class TokenCounter:
    """Counts tokens for a byte-level BPE tokenizer file, matching the ``tokenizers`` library.

    An added token counts as one token wherever it appears. No special tokens are prepended or
    appended. Other tokenizer types raise ``ValueError``.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merge_triples = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        left, right, self.merged = np.array(merge_triples, np.int64).reshape(-1, 3).T
        self.byte_symbols = np.array([vocab[char] for char in _bytes_to_unicode()])

        symbol_ranks = np.full(max(vocab.values()) + 1, -1)
        symbol_ranks[self.merged] = np.arange(len(merges))
        if (
            np.maximum(symbol_ranks[left], symbol_ranks[right]) > np.arange(len(merges))
        ).any():
            raise ValueError("A merge uses a symbol that a later merge makes.")
        self.pairs = PairRankTable(left, right, np.arange(len(merges)))

        self.added = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )[::-1]
        self.added_pattern = regex.compile(
            "|".join(map(regex.escape, self.added)) or "(?!)"
        )
        self.pretokenizer = Pretokenizer()

    def count(self, texts: list[str]) -> np.ndarray:
        split_texts = list(map(self.added_pattern.split, texts))
        n_segments = np.fromiter(map(len, split_texts), np.int64, len(texts))
        pretokens = self.pretokenizer.split(
            [segment for segments in split_texts for segment in segments]
        )
        tokens_per_segment = row_sums(
            self._surviving_symbols(pretokens.distinct)[pretokens.ids],
            pretokens.lengths,
        )
        return row_sums(tokens_per_segment, n_segments) + n_segments - 1

    def _surviving_symbols(self, pretokens: list[bytes]) -> np.ndarray:
        """Apply BPE merges to all pre-tokens as one ragged array and return their token counts.

        Each iteration merges all occurrences of the lowest-ranked pair in each sequence.
        Sequences with no mergeable pairs are removed from the active set.
        """
        data, counts = flatten_bytes(pretokens)
        active = np.arange(len(pretokens))
        lengths = counts.copy()
        symbols = self.byte_symbols[data]
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        ranks = np.full(len(symbols), NO_MERGE)
        stale_indices = np.flatnonzero(~is_last)

        while len(active):
            ranks[stale_indices] = self.pairs.of(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            is_min_rank = ranks == np.repeat(min_ranks, lengths)
            to_merge = _drop_overlapping_pairs(np.flatnonzero(keep_mask & is_min_rank))

            symbols[to_merge], is_last[to_merge] = (
                self.merged[ranks[to_merge]],
                is_last[to_merge + 1],
            )
            ranks[to_merge], keep_mask[to_merge + 1] = NO_MERGE, False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[to_merge] = is_stale[to_merge - 1] = True

            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[can_merge]
            active = active[can_merge]
            counts[active] = lengths
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            stale_indices = np.flatnonzero(is_stale[keep_mask] & ~is_last)
        return counts


def count_tokens(docs: DataFrame, counter: TokenCounter, limit: int = 512) -> DataFrame:
    """Add ``n_tokens``, ``n_bytes`` and ``over_limit``. Both counts are 0 for null or empty text."""

    def count_batch(texts: pa.StringArray) -> list[np.ndarray]:
        return [counter.count(as_strings(texts))]

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = map_texts(docs, count_batch, "n_tokens long")
    return counted.withColumns(
        {"n_bytes": n_bytes, "over_limit": F.col("n_tokens") > limit}
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. ``aaaa``), starting from the left."""
    indices = np.arange(len(positions))
    starts, lengths = runs(positions - indices)
    return positions[(indices - np.repeat(starts, lengths)) % 2 == 0]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a substitute from U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [c if c.isprintable() and c != " " else next(substitutes) for c in chars]


def _check_supported(config: dict) -> None:
    has_mismatch = any(
        not config.get(section) or config[section].get(name, expected) != expected
        for section, settings in _REQUIRED_SETTINGS.items()
        for name, expected in settings.items()
    )
    affixes = map(
        config["model"].get, ("continuing_subword_prefix", "end_of_word_suffix")
    )
    flags = (
        t[name]
        for t in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    )
    if has_mismatch or config.get("normalizer") or any(affixes) or any(flags):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
