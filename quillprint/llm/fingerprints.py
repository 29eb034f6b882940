"""FracMinHash (scaled MinHash) document sketches, using only built-in DataFrame functions.

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. Its size grows with
the text, and a given shingle is sampled consistently across texts. The overlap of two sketches is
therefore an unbiased sample of the overlap of their texts, even when their lengths differ widely,
and the sketch of a collection is the union of its members' sketches.

If no hash of a short text is under the threshold, the sketch keeps the minimum hash, which is only
compared as a fallback. Sketches are comparable only if they were built with the same settings.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillprint.functions.arrays import let
from quillprint.llm.support.texts import WORD_PATTERN

_HEX_DIGITS = 16


@dataclass(frozen=True)
class ScaledSketch:
    """Column functions for sketches of lower-cased ``n``-word shingles."""

    fraction: float = 0.125
    n: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.n < 1:
            raise ValueError(
                "fraction must be above 0 and at most 1, and n at least 1."
            )

    def of(self, text: Column) -> Column:
        """Return the sketch of a text as a sorted array of hashes.

        A text with fewer than ``n`` words is a single shingle. A null text has no shingles.
        """

        def hash_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words) - self.n + 1, F.lit(1))
            )
            hashes = F.transform(
                starts,
                lambda i: F.shiftrightunsigned(
                    F.xxhash64(F.slice(words, i, self.n)), 1
                ),
            )
            return F.when(F.size(words) > 0, hashes).otherwise(
                F.array().cast("array<long>")
            )

        words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        return let(let(word_hashes, hash_shingles), self._retained)

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of two texts' shingles."""
        return let(F.concat(left, right), self._retained)

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity. Two texts without words have a similarity of 1."""
        n_common = F.size(self._low(F.array_intersect(left, right)))
        total_size = F.size(self._low(left)) + F.size(self._low(right))
        estimate = let(n_common, lambda n: F.try_divide(n, total_size - n))
        return F.coalesce(estimate, (left == right).cast("double"))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

        Returns 1 for equal sketches, otherwise null if ``query`` has no hash under the threshold.
        """
        sample = self._low(query)
        estimate = F.try_divide(
            F.size(F.array_intersect(sample, reference)), F.size(sample)
        )
        return F.when(query == reference, 1.0).otherwise(estimate)

    def n_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles."""
        return F.size(self._low(sketch)) / self.fraction

    def merge_groups(self, sketches: DataFrame, *keys: str) -> DataFrame:
        """Merge ``sketch`` by ``keys``. Returns one row per ``hash``, since groups can be huge."""
        hashes = F.explode(self._low(F.col("sketch")))
        return sketches.select(*keys, hashes.alias("hash")).distinct()

    def _low(self, hashes: Column) -> Column:
        max_hash = int(self.fraction * (1 << 63)) - 1
        return F.filter(hashes, lambda value: value <= max_hash)

    def _retained(self, hashes: Column) -> Column:
        retained = F.array_union(self._low(hashes), F.array(F.array_min(hashes)))
        return F.when(F.size(hashes) > 0, F.sort_array(retained)).otherwise(hashes)


def to_fingerprint(sketch: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    hex_hashes = F.transform(
        sketch, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")
    )
    return F.lower(F.array_join(hex_hashes, ""))


def from_fingerprint(fingerprint: Column) -> Column:
    """Deserialize a sketch from the output of ``to_fingerprint``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda digits: F.conv(digits, 16, 10).cast("long"))


def fingerprint(
    docs: DataFrame,
    sketcher: ScaledSketch = ScaledSketch(),
    text_col: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add ``sketch`` and ``fingerprint`` columns for ``text_col``, their names led by ``prefix``.

    Identical texts get identical fingerprints, and a null or blank text gets an empty one.
    Requires no shuffle.
    """
    sketches = docs.withColumn(f"{prefix}sketch", sketcher.of(F.col(text_col)))
    return sketches.withColumn(
        f"{prefix}fingerprint", to_fingerprint(F.col(f"{prefix}sketch"))
    )
