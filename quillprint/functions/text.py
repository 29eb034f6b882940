"""Column expressions that split text into tokens, words and n-grams. All run in the JVM."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillprint.functions.arrays import let

# The characters that Java's ``\s`` matches.
WHITESPACE_CHARS = " \t\n\x0b\f\r"

# Two or more Unicode letters, numbers or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def whitespace_tokens(text: Column) -> Column:
    """Lowercase ``text`` and split it on each whitespace character, keeping punctuation.

    As with MLlib's ``Tokenizer``, leading and interior empty tokens are kept and trailing ones are
    dropped. Null text yields an empty array.
    """
    is_blank = text.isNull() | text.rlike(r"\A\s++\z")
    # Trimming scans the whole text, so skip it when there is no trailing whitespace.
    needs_trim = reduce(or_, map(text.endswith, WHITESPACE_CHARS))
    trimmed = F.when(
        needs_trim, F.regexp_replace(text, r"(?<!\s)\s++\z", "")
    ).otherwise(text)
    tokens = F.split(F.lower(trimmed), r"\s")
    return F.when(is_blank, F.array().cast("array<string>")).otherwise(tokens)


def words(text: Column) -> Column:
    """Return the lowercased words of ``text``, in order. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def without_stop_words(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Remove stop words from lowercase ``tokens``, preserving order and duplicates."""
    stop_tokens = sorted({word.lower() for word in stop_words})
    return (
        F.filter(tokens, lambda token: ~token.isin(stop_tokens))
        if stop_tokens
        else tokens
    )


def ngrams(tokens: Column, n: int) -> Column:
    """Return every sequence of ``n`` consecutive tokens, joined with single spaces."""
    if n < 1:
        raise ValueError(f"An n-gram has at least one token, not {n}.")
    if n == 1:
        return tokens

    def build_ngrams(token_array: Column) -> Column:
        n_windows = F.greatest(F.size(token_array) - (n - 1), F.lit(0))
        windows = F.arrays_zip(
            *(F.slice(token_array, i + 1, n_windows) for i in range(n))
        )
        return F.transform(
            windows,
            lambda window: F.concat_ws(" ", *(window[str(i)] for i in range(n))),
        )

    return let(tokens, build_ngrams)


def ngram_at(tokens: Column, start: Column, n: int) -> Column:
    """Return the n-gram at zero-based position ``start``, or null if there is none."""
    parts = (F.get(tokens, start + i) for i in range(n))
    return F.when(start + n <= F.size(tokens), F.concat_ws(" ", *parts))
