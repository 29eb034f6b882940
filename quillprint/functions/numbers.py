"""Numeric parsing, validation and formatting that behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*+([+-]?[0-9]++)\s*+\z"


def parse_author(typed: Column) -> Column:
    """Parse a manually entered label as a 32-bit integer, returning null if it is invalid.

    A sign, leading zeros and surrounding whitespace are accepted; ``7.0`` and ``1e1`` are not.
    """
    return F.regexp_extract(typed, _INTEGER_PATTERN, 1).try_cast("int")


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is not null, NaN or infinite."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def plain_decimal(value: Column) -> Column:
    """Format a double in its shortest form without an exponent, such as ``0.5`` or ``1.0``."""
    return F.regexp_replace(F.format_string("%.40f", value), r"(\.\d+?)0*$", "$1")


def keyed_uniform(key: Column, seed: int, salt: str) -> Column:
    """Hash a row's key to a uniform value in [0, 1).

    Unlike ``rand``, the result is deterministic across task retries and repartitioning. Values for
    different seeds or salts are independent.
    """
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), key)
    return F.shiftrightunsigned(key_hash, 11) / float(1 << 53)
