r"""Strict text-to-number conversion: only an optional '-' and ASCII digits are numbers.

Patterns end in ``\z`` (end of input): Java's ``$`` would also match before a final line break,
letting '12\r' through, and the integer cast would then trim the break away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^-?[0-9]+\z"
DIGITS = r"^[0-9]+\z"


def strict_int(text: Column) -> Column:
    """``text`` as a 32-bit integer, or NULL when it is not '-'? digits or does not fit."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def strict_long(text: Column) -> Column:
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def unsigned_long(text: Column, max_digits: int | None = None) -> Column:
    """Only ASCII digits (at most ``max_digits`` of them), within 64 bits, else NULL."""
    pattern = DIGITS if max_digits is None else rf"^[0-9]{{1,{max_digits}}}\z"
    return F.when(text.rlike(pattern), text.try_cast("bigint"))
