"""Tokenizing text lines.

A token is a non-empty piece of a line split on the space character U+0020 only.  Tokens are
compared exactly: case, punctuation, tabs and Unicode normal form all make different tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " "


def split_spaces(line: Column) -> Column:
    """All pieces of ``line`` between spaces, empty pieces included."""
    return F.split(line, SPACE)


def tokens(line: Column) -> Column:
    """The non-empty space-separated pieces of ``line``, in order."""
    return F.filter(split_spaces(line), lambda t: t != F.lit(""))


def explode_tokens(df: DataFrame, line_col: str = "line", word_col: str = "word",
                   keep_empty: bool = False) -> DataFrame:
    """One row per token occurrence.

    ``explode`` of the split followed by a filter keeps the whole step inside generated code; the
    filter drops the empty pieces made by repeated, leading or trailing spaces unless
    ``keep_empty`` asks for them (the SQL ``split`` behaviour).
    """
    out = df.select(F.explode(split_spaces(F.col(line_col))).alias(word_col))
    return out if keep_empty else out.where(F.col(word_col) != "")


def first_token(line: Column) -> Column:
    return F.get(tokens(line), 0)


def second_token(line: Column) -> Column:
    return F.get(tokens(line), 1)
