"""Bag and set operations on whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenation by column name; repeats kept and no shuffle."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both; NULL matches NULL."""
    return a.intersect(b)


def subtract_keep_repeats(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` absent from ``b``; repeats of ``a`` survive and NULL matches NULL.

    Written as a null-safe anti join, which is a hash or sort-merge join rather than the
    distinct-then-subtract of ``DataFrame.subtract``.
    """
    cond = None
    for c in a.columns:
        part = a[c].eqNullSafe(b[c])
        cond = part if cond is None else cond & part
    return a.join(b, cond, "left_anti")


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()
