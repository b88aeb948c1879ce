"""Keyed joins with SQL or null-safe key matching, and co-grouping.

The join algorithm is left to Spark: with adaptive execution on, a side whose measured shuffle
output is below ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast at run time, and
skewed partitions of a sort-merge join are split.  ``broadcast_semi_join`` is only for a side whose
size is bounded by construction (for example the output of a top-k).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.collect import expand_runs, value_runs


def keyed_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
               null_safe: bool = False) -> DataFrame:
    """Equi-join on ``keys`` with one copy of each key column.

    For outer joins the key is taken from whichever side is present.  ``null_safe`` makes a NULL
    key match a NULL key, as keyed bag operators do.
    """
    if not null_safe:
        return left.join(right, list(keys), how)
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        part = F.col(f"_l.`{k}`").eqNullSafe(F.col(f"_r.`{k}`"))
        cond = part if cond is None else cond & part
    key_cols = [F.coalesce(F.col(f"_l.`{k}`"), F.col(f"_r.`{k}`")).alias(k) for k in keys]
    others = ([F.col(f"_l.`{c}`") for c in left.columns if c not in keys]
              + [F.col(f"_r.`{c}`") for c in right.columns if c not in keys])
    return l.join(r, cond, how).select(*key_cols, *others)


def broadcast_semi_join(df: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``small``; ``small`` must be bounded by construction."""
    return df.join(F.broadcast(small.select(*keys)), list(keys), "left_semi")


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_out: str, right_out: str) -> DataFrame:
    """One row per key of either side with both sides' values as lists.

    A side with no rows gives an empty list, never NULL.  NULL values are entries of the lists and
    sort last.  Each side is first reduced to (key, value, count) runs, so repeated values of a hot
    key cost one entry each.
    """
    l_runs = value_runs(left, [key], left_value).select(
        key, F.col("_runs").alias("_lr"), F.col("nulls").alias("_ln"))
    r_runs = value_runs(right, [key], right_value).select(
        key, F.col("_runs").alias("_rr"), F.col("nulls").alias("_rn"))
    both = l_runs.join(r_runs, [key], "full")

    def side(runs: str, nulls: str, typ: str):
        vals = F.coalesce(expand_runs(F.col(runs)), F.array().cast(f"array<{typ}>"))
        null_part = F.array_repeat(F.lit(None).cast(typ), F.coalesce(F.col(nulls), F.lit(0)).cast("int"))
        return F.concat(vals, null_part)

    lt = left.schema[left_value].dataType.simpleString()
    rt = right.schema[right_value].dataType.simpleString()
    return both.select(key, side("_lr", "_ln", lt).alias(left_out), side("_rr", "_rn", rt).alias(right_out))


def outer_join_in_parts(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """A left, right or full outer equi-join built from an inner join plus the unmatched rows.

    Adaptive execution can split a skewed partition of an inner join on either side, but not the
    non-preserved side of an outer join nor either side of a full join.  Here the matched rows
    come from an inner join, and each side's unmatched rows from an anti join against the other
    side's distinct keys (a partially aggregated distinct, so a hot key costs one row per task).
    Rows with a NULL key never match, as in SQL.  Output: the key, then the other columns of
    ``left`` and of ``right``.
    """
    if how not in ("left", "right", "full"):
        raise ValueError(f"unsupported outer join {how}")
    l_cols = [c for c in left.columns if c != key]
    r_cols = [c for c in right.columns if c != key]
    cols = [key] + l_cols + r_cols
    parts = [left.join(right, key, "inner").select(*cols)]
    if how in ("left", "full"):
        only = left.join(right.select(key).distinct(), key, "left_anti")
        parts.append(only.select(key, *l_cols, *[F.lit(None).cast(right.schema[c].dataType).alias(c)
                                                 for c in r_cols]))
    if how in ("right", "full"):
        only = right.join(left.select(key).distinct(), key, "left_anti")
        parts.append(only.select(key, *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in l_cols],
                                 *r_cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
