"""Per-key value lists that stay cheap when one key holds a large share of the rows.

Values are first counted per (key, value) - a partially aggregated group-by, so repeats collapse
in every map task before the shuffle - and only the distinct (value, count) runs of a key are
collected.  The full list is expanded from the runs at the very end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_runs(df: DataFrame, keys: Sequence[str], value: Column | str,
               include_nulls: bool = True) -> DataFrame:
    """One row per key: ``_runs`` = sorted array of struct(v, n) for non-NULL values, and
    ``nulls`` = number of rows whose value is NULL."""
    v = F.col(value) if isinstance(value, str) else value
    counted = df.groupBy(*keys, v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    run = F.when(F.col("_v").isNotNull(), F.struct(F.col("_v").alias("v"), F.col("_n").alias("n")))
    aggs = [F.sort_array(F.collect_list(run)).alias("_runs")]
    if include_nulls:
        aggs.append(F.sum(F.when(F.col("_v").isNull(), F.col("_n")).otherwise(0)).cast("bigint")
                    .alias("nulls"))
    return counted.groupBy(*keys).agg(*aggs)


def expand_runs(runs: Column) -> Column:
    """The runs as a flat array: each value repeated as often as it occurred, in run order."""
    return F.flatten(F.transform(runs, lambda r: F.array_repeat(r["v"], r["n"].cast("int"))))


def sorted_values(df: DataFrame, keys: Sequence[str], value: str, out: str = "vals") -> DataFrame:
    """Every non-NULL value of each key as an ascending list (repeats kept) plus its NULL count."""
    grouped = value_runs(df, keys, value)
    return grouped.select(*keys, expand_runs(F.col("_runs")).alias(out), "nulls")
