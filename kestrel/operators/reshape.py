"""Row-shape changes: ungrouping lists and turning columns into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.collect import value_runs


def group_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each key's values as a list of (v, n) runs; NULL values are a run of their own."""
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col(value).alias("v"), "n")).alias("values"))


def ungroup_values(grouped: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per value again: the inverse of ``group_values``."""
    runs = grouped.select(*keys, F.explode("values").alias("_r"))
    return expand_counts(runs.select(*keys, F.col("_r.v").alias(value), F.col("_r.n").alias("_count")), "_count")


def rows_from_columns(df: DataFrame, keep: Sequence[str], values: Sequence[Column],
                      pos: str = "pos", out: str = "value") -> DataFrame:
    """One output row per entry of ``values`` for each input row, numbered from 0 in ``pos``."""
    items = F.array(*[F.struct(F.lit(i).alias("p"), v.cast("string").alias("x"))
                      for i, v in enumerate(values)])
    return (df.select(*keep, F.inline(items))
            .select(*keep, F.col("p").cast("int").alias(pos), F.col("x").alias(out)))


__all__ = ["group_values", "ungroup_values", "rows_from_columns", "expand_counts", "value_runs"]


def expand_counts(df: DataFrame, count_col: str, chunk: int = 100_000,
                  partitions: int | None = None) -> DataFrame:
    """Each row repeated ``count_col`` times (the column itself is dropped).

    A count is cut into chunks of at most ``chunk`` copies; the chunk descriptors (small) are
    hash-spread over ``partitions`` tasks (four per core by default) before expanding, so one very large count neither builds
    one huge array nor lands on one task.
    """
    keep = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("bigint")
    chunks = (df.where(n > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk))))
              .withColumn("_n", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk)))
    # An explicit number: adaptive execution would merge the small descriptors into one task.
    partitions = partitions or 4 * df.sparkSession.sparkContext.defaultParallelism
    spread = chunks.repartition(partitions, *[F.col(c) for c in keep], "_chunk")
    return spread.select(*keep, F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int"))).alias("_x")) \
        .select(*keep)
