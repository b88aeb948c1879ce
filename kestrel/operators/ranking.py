"""Ordering, numbering and top-N without funnelling data through one task.

``sequence_number`` gives every row its 1-based position in a total order (optionally restarting
per group).  A window with ``row_number()`` over an unpartitioned or skewed partition would send a
whole table, or a whole hot group, to one task.  Instead the rows are range-partitioned by the
order into a fixed number of partitions (Spark samples the keys, so a hot group is split over
many tasks; equal keys share a partition), sorted within each partition, and checkpointed once to
the shared folder named by ``spark.checkpoint.dir``.  A row's position is its offset within its
partition plus the number of rows of its group in earlier partitions.  The per-partition counts
are tiny (partitions + groups rows).  Every branch reads the same checkpoint, so partition ids
agree, downstream joins never repeat the sort, and a lost executor costs a re-read, not a re-sort.

``top_n_per_group`` filters on ``row_number()`` so Spark plans a ``WindowGroupLimit``: each map
task keeps at most N rows per group before the shuffle, whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root


def sequence_number(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                    name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in ``order`` within its ``partition_by`` group.

    Rows equal in every ordering column get distinct, consecutive positions in an arbitrary order.
    ``partitions`` defaults to ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    ordered = ordered_partitions(df, sort_cols, n).drop("_tie").checkpoint(eager=True)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    stats = (tagged.groupBy("_pid", *partition_by)
             .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")))
    before = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    s = stats.alias("_s")
    t = tagged.alias("_t")
    cond = F.col("_t._pid") == F.col("_s._pid")
    for c in partition_by:
        cond = cond & F.col(f"_t.`{c}`").eqNullSafe(F.col(f"_s.`{c}`"))
    joined = t.join(s, cond, "inner")
    pos = (F.col("_s._before") + F.col("_t._mid") - F.col("_s._first") + 1).cast("bigint")
    return joined.select(*[F.col(f"_t.`{c}`") for c in df.columns], pos.alias(name))


def ordered_partitions(df: DataFrame, sort_cols: Sequence[Column], n: int) -> DataFrame:
    """``df`` range-partitioned into ``n`` partitions and sorted within each by ``sort_cols``.

    Range partitioning keeps equal keys together, so many identical rows would all land in one
    partition.  A per-row id (``_tie``, fixed by the input's splits) is appended as the last key:
    rows equal in every ordering column are interchangeable, and the id lets the sampler split
    them over partitions.
    """
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    cols = list(sort_cols) + [F.col("_tie").asc()]
    return keyed.repartitionByRange(n, *cols).sortWithinPartitions(*cols)


def tie_rank(numbered: DataFrame, partition_by: Sequence[str], tie_cols: Sequence[str],
             position: str, name: str = "rank") -> DataFrame:
    """SQL ``rank()`` from positions: the first position among rows tied on ``tie_cols``.

    The minimum is a partially aggregated group-by, so a large tie group costs one row per map task.
    """
    keys = list(partition_by) + list(tie_cols)
    firsts = numbered.groupBy(*keys).agg(F.min(position).cast("int").alias(name))
    a, b = numbered.alias("_a"), firsts.alias("_b")
    cond = None
    for c in keys:
        part = F.col(f"_a.`{c}`").eqNullSafe(F.col(f"_b.`{c}`"))
        cond = part if cond is None else cond & part
    return a.join(b, cond, "inner").select(*[F.col(f"_a.`{c}`") for c in numbered.columns],
                                           F.col(f"_b.`{name}`"))


def top_n_per_group(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with their 1-based ``rank`` (INT)."""
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table by ``order``, ranked 1..k.

    The limit is planned as a partial top-k in every task followed by a final merge of at most
    ``k`` rows per task, so no task sees more than its own input.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
