"""Jobs over keyed pairs (k STRING, v INT).

Keys are compared exactly (case and trailing spaces matter); repeated rows count each time.
One key holds a large share of the rows, so every per-key result is either a partially
aggregated measure, a bounded top-N (``WindowGroupLimit``) or built from (value, count) runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.collect import sorted_values
from kestrel.operators.ranking import sequence_number, top_n_per_group
from kestrel.operators.reshape import group_values, ungroup_values
from kestrel.sources.tables import read_table

TABLE = "keyed_values"


def trunc_div(total: str, n: str) -> Column:
    """``total div n``: integer division truncated toward zero (-7 div 2 = -3); NULL when n = 0."""
    return F.when(F.col(n) > 0, F.expr(f"CAST(`{total}` AS BIGINT) div `{n}`"))


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (k, v); NULL equals NULL."""
    return pairs(spark, folder).distinct()


DISTINCT_PAIRS_SQL = "SELECT DISTINCT k, v FROM keyed_values"


def table_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table row count, non-NULL value count and 64-bit value sum."""
    return pairs(spark, folder).agg(F.count(F.lit(1)).alias("rows"), F.count("v").alias("n"),
                                    F.sum(F.col("v").cast("bigint")).alias("total"))


TABLE_TOTALS_SQL = "SELECT count(*) AS rows, count(v) AS n, CAST(sum(v) AS BIGINT) AS total FROM keyed_values"


def values_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's non-NULL values ascending (repeats kept) and its number of NULL values."""
    return sorted_values(pairs(spark, folder), ["k"], "v")


VALUES_PER_KEY_SQL = """
SELECT k, coalesce(list(v ORDER BY v) FILTER (WHERE v IS NOT NULL), []::INT[]) AS vals,
       count(*) FILTER (WHERE v IS NULL) AS nulls FROM keyed_values GROUP BY k
"""


def keyed_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    """rows, n, sum, min, max, truncated mean and the two smallest values of every key.

    The measures are one partially aggregated group-by; the two smallest values are a bounded
    top-2 per key.  Both are hash-partitioned on k, so their join adds no exchange.
    """
    df = pairs(spark, folder)
    stats = df.groupBy("k").agg(
        F.count(F.lit(1)).alias("rows"), F.count("v").alias("n"),
        F.sum(F.col("v").cast("bigint")).alias("sum"), F.min("v").alias("min"), F.max("v").alias("max"))
    stats = stats.withColumn("mean_trunc", trunc_div("sum", "n"))
    two = (top_n_per_group(df.where(F.col("v").isNotNull()), ["k"], [F.col("v").asc()], 2)
           .groupBy("k").agg(F.sort_array(F.collect_list("v")).alias("smallest_two")))
    return (stats.join(two, "k", "left")
            .select("k", "rows", "n", "sum", "min", "max", "mean_trunc",
                    F.coalesce("smallest_two", F.array().cast("array<int>")).alias("smallest_two")))


KEYED_VALUE_STATS_SQL = """
SELECT k, count(*) AS rows, count(v) AS n, CAST(sum(v) AS BIGINT) AS sum, min(v) AS min, max(v) AS max,
  CASE WHEN count(v) > 0 THEN CAST(trunc(sum(v)::HUGEINT / count(v)) AS BIGINT) END AS mean_trunc,
  coalesce((list(v ORDER BY v) FILTER (WHERE v IS NOT NULL))[1:2], []::INT[]) AS smallest_two
FROM keyed_values GROUP BY k
"""


def smallest_two_rows(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The ``n`` smallest non-NULL values of each key, one row per value with its rank."""
    df = pairs(spark, folder).where(F.col("v").isNotNull())
    return (top_n_per_group(df, ["k"], [F.col("v").asc()], n)
            .select("k", F.col("rank").cast("int"), "v"))


SMALLEST_TWO_SQL = """
WITH r AS (SELECT k, CAST(row_number() OVER (PARTITION BY k ORDER BY v) AS INT) AS rank, v
           FROM keyed_values WHERE v IS NOT NULL)
SELECT * FROM r WHERE rank <= 2
"""


def parity_counts(spark: SparkSession, folder: str, suffix: str = "_n") -> DataFrame:
    """Values tagged 'A' (even) or 'B' (odd); per tag the count and a labelled count."""
    df = pairs(spark, folder).where(F.col("v").isNotNull())
    tagged = df.select(F.when(F.pmod("v", F.lit(2)) == 0, "A").otherwise("B").alias("tag"))
    counted = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("label", F.concat(F.col("n").cast("string"), F.lit(suffix)))


PARITY_COUNTS_SQL = """
SELECT CASE WHEN v % 2 = 0 THEN 'A' ELSE 'B' END AS tag, count(*) AS n, count(*)::VARCHAR || '_n' AS label
FROM keyed_values WHERE v IS NOT NULL GROUP BY 1
"""


def observed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counts the rows and, in the same pass, gathers the sum, count and mean of parity weights
    (1 for an even value, 100 for an odd one, nothing for NULL).

    The metrics are observed in a result stage (the counting pass writes to the no-op sink), whose
    tasks Spark merges once per partition even when retried, so the side result is exact.
    """
    df = pairs(spark, folder)
    weight = F.when(F.col("v").isNull(), None).when(F.pmod("v", F.lit(2)) == 0, 1).otherwise(100)
    obs = Observation("parity_weights")
    counted = df.select(weight.alias("w")).observe(
        obs, F.count(F.lit(1)).alias("rows"), F.sum("w").cast("bigint").alias("acc_sum"),
        F.count("w").alias("acc_count"))
    counted.write.format("noop").mode("overwrite").save()
    m = obs.get
    acc_sum = int(m["acc_sum"] or 0)
    acc_count = int(m["acc_count"])
    mean = acc_sum / acc_count if acc_count else None
    return spark.createDataFrame([(int(m["rows"]), acc_sum, acc_count, mean)],
                                 "rows bigint, acc_sum bigint, acc_count bigint, acc_mean double")


OBSERVED_METRICS_SQL = """
SELECT count(*) AS rows,
  CAST(coalesce(sum(CASE WHEN v IS NULL THEN NULL WHEN v % 2 = 0 THEN 1 ELSE 100 END), 0) AS BIGINT) AS acc_sum,
  count(v) AS acc_count,
  sum(CASE WHEN v IS NULL THEN NULL WHEN v % 2 = 0 THEN 1 ELSE 100 END)::DOUBLE / count(v) AS acc_mean
FROM keyed_values
"""


def ungroup_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Groups values per key and expands the groups again; the result equals the input bag."""
    grouped = group_values(pairs(spark, folder), ["k"], "v")
    return ungroup_values(grouped, ["k"], "v")


UNGROUP_SQL = "SELECT k, v FROM keyed_values"


def sort_global(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs in one total order (v descending, NULL last, then k) with 1-based ``pos``."""
    ordered = sequence_number(pairs(spark, folder),
                              [F.col("v").desc_nulls_last(), F.col("k").asc()], name="pos")
    return ordered.select("pos", "k", "v")


SORT_GLOBAL_SQL = """
SELECT row_number() OVER (ORDER BY v DESC NULLS LAST, k ASC) AS pos, k, v FROM keyed_values
"""


def combine_sum_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per key sum, count and truncated mean.

    Spark folds each task's rows into one (sum, count) partial per key and merges only those; both stay
    64-bit integers.  The same answer comes out on any number of partitions.
    """
    merged = pairs(spark, folder).groupBy("k").agg(F.sum("v").alias("sum"), F.count("v").alias("n"))
    return merged.select("k", F.when(F.col("n") > 0, F.col("sum")).alias("sum"), "n",
                         trunc_div("sum", "n").alias("mean_trunc"))


COMBINE_SUM_COUNT_SQL = """
SELECT k, CAST(sum(v) AS BIGINT) AS sum, count(v) AS n,
  CASE WHEN count(v) > 0 THEN CAST(trunc(sum(v)::HUGEINT / count(v)) AS BIGINT) END AS mean_trunc
FROM keyed_values GROUP BY k
"""


def deliver_to_writer(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Hands every pair to an external writer from the executors (one writer per partition) and
    returns what the writer received, read back from its files.

    Only one (partition, rows) receipt per partition returns to the driver.  ``output`` must be a
    folder the executors can write with plain file I/O (local, or a shared mount on a cluster).
    """
    from kestrel.operators.sinks import write_each_partition
    from kestrel.session import local_dir_of, work_path

    target = output or local_dir_of(work_path(spark, "pairs-writer"))
    if target is None:
        raise ValueError("the shared folder is not a file-system path the executors can write; "
                         "pass output= a folder on a shared mount")
    df = pairs(spark, folder)
    write_each_partition(df, target).write.format("noop").mode("overwrite").save()
    return spark.read.schema(df.schema).json(f"{target}/part-*.jsonl")


def partition_trace(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Every pair with the partition it was read in and the partition it lands in after a hash
    repartition on the key, to check placement and skew (all rows of a key share one partition)."""
    from kestrel.operators.partitions import repartition, trace_partition

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    before = trace_partition(pairs(spark, folder), "part_before")
    return trace_partition(repartition(before, n, "k"), "part_after").select("k", "v", "part_before", "part_after")
