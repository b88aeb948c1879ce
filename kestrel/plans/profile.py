"""Profiles of tables: what a column holds, before jobs rely on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

TABLES = ("weblog_lines", "corpus_lines", "temp_lines", "person_json", "db_users", "db_score",
          "class_scores", "keyed_values", "topic_records", "socket_lines")


def profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: its rows, NULLs, different values and the rows of the most frequent one.

    Values are counted in their own type, so nothing is lost by turning them into text, and each scan reads
    one column.  A frequent value is counted before the shuffle and costs one row per task.
    """
    def column(c: str) -> DataFrame:
        values = df.select(F.col(f"`{c}`").alias("value")).groupBy("value").agg(F.count("*").alias("n"))
        known = F.when(F.col("value").isNotNull(), F.col("n"))
        total = lambda x: F.coalesce(x, F.lit(0)).cast("long")
        return values.agg(
            total(F.sum("n")).alias("rows"), total(F.sum(F.when(F.col("value").isNull(), F.col("n")))).alias("nulls"),
            F.count(known).alias("distinct_values"), total(F.max(known)).alias("top_count")).select(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*")

    return reduce(DataFrame.union, map(column, df.columns))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of all tables."""
    return reduce(DataFrame.union, (profile(read_table(spark, folder, t), t) for t in TABLES))


TABLE_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, column_name, CAST(sum(n) AS BIGINT) AS rows, CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS nulls,
       count(v) AS distinct_values, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM (SELECT column_name, v, count(*) AS n FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {t})
      UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))) GROUP BY ALL)
GROUP BY column_name""" for t in TABLES)
