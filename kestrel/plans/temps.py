"""Temperature jobs: daily maxima, hottest days per month, monthly statistics and lists.

Only valid lines count (see ``kestrel.functions.temps``).  Groups are calendar days and months;
a month's lists hold all of its readings by definition, so they are built from (day, temp, count)
runs that collapse repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.temps import parse_readings, with_date_parts
from kestrel.operators.ranking import top_n_per_group
from kestrel.sources.tables import read_table

TABLE = "temp_lines"

VALID_CTE = r"""
WITH s AS (SELECT string_split(line, chr(9)) AS p FROM temp_lines
           WHERE regexp_full_match(line, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\t-?[0-9]+')),
v AS (SELECT try_cast(p[1] AS DATE) AS d, try_cast(p[2] AS INTEGER) AS temp FROM s),
r AS (SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day, temp
      FROM v WHERE d IS NOT NULL AND temp IS NOT NULL)
"""


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings as (year, month, day, temp)."""
    return with_date_parts(parse_readings(read_table(spark, folder, TABLE)))


def daily_max(spark: SparkSession, folder: str) -> DataFrame:
    """One row per calendar day with a valid reading: its highest temperature."""
    return readings(spark, folder).groupBy("year", "month", "day").agg(F.max("temp").alias("temp"))


DAILY_MAX_SQL = VALID_CTE + "SELECT year, month, day, max(temp) AS temp FROM r GROUP BY ALL"


def hottest_days(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """For each month the ``n`` days with the highest daily maximum; ties to the earlier day."""
    days = daily_max(spark, folder)
    top = top_n_per_group(days, ["year", "month"], [F.col("temp").desc(), F.col("day").asc()], n)
    return top.select("year", "month", F.col("rank").cast("int"), "day", "temp")


HOTTEST_DAYS_SQL = VALID_CTE + """
, d AS (SELECT year, month, day, max(temp) AS temp FROM r GROUP BY ALL),
k AS (SELECT year, month, CAST(row_number() OVER (PARTITION BY year, month ORDER BY temp DESC, day) AS INT) AS rank,
             day, temp FROM d)
SELECT * FROM k WHERE rank <= 2
"""


def monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: number of valid readings, minimum, maximum and mean temperature."""
    return readings(spark, folder).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("readings"), F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"), F.avg("temp").cast("double").alias("mean_temp"))


MONTHLY_STATS_SQL = VALID_CTE + """
SELECT year, month, count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp,
       avg(temp)::DOUBLE AS mean_temp FROM r GROUP BY ALL
"""


def approx_monthly_median(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median per month with rank error at most ``1/accuracy`` of the readings.

    ``percentile_approx`` keeps a mergeable quantile summary per task; small months are summarised
    exactly, giving the lower median.
    """
    return readings(spark, folder).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temp", 0.5, accuracy).cast("int").alias("median_est"))


def month_readings_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's (day, temp) readings as one list, hottest first then earlier day; repeats kept."""
    runs = (readings(spark, folder).groupBy("year", "month", "day", "temp")
            .agg(F.count(F.lit(1)).alias("_n")))
    # Sort key (-temp, day) in 64 bits so the most negative 32-bit temperature cannot overflow.
    item = F.struct((-F.col("temp").cast("bigint")).alias("_k"), F.col("day").alias("day"),
                    F.col("temp").alias("temp"), F.col("_n").alias("_n"))
    grouped = runs.groupBy("year", "month").agg(F.sort_array(F.collect_list(item)).alias("_runs"))
    expanded = F.flatten(F.transform(
        "_runs", lambda r: F.array_repeat(F.struct(r["day"].alias("day"), r["temp"].alias("temp")),
                                          r["_n"].cast("int"))))
    return grouped.select("year", "month", expanded.alias("readings"))


MONTH_READINGS_SQL = VALID_CTE + """
SELECT year, month, list({'day': day, 'temp': temp} ORDER BY temp DESC, day) AS readings FROM r GROUP BY ALL
"""


def typed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every line as (day DATE, temp INT) under an explicit schema; unparsable fields are NULL."""
    from kestrel.functions.numbers import strict_int

    parts = F.split(F.col("line"), "\t")
    first = F.get(parts, 0)
    day = F.when(first.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(first, "yyyy-M-d"))
    return read_table(spark, folder, TABLE).select(day.alias("day"), strict_int(F.get(parts, 1)).alias("temp"))


TYPED_READINGS_SQL = """
WITH s AS (SELECT string_split(line, chr(9)) AS p FROM temp_lines)
SELECT CASE WHEN regexp_full_match(p[1], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(p[1] AS DATE) END AS day,
       CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN try_cast(p[2] AS INTEGER) END AS temp
FROM s
"""
