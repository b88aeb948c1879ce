"""Temperature lines: ``date<TAB>temp``.

A line is valid when it is exactly two TAB-separated fields with no other white space: a real
calendar date written year-month-day (four-digit year, one- or two-digit month and day, zero
padding allowed) and an integer temperature (optional '-', digits, within 32 bits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\t-?[0-9]+\z"


def parse_readings(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid lines only, as (day DATE, temp INT); repeated lines are kept."""
    line = F.col(line_col)
    parts = F.split(line, "\t")
    day = F.try_to_date(F.get(parts, 0), "yyyy-M-d")
    temp = F.get(parts, 1).try_cast("int")
    return (df.where(line.rlike(VALID_SHAPE))
            .select(day.alias("day"), temp.alias("temp"))
            .where(F.col("day").isNotNull() & F.col("temp").isNotNull()))


def with_date_parts(df: DataFrame) -> DataFrame:
    return df.select(F.year("day").alias("year"), F.month("day").alias("month"),
                     F.dayofmonth("day").alias("day"), "temp")
