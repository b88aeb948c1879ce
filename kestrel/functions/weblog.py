"""Access-log lines: seven TAB-separated fields, taken byte for byte.

Fields: 0 ip, 1 region, 2 day (yyyy-MM-dd), 3 ts_ms (epoch milliseconds), 4 user_id,
5 site, 6 action.  No field is trimmed or case-folded, so 'X.test' and 'x.test ' are other sites
than 'x.test', and a trailing carriage return stays part of the action.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numbers import unsigned_long

TAB = "\t"
IP, REGION, DAY, TS_MS, USER_ID, SITE, ACTION = range(7)
FIELD_COUNT = 7
LAST_MILLIS = 253_402_300_799_999  # 9999-12-31 23:59:59.999 UTC, the last time a TIMESTAMP can hold

# Line classes, in the order they are tested; the first that matches wins.
LINE_CLASSES = ("empty", "short", "long", "bad_ts", "bad_user", "ok")


def fields(line: Column) -> Column:
    return F.split(line, TAB)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (0-based), NULL when the line is shorter."""
    return F.get(parts, i)


def site_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """(site, ip) of every line with at least six fields; repeated lines each count."""
    parts = fields(F.col(line_col))
    return (df.select(parts.alias("_f"))
            .where(F.size("_f") >= SITE + 1)
            .select(field(F.col("_f"), SITE).alias("site"), field(F.col("_f"), IP).alias("ip")))


def strict_day(text: Column) -> Column:
    """A yyyy-MM-dd calendar date, else NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def line_class(line: Column) -> Column:
    """The first defect of a line, or 'ok'."""
    parts = fields(line)
    n = F.size(parts)
    return (F.when(line == "", "empty")
            .when(n < FIELD_COUNT, "short")
            .when(n > FIELD_COUNT, "long")
            .when(~field(parts, TS_MS).rlike(r"^[0-9]{1,18}\z"), "bad_ts")
            .when(unsigned_long(field(parts, USER_ID), 19).isNull(), "bad_user")
            .otherwise("ok"))


def event_millis(parts: Column) -> Column:
    """Field 3 as epoch milliseconds when it is only ASCII digits and a time before the year 10000."""
    millis = unsigned_long(field(parts, TS_MS))
    return F.when(millis <= LAST_MILLIS, millis)
