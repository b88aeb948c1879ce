"""Access-log lines read as a stream: hourly page views per site in event time.

Event time is field 3 (epoch milliseconds, ASCII digits only); lines with fewer than six fields
or a bad time are skipped.  The watermark bounds the state: hours more than ``lateness`` behind
the latest time seen are finalised and dropped, and lines arriving for them afterwards are
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import weblog as wl


def events(lines: DataFrame) -> DataFrame:
    parts = wl.fields(F.col("line"))
    return (lines.select(parts.alias("_f")).where(F.size("_f") >= wl.SITE + 1)
            .select(wl.event_millis(F.col("_f")).alias("_ms"), wl.field(F.col("_f"), wl.SITE).alias("site"))
            .where(F.col("_ms").isNotNull())
            .select(F.timestamp_millis("_ms").alias("event_ts"), "site"))


def hourly_site_views(lines: DataFrame, lateness: str = "12 hours") -> DataFrame:
    """Page views per (hour, site); run in update mode so every hour's final count is emitted."""
    return (events(lines).withWatermark("event_ts", lateness)
            .groupBy(F.window("event_ts", "1 hour").alias("w"), "site")
            .agg(F.count(F.lit(1)).alias("pv"))
            .select(F.col("w.start").alias("window_start"), "site", "pv"))


HOURLY_SITE_VIEWS_SQL = """
WITH f AS (SELECT string_split(line, chr(9)) AS p FROM weblog_lines),
e AS (SELECT make_timestamp(try_cast(p[4] AS BIGINT) * 1000) AS ts, p[6] AS site FROM f
      WHERE len(p) >= 6 AND regexp_full_match(p[4], '[0-9]+') AND try_cast(p[4] AS BIGINT) IS NOT NULL)
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, site, count(*) AS pv FROM e GROUP BY 1, 2
"""


def hourly_site_visitors(lines: DataFrame, lateness: str = "12 hours", lg_config_k: int = 12) -> DataFrame:
    """Page views and estimated distinct visitor addresses per (hour, site) over the stream.

    The visitor estimate is a HyperLogLog sketch kept in the aggregation state: exact and tiny
    while a window has few visitors, bounded by ``2^lg_config_k`` registers however many it gets
    (relative error about 1.6% at the default); update mode emits every change.
    """
    parts = wl.fields(F.col("line"))
    hits = (lines.select(parts.alias("_f")).where(F.size("_f") >= wl.SITE + 1)
            .select(wl.event_millis(F.col("_f")).alias("_ms"), wl.field(F.col("_f"), wl.SITE).alias("site"),
                    wl.field(F.col("_f"), wl.IP).alias("ip"))
            .where(F.col("_ms").isNotNull())
            .select(F.timestamp_millis("_ms").alias("event_ts"), "site", "ip"))
    return (hits.withWatermark("event_ts", lateness)
            .groupBy(F.window("event_ts", "1 hour").alias("w"), "site")
            .agg(F.count(F.lit(1)).alias("pv"), F.hll_sketch_agg("ip", lg_config_k).alias("_sketch"))
            .select(F.col("w.start").alias("window_start"), "site", "pv",
                    F.hll_sketch_estimate("_sketch").cast("double").alias("uv_est")))
