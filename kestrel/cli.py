"""Command line: run a batch job on a folder of tables and write its result.

    python -m kestrel list
    python -m kestrel run top_sites --input /data/tables --output /out/top_sites [--format parquet]
"""

from __future__ import annotations

import argparse
import sys

from kestrel.plans import keyed, people, scores, temps, users, weblog, words

JOBS = {
    "site_traffic": weblog.site_traffic,
    "top_sites": weblog.top_sites,
    "daily_top_sites": weblog.daily_top_sites,
    "daily_site_visitors": weblog.daily_site_visitors,
    "line_validation": weblog.line_validation,
    "sample_lines": weblog.sample_lines,
    "typed_lines": weblog.typed_lines,
    "approx_site_uv": weblog.approx_site_uv,
    "word_counts": words.word_counts,
    "count_of_counts": words.count_of_counts,
    "word_count_scaled": words.word_count_scaled,
    "top_words": words.top_words,
    "top_word_tokens": words.top_word_tokens,
    "approx_distinct_words": words.approx_distinct_words,
    "token_positions": words.token_positions,
    "daily_max": temps.daily_max,
    "hottest_days": temps.hottest_days,
    "monthly_stats": temps.monthly_stats,
    "approx_monthly_median": temps.approx_monthly_median,
    "month_readings_sorted": temps.month_readings_sorted,
    "typed_readings": temps.typed_readings,
    "distinct_pairs": keyed.distinct_pairs,
    "table_totals": keyed.table_totals,
    "values_per_key": keyed.values_per_key,
    "keyed_value_stats": keyed.keyed_value_stats,
    "smallest_two_rows": keyed.smallest_two_rows,
    "parity_counts": keyed.parity_counts,
    "observed_metrics": keyed.observed_metrics,
    "sort_global": keyed.sort_global,
    "combine_sum_count": keyed.combine_sum_count,
    "partition_trace": keyed.partition_trace,
    "score_sum_by_name": scores.score_sum_by_name,
    "band_counts": scores.band_counts,
    "class_score_report": scores.class_score_report,
    "class_band_grid": scores.class_band_grid,
    "join_self_subquery": scores.join_self_subquery,
    "columns_to_rows": scores.columns_to_rows,
    "sort_multi_key": scores.sort_multi_key,
    "udf_scalar": scores.udf_scalar,
    "udaf_mean": scores.udaf_mean,
    "user_score_mean": users.user_score_mean,
    "join_inner": users.join_inner,
    "join_left": users.join_left,
    "join_right": users.join_right,
    "join_full": users.join_full,
    "cogroup": users.cogroup,
    "union_ids": users.union_ids,
    "intersect_ids": users.intersect_ids,
    "subtract_ids": users.subtract_ids,
    "typed_records": people.typed_records,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kestrel", description="Run a kestrel batch job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--input", required=True, help="folder holding the tables as <name>.parquet")
    run.add_argument("--output", required=True, help="folder to write the result to (must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "orc", "json", "csv"])
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the environment's")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    from kestrel.session import get_session

    spark = get_session(args.master)
    result = JOBS[args.job](spark, args.input)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
