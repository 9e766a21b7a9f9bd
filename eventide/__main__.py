"""Run a batch job over a folder of tables and write its result.

    python -m eventide --list
    python -m eventide counts_by_province --tables /data/tables --out /data/out/by_province
    python -m eventide geo_activity_records --tables /data/tables --out /data/out/geo \\
        --quarantine /data/out/geo_rejected
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from eventide.plans import activity, delivery, ingest, keyed, reports, text, windows
from eventide.session import apply_recommended

JOBS = {
    "landed_topic": ingest.landed_topic,
    "activity_records": ingest.activity_records,
    "geo_activity_records": ingest.geo_activity_records,
    "rejected_geo_lines": ingest.rejected_geo_lines,
    "timed_records": ingest.timed_records,
    "key_value_records": ingest.key_value_records,
    "number_records": ingest.number_records,
    "response_provinces": ingest.response_provinces,
    "doubled_numbers": ingest.doubled_numbers,
    "even_numbers": ingest.even_numbers,
    "delimiter_tokens": text.delimiter_tokens,
    "word_tokens": text.word_tokens,
    "normalized_word_counts": text.normalized_word_counts,
    "prefixed_tokens": text.prefixed_tokens,
    "printed_word_counts": text.printed_word_counts,
    "key_totals": keyed.key_totals,
    "keyed_records": keyed.keyed_records,
    "running_totals": keyed.running_totals,
    "running_maxima": keyed.running_maxima,
    "running_reduced": keyed.running_reduced,
    "running_activity_counts": keyed.running_activity_counts,
    "counts": activity.counts,
    "counts_by_province": activity.counts_by_province,
    "located_activity": activity.located_activity,
    "point_provinces": activity.point_provinces,
    "named_activity": activity.named_activity,
    "names_by_id": activity.names_by_id,
    "document_names": activity.document_names,
    "labelled_events": activity.labelled_events,
    "count_table_after_upsert": delivery.count_table_after_upsert,
    "key_count_windows": windows.key_count_windows,
    "feed_count_windows": windows.feed_count_windows,
    "key_arrival_windows": windows.key_arrival_windows,
    "feed_arrival_windows": windows.feed_arrival_windows,
    "key_arrival_sliding": windows.key_arrival_sliding,
    "feed_arrival_sliding": windows.feed_arrival_sliding,
    "key_arrival_sessions": windows.key_arrival_sessions,
    "event_time_windows": windows.event_time_windows,
    "event_time_sliding": windows.event_time_sliding,
    "event_time_sessions": windows.event_time_sessions,
    "closed_windows": windows.closed_windows,
    "late_records": windows.late_records,
    "complete_windows": windows.complete_windows,
    "counts_by_name": reports.counts_by_name,
    "daily_activity": reports.daily_activity,
    "user_summaries": reports.user_summaries,
    "hourly_load": reports.hourly_load,
    "hour_profile": reports.hour_profile,
    "hourly_leaders": reports.hourly_leaders,
    "unanswered_points": reports.unanswered_points,
    "topic_balance": reports.topic_balance,
    "rejected_activity_lines": ingest.rejected_activity_lines,
    "rejected_value_lines": ingest.rejected_value_lines,
    "audited_records": delivery.audited_records,
    "late_records_written": delivery.late_records_written,
    "late_by_delay": windows.late_by_delay,
    "complete_sliding_windows": windows.complete_sliding_windows,
}

# Jobs with a second output, whose folder --quarantine names: rejected input lines, or late records.
QUARANTINE = {
    "activity_records", "geo_activity_records", "timed_records", "key_value_records", "number_records", "audited_records",
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventide", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "noop"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--quarantine", help="folder for the side output: rejected lines, or late records")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            print(f"{name:28s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}")
    if not args.tables or (not args.out and args.format != "noop"):
        parser.error("--tables and --out are required")

    builder = apply_recommended(SparkSession.builder.appName(f"eventide-{args.job}"), args.shuffle_partitions)
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    if args.quarantine and args.job not in QUARANTINE:
        parser.error(f"{args.job} has no side output")
    side = {"rejected": args.quarantine} if args.quarantine else {}
    result = JOBS[args.job](spark, args.tables, **side)
    if args.format == "noop":
        result.write.mode("overwrite").format("noop").save()
    else:
        result.write.mode(args.mode).format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
