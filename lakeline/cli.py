"""Run one job over a folder of input tables and save its result.

    spark-submit --py-files lakeline.zip lakeline/cli.py top_urls_sliding hdfs:///landing/tables hdfs:///out/top_urls
    python -m lakeline --list

``lakeline.zip`` is the zipped package.  The session comes from
``spark-submit`` (or a local one when run with ``python -m lakeline``);
``spark.checkpoint.dir`` must name a shared folder for the job's state.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeline.plans import employees, friends, json_files, messages, people, posts, staff, weblog
from lakeline.session import configure

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    fn.__name__: fn for fn in [
        weblog.access_log_to_table, weblog.access_log_quarantine, weblog.access_log_client_ips,
        weblog.access_status_counts, weblog.url_window_counts, weblog.top_urls_sliding,
        weblog.top_client_ips_sliding, weblog.top_urls_approx,
        posts.posts_by_keywords, posts.hashtag_window_counts, posts.trending_hashtags,
        posts.trending_hashtags_approx, posts.keyword_post_text_counts, posts.post_text_counts,
        posts.hashtag_totals, posts.hashtag_hourly_top,
        messages.message_values_stream, messages.really_lines_archive, messages.lines_null_if_awesome,
        messages.payload_json_fields, messages.payload_quarantine,
        friends.friends_csv_export, friends.friends_csv_to_parquet, friends.friends_csv_quarantine,
        friends.friends_lead_and_name_total, friends.friends_name_age_sum, friends.friends_avg_by_age,
        people.people_dsv_strict_read, people.people_with_address,
        json_files.players_not_captain_export, json_files.resident_city_state,
        json_files.product_tag_hash_rows, json_files.json_lines_quarantine,
        staff.staff_stream_ingest, staff.staff_stream_rejects, staff.staff_city_window_avg,
        staff.staff_older_than, staff.staff_group_mean_count,
        employees.employee_table_copy,
    ]
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to save the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables or not args.output:
        parser.error("give a known job, a tables folder and an output location")
    spark = configure(SparkSession.builder.appName(f"lakeline-{args.job}").getOrCreate())
    JOBS[args.job](spark, args.tables).write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
