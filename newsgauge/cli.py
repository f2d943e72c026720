"""Command-line entry point: the full engagement report.

    python -m newsgauge.cli --input <data folder> --output <report folder>

The data folder holds ``articles.parquet`` and the word lists
(``stop_words``, ``emotion_lexicon``, ``polarity_lexicon``).  Every table of
the report is written under the output folder; running the command again
after a stop finishes the missing tables and keeps the finished ones.  A
single job can be run with ``--job``; it replaces its tables (the previous
versions are moved to ``_replaced/``), except for ``engagement_trend_job``,
which adds the delivery in the data folder to the stored table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from newsgauge.plans.jobs import MORE_JOBS, QUESTION_JOBS, full_report, run_job
from newsgauge.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder with the article feed and word lists")
    parser.add_argument("--output", required=True, help="folder for the report tables")
    parser.add_argument("--job", choices=sorted(QUESTION_JOBS | MORE_JOBS), help="run one job only")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    owned = SparkSession.getActiveSession() is None
    spark = build_session("newsgauge-report", master=args.master)
    if args.job:
        result = run_job(spark, args.job, args.input, args.output)
        print(f"{args.job}: {result.count()} rows")
    else:
        for row in full_report(spark, args.input, args.output).collect():
            print(f"{row.result}\t{row.rows}")
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
