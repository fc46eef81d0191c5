"""Command line for the customer write-audit-publish jobs.

    python -m gatehouse.cli audit-branch DATA_DIR [--day YYYY-MM-DD]
    python -m gatehouse.cli publish-day  DATA_DIR [--day YYYY-MM-DD]
    python -m gatehouse.cli run-dated    DATA_DIR

``audit-branch`` stages the day on its branch, prints the report and exits
with the number of failed checks (0 = pass; capped at 255 so a large count
can never wrap around to success). ``publish-day`` runs write-audit-publish
for one day; ``run-dated`` runs every day in date order and prints the
outcomes. The session comes from ``spark-submit`` / the environment.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def exit_status(failed_checks: int | None) -> int:
    """Process status for a failed-check count: 0 only when nothing failed."""
    if failed_checks is None:
        return 255
    return min(int(failed_checks), 255)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gatehouse")
    parser.add_argument("command", choices=["audit-branch", "publish-day", "run-dated"])
    parser.add_argument("data_dir")
    parser.add_argument("--day")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"gatehouse {args.command}").getOrCreate()

    from gatehouse.plans import branch_jobs, run_jobs

    if args.command == "audit-branch":
        report = branch_jobs.branch_audit(spark, args.data_dir, _day(args.day)).orderBy("check_index").collect()
        for r in report:
            print(r.asDict())
        return exit_status(sum(1 for r in report if not r["success"]))
    if args.command == "publish-day":
        main_rows = branch_jobs.published_if_clean(spark, args.data_dir, _day(args.day)).count()
        print({"main_rows": main_rows})
        return 0
    outcomes = run_jobs.dated_outcomes(spark, args.data_dir).orderBy("batch_date").collect()
    for r in outcomes:
        print(r.asDict())
    return 0


if __name__ == "__main__":
    sys.exit(main())
