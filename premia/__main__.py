"""Command line: run the reporting jobs against an input folder.

    python -m premia nightly --input /data/inputs --tables /data/reporting [--as-of 2026-01-01]
    python -m premia finance --input /data/inputs --tables /data/reporting
    python -m premia customers --input /data/inputs --tables /data/reporting
    python -m premia csv --input /data/deliveries --tables /data/reporting
    python -m premia metrics --input /data/inputs --metrics total_gross_premium,refund_impact --group-by party__party_type,metric_time__month
    python -m premia ingest --landing /data/landing --tables /data/reporting --checkpoint /data/ckpt

The SparkSession comes from ``SparkSession.builder.getOrCreate()``, so master, memory
and ``spark.checkpoint.dir`` are whatever spark-submit or the cluster defaults set.
``nightly`` exits with status 1 when an error-level check fails (tables and the check
report are written either way). ``csv`` builds all tables from folders of CSV files. ``metrics``
prints the answer to a metric request as CSV lines; without ``--metrics`` it lists all metrics.
"""

from __future__ import annotations

import argparse
import csv
import datetime as dt
import sys

from pyspark.sql import SparkSession

from premia import ReportingConfig, jobs
from premia.plans import metrics
from premia.plans.builds import NightlyBuildFailed
from premia.sources.sinks import TableStore
from premia.streaming import charges


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="premia")
    parser.add_argument("job", choices=["nightly", "finance", "customers", "csv", "metrics", "ingest"])
    parser.add_argument("--input", help="folder with premium_charges, contract_export, accounting_close")
    parser.add_argument("--tables", help="root folder of the reporting tables")
    parser.add_argument("--metrics", help="names of metrics, with commas between (metrics)")
    parser.add_argument("--group-by", default="", help="dimensions, with commas between (metrics)")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    parser.add_argument("--landing", help="folder where charge files land (ingest)")
    parser.add_argument("--checkpoint", help="stream checkpoint folder (ingest)")
    args = parser.parse_args(argv)
    needed = {"ingest": ["tables", "landing", "checkpoint"], "metrics": ["input"] if args.metrics else []}.get(args.job, ["input", "tables"])
    if missing := [f"--{name}" for name in needed if not getattr(args, name)]:
        parser.error(f"{args.job} needs {' and '.join(missing)}")
    if args.job == "metrics" and not args.metrics:
        known = metrics.describe_metrics()
        table = csv.DictWriter(sys.stdout, list(known[0]))
        table.writeheader()
        table.writerows(known)
        return 0

    spark = SparkSession.builder.appName(f"premia-{args.job}").getOrCreate()
    cfg = ReportingConfig(as_of=args.as_of) if args.as_of else ReportingConfig()
    if args.job == "metrics":
        names, dimensions = args.metrics.split(","), [g for g in args.group_by.split(",") if g]
        answer = metrics.query_metrics(jobs.star_schema(spark, args.input, cfg), names, dimensions, cfg=cfg)
        lines = csv.writer(sys.stdout)
        lines.writerow(answer.columns)
        lines.writerows(answer.orderBy(*dimensions).toLocalIterator())
        return 0
    store = TableStore(spark, args.tables)
    if args.job == "ingest":
        charges.run_charge_stream(spark, args.landing, store, args.checkpoint, keep_monthly=True, cfg=cfg)
        return 0
    if args.job == "finance":
        jobs.build_finance_reporting(spark, args.input, cfg, store=store)
    elif args.job == "csv":
        jobs.build_from_csv_files(spark, args.input, cfg, store=store)
    elif args.job == "customers":
        jobs.build_customer_reporting(spark, args.input, cfg, store=store)
    else:
        try:
            jobs.nightly_build(spark, args.input, cfg, store=store, fail_on_error=True)
        except NightlyBuildFailed as failure:
            print(failure, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
