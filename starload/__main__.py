"""Command line for the scheduled jobs.

    python -m starload run --lake PATH [--source PATH | --database URL] [--schema NAME] [--stop-after STAGE]
        One scheduled incremental run of the source table into the lake:
        bronze, silver, dimensions, fact, reconciliation, then one commit.
        The source is a Parquet folder, or a table in a database that also stores the cursor
        (--table, --cursor-table, --text-type), or else the table that ``ingest`` fills in the lake.
        With --schema the fact and dimensions are tables of that catalog schema.
    python -m starload ingest --landing PATH --lake PATH
        Restart-safe load of delivered CSV files into the lake's source table.
    python -m starload report --source PATH [--output PATH] [--limit N]
        The yearly units and revenue per branch name, in report order: written as CSV files
        to --output, or printed (the first N rows with --limit).

Spark settings come from the usual places (``spark-submit --conf``,
``spark-defaults.conf``); ``spark.checkpoint.dir`` must name a folder every
executor can reach.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from starload.plans import landing, reports, runs
from starload.plans.sales import CURSOR, build_silver
from starload.session import RECOMMENDED_CONF
from starload.sources.files import csv_write
from starload.sources.jdbc import DatabaseTable
from starload.sources.store import Lake


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("starload")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starload", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="one scheduled incremental run")
    source = run.add_mutually_exclusive_group()
    source.add_argument("--source", help="Parquet folder of the typed source table")
    source.add_argument("--database", metavar="URL", help="JDBC URL of the database with the source table")
    run.add_argument("--table", default="car_sales", help="source table in the database")
    run.add_argument("--cursor-table", default="load_watermark", help="table in the database that stores the cursor")
    run.add_argument("--text-type", help="comparable text type, where the database holds strings as large objects")
    run.add_argument("--lake", required=True, help="folder of the star's layers and run manifest")
    run.add_argument("--schema", help="catalog schema in which to register the fact and dimensions")
    run.add_argument("--stop-after", choices=runs.STAGES, help="stop after a stage (restart drills)")
    ingest = sub.add_parser("ingest", help="restart-safe load of delivered CSV files")
    ingest.add_argument("--landing", required=True, help="folder of delivered CSV files")
    ingest.add_argument("--lake", required=True)
    report = sub.add_parser("report", help="yearly units and revenue per branch name")
    report.add_argument("--source", required=True)
    report.add_argument("--limit", type=int, help="rows to print, all by default")
    report.add_argument("--output", help="new folder for the whole report as CSV files")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "run":
        lake = Lake(spark, args.lake, args.schema)
        if args.database:
            rows = DatabaseTable(spark, args.database, args.table, CURSOR, args.cursor_table, text_type=args.text_type)
        else:
            rows = spark.read.parquet(args.source) if args.source else landing.source_table(lake)
        state = runs.run_incremental(lake, rows, args.stop_after)
        print(json.dumps({"run": state.run, "watermark": state.watermark}))
    elif args.command == "ingest":
        table = landing.ingest_landing_idempotent(Lake(spark, args.lake), landing.read_landing_lines(spark, args.landing))
        print(json.dumps({"source_rows": table.count()}))
    else:
        silver = build_silver(spark.read.parquet(args.source).where("date_id IS NOT NULL"))
        rows = reports.year_branch_report(silver)
        if args.output:
            csv_write(rows, args.output)
        else:
            rows.show(args.limit or rows.count(), truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
