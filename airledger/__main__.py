"""Run one stage from the command line, e.g. under spark-submit on a schedule.

    python -m airledger discover  --tables DIR --work DIR [--country 77] [--town T ...]
    python -m airledger ingest    --tables DIR --work DIR [--max-pages 50] [--buckets 1]
    python -m airledger aggregate --tables DIR --work DIR [--tz UTC]
    python -m airledger report    --tables DIR --work DIR --date YYYY-MM-DD
    python -m airledger refresh   --tables DIR --work DIR --date YYYY-MM-DD

``--tables`` holds the source tables as ``<name>.parquet``; ``--work`` is a folder
shared by the cluster where the stage keeps its tables (station list,
measurements, quarantine, cursors, daily table, report). Each stage goes on from
what the one before has left there, and reads the source tables where it has
left nothing. It prints the number of rows it produced.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from airledger import schemas
from airledger.plans import aggregate, discovery, ingest, refresh, report
from airledger.sources import snapshots
from airledger.sources import station_list as sl
from airledger.sources.tables import daily_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airledger")
    stages = parser.add_subparsers(dest="stage", required=True)
    for name in ("discover", "ingest", "aggregate", "report", "refresh"):
        stage = stages.add_parser(name)
        stage.add_argument("--tables", required=True)
        stage.add_argument("--work", required=True)
        if name in ("discover", "refresh"):
            stage.add_argument("--country", type=int, default=schemas.DEFAULT_COUNTRY)
            stage.add_argument("--town", action="append", dest="towns")
        if name == "ingest":
            stage.add_argument("--max-pages", type=int, default=schemas.MAX_PAGES)
            stage.add_argument("--buckets", type=int, default=1)
        if name == "aggregate":
            stage.add_argument("--tz", default="UTC")
        if name in ("report", "refresh"):
            stage.add_argument("--date", type=dt.date.fromisoformat, default=dt.date.today())
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"airledger-{args.stage}").getOrCreate()
    towns = tuple(getattr(args, "towns", None) or schemas.DEFAULT_TOWNS)
    if args.stage == "discover":
        out = discovery.station_discovery(
            spark, args.tables, args.country, towns, list_path=f"{args.work}/stations"
        )
    elif args.stage == "ingest":
        listed = None
        if snapshots.latest_path(spark, f"{args.work}/stations"):
            listed = sl.split_written_line(sl.read_station_list(spark, f"{args.work}/stations"))
        out = ingest.hourly_ingest(
            spark,
            args.tables,
            work=args.work,
            max_pages=args.max_pages,
            buckets=args.buckets,
            stations=listed,
        )
    elif args.stage == "aggregate":
        stored = ingest.IngestTables.under(args.work).measurements
        readings = stored.read(spark) if stored.has_rows(spark) else None
        out = aggregate.daily_aggregation(spark, args.tables, args.work, readings, args.tz)
    elif args.stage == "report":
        daily = daily_table(f"{args.work}/daily_averages")
        if daily.has_rows(spark):
            out = report.publish_report(spark, daily.read(spark), f"{args.work}/report", args.date)
        else:
            out = report.daily_report(spark, args.tables, args.date, path=f"{args.work}/report")
    else:
        out = refresh.full_refresh(spark, args.tables, args.country, towns, args.date, work=args.work)
    print(f"{args.stage}: {out.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
