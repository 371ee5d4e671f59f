"""Command line: list jobs, run one into Parquet or CSV, or build a warehouse.

    python -m tripyard list
    python -m tripyard run NAME --data DIR --out PATH [--format parquet|csv]
    python -m tripyard build --data DIR --root DIR [--database NAME] [--files-per-batch N]
    python -m tripyard build --landing DIR --zones CSV --bases CSV --weather CSV --root DIR [--staging DIR]
    python -m tripyard stream --landing DIR (--data DIR | --zones CSV --bases CSV --weather CSV) --root DIR [--once]
"""

from __future__ import annotations

import argparse
import sys

from tripyard.jobs import JOBS


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripyard", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job over a folder of raw tables")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet raw tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    build = sub.add_parser("build", help="build or resume a warehouse")
    build.add_argument("--data", help="folder holding <table>.parquet raw tables")
    build.add_argument("--landing", help="landing folder of monthly trip files")
    build.add_argument("--zones", help="headerless zone CSV (location id, zone, borough)")
    build.add_argument("--bases", help="base CSV with header (base_num, company, hvfhs_license_num)")
    build.add_argument("--weather", help="weather CSV with header, in the weather table's column order")
    build.add_argument("--staging", help="folder of staged outputs already written")
    build.add_argument("--root", required=True, help="warehouse folder")
    build.add_argument("--database", default="trip_warehouse")
    build.add_argument("--files-per-batch", type=int, default=None)
    stream = sub.add_parser("stream", help="load monthly files into a warehouse continuously as they land")
    stream.add_argument("--database", default="trip_warehouse")
    stream.add_argument("--landing", required=True, help="landing folder shared by the four feeds")
    stream.add_argument("--data", help="folder holding the lookup tables as <table>.parquet")
    stream.add_argument("--zones", help="headerless zone CSV")
    stream.add_argument("--bases", help="base CSV with header")
    stream.add_argument("--weather", help="weather CSV with header")
    stream.add_argument("--root", required=True, help="folder for the streaming fact tables and checkpoints")
    stream.add_argument("--max-files-per-trigger", type=int, default=4)
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    from tripyard.session import build_session

    spark = build_session("tripyard")
    if args.command == "run":
        result = JOBS[args.name](spark, args.data)
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
        return 0
    from tripyard.plans.trips import TripSource
    from tripyard.plans.warehouse import Warehouse

    if args.command == "stream":
        from tripyard.streaming.ingest import StreamingIngest

        if args.data:
            lookups = TripSource(spark, args.data).tables
        else:
            from tripyard.sources.landing import LandingTables

            lookups = LandingTables(spark, args.landing, args.zones, args.bases, args.weather)
        warehouse = Warehouse(spark, args.root, args.database)
        ingest = StreamingIngest(warehouse, args.landing, lookups, args.max_files_per_trigger)
        ingest.start(available_now=args.once).awaitTermination()
        return 0
    if args.landing:
        from tripyard.sources.landing import LandingTables

        tables = LandingTables(spark, args.landing, args.zones, args.bases, args.weather, args.staging)
        src = TripSource(spark, tables=tables)
    else:
        src = TripSource(spark, args.data)
    ledger = Warehouse(spark, args.root, args.database).run(src, files_per_batch=args.files_per_batch)
    ledger.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
