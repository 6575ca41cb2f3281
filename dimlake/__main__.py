"""Command-line entry for the jobs: ``python -m dimlake <job> ...``, or
``spark-submit dimlake/__main__.py <job> ...`` with the package shipped
through ``--py-files``.

Every job takes its input and output locations as arguments and uses the
session the launcher configures (master, ``spark.checkpoint.dir``, shuffle
partitions).  Months are written ``YYYY-MM``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def _month(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="dimlake", description=__doc__)
    jobs = p.add_subparsers(dest="job", required=True)

    j = jobs.add_parser("build-lake", help="raw JSON song records and log files -> five lake tables")
    j.add_argument("--songs", required=True, help="song record files (folder or glob)")
    j.add_argument("--logs", required=True, help="log files glob, e.g. <root>/log_data/*/*/*.json")
    j.add_argument("--out", required=True)
    j.add_argument("--compression", default=None, help="Parquet codec, e.g. gzip")

    j = jobs.add_parser("build-warehouse", help="stage raw JSON and reload the keyed star, gated on keys")
    j.add_argument("--songs", required=True)
    j.add_argument("--log-root", required=True, help="folder holding <year>/<month>/ log folders")
    j.add_argument("--first", type=_month, required=True)
    j.add_argument("--last", type=_month, required=True)
    j.add_argument("--warehouse", required=True)

    j = jobs.add_parser("backfill-plays", help="rebuild the fact for a range of landing months")
    j.add_argument("--tables", required=True, help="folder holding listen_log and song_catalog Parquet")
    j.add_argument("--target", required=True)
    j.add_argument("--first", type=_month, required=True)
    j.add_argument("--last", type=_month, required=True)

    j = jobs.add_parser("load-trips", help="checked CSV load of trips and stations")
    j.add_argument("--trips", required=True, help="trip CSV files (glob)")
    j.add_argument("--stations", required=True)
    j.add_argument("--warehouse", required=True)

    j = jobs.add_parser("backfill-trips", help="load a range of monthly trip folders, replacing those months")
    j.add_argument("--files-root", required=True, help="folder holding trips/<year>/<month>/")
    j.add_argument("--target", required=True)
    j.add_argument("--first", type=_month, required=True)
    j.add_argument("--last", type=_month, required=True)

    j = jobs.add_parser("trip-reports", help="trips_facts and the rider report tables")
    j.add_argument("--warehouse", required=True, help="warehouse holding trips and stations")

    j = jobs.add_parser("stage-lines", help="landed raw JSON lines -> staging and quarantine")
    j.add_argument("--tables", required=True, help="folder holding log_landing Parquet")
    j.add_argument("--staging", required=True)
    j.add_argument("--quarantine", required=True)
    j.add_argument("--by-path", action="store_true", help="warehouse columns through one JSON path each")

    j = jobs.add_parser("refresh-plays", help="append newly landed plays to the fact (restartable)")
    j.add_argument("--logs", required=True, help="landed log files glob")
    j.add_argument("--songs", required=True, help="song record files")
    j.add_argument("--target", required=True)
    j.add_argument("--checkpoint", required=True)
    j.add_argument("--max-files-per-trigger", type=int, default=None)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"dimlake-{args.job}").getOrCreate()

    from dimlake.plans import lake, trip_loads, warehouse
    from dimlake.schemas import SONG_RECORD, STATION, TRIP
    from dimlake.sources.files import month_range, scan_json
    from dimlake.sources.sinks import read_back
    from dimlake.sources.tables import SourceTables
    from dimlake.streaming.refresh import refresh_plays

    if args.job == "build-lake":
        result = lake.build_lake_from_json(spark, args.songs, args.logs, args.out, compression=args.compression)
    elif args.job == "build-warehouse":
        periods = month_range(args.first, args.last)
        result = warehouse.build_warehouse_from_files(spark, args.songs, args.log_root, periods, args.warehouse)
        result = result.groupBy().count()
    elif args.job == "backfill-plays":
        t = SourceTables(spark, args.tables)
        lake.backfill_play_months(spark, t.listen_log, t.song_catalog, args.target, args.first, args.last)
        result = lake.read_play_backfill(spark, args.target).groupBy("load_year", "load_month").count()
    elif args.job == "load-trips":
        result = trip_loads.load_checked_trips(spark, args.warehouse, args.trips, args.stations).groupBy().count()
    elif args.job == "backfill-trips":
        trip_loads.backfill_trip_months(spark, args.files_root, args.target, args.first, args.last)
        result = trip_loads.read_month_table(spark, args.target).groupBy("load_year", "load_month").count()
    elif args.job == "trip-reports":
        trips = read_back(spark, f"{args.warehouse}/trips", TRIP)
        stations = read_back(spark, f"{args.warehouse}/stations", STATION)
        trip_loads.build_trip_facts(spark, trips, args.warehouse)
        result = trip_loads.refresh_rider_tables(spark, trips, stations, args.warehouse)
    elif args.job == "stage-lines":
        lines = SourceTables(spark, args.tables).log_landing
        staged = warehouse.stage_log_lines(spark, lines, args.staging, args.quarantine, by_path=args.by_path)
        result = staged.groupBy().count()
    elif args.job == "refresh-plays":
        catalog = scan_json(spark, args.songs, SONG_RECORD, recursive=True)
        result = refresh_plays(
            spark, args.logs, catalog, args.target, args.checkpoint,
            max_files_per_trigger=args.max_files_per_trigger,
        ).groupBy("year", "month").count()
    else:
        raise SystemExit(f"unknown job {args.job}")
    for row in result.collect():
        print(row.asDict())
    return 0


if __name__ == "__main__":
    sys.exit(main())
