"""Command line for the scheduled jobs.

    python -m booking_analytics.cli refresh  --tables DIR --target DIR [--as-of DATE] [--brand NAME]
    python -m booking_analytics.cli backfill --tables DIR --target DIR --first DATE --last DATE
    python -m booking_analytics.cli extract  --tables DIR --target DIR
    python -m booking_analytics.cli validate --tables DIR --target DIR
    python -m booking_analytics.cli date-lines --tables DIR --target DIR

``date-lines`` builds the date-clustered copy of the test lines; pass it to
``refresh --dated-lines DIR`` so the report reads two days of lines only.

``--as-of`` defaults to today's date in ``--zone``, UTC if not given. Paths may be any file system
Spark can write to; ``--target`` must be shared by the whole cluster.
"""

from __future__ import annotations

import argparse
import datetime
import json
from zoneinfo import ZoneInfo

from booking_analytics.session import build_session
from booking_analytics.settings import DEFAULT_BRAND


def _date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="booking_analytics")
    parser.add_argument("job", choices=["refresh", "backfill", "extract", "validate", "date-lines"])
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet extracts")
    parser.add_argument("--target", required=True, help="output folder")
    parser.add_argument("--as-of", type=_date, help="run date, by default today in --zone")
    parser.add_argument("--zone", type=ZoneInfo, default=ZoneInfo("UTC"), help="time zone that decides which day is today, such as Asia/Kolkata")
    parser.add_argument("--first", type=_date)
    parser.add_argument("--last", type=_date)
    parser.add_argument("--brand", default=DEFAULT_BRAND)
    parser.add_argument("--master", default=None)
    parser.add_argument("--dated-lines", default=None, help="date-clustered lines built by date-lines")
    args = parser.parse_args(argv)
    args.as_of = args.as_of or datetime.datetime.now(args.zone).date()

    spark = build_session(f"booking-analytics-{args.job}", args.master)
    if args.job == "refresh":
        from booking_analytics.plans.publish import refresh
        from booking_analytics.sources.tables import BookingTables

        tables = BookingTables.from_parquet(spark, args.tables, dated_lines=args.dated_lines)
        rows = refresh(tables, args.target, args.as_of, args.brand)
        print(json.dumps({"rows_written": rows, "as_of": args.as_of.isoformat()}))
    elif args.job == "backfill":
        from booking_analytics.plans.publish import booking_report_backfill

        if args.first is None or args.last is None:
            parser.error("backfill needs --first and --last")
        out = booking_report_backfill(spark, args.tables, args.first, args.last, args.brand, args.target)
        print(json.dumps({"rows": out.count()}))
    elif args.job == "extract":
        from booking_analytics.sources.extract import source_extract

        counts = {r["table_name"]: r["row_count"] for r in source_extract(spark, args.tables, args.target).collect()}
        print(json.dumps(counts))
    elif args.job == "date-lines":
        from booking_analytics.sources.layout import land_dated_lines
        from booking_analytics.sources.tables import BookingTables

        land_dated_lines(BookingTables.from_parquet(spark, args.tables), args.target)
        print(json.dumps({"dated_lines": args.target}))
    else:
        from booking_analytics.plans.quality import input_validation

        counts = [r.asDict() for r in input_validation(spark, args.tables, args.target).collect()]
        print(json.dumps(counts))
    spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
