"""Command-line entry points for the scheduled jobs.

    python -m playloom.cli daily-run --tables /data --landing /data/landing \\
        --history /data/history --dimension /data/artist_dim --run-date 2024-12-31

Dates are explicit arguments, never the wall clock, so a rerun or a backfill
of an old date does exactly what the original run did. ``--load-ts`` defaults
to the time the job starts.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from playloom.plans import jobs as J
from playloom.plans.documents import missing_listener_days
from playloom.session import build_session
from playloom.sources.tables import read_table


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _ts(text: str | None) -> dt.datetime:
    if text is None:
        return dt.datetime.now(dt.timezone.utc)
    ts = dt.datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="playloom")
    sub = parser.add_subparsers(dest="job", required=True)
    daily = sub.add_parser("daily-run", help="land and load the previous day, then refresh artists")
    daily.add_argument("--run-date", type=_date, required=True)
    backfill = sub.add_parser("backfill", help="load every landed listener-day of a range, and count those still to be fetched")
    backfill.add_argument("--first-day", type=_date, required=True)
    backfill.add_argument("--last-day", type=_date, required=True)
    backfill.add_argument("--progress", required=True)
    backfill.add_argument("--chunk-days", type=int, default=31)
    for p in (daily, backfill):
        p.add_argument("--tables", required=True, help="folder with track_pages, listeners, artist_pages")
        p.add_argument("--history", required=True)
        p.add_argument("--load-ts")
    daily.add_argument("--landing", required=True)
    daily.add_argument("--dimension", required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"playloom-{args.job}")
    pages = read_table(spark, args.tables, "track_pages")
    if args.job == "daily-run":
        result = J.run_daily(spark, pages, read_table(spark, args.tables, "artist_pages"), args.landing,
                             args.history, args.dimension, args.run_date, _ts(args.load_ts))
    else:
        loads = J.run_backfill(spark, pages, args.history, args.first_day, args.last_day, _ts(args.load_ts),
                               args.progress, args.chunk_days)
        missing = missing_listener_days(read_table(spark, args.tables, "listeners"), pages, args.first_day, args.last_day)
        result = {"appended": sum(r.appended for r in loads), "chunks": len(loads), "listener_days_to_fetch": missing.count()}
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
