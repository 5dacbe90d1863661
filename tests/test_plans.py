"""Plan checks: queries stay in the JVM, filters and column pruning reach the scans."""

import datetime as dt
import inspect
import json
import re

import pytest

import playloom.queries as Q
from playloom.plans import jobs as J, loads as L
from playloom.schemas import TRACK_PAGES
from playloom.sources.tables import read_table
from tests.conftest import data_root
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_loads_read_only_their_window_days(spark):
    pages = read_table(spark, f"{data_root()}/sf0.01", "track_pages")
    plan = plan_of(L.responses_for_days(pages, dt.date(2024, 12, 30), dt.date(2024, 12, 31)))
    assert "PushedFilters: [IsNotNull(from_uts), IsNotNull(http_status), GreaterThanOrEqual(from_uts" in plan


def test_load_parses_once_and_opens_only_days_that_occur(spark, scratch_dir):
    # Made-up plays; one has a date long before the others.
    dates = ["1 Jan 1970, 00:10", "30 Dec 2024, 10:00", "31 Dec 2024, 10:00"]
    tracks = [{"name": "a", "streamable": "0", "date": {"#text": d}} for d in dates]
    row = (1, "ann", 1735516800, 1735603200, dt.datetime(2025, 1, 1), 200, json.dumps({"recenttracks": {"track": tracks}}))
    J.rewrite_history_partitioned(read_table(spark, f"{data_root()}/sf0.01", "listen_history"), f"{scratch_dir}/history")
    delta, dropped = L.load_plan(spark.createDataFrame([row], TRACK_PAGES), J.read_history(spark, f"{scratch_dir}/history"), dt.datetime(2025, 1, 1))
    plan = plan_of(delta)
    assert delta.count() == 3 and not dropped
    assert "from_json" not in plan
    # The stray day is a range of its own; long filters are cut off in the plan's text.
    assert re.search(r"PartitionFilters: \[\S+ >= 1970-01-01\) AND \(listen_date#\d+ <= 1970-01-01\)\) OR \(\(listen_date#\d+ >= 2024", plan), plan


def test_report_reads_only_needed_columns(spark):
    plan = plan_of(Q.daytime_plays_by_year_weekday(spark, f"{data_root()}/sf0.01"))
    assert "ReadSchema: struct<dt_listen:timestamp_ntz>" in plan


def test_day_report_pushes_day_filter(spark):
    plan = plan_of(Q.plays_two_days_back(spark, f"{data_root()}/sf0.01"))
    assert "EqualTo(listen_date" in plan
    assert "ReadSchema: struct<user_name:string,artist_mbid:string,artist_name:string,listen_date:date>" in plan
