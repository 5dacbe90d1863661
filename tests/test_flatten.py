"""Documents handed over as files: flattened to dotted CSV columns, and archived whole."""

import csv
import datetime as dt
import glob
import json
import os

import pytest

from playloom.operators.flatten import map_to_staging
from playloom.plans import jobs as J
from playloom.plans import loads as L
from playloom.schemas import TRACK_PAGES
from playloom.sources import documents
from playloom.sources.documents import read_documents


def response(number, user, day, body):
    return number, user, 86400 * day, 86400 * (day + 1), dt.datetime(2024, 1, 6, number), 200, body


def test_every_field_reaches_the_files(spark, scratch_dir):
    # Made-up records with fields that no schema lists, and text that naive CSV handling breaks.
    odd = ' a, "b"\r\n\tc\\ '
    tracks = [{"name": odd, "artist": {"#text": "x", "more": {"deep": {"er": 1.50}}}, "image": [{"size": "s", "#text": "u"}]},
              {"name": "2", "album": "not an object", "date": None, "rating": True, "empty": {}},
              {"name": "3", "album": {"#text": "Album", "mbid": ""}, "@attr": {"nowplaying": "true"}}]
    bodies = [json.dumps({"recenttracks": {"track": tracks}}), json.dumps({"recenttracks": {"track": {"name": "lone"}}}), '{"recenttracks": {"track": []}}', "{broken"]
    pages = spark.createDataFrame([response(i, f"0{i}/=", 19000 + i, b) for i, b in enumerate(bodies)], TRACK_PAGES)
    columns = J.export_flattened(pages, f"{scratch_dir}/flat")
    assert {"", "artist.more.deep.er", "image", "rating", "empty", "album", "@attr.nowplaying"} - {"album"} <= set(columns)
    files = {f: list(csv.DictReader(open(f, newline=""))) for f in glob.glob(f"{scratch_dir}/flat/*/*/*.csv")}
    first = next(rows for rows in files.values() if len(rows) == 3)
    assert len(files) == 2 and [r[""] for r in first] == ["0", "1", "2"]
    assert first[0]["name"] == odd and float(first[0]["artist.more.deep.er"]) == 1.5 and json.loads(first[0]["image"]) == tracks[0]["image"]
    assert first[1]["rating"] == "true" and first[1]["empty"] == "{}" and first[2]["album.#text"] == "Album"
    back = {(r.user_name, r.row_index): r for r in J.read_flattened(spark, f"{scratch_dir}/flat", columns).collect()}
    assert sorted(back) == [("00/=", 0), ("00/=", 1), ("00/=", 2), ("01/=", 0)]
    assert back["00/=", 0].song_name == odd and back["00/=", 1].dt_listen == "" and back["00/=", 2].attr_nowplaying == "true" and back["01/=", 0].file_day == "220109"


def test_archive_keeps_documents_byte_for_byte(spark, scratch_dir):
    # Made-up documents: over several lines, damaged, and without plays.
    track = {"name": "a", "artist": {"#text": "x"}, "streamable": "0", "date": {"#text": "1 Jan 2024, 10:00"}}
    bodies = [json.dumps({"recenttracks": {"track": [track, track]}}, indent=2), json.dumps({"recenttracks": {"track": track}}) + "\r\n",
              '{"recenttracks": {"tr', "{}", json.dumps({"recenttracks": {"track": [{**track, "date": {"#text": "31 Feb 2024, 10:00"}}]}}), ""]
    pages = spark.createDataFrame([response(i, f"00{i}", 19000, b) for i, b in enumerate(bodies)], TRACK_PAGES)
    documents.write_archive(pages, f"{scratch_dir}/archive")
    files = {f.split("user_name=")[1][:3]: open(f, newline="").read() for f in glob.glob(f"{scratch_dir}/archive/*/*/part-*")}
    assert files == {f"00{i}": b for i, b in enumerate(bodies) if b}
    result = J.rebuild_history(spark, f"{scratch_dir}/archive", f"{scratch_dir}/history", dt.datetime(2025, 1, 1))
    assert (result.plays, result.dropped) == (3, {"bad_date": 1})
    assert sorted(r.user_name for r in result.unreadable.collect()) == ["002", "003"]
    assert sorted(r.user_name for r in J.read_history(spark, f"{scratch_dir}/history").collect()) == ["000", "000", "001"]
    with pytest.raises(J.TableExists):
        J.rebuild_history(spark, f"{scratch_dir}/archive", f"{scratch_dir}/history", dt.datetime(2025, 1, 1))


def test_archive_has_just_the_documents_and_is_listed_by_the_tasks(spark, scratch_dir):
    # Made-up documents; one listener has no name.
    pages = spark.createDataFrame([response(i, user, 19000 + day, f'{{"{user}": {day}}}') for i, (user, day) in enumerate(
        (u, d) for u in ("a%b", "Ж", None) for d in range(3))], TRACK_PAGES)
    documents.write_archive(pages, f"{scratch_dir}/archive")
    assert [len(os.listdir(day)) for day in glob.glob(f"{scratch_dir}/archive/*/*")] == [1] * 9
    found = documents.read_archive(spark, f"{scratch_dir}/archive")
    assert found.inputFiles() == []
    assert {(r.user_name, (r.day - dt.date(2022, 1, 8)).days, r.body) for r in found.collect()} == {
        (u, d, f'{{"{u}": {d}}}') for u in ("a%b", "Ж", None) for d in range(3)}


def test_flattened_files_stand_alone_and_are_listed_by_the_tasks(spark, scratch_dir):
    # Made-up records, one with a field name that needs quoting.
    track = {"name": "a\r\nb", "artist": {"#text": ""}, "odd`name": "\r"}
    pages = spark.createDataFrame([response(i, "ann", 19000 + i, json.dumps({"recenttracks": {"track": [track] * 2}})) for i in range(3)], TRACK_PAGES)
    columns = J.export_flattened(pages, f"{scratch_dir}/flat")
    assert "odd`name" in columns
    assert [len(os.listdir(day)) for day in glob.glob(f"{scratch_dir}/flat/*/*")] == [1] * 3
    back = J.read_flattened(spark, f"{scratch_dir}/flat", columns)
    assert back.inputFiles() == [] and [(r.song_name, r.artist_name) for r in back.collect()] == [("a\r\nb", "")] * 6


def test_missing_date_column_loads_nothing(spark):
    flat = spark.createDataFrame([("1", "a")], "`artist.#text` string, name string")
    mapped = map_to_staging(flat).drop("dt_listen")
    assert L.dated_staged_rows(mapped).count() == 0
    assert L.dated_staged_rows(mapped).columns == mapped.columns


def test_whole_file_documents_parse(spark, scratch_dir):
    # Made-up response bodies, one per file, one of them spread over several lines.
    docs = [{"recenttracks": {"track": [{"name": "a", "artist": {"#text": "x"}, "date": {"#text": "1 Jan 2024, 10:00"}}]}},
            {"recenttracks": {"track": {"name": "b", "artist": {"#text": "y"}}}}]
    for i, d in enumerate(docs):
        with open(f"{scratch_dir}/day{i}.json", "w") as f:
            f.write(json.dumps(d, indent=2 if i == 0 else None))
    got = read_documents(spark, f"{scratch_dir}/*.json")
    assert got.count() == 2
    from playloom.operators.responses import explode_records
    names = sorted(r.record["name"] for r in explode_records(got).collect())
    assert names == ["a", "b"]
