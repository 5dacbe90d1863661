"""A plain-Python statement of what the response and artist queries return.

It reads the tables with DuckDB and follows the definitions row by row, with
the json, hashlib and datetime modules, independent of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import Counter, defaultdict

import duckdb

EPOCH = dt.date(1970, 1, 1)
UTC = dt.timezone.utc


def rows(base: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(f"SELECT * FROM read_parquet('{base}/{table}.parquet')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def day_of(uts: int) -> dt.date:
    return EPOCH + dt.timedelta(days=uts // 86400)


def epoch(day: dt.date) -> int:
    return (day - EPOCH).days * 86400


def parse_time(text):
    if not text:
        return None
    for fmt in ("%d %b %Y, %H:%M", "%d %b %Y %H:%M"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def md5(*parts):
    if any(p is None for p in parts):
        return None
    return hashlib.md5("".join(parts).encode("utf-8")).hexdigest()


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def load(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def track_list(body):
    """Records of a body, or None when it does not parse or has no track."""
    doc = load(body)
    if not isinstance(doc, dict) or not isinstance(doc.get("recenttracks"), dict):
        return None
    track = doc["recenttracks"].get("track")
    if isinstance(track, dict):
        return [track]
    if isinstance(track, list):
        return track
    return None


def sub(rec, obj, key):
    o = rec.get(obj)
    return as_text(o.get(key)) if isinstance(o, dict) else None


def marker(rec):
    return rec.get("@attr") is not None


def latest_good(pages):
    best = {}
    for p in pages:
        if p["http_status"] != 200:
            continue
        k = (p["user_name"], p["from_uts"])
        if k not in best or (p["fetched_at"], p["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = p
    return list(best.values())


def fields(rec, absent=None):
    def f(v):
        return absent if v is None else v
    image = rec.get("image")
    first = image[0] if isinstance(image, list) and image else None
    return {
        "artist_mbid": f(sub(rec, "artist", "mbid")), "artist_name": f(sub(rec, "artist", "#text")),
        "streamable": f(as_text(rec.get("streamable"))), "mbid": f(as_text(rec.get("mbid"))),
        "album_mbid": f(sub(rec, "album", "mbid")), "album_name": f(sub(rec, "album", "#text")),
        "song_name": f(as_text(rec.get("name"))), "song_url": f(as_text(rec.get("url"))),
        "dt_listen": f(sub(rec, "date", "#text")),
        "image_url": f(as_text(first.get("#text")) if isinstance(first, dict) else None),
    }


def latest_records(pages):
    for p in latest_good(pages):
        for pos, rec in enumerate(track_list(p["body"]) or []):
            yield p, pos, rec


def compact_play_fields(pages):
    out = []
    for p, pos, rec in latest_records(pages):
        f = fields(rec)
        out.append((p["response_id"], pos, f["artist_mbid"], f["artist_name"], f["mbid"], f["album_mbid"],
                    f["album_name"], f["song_name"], f["song_url"], f["dt_listen"]))
    return out


def projected_play_fields(pages):
    out = []
    for p, pos, rec in latest_records(pages):
        f = fields(rec)
        out.append((p["response_id"], pos, f["artist_mbid"], f["artist_name"], f["streamable"], f["mbid"],
                    f["album_mbid"], f["album_name"], f["song_name"], f["song_url"], f["dt_listen"],
                    f["image_url"]))
    return out


def marker_free_records(pages):
    return [(p["response_id"], pos, sub(rec, "artist", "#text"), as_text(rec.get("name")),
             sub(rec, "date", "#text")) for p, pos, rec in latest_records(pages) if not marker(rec)]


def leading_marker_drop(pages):
    return [(p["response_id"], pos, marker(rec), sub(rec, "artist", "#text"), as_text(rec.get("name")),
             sub(rec, "date", "#text")) for p, pos, rec in latest_records(pages)
            if not (pos == 0 and marker(rec))]


def quarantine(pages):
    out = []
    for p, pos, rec in latest_records(pages):
        if marker(rec):
            out.append((p["response_id"], pos, "marker", None))
            continue
        date = sub(rec, "date", "#text")
        image = rec.get("image")
        if rec.get("artist") is None:
            reason = "no_artist"
        elif rec.get("album") is None:
            reason = "no_album"
        elif not date:
            reason = "no_date"
        elif parse_time(date) is None:
            reason = "bad_date"
        elif not image:
            reason = "no_image"
        else:
            reason = None
        out.append((p["response_id"], pos, "good" if reason is None else "rejected", reason))
    return out


def shape(p):
    doc = load(p["body"])
    rt = doc.get("recenttracks") if isinstance(doc, dict) else None
    track = rt.get("track") if isinstance(rt, dict) else None
    recs = track_list(p["body"]) or []
    kind = "list" if isinstance(track, list) else "object" if isinstance(track, dict) else "none"
    total = (rt.get("@attr") or {}).get("total") if isinstance(rt, dict) else None
    try:
        total = int(total) if total is not None else None
    except (TypeError, ValueError):
        total = None
    n = len(recs) if kind != "none" else 0
    nm = sum(1 for r in recs if isinstance(r, dict) and marker(r))
    return track is not None, kind, n, nm, total


def play_documents(pages):
    out = []
    for p in pages:
        if p["http_status"] != 200:
            continue
        parsed, kind, n, nm, total = shape(p)
        out.append((p["response_id"], p["user_name"], parsed, kind, n, nm, total,
                    n == 200 or (total is not None and total > n)))
    return out


def empty_play_days(pages):
    out = []
    for p in latest_good(pages):
        _, _, n, nm, _ = shape(p)
        if n - nm <= 0:
            out.append((p["user_name"], day_of(p["from_uts"]), p["response_id"], nm))
    return out


def truncated_play_days(pages):
    return [(p["user_name"], day_of(p["from_uts"]), p["response_id"], shape(p)[4])
            for p in latest_good(pages) if shape(p)[2] == 200]


def plays_of(p):
    """Loadable typed plays of a response, as history rows without dt_insert."""
    out = []
    for rec in track_list(p["body"]) or []:
        if marker(rec):
            continue
        f = fields(rec, absent="")
        t = parse_time(f["dt_listen"])
        try:
            st = int(f["streamable"].strip())
            if not -32768 <= st <= 32767:
                st = None
        except ValueError:
            st = None
        if t is None or st is None:
            continue
        key = md5(f["artist_mbid"], f["artist_name"], str(st), f["mbid"], f["album_mbid"], f["album_name"],
                  f["song_name"], f["song_url"], t.strftime("%Y-%m-%d %H:%M:%S"))
        out.append((key, p["user_name"], f["artist_mbid"], f["artist_name"], st, f["mbid"], f["album_mbid"],
                    f["album_name"], f["song_name"], f["song_url"], t, t.date()))
    return out


def load_days(pages, history, first, last):
    """Day-by-day loads of [first, last], in order; rows appended (without dt_insert)."""
    saved = {(h["user_name"], h["listen_date"], h["surrogate_key"]) for h in history if h["surrogate_key"]}
    latest = {(p["user_name"], p["from_uts"]): p for p in latest_good(pages)}
    out = []
    day = first
    while day <= last:
        batch = []
        for (user, uts), p in sorted(latest.items(), key=lambda kv: kv[0]):
            if uts == epoch(day):
                batch += plays_of(p)
        new = [r for r in batch if (r[1], r[11], r[0]) not in saved]
        out += new
        saved |= {(r[1], r[11], r[0]) for r in new}
        day += dt.timedelta(days=1)
    return out


def late_scrobbles(pages):
    groups = defaultdict(list)
    for p in pages:
        if p["http_status"] == 200 and isinstance(load(p["body"]), dict) and isinstance(
                load(p["body"]).get("recenttracks"), dict):
            groups[(p["user_name"], p["from_uts"])].append(p)
    out = []
    for (user, uts), ps in groups.items():
        if len(ps) < 2:
            continue
        ps.sort(key=lambda p: (p["fetched_at"], p["response_id"]))
        first, last = ps[0], ps[-1]

        def ident(p):
            return Counter((sub(r, "artist", "#text") or "", as_text(r.get("name")) or "",
                            sub(r, "album", "#text") or "", sub(r, "date", "#text") or "")
                           for r in track_list(p["body"]) or [] if not marker(r))
        extra = ident(last) - ident(first)
        for (a, s, _, d), k in extra.items():
            out += [(user, day_of(uts), a, s, d, first["fetched_at"], last["fetched_at"])] * k
    return out


# artists

def artist_doc(p):
    doc = load(p["body"])
    if p["http_status"] == 200 and isinstance(doc, dict) and isinstance(doc.get("artist"), dict):
        return doc["artist"]
    return None


def staged_artist(p):
    a = artist_doc(p)
    tags = (a.get("tags") or {}).get("tag") if isinstance(a.get("tags"), dict) else None
    if isinstance(tags, dict):
        tags = [tags]
    names = tuple(t.get("name") for t in tags) if isinstance(tags, list) else ()
    bio = a.get("bio") if isinstance(a.get("bio"), dict) else {}
    name, mbid, url = (a.get("name") or ""), (a.get("mbid") or ""), (a.get("url") or "")
    return {"lookup_id": p["lookup_id"], "artist_query": p["artist_query"], "fetched_at": p["fetched_at"],
            "artist_name": name, "artist_mbid": mbid, "artist_url": url, "tags": names,
            "dt_published": parse_time(bio.get("published")), "published_text": bio.get("published"),
            "surrogate_key": md5(name, mbid, url)}


def found(pages):
    return [staged_artist(p) for p in pages if artist_doc(p) is not None]


def one_per_key(staged):
    best = {}
    for s in staged:
        k = s["surrogate_key"]
        rank = (s["dt_published"] is not None, s["dt_published"] or dt.datetime.min)
        if k not in best:
            best[k] = s
            continue
        b = best[k]
        brank = (b["dt_published"] is not None, b["dt_published"] or dt.datetime.min)
        if rank > brank or (rank == brank and s["tags"] < b["tags"]):
            best[k] = s
    return best


def dim_rows(dim):
    return {d["surrogate_key"]: (d["surrogate_key"], d["artist_name"], d["artist_mbid"], d["artist_url"],
                                 tuple(d["tags"]), d["dt_published"], d["dt_insert"]) for d in dim}


def upsert(dim, staged, load_ts):
    out = dim_rows(dim)
    for k, s in one_per_key(staged).items():
        if k in out:
            o = out[k]
            out[k] = (k, o[1], o[2], o[3], s["tags"], s["dt_published"], load_ts)
        else:
            out[k] = (k, s["artist_name"], s["artist_mbid"], s["artist_url"], s["tags"], s["dt_published"], load_ts)
    return list(out.values())


def insert_new(dim, staged, load_ts):
    out = dim_rows(dim)
    for k, s in one_per_key(staged).items():
        if k not in out:
            out[k] = (k, s["artist_name"], s["artist_mbid"], s["artist_url"], s["tags"], s["dt_published"], load_ts)
    return list(out.values())


def usable_for(names, pages):
    best = {}
    for p in pages:
        if p["artist_query"] in names and artist_doc(p) is not None:
            k = p["artist_query"]
            if k not in best or (p["fetched_at"], p["lookup_id"]) > (best[k]["fetched_at"], best[k]["lookup_id"]):
                best[k] = p
    return [staged_artist(p) for p in best.values()]


def lookup_pairs(names, pages):
    latest = {}
    for p in pages:
        k = p["artist_query"]
        if k in names and (k not in latest or (p["fetched_at"], p["lookup_id"]) >
                           (latest[k]["fetched_at"], latest[k]["lookup_id"])):
            latest[k] = p
    out = []
    for n in names:
        p = latest.get(n)
        if p is None:
            out.append((n, None, None, "missing", None))
        elif p["http_status"] != 200:
            out.append((n, p["lookup_id"], p["http_status"], "http", None))
        elif artist_doc(p) is None:
            out.append((n, p["lookup_id"], p["http_status"], "not_found", None))
        else:
            out.append((n, p["lookup_id"], p["http_status"], "ok", artist_doc(p).get("name")))
    return out


def failed_lookups(pages):
    out = []
    for p in pages:
        if artist_doc(p) is not None:
            continue
        doc = load(p["body"])
        code = doc.get("error") if isinstance(doc, dict) else None
        try:
            code = int(code) if code is not None and not isinstance(code, bool) else None
        except (TypeError, ValueError):
            code = None
        out.append((p["lookup_id"], p["artist_query"], p["http_status"],
                    "http" if p["http_status"] != 200 else "not_found", code))
    return out
