"""A plain-Python statement of the ingest rules, for checking the Spark job.

It works row by row on small tables loaded into memory and shares no code
with the library.
"""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pyarrow.parquet as pq

EMPTY = re.compile(r'^\s*(null|false|-?0+(\.0+)?([eE][+-]?[0-9]+)?|""|\{\s*\}|\[\s*\])\s*$')
INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
NUM_TEXT = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _reject_constant(name):
    raise ValueError(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def parse(text):
    if text is None:
        return None, False
    try:
        return json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_no_duplicates), True
    except ValueError:
        return None, False


def load(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def replay(rows, max_attempts=5):
    """Outcome of one request from its landed attempts (already for that request)."""
    seen, att = set(), []
    for r in rows:
        if r["response_id"] in seen or r["attempt"] is None or not 1 <= r["attempt"] <= max_attempts:
            continue
        seen.add(r["response_id"])
        att.append(r)
    if not att:
        return {"attempts": 0, "http_status": None, "payload": None, "fetched_at": None}
    att.sort(key=lambda r: r["attempt"])
    end = None
    for r in att:
        st = r["http_status"]
        _, ok = parse(r["body"]) if st == 200 else (None, False)
        if (st == 200 and ok) or (st is not None and 400 <= st <= 499 and st != 429):
            end = r
            break
    if end is None:
        end = att[-1]
    n = sum(1 for r in att if r["attempt"] <= end["attempt"])
    payload = None
    if end["http_status"] == 200:
        _, ok = parse(end["body"])
        if ok and not EMPTY.match(end["body"]):
            payload = end["body"]
    return {"attempts": n, "http_status": end["http_status"], "payload": payload, "fetched_at": end["fetched_at"]}


def by_request(rows):
    out = {}
    for r in rows:
        out.setdefault(r["request_id"], []).append(r)
    return out


# Payload schema: key -> (kind, nullable)
GENRE = {"id": ("int", False), "name": ("str", False)}
COMPANY = {"id": ("int", False), "name": ("str", False), "logo_path": ("str", True), "origin_country": ("str", True)}
COUNTRY = {"iso_3166_1": ("str", False), "name": ("str", False)}
LANGUAGE = {"english_name": ("str", False), "iso_639_1": ("str", False), "name": ("str", False)}
COLLECTION = {"id": ("int", False), "name": ("str", False), "poster_path": ("str", True), "backdrop_path": ("str", True)}
CAST = {"id": ("int", False), "name": ("str", False), "character": ("str", True), "gender": ("int", True),
        "order": ("int", True), "popularity": ("float", True), "profile_path": ("str", True)}
CREW = {"id": ("int", False), "name": ("str", False), "job": ("str", True), "department": ("str", True),
        "gender": ("int", True), "popularity": ("float", True), "profile_path": ("str", True)}
CREDITS = {"cast": (("list", ("obj", CAST)), False), "crew": (("list", ("obj", CREW)), False)}
MOVIE = {
    "id": ("int", False), "title": ("str", False), "adult": ("bool", True), "backdrop_path": ("str", True),
    "homepage": ("str", True), "imdb_id": ("str", True), "original_language": ("str", True),
    "original_title": ("str", True), "overview": ("str", True), "tagline": ("str", True), "status": ("str", True),
    "release_date": ("str", True), "runtime": ("int", True), "popularity": ("float", True),
    "vote_average": ("float", True), "vote_count": ("int", True), "budget": ("int", True), "revenue": ("int", True),
    "poster_path": ("str", True), "video": ("bool", True), "genres": (("list", ("obj", GENRE)), True),
    "origin_country": (("list", "str"), True), "production_companies": (("list", ("obj", COMPANY)), True),
    "production_countries": (("list", ("obj", COUNTRY)), True),
    "spoken_languages": (("list", ("obj", LANGUAGE)), True),
    "belongs_to_collection": (("obj", COLLECTION), True), "credits": (("obj", CREDITS), True),
}


def kind_ok(v, kind):
    if kind == "int":
        if isinstance(v, bool) or isinstance(v, int):
            return True
        if isinstance(v, float):
            return math.isfinite(v) and v == math.floor(v)
        return isinstance(v, str) and bool(INT_TEXT.match(v))
    if kind == "float":
        if isinstance(v, bool):
            return False
        if isinstance(v, (int, float)):
            return True
        return isinstance(v, str) and bool(NUM_TEXT.match(v))
    if kind == "str":
        return isinstance(v, str)
    if kind == "bool":
        return isinstance(v, bool) or (isinstance(v, str) and v.lower() in ("true", "false"))
    tag, inner = kind
    if tag == "list":
        return isinstance(v, list) and all(x is not None and kind_ok(x, inner) for x in v)
    return obj_ok(v, inner)


def obj_ok(v, spec):
    if not isinstance(v, dict):
        return False
    for key, (kind, nullable) in spec.items():
        if key not in v:
            return False
        if v[key] is None:
            if not nullable:
                return False
        elif not kind_ok(v[key], kind):
            return False
    return True


def to_int(v):
    if v is None:
        return None
    if isinstance(v, str):
        return int(v)
    return int(v)


def to_float32(v):
    if v is None:
        return None
    return float(np.float32(float(v)))


def structs(v, fields):
    if v is None:
        return None
    return {f: (to_int(v.get(f)) if t == "int" else v.get(f)) for f, t in fields}


def typed_row(obj):
    def lst(key, fields):
        v = obj.get(key)
        return None if v is None else [structs(x, fields) for x in v]
    credits = obj.get("credits")
    return {
        "id": to_int(obj.get("id")), "revenue": to_int(obj.get("revenue")), "budget": to_int(obj.get("budget")),
        "popularity": to_float32(obj.get("popularity")), "runtime": to_int(obj.get("runtime")),
        "title": obj.get("title"), "vote_count": to_int(obj.get("vote_count")),
        "release_date": obj.get("release_date"), "vote_average": to_float32(obj.get("vote_average")),
        "tagline": obj.get("tagline"), "overview": obj.get("overview"), "poster_path": obj.get("poster_path"),
        "original_language": obj.get("original_language"), "status": obj.get("status"),
        "production_companies": lst("production_companies", [("id", "int"), ("name", "s"), ("origin_country", "s")]),
        "production_countries": lst("production_countries", [("iso_3166_1", "s"), ("name", "s")]),
        "spoken_languages": lst("spoken_languages", [("english_name", "s"), ("iso_639_1", "s"), ("name", "s")]),
        "belongs_to_collection": structs(obj.get("belongs_to_collection"),
                                         [("id", "int"), ("name", "s"), ("poster_path", "s"), ("backdrop_path", "s")]),
        "genres": lst("genres", [("id", "int"), ("name", "s")]),
        "credits": None if credits is None else {
            "cast": [structs(x, [("id", "int"), ("name", "s"), ("character", "s")]) for x in credits["cast"]],
            "crew": [structs(x, [("id", "int"), ("name", "s"), ("job", "s"), ("department", "s")])
                     for x in credits["crew"]],
        },
    }


def run(tables_dir):
    """Every ingest stage for the tables in ``tables_dir``, keyed by request_id."""
    requests = load(tables_dir, "fetch_requests")
    movie = by_request(load(tables_dir, "movie_responses"))
    credit = by_request(load(tables_dir, "credit_responses"))
    out = {}
    for req in requests:
        rid = req["request_id"]
        o = replay(movie.get(rid, []))
        rec = dict(req, **o, backfilled=None, final=None, valid=None, typed=None)
        if o["payload"] is not None:
            obj, _ = parse(o["payload"])
            final = obj
            rec["backfilled"] = False
            if isinstance(obj, dict) and not isinstance(obj.get("credits"), dict):
                c = replay(credit.get(rid, []))
                if c["payload"] is None:
                    final = None
                else:
                    final = dict(obj)
                    final["credits"] = parse(c["payload"])[0]
                    rec["backfilled"] = True
            rec["final"] = final
            if final is not None:
                rec["valid"] = obj_ok(final, MOVIE)
                if rec["valid"]:
                    rec["typed"] = typed_row(final)
        out[rid] = rec
    return out
