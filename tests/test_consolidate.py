"""Fetched records against those held: the combined catalog and what each fetch changed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.config import NULL_PLACEHOLDERS
from marquee.operators.neighbours import latest_before
from marquee.plans import consolidate
from marquee.plans.etl import preprocess
from marquee.plans.ingest_queries import typed_records
from marquee.schemas import RAW_COLUMNS, RAW_DDL
from marquee.sources.tables import fetch_requests, movie_records
from tests.compare import assert_same_rows, norm, spark_rows
from tests.conftest import data_dir

DATASETS = [d for d in ("sf0.001", "odd") if os.path.isdir(data_dir(d))]


def _at(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day)


def _record(**known):
    return tuple(known.get(c) for c in RAW_COLUMNS)


@pytest.mark.parametrize("dataset", DATASETS)
def test_every_fetch_is_held_against_the_record_before_it(spark, dataset):
    folder = data_dir(dataset)
    got = {r.request_id: (r.id, norm(r.held_since), r.changed_columns) for r in consolidate.refetch_benefit(spark, folder).collect()}
    requested = {r.request_id: r.requested_at for r in fetch_requests(spark, folder).collect()}
    held = {}
    for r in movie_records(spark, folder).collect():
        held.setdefault(r.id, {})[r.loaded_at] = r
    expected = {}
    for r in typed_records(spark, folder).collect():
        before = max((t for t in held.get(r.id, {}) if t < requested[r.request_id]), default=None) if r.id is not None else None
        old = before and held[r.id][before]
        expected[r.request_id] = (r.id, norm(before), [c for c in RAW_COLUMNS if c != "id" and r[c] != old[c]] if before else None)
    assert got == expected and any(x[2] for x in got.values())


def test_records_loaded_at_the_very_instant_do_not_count(spark):
    asked = spark.createDataFrame([(1, "a", _at(3)), (2, "a", _at(4)), (3, "a", _at(1)), (4, "b", _at(9))], "n int, k string, t timestamp")
    held = spark.createDataFrame([("a", _at(1)), ("a", _at(3)), ("a", _at(3)), ("c", _at(2))], "k string, s timestamp")
    for period in ("hour", "year"):
        got = {r.n: r.last and r.last.day for r in latest_before(asked, held, ["k"], "t", "s", "last", period).collect()}
        assert got == {1: 1, 2: 3, 3: None, 4: None}


def test_values_come_from_the_newest_record_that_knows_them(spark):
    """Made-up records of one movie, some of which lost values that others know."""
    loaded = [(*_record(id=1, title="Old", revenue=5, overview="Plot", runtime=90, genres=[(1, "Drama")]), _at(1)),
              (*_record(id=1, title="New", revenue=0, overview="N/A", genres=[]), _at(5)), (*_record(title="No id"), _at(6))]
    fetched = [(7, _at(5), *_record(id=1, title="Tied", tagline="seven", runtime=0)), (8, _at(5), *_record(id=1, tagline="eight", budget=3)),
               (9, _at(2), *_record(id=2**40, title=""))]
    records = spark.createDataFrame(loaded, f"{RAW_DDL}, loaded_at timestamp")
    rows = {r.id: r for r in consolidate.combined_records(records.union(records), spark.createDataFrame(fetched, f"request_id long, fetched_at timestamp, {RAW_DDL}")).collect()}
    one = rows[1]
    assert (one.title, one.revenue, one.overview, one.runtime, one.genres, one.tagline, one.budget) == ("New", 5, "Plot", 90, [], "eight", 3)
    assert rows.keys() == {1, 2**40} and rows[2**40].title == ""


@pytest.mark.parametrize("dataset", DATASETS)
def test_consolidated_catalog_equals_plain_merge(spark, dataset):
    folder = data_dir(dataset)
    fetched = consolidate._ingested(spark, folder, consolidate.new_run_dir(spark, "test"))
    sources = [((r.loaded_at, 1, 0), r) for r in movie_records(spark, folder).collect()] + [((r.fetched_at, 0, r.request_id), r) for r in fetched.collect()]
    merged = {}
    for _, r in sorted((x for x in sources if x[1].id is not None), key=lambda x: x[0]):
        row = merged.setdefault(r.id, dict.fromkeys(RAW_COLUMNS))
        row |= {c: r[c] for c in RAW_COLUMNS if r[c] is not None and not (c in ("revenue", "budget", "runtime") and r[c] == 0)
                and not (c in ("overview", "tagline") and r[c] in NULL_PLACEHOLDERS)}
    plain = spark.createDataFrame([tuple(row.values()) for row in merged.values()], RAW_DDL).withColumn("loaded_at", F.current_timestamp())
    assert_same_rows(spark_rows(consolidate.consolidate_catalog(spark, folder)), spark_rows(preprocess(plain)))
