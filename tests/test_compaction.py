"""Compacted stores hold what the uncompacted ones would."""

import os

from pyspark.sql import functions as F

from marquee.operators.upsert import BATCHES, compact_catalog, merge_batch, read_catalog
from marquee.plans import ingest_queries, jobs
from marquee.session import new_run_dir, remove_made
from marquee.sources.parquet_io import path_exists
from marquee.sources.tables import fetch_requests, movie_records, movie_responses
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

D = data_dir("sf0.001")


def test_both_stores_equal_the_uncompacted_jobs(spark):
    rows = jobs.compact_stores(spark, D)
    columns = ["title", "vote_count", F.col("popularity").cast("double").alias("popularity")]
    for store, key, expected in (("catalog", "id", jobs.upsert_clean_catalog(spark, D)), ("records", "request_id", ingest_queries.ingest_movies(spark, D))):
        got = spark_rows(rows.filter(F.col("store") == store).drop("store"))
        assert got[1]
        assert_same_rows(got, spark_rows(expected.select(F.col(key).cast("bigint").alias("record_key"), *columns)))


def test_older_loads_and_stops_after_a_compaction(spark, scratch_dir):
    records = movie_records(spark, D)
    cut = records.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    plain, store = os.path.join(scratch_dir, "plain"), os.path.join(scratch_dir, "store")
    merge_batch(plain, records, "all")
    merge_batch(store, records.filter(F.col("loaded_at") > cut), "newer")
    assert compact_catalog(spark, store) == [os.path.join(store, BATCHES)]
    merge_batch(store, records.filter(F.col("loaded_at") <= cut), "older")
    expected = spark_rows(read_catalog(spark, plain))
    assert_same_rows(spark_rows(read_catalog(spark, store)), expected)
    # A compaction that stopped before its write was complete.
    os.makedirs(os.path.join(store, f"{BATCHES}-compacted", "000000000002"))
    assert_same_rows(spark_rows(read_catalog(spark, store)), expected)
    assert len(compact_catalog(spark, store)) == 2
    assert_same_rows(spark_rows(read_catalog(spark, store)), expected)
    assert compact_catalog(spark, store) == []


def _shuffles(df):
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def test_a_compacted_catalog_is_read_without_a_shuffle(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    merge_batch(store, movie_records(spark, D), "all")
    assert _shuffles(read_catalog(spark, store))
    compact_catalog(spark, store)
    assert not _shuffles(read_catalog(spark, store))


def test_only_folders_of_own_runs_are_removed(spark, scratch_dir):
    assert not remove_made(spark, scratch_dir) and os.path.isdir(scratch_dir)
    run = new_run_dir(spark, "removal")
    table = os.path.join(run, "table")
    spark.range(3).write.parquet(table)
    assert not remove_made(spark, run) and not remove_made(spark, os.path.join(run, "..", "other"))
    assert remove_made(spark, table) and not path_exists(spark, table)
