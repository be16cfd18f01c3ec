"""Stored jobs, the catalog store and the streaming jobs."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators.upsert import merge_batch, read_catalog
from marquee.plans import jobs
from marquee.plans.sql import reference_sql
from marquee.sources.parquet_io import ParquetWriteError, write_parquet_safe
from marquee.sources.tables import fetch_requests, movie_records, movie_responses
from marquee.streaming.health_stream import read_health, start_health_stream
from tests.compare import assert_same_rows, duck_connect, duck_rows, spark_rows
from tests.conftest import data_dir

D = data_dir("sf0.01")


def test_catalog_is_gzip_parquet(spark, scratch_dir):
    target = os.path.join(scratch_dir, "catalog")
    jobs.build_catalog(spark, movie_records(spark, D), target)
    files = [f for f in os.listdir(target) if f.endswith(".parquet")]
    assert files and all(".gz." in f for f in files)
    meta = pq.ParquetFile(os.path.join(target, files[0])).metadata
    assert meta.row_group(0).column(0).compression == "GZIP"


def test_write_failure_names_the_folder(spark, scratch_dir):
    blocker = os.path.join(scratch_dir, "a-file")
    with open(blocker, "w") as f:
        f.write("not a folder")
    target = os.path.join(blocker, "table")
    with pytest.raises(ParquetWriteError, match="a-file/table"):
        write_parquet_safe(spark.range(3), target)


def test_overwrite_keeps_only_the_second_write(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    write_parquet_safe(spark.range(10), target)
    write_parquet_safe(spark.range(3), target)
    assert spark.read.parquet(target).count() == 3


def test_overwrite_refuses_folders_a_table_write_did_not_leave(spark, scratch_dir):
    target = os.path.join(scratch_dir, "notes")
    os.makedirs(target)
    with open(os.path.join(target, "keep.txt"), "w") as f:
        f.write("not part of any table")
    with pytest.raises(ParquetWriteError, match="keep.txt"):
        write_parquet_safe(spark.range(3), target)
    assert os.path.exists(os.path.join(target, "keep.txt"))
    plain_file = os.path.join(scratch_dir, "plain")
    with open(plain_file, "w") as f:
        f.write("x")
    with pytest.raises(ParquetWriteError, match="is a file"):
        write_parquet_safe(spark.range(3), plain_file)


def _split_by_month(spark, table, folder, column):
    """Write a table as one file per month of ``column``, oldest first."""
    os.makedirs(folder, exist_ok=True)
    rows = pq.read_table(f"{D}/{table}.parquet")
    df = rows.to_pandas()
    months = df[column].dt.strftime("%Y-%m")
    for i, m in enumerate(sorted(months.unique())):
        part = rows.filter(__import__("pyarrow").array((months == m).tolist()))
        pq.write_table(part, os.path.join(folder, f"part-{i:03d}.parquet"))
    return len(months.unique())


def test_bulk_merge_equals_batch_by_batch_merges(spark, scratch_dir):
    from marquee.operators.upsert import merge_batches
    records = movie_records(spark, D).withColumn("_month", F.date_format("loaded_at", "yyyy-MM"))
    one_by_one = os.path.join(scratch_dir, "one-by-one")
    for (m,) in records.select("_month").distinct().collect():
        merge_batch(one_by_one, records.filter(F.col("_month") == m).drop("_month"), m)
    bulk = os.path.join(scratch_dir, "bulk")
    merge_batches(bulk, records, "_month", "load")
    merge_batches(bulk, records.filter(F.col("_month") == F.lit("2026-03")), "_month", "load")
    assert_same_rows(spark_rows(read_catalog(spark, bulk)), spark_rows(read_catalog(spark, one_by_one)))
    assert spark.read.parquet(os.path.join(bulk, "batches")).select("batch").distinct().count() == \
        records.select("_month").distinct().count()


def test_health_stream_counts_each_response_once_across_batches(spark, scratch_dir):
    src = os.path.join(scratch_dir, "responses")
    _split_by_month(spark, "movie_responses", src, "landed_at")
    store = os.path.join(scratch_dir, "health")
    start_health_stream(spark, src, store).awaitTermination()
    start_health_stream(spark, src, store).awaitTermination()
    expected = duck_rows(duck_connect(D), reference_sql("stream_fetch_health"))
    assert_same_rows(spark_rows(read_health(spark, store)), expected)


def test_health_stream_counts_files_that_arrive_out_of_order(spark, scratch_dir):
    src, staged = os.path.join(scratch_dir, "responses"), os.path.join(scratch_dir, "staged")
    _split_by_month(spark, "movie_responses", src, "landed_at")
    os.makedirs(staged)
    store = os.path.join(scratch_dir, "health")
    for f in sorted(os.listdir(src), reverse=True):
        os.link(os.path.join(src, f), os.path.join(staged, f))
        start_health_stream(spark, staged, store).awaitTermination()
    expected = duck_rows(duck_connect(D), reference_sql("stream_fetch_health"))
    assert_same_rows(spark_rows(read_health(spark, store)), expected)


def test_analytics_report_stores_every_section(spark):
    from marquee.plans import catalog_queries as cq
    manifest = {r["section"]: (r["path"], r["rows"]) for r in jobs.analytics_report(spark, D).collect()}
    assert set(manifest) == {"leaderboards", "search_genres_and_cast", "franchise_vs_standalone",
                             "top_franchises", "top_directors"}
    path, rows = manifest["leaderboards"]
    stored = spark.read.parquet(path).select("board", "title", "genres", "value", "rank")
    assert rows == stored.count()
    assert_same_rows(spark_rows(stored), spark_rows(cq.leaderboards(spark, D)))
    assert manifest["top_directors"][1] == cq.top_directors(spark, D).count()
