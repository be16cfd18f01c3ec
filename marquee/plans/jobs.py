"""Jobs that store their results: the ETL, the catalog store, the reports and streams.

Each job writes under a fresh folder in the session's shared checkpoint
folder (see :mod:`marquee.session`) and returns what it stored, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import DEFAULT
from marquee.operators import chart_data, search, summaries
from marquee.operators.metrics import add_kpis
from marquee.operators.upsert import compact_catalog, merge_batches, read_catalog
from marquee.plans import catalog_queries as cq
from marquee.plans.etl import preprocess
from marquee.schemas import CLEAN_DDL
from marquee.session import new_run_dir, remove_made
from marquee.sources import tables
from marquee.sources.parquet_io import read_parquet, write_parquet_safe
from marquee.streaming.health_stream import drain_health_stream
from marquee.streaming.ingest_stream import compact_records, drain_ingest_stream, process_batch, read_typed
from marquee.streaming.response_time_stream import drain_response_time_stream
from marquee.streaming.summary_stream import drain_summary_stream
from marquee.streaming.upsert_stream import drain_upsert_stream


def build_catalog(spark: SparkSession, raw: DataFrame, target: str) -> str:
    """The ETL job: clean ``raw`` and replace ``target`` with the catalog as gzip Parquet."""
    write_parquet_safe(preprocess(raw), target, compression="gzip")
    return target


def scan_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored clean catalog with its declared schema."""
    return read_parquet(spark, path, CLEAN_DDL)


def build_clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = os.path.join(new_run_dir(spark, "catalog"), "clean_catalog")
    build_catalog(spark, tables.movie_records(spark, tables_dir), target)
    return read_parquet(spark, target)


def parquet_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write movie_records to a folder and read it back."""
    target = os.path.join(new_run_dir(spark, "parquet-write"), "movie_records")
    records = tables.movie_records(spark, tables_dir)
    write_parquet_safe(records, target)
    return read_parquet(spark, target)


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = os.path.join(new_run_dir(spark, "catalog"), "clean_catalog")
    build_catalog(spark, tables.movie_records(spark, tables_dir), target)
    return scan_catalog(spark, target)


def upsert_clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge movie_records into a catalog store in two loads, with a batch per month in each.

    The first load brings the records of the first half of every month, the
    second those of the other half, so the second adds to months that the
    store already has.
    """
    store = new_run_dir(spark, "catalog-store")
    records = tables.movie_records(spark, tables_dir)
    monthly = records.withColumn("_month", F.date_format("loaded_at", "yyyy-MM"))
    late = F.coalesce(F.dayofmonth("loaded_at") > 15, F.lit(True))
    merge_batches(store, monthly.filter(~late), "_month", "first-half")
    merge_batches(store, monthly.filter(late), "_month", "second-half")
    return read_catalog(spark, store)


def compact_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the catalog store and the streamed record store in two loads each, compacting after every load.

    The second load brings what came in the first half of each month, so it
    also holds records older than those already compacted. Returns the rows
    of both stores.
    """
    catalog, streamed = new_run_dir(spark, "catalog-store"), new_run_dir(spark, "record-store")
    records, requests = tables.movie_records(spark, tables_dir), tables.fetch_requests(spark, tables_dir)
    responses = tables.movie_responses(spark, tables_dir).withColumn("endpoint", F.lit("movie")).unionByName(
        tables.credit_responses(spark, tables_dir).withColumn("endpoint", F.lit("credit")))
    for number, half in enumerate(("dayofmonth({0}) > 15", "dayofmonth({0}) <= 15")):
        load = records.filter(half.format("loaded_at")).withColumn("_month", F.date_format("loaded_at", "yyyy-MM"))
        merge_batches(catalog, load, "_month", f"load-{number}")
        process_batch(spark, requests, streamed, responses.filter(half.format("landed_at")), number)
        for replaced in compact_catalog(spark, catalog) + compact_records(spark, streamed):
            remove_made(spark, replaced)
    columns = ["title", "vote_count", F.col("popularity").cast("double").alias("popularity")]
    return read_catalog(spark, catalog).select(F.lit("catalog").alias("store"), F.col("id").cast("bigint").alias("record_key"), *columns).unionByName(
        read_typed(spark, streamed).select(F.lit("records").alias("store"), F.col("request_id").alias("record_key"), *columns))


def stream_upsert_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drain_upsert_stream(spark, tables_dir, new_run_dir(spark, "catalog-stream"))


def update_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the group summaries current while records are loaded; returns their final state."""
    return drain_summary_stream(spark, tables_dir, new_run_dir(spark, "summary-stream"))


def stream_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drain_health_stream(spark, tables_dir, new_run_dir(spark, "fetch-health"))


def stream_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the movie service took to answer, per hour, to notice slow calls that HTTP statuses don't show."""
    return drain_response_time_stream(spark, tables_dir, new_run_dir(spark, "response-times"))


def stream_ingest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drain_ingest_stream(spark, tables_dir, lambda: tables.fetch_requests(spark, tables_dir), new_run_dir(spark, "ingest-stream"))


def _manifest(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    parts = [read_parquet(spark, p).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("section"), F.lit(p).alias("path"), "rows") for name, p in outputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def analytics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting job over the stored catalog; returns one row per stored section.

    Sections: the ten leaderboards (one table, a folder per board), the
    genre-and-cast search, franchise against standalone, and the franchise
    and director summaries.
    """
    run = new_run_dir(spark, "report")
    catalog_path = build_catalog(spark, tables.movie_records(spark, tables_dir), os.path.join(run, "clean_catalog"))
    catalog = scan_catalog(spark, catalog_path)
    kpis = add_kpis(catalog)
    sections = {}
    sections["leaderboards"] = cq.board_table(kpis)
    sections["search_genres_and_cast"] = search.search_genres_and_cast(catalog, ("Science Fiction", "Action"),
                                                                       "Rex Calloway")
    sections["franchise_vs_standalone"] = summaries.franchise_vs_standalone(catalog)
    sections["top_franchises"] = summaries.top_franchises(catalog)
    sections["top_directors"] = summaries.top_directors(catalog)
    outputs = {}
    for name, df in sections.items():
        outputs[name] = os.path.join(run, name)
        write_parquet_safe(df, outputs[name], partition_by=["board"] if name == "leaderboards" else None)
    return _manifest(spark, outputs)


def chart_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The charting job: every chart's input computed on the cluster and stored."""
    run = new_run_dir(spark, "charts")
    catalog_path = build_catalog(spark, tables.movie_records(spark, tables_dir), os.path.join(run, "clean_catalog"))
    catalog = scan_catalog(spark, catalog_path)
    sections = {
        "revenue_vs_budget_points": chart_data.revenue_vs_budget_points(catalog, DEFAULT.chart_row_cap),
        "roi_by_genre": chart_data.roi_by_genre(catalog),
        "roi_box_stats": chart_data.roi_box_stats(catalog),
        "popularity_vs_rating_points": chart_data.popularity_vs_rating_points(catalog, DEFAULT.chart_row_cap),
        "yearly_trends": summaries.yearly_trends(catalog),
        "franchise_type_summary": summaries.franchise_type_summary(catalog),
    }
    outputs = {}
    for name, df in sections.items():
        outputs[name] = os.path.join(run, name)
        write_parquet_safe(df, outputs[name])
    # The outliers reuse the stored box statistics instead of sorting again.
    stats = read_parquet(spark, outputs["roi_box_stats"])
    outputs["roi_outliers"] = os.path.join(run, "roi_outliers")
    write_parquet_safe(chart_data.outliers_from_stats(chart_data.roi_by_genre_rows(catalog), stats),
                       outputs["roi_outliers"])
    return _manifest(spark, outputs)
