"""Jobs that hold freshly fetched records against those an earlier loader left.

Both sides have the 20 raw columns. The earlier loader's records are dated by
``loaded_at``, fetched ones by ``fetched_at`` or the time of their request.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import CATALOG_COLUMNS, NULL_PLACEHOLDERS
from marquee.operators.neighbours import latest_before
from marquee.plans.etl import rule_verdicts
from marquee.plans.ingest import run_ingest
from marquee.schemas import RAW_COLUMNS
from marquee.session import new_run_dir
from marquee.sources import tables
from marquee.sources.parquet_io import read_parquet, write_parquet_safe

VALUES = tuple(c for c in RAW_COLUMNS if c != "id")


def _known(column: str) -> Column:
    """Whether a raw column says something: no NULL, no zero amount, no placeholder text."""
    known = F.col(column).isNotNull()
    if column in ("revenue", "budget", "runtime"):
        return known & (F.col(column) != 0)
    return known & ~F.col(column).isin(*NULL_PLACEHOLDERS) if column in ("overview", "tagline") else known


def combined_records(records: DataFrame, fetched: DataFrame) -> DataFrame:
    """One raw record per id, with every value from the newest record that knows it.

    At equal times ``records`` are newer than ``fetched``, and among these the
    larger ``request_id``. Each column is an aggregate of its own that is
    combined before the shuffle, so a movie with very many records is no hot key.
    """
    columns = list(RAW_COLUMNS)
    loaded = records.select(*columns, F.struct(F.col("loaded_at").alias("at"), F.lit(1).alias("loaded"), F.lit(0).cast("long").alias("request_id")).alias("_age"))
    new = fetched.select(*columns, F.struct(F.col("fetched_at").alias("at"), F.lit(0).alias("loaded"), F.col("request_id").cast("long").alias("request_id")).alias("_age"))
    every = loaded.unionByName(new).filter("id is not null")
    return every.groupBy("id").agg(*[F.max_by(c, F.when(_known(c), F.col("_age"))).alias(c) for c in VALUES])


def consolidated_catalog(records: DataFrame, fetched: DataFrame) -> DataFrame:
    """The clean catalog of :func:`combined_records`; ids are unique already, so only the row rules are left to apply."""
    return rule_verdicts(combined_records(records, fetched)).filter("_ok").select(*CATALOG_COLUMNS)


def changed_by_fetch(records: DataFrame, fetched: DataFrame) -> DataFrame:
    """``request_id``, ``id``, ``held_since`` and ``changed_columns`` of every fetched record.

    It is held against the record of the same id with the latest ``loaded_at``
    before ``requested_at``. ``held_since`` and ``changed_columns`` are NULL if
    there was none. Values are compared exactly, whole lists included.
    """
    asked = fetched.filter("id is not null").select("request_id", "id", "requested_at")
    times = latest_before(asked, records.filter("id is not null"), ["id"], "requested_at", "loaded_at", "held_since").select("request_id", "held_since")
    held = records.select(F.col("id").alias("_id"), "loaded_at", F.struct(*VALUES).alias("held")).dropDuplicates(["_id", "loaded_at"])
    both = fetched.join(times, "request_id", "left")
    both = both.join(held, (F.col("id") == F.col("_id")) & (F.col("held_since") == F.col("loaded_at")), "left")
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("held")[c]), F.lit(c)) for c in VALUES]))
    return both.select("request_id", "id", "held_since", F.when(F.col("held_since").isNotNull(), changed).alias("changed_columns"))


def _ingested(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """The typed records of a whole ingest, stored under ``run``."""
    paths = run_ingest(spark, tables.fetch_requests(spark, tables_dir), tables.movie_responses(spark, tables_dir), tables.credit_responses(spark, tables_dir), run)
    return read_parquet(spark, paths["typed_records"])


def consolidate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed responses, join them with the earlier loader's records into one catalog and store it."""
    run = new_run_dir(spark, "consolidate")
    target = os.path.join(run, "clean_catalog")
    write_parquet_safe(consolidated_catalog(tables.movie_records(spark, tables_dir), _ingested(spark, tables_dir, run)), target, compression="gzip")
    return read_parquet(spark, target)


def refetch_benefit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every fetch changed against the record already held, to spare the service requests that bring nothing."""
    fetched = _ingested(spark, tables_dir, new_run_dir(spark, "refetch-benefit"))
    requested = tables.fetch_requests(spark, tables_dir).select("request_id", "requested_at")
    return changed_by_fetch(tables.movie_records(spark, tables_dir), fetched.join(requested, "request_id"))
