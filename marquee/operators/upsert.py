"""Merge newly loaded raw records into the stored clean catalog by movie id.

The store is merge-on-read: every merged batch appends its eligible rows,
already cleaned and reduced to the latest per id, under its own batch
folder, and reading the catalog keeps the latest row per id across all
batch folders. Writing a batch replaces only that batch's folder, so
re-merging a batch (a retried task, a replayed stream micro-batch) changes
nothing, and the result does not depend on how records were grouped into
batches.

A record is eligible on its own: its id fits in 32 bits, it has a title,
its status is Released and it has enough known values. A newer ineligible
record therefore neither replaces nor deletes an older row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import CATALOG_COLUMNS, DEFAULT, PipelineConfig
from marquee.operators.clean import dedupe_latest
from marquee.plans.etl import derive_columns, row_rule_flags
from marquee.schemas import CLEAN_DDL
from marquee.sources.compaction import batch_root, compact, current_rows
from marquee.sources.parquet_io import write_parquet_safe

BATCHES = "batches"


def eligible_rows(raw: DataFrame, config: PipelineConfig = DEFAULT) -> DataFrame:
    """Cleaned rows of ``raw`` that pass the row rules by themselves, with loaded_at."""
    flagged = row_rule_flags(derive_columns(raw), config)
    ok = F.col("_keys_ok") & F.col("_released") & F.col("_dense")
    return flagged.filter(ok).select(*CATALOG_COLUMNS, "loaded_at")


def latest_per_id(rows: DataFrame) -> DataFrame:
    """Latest row per id by loaded_at; exact ties broken by the row's values."""
    return dedupe_latest(rows, ["id"], ["loaded_at"])


def batch_path(spark: SparkSession, store: str, batch_id: str) -> str:
    return os.path.join(batch_root(spark, store, BATCHES), f"batch={batch_id}")


def merge_batch(store: str, raw_batch: DataFrame, batch_id: str, config: PipelineConfig = DEFAULT) -> str:
    """Merge one batch of raw records into the catalog store; returns its folder."""
    path = batch_path(raw_batch.sparkSession, store, batch_id)
    write_parquet_safe(latest_per_id(eligible_rows(raw_batch, config)), path)
    return path


def merge_batches(store: str, raw: DataFrame, batch_col: str, load_id: str, config: PipelineConfig = DEFAULT) -> str:
    """Merge many batches at once: ``raw`` holds records of several batches, named by ``batch_col``.

    One job writes every batch's folder, whose name starts with ``load_id``.
    Another load of the same batches adds to them; merging a load again
    replaces its own folders only, and so changes nothing.
    """
    eligible = row_rule_flags(derive_columns(raw), config).filter(
        F.col("_keys_ok") & F.col("_released") & F.col("_dense"))
    rows = eligible.select(F.concat_ws("-", F.lit(load_id), F.col(batch_col).cast("string")).alias("batch"), *CATALOG_COLUMNS, "loaded_at")
    latest = dedupe_latest(rows, ["batch", "id"], ["loaded_at"])
    path = batch_root(raw.sparkSession, store, BATCHES)
    write_parquet_safe(latest.hint("rebalance", "batch"), path, partition_by=["batch"], replace_written_partitions=True)
    return path


def _current(rows: DataFrame) -> DataFrame:
    return latest_per_id(rows.drop("batch"))


def read_catalog(spark: SparkSession, store: str) -> DataFrame:
    """The current catalog: one row per id, the latest eligible record's values."""
    rows = current_rows(spark, store, BATCHES, _current)
    if rows is None:
        return spark.createDataFrame([], CLEAN_DDL).select(*CATALOG_COLUMNS)
    return rows.select(*CATALOG_COLUMNS)


def compact_catalog(spark: SparkSession, store: str) -> list[str]:
    """Keep only the latest row per id of all batches; see :func:`marquee.sources.compaction.compact`."""
    return compact(spark, store, BATCHES, _current)
