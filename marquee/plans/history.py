"""Every past version of the catalog's movies, with the time it was valid.

The catalog at an instant is the cleaning job applied to the records loaded
until then. A movie gets a new version when a load changes one of its values,
and is in no version while its newest record breaks a row rule.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import CATALOG_COLUMNS
from marquee.operators.neighbours import with_neighbour
from marquee.plans.etl import rule_verdicts
from marquee.session import new_run_dir
from marquee.sources.parquet_io import read_parquet, write_parquet_safe
from marquee.sources.tables import movie_records


def _digest(df: DataFrame, columns: list[str]) -> Column:
    """Equal for rows with equal ``columns``, where NULL equals NULL, NaN equals NaN and 0.0 equals -0.0."""
    kinds = dict(df.dtypes)
    same = [(F.col(c) + F.lit(0.0)).alias(c) if kinds[c] in ("float", "double") else F.col(c) for c in columns]
    return F.md5(F.encode(F.to_json(F.struct(*same), {"ignoreNullFields": "false"}), "UTF-8"))


def catalog_history(records: DataFrame) -> DataFrame:
    """The 22 catalog columns of every version with ``valid_from`` and ``valid_to``.

    ``valid_to`` is exclusive, and NULL for versions that still hold. Changes
    are found on digests of the values; only the records that begin a version
    bring their values along.
    """
    clean = rule_verdicts(records).filter("id is not null and loaded_at is not null")
    state = F.when(F.col("_ok"), _digest(clean, list(CATALOG_COLUMNS)))
    # Repeated rows of a load are one; a load without a valid record has a NULL state.
    loads = clean.groupBy("id", "loaded_at").agg(F.max(state).alias("state"))
    changes = with_neighbour(loads, ["id"], "loaded_at", ["state"], "before").filter(~F.col("state").eqNullSafe(F.col("before.state"))).drop("before")
    versions = with_neighbour(changes, ["id"], "loaded_at", ["loaded_at"], "after", following=True).filter("state is not null")
    spans = versions.select("id", F.col("loaded_at").alias("valid_from"), F.col("after.loaded_at").alias("valid_to"))
    values = clean.filter("_ok").select(*CATALOG_COLUMNS, F.col("loaded_at").alias("valid_from"))
    return values.join(spans, ["id", "valid_from"]).dropDuplicates(["id", "valid_from"]).select(*CATALOG_COLUMNS, "valid_from", "valid_to")


def write_history(records: DataFrame, path: str) -> DataFrame:
    """Store the history of ``records``, sorted by time within files so that readers skip what had ended or not begun."""
    write_parquet_safe(catalog_history(records).sortWithinPartitions("valid_from"), path)
    return read_parquet(records.sparkSession, path)


def catalog_at(history: DataFrame, instant: str) -> DataFrame:
    """The clean catalog as it was at ``instant``, a timestamp as text."""
    at = F.to_timestamp(F.lit(instant))
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*CATALOG_COLUMNS)


def build_catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job over ``movie_records``; returns the stored history."""
    return write_history(movie_records(spark, tables_dir), os.path.join(new_run_dir(spark, "history"), "catalog_history"))
