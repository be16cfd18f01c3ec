"""Read the pipeline's input tables with declared schemas.

Declaring the schema avoids footer inference and makes a drifting file fail
loudly instead of silently changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import TABLE_DDL


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir/<name>.parquet``."""
    reader = spark.read
    if name in TABLE_DDL:
        reader = reader.schema(TABLE_DDL[name])
    return reader.parquet(table_path(tables_dir, name))


def movie_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_records")


def fetch_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_requests")


def movie_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_responses")


def credit_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "credit_responses")


def saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_searches")
