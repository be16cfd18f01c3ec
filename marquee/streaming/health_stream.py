"""Count movie-endpoint attempts per hour and HTTP status as responses land.

Each micro-batch stores its responses as narrow rows of id, status and hour in
a folder of its own. Reading the counts drops copies by id. No watermark is
involved, so a response counts once however late, and in whatever order, its
file arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import RESPONSES_DDL
from marquee.sources.parquet_io import path_exists, write_parquet_safe
from marquee.streaming import stream_path


def start_health_stream(spark: SparkSession, source: str, store: str,
                        max_files_per_trigger: int = 1, available_now: bool = True):
    stream = (spark.readStream.schema(RESPONSES_DDL).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source)
              .select("response_id", F.date_trunc("hour", "fetched_at").alias("window_start"), "http_status"))

    def write_seen(batch: DataFrame, batch_id: int) -> None:
        write_parquet_safe(batch, os.path.join(store, SEEN, f"batch={batch_id:012d}"))

    writer = stream.writeStream.foreachBatch(write_seen).option(
        "checkpointLocation", os.path.join(store, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


SEEN = "seen"


def read_health(spark: SparkSession, store: str) -> DataFrame:
    path = os.path.join(store, SEEN)
    if not path_exists(spark, path):
        return spark.createDataFrame([], "window_start timestamp, http_status int, attempts bigint")
    # Copies of a response are equal, so any one of them will do.
    seen = spark.read.parquet(path).dropDuplicates(["response_id"])
    return seen.groupBy("window_start", "http_status").agg(F.count(F.lit(1)).alias("attempts"))


def drain_health_stream(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    q = start_health_stream(spark, stream_path(tables_dir, "movie_responses"), store)
    q.awaitTermination()
    return read_health(spark, store)
