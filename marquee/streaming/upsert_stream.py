"""Keep the clean catalog current by merging raw records as they are loaded."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.upsert import merge_batch, read_catalog
from marquee.schemas import MOVIE_RECORDS_DDL
from marquee.streaming import stream_path


def start_upsert_stream(spark: SparkSession, source: str, store: str, max_files_per_trigger: int = 1,
                        available_now: bool = True):
    """Start a stream merging every micro-batch of raw records into ``store``.

    ``source`` is a path a file stream accepts; progress is checkpointed under
    ``store/_checkpoint`` so a restarted stream resumes after the last
    committed batch.
    """
    stream = (spark.readStream.schema(MOVIE_RECORDS_DDL)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(store, batch, f"stream-{batch_id:012d}")

    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", os.path.join(store, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def drain_upsert_stream(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Run the stream over ``movie_records`` until drained and read the catalog."""
    q = start_upsert_stream(spark, stream_path(tables_dir, "movie_records"), store)
    q.awaitTermination()
    return read_catalog(spark, store)
