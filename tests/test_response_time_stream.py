"""Response times per hour, with requests and responses arriving in any order."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import jobs
from marquee.plans.sql import reference_sql
from marquee.sources.tables import fetch_requests, movie_responses
from marquee.streaming.response_time_stream import read_response_times, start_response_time_stream
from tests.compare import assert_same_rows, duck_connect, duck_rows, spark_rows
from tests.conftest import data_dir

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(data_dir(d))]


def _expected(dataset):
    return duck_rows(duck_connect(data_dir(dataset)), reference_sql("stream_response_times"))


@pytest.mark.parametrize("dataset", DATASETS)
def test_job_matches_reference_sql(spark, dataset):
    assert_same_rows(spark_rows(jobs.stream_response_times(spark, data_dir(dataset))), _expected(dataset))


def test_responses_may_come_first_and_twice(spark, scratch_dir):
    """Half the responses land before any request, and all of them once more after a restart."""
    asked, answered, store = (os.path.join(scratch_dir, name) for name in ("requests", "responses", "store"))
    responses, requests = movie_responses(spark, data_dir("sf0.01")), fetch_requests(spark, data_dir("sf0.01"))
    requests.limit(0).write.parquet(asked)
    responses.filter("response_id % 2 = 0").coalesce(1).write.parquet(answered)
    start_response_time_stream(spark, asked, answered, store).awaitTermination()
    assert read_response_times(spark, store).count() == 0
    requests.coalesce(1).write.mode("append").parquet(asked)
    responses.repartition(3, F.col("response_id")).write.mode("append").parquet(answered)
    for _ in range(2):
        start_response_time_stream(spark, asked, answered, store).awaitTermination()
    assert_same_rows(spark_rows(read_response_times(spark, store)), _expected("sf0.01"))


def test_nothing_landed_yet(spark, scratch_dir):
    assert read_response_times(spark, scratch_dir).collect() == []
