"""Monitoring queries against their reference SQL, on the regular and the odd tables."""

import os

import pytest

from marquee.plans import monitoring
from marquee.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck_connect, duck_rows, spark_rows
from tests.conftest import data_dir

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(data_dir(d))]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", ["load_history_per_movie", "landing_delay_by_run"])
def test_matches_reference_sql(spark, dataset, name):
    d = data_dir(dataset)
    got = spark_rows(getattr(monitoring, name)(spark, d))
    assert_same_rows(got, duck_rows(duck_connect(d), reference_sql(name)), rel=1e-9)


def test_copies_count_once(spark):
    # Invented records: one load repeated, one later load.
    rows = [(7, 1.0, 10, "2026-01-01 00:00:00"), (7, 1.0, 10, "2026-01-01 00:00:00"),
            (7, 3.0, 25, "2026-02-01 00:00:00"), (None, 9.0, 1, "2026-03-01 00:00:00")]
    df = spark.createDataFrame(rows, "id bigint, popularity float, vote_count bigint, ts string").selectExpr(
        "id", "popularity", "vote_count", "cast(ts as timestamp) as loaded_at")
    (r,) = monitoring.load_history(df).collect()
    assert (r["id"], r["loads"], r["first_popularity"], r["last_popularity"], r["vote_gain"]) == (7, 2, 1.0, 3.0, 15)
