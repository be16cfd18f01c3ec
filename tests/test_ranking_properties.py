"""Distributed ranking operators against brute-force rankings, for any partition count."""

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.ranking import dense_rank_by, ordered_positions, top_k, top_k_per_group

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3))),
                min_size=0, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, g string, v int")


def brute_dense_rank(rows, descending, by_group):
    df = pd.DataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], columns=["id", "g", "v"])
    out = {}
    keys = df.groupby(df["g"].fillna("\0"), dropna=False) if by_group else [(None, df)]
    for _, part in keys:
        values = sorted({v for v in part["v"] if pd.notna(v)}, reverse=descending)
        has_null = part["v"].isna().any()
        order = ([None] if has_null and not descending else []) + values + (
            [None] if has_null and descending else [])
        rank = {v: i + 1 for i, v in enumerate(order)}
        for i, v in zip(part["id"], part["v"]):
            out[int(i)] = rank[None if pd.isna(v) else int(v)]
    return out


@pytest.mark.parametrize("parts", [1, 3, 7])
@pytest.mark.parametrize("descending", [True, False])
@given(rows=ROWS)
@SETTINGS
def test_dense_rank_matches_brute_force(spark, rows, parts, descending):
    got = dense_rank_by(frame(spark, rows), "v", descending, num_partitions=parts).collect()
    assert {r["id"]: r["rank"] for r in got} == brute_dense_rank(rows, descending, by_group=False)
    got_g = dense_rank_by(frame(spark, rows), "v", descending, ["g"], num_partitions=parts).collect()
    assert {r["id"]: r["rank"] for r in got_g} == brute_dense_rank(rows, descending, by_group=True)


@pytest.mark.parametrize("parts", [1, 4])
@given(rows=ROWS)
@SETTINGS
def test_positions_number_each_group_from_one(spark, rows, parts):
    df = frame(spark, rows)
    got = ordered_positions(df, ["g"], [F.col("v").asc_nulls_first(), F.col("id").asc()], num_partitions=parts)
    pdf = pd.DataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], columns=["id", "g", "v"])
    want = {}
    for _, part in pdf.groupby(pdf["g"].fillna("\0"), dropna=False):
        ordered = sorted(zip(part["v"], part["id"]), key=lambda t: (not pd.isna(t[0]), 0 if pd.isna(t[0]) else t[0], t[1]))
        for pos, (_, i) in enumerate(ordered, start=1):
            want[int(i)] = pos
    assert {r["id"]: r["position"] for r in got.collect()} == want


@given(rows=ROWS, k=st.integers(1, 6))
@SETTINGS
def test_top_k_is_a_prefix_of_the_full_ranking(spark, rows, k):
    df = frame(spark, rows)
    got = [(r["id"], r["rank"]) for r in top_k(df, "v", k, descending=True).collect()]
    full = sorted(((v is None, -(v or 0), i) for i, (_, v) in enumerate(rows)))
    ranks = brute_dense_rank(rows, True, by_group=False)
    want = [(i, ranks[i]) for _, _, i in full[:k]]
    assert got == want


@given(rows=ROWS, k=st.integers(1, 4))
@SETTINGS
def test_top_k_per_group_keeps_k_rows_per_group(spark, rows, k):
    got = top_k_per_group(frame(spark, rows), ["g"], "v", k).collect()
    per_group = {}
    for r in got:
        per_group.setdefault(r["g"], []).append(r["id"])
    for g, ids in per_group.items():
        members = [(v is None, -(v or 0), i) for i, (gg, v) in enumerate(rows) if gg == g]
        assert sorted(ids) == sorted(i for _, _, i in sorted(members)[:k])
    assert set(per_group) == {g for g, _ in rows}


def test_dense_rank_without_exchange_reuse(spark):
    rows = [("a", 3), ("a", None), ("b", 1), (None, 3), ("a", 3), ("b", -2), (None, None)] * 3
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = dense_rank_by(frame(spark, rows), "v", True, ["g"], num_partitions=4).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert {r["id"]: r["rank"] for r in got} == brute_dense_rank(rows, True, by_group=True)


def test_positions_are_right_when_ranges_come_from_a_sample(spark):
    """With this many rows Spark samples to draw the ranges; ``name`` is outside the order and pruned by the query."""
    df = spark.range(0, 200_000, 1, 7).selectExpr("id % 2 as g", "pmod(xxhash64(id), 1000) as v", "id", "cast(id as string) as name")
    got = ordered_positions(df, ["g"], [F.col("v").asc(), F.col("id").asc()], num_partitions=6).select("g", "v", "id", "position")
    expected = F.row_number().over(Window.partitionBy("g").orderBy("v", "id"))
    assert got.count() == 200_000
    assert got.withColumn("expected", expected).filter("position <> expected").count() == 0


def test_searches_without_conditions_find_every_movie(spark):
    from marquee.operators.search import run_saved_searches
    movies = spark.range(3000).selectExpr("id", "concat('m', id) as title", "'Drama|Action' as genres", "'A|B' as cast", "'D' as director", "cast(id % 7 as double) as runtime")
    searches = spark.createDataFrame([(1, None, None, None, "runtime", True), (2, ["Drama"], "B", None, "runtime", False)],
                                     "search_id long, all_genres array<string>, cast_name string, director string, sort_column string, sort_descending boolean")
    got = run_saved_searches(movies, searches, ["runtime"])
    assert got.count() == 6000 and got.select("search_id", "position").distinct().count() == 6000
    first = {r.search_id: r.title for r in got.filter("position = 1").collect()}
    assert first == {1: "m6", 2: "m0"}
