"""Similar, duplicate and estimated movies, and the relational catalog."""

import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.operators.duplicates import duplicate_ids
from marquee.operators.revenue_estimates import estimate_revenue
from marquee.operators.similar import most_similar
from marquee.plans import discovery, relational
from marquee.plans.catalog_queries import clean_catalog
from marquee.plans.sql import reference_sql
from marquee.sources.tables import movie_records
from tests.compare import assert_same_rows, duck_connect, duck_rows, spark_rows
from tests.conftest import data_dir

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(data_dir(d))]
QUERIES = {
    "similar_movies": discovery.similar_movies, "duplicate_movies": discovery.duplicate_movies,
    "build_relational_catalog": relational.build_relational_catalog,
}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, dataset, name):
    expected = duck_rows(duck_connect(data_dir(dataset)), reference_sql(name))
    assert_same_rows(spark_rows(QUERIES[name](spark, data_dir(dataset))), expected)


@pytest.mark.parametrize("busy_movies", [0, 3, 40, 10_000])
def test_busy_people_change_the_way_but_not_the_result(spark, busy_movies):
    """One actor plays in most movies, some others in many; pairs are found by classes, one by one, or both."""
    movies = []
    for i in range(150):
        cast = ["Star"] * (i % 4 > 0) + [f"Regular {i % 7}"] * (i % 3 > 0) + [f"Guest {i // 6}"] * (i % 5 == 0) + ([""] if i % 10 == 0 else [])
        movies.append((i, "|".join(f"g{k}" for k in range(3) if (i >> k) % 2) or None, "|".join(cast), f"D{i % 20}" if i % 2 else None, "Saga" if i % 50 == 7 else None))
    catalog = spark.createDataFrame(movies, "id int, genres string, cast string, director string, belongs_to_collection string")
    features = {i: ({("c", x) for x in cast.split("|") if x} | {("d", d)} - {("d", None)} | {("f", f)} - {("f", None)}, {x for x in (g or "").split("|") if x})
                for i, g, cast, d, f in movies}
    expected = set()
    for i, (people, genres) in features.items():
        scores = []
        for j, (others, kinds) in features.items():
            if i != j and people & others:
                both = len(people & others) + len(genres & kinds)
                scores.append((-both / (len(people | others) + len(genres | kinds)), j))
        expected |= {(i, place, j, -score) for place, (score, j) in enumerate(sorted(scores)[:4], 1)}
    assert {tuple(r) for r in most_similar(catalog, k=4, busy_movies=busy_movies).collect()} == expected


def test_components_of_chains_and_stars(spark):
    """A chain of 50, a star of 300 with its smallest id outside the middle, and links that say nothing."""
    links = [(i, i + 1) for i in range(100, 149)] + [(1000, i) for i in range(701, 1000)] + [(5, 5), (None, 3), (1000, 701)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(6)).collect()}
    assert got == {i: 100 for i in range(100, 150)} | {i: 701 for i in range(701, 1001)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_chain_of_ids_is_one_movie(spark):
    """Each id was renamed once, and its new title is the old one of the next."""
    rows = [(i, f" Title  {i + k}\t", "2020-1-05") for i in range(50) for k in (0, 1)] + [(99, "title 1", "2021"), (None, "title 1", "2020-01-05"), (98, " ", "2020-01-05"), (2**40, "TITLE 50", "2020-01-05")]
    got = duplicate_ids(spark.createDataFrame(rows, "id long, title string, release_date string")).collect()
    assert {tuple(r) for r in got} == {(i, 0, 51) for i in [*range(50), 2**40]}


def test_estimates_beat_medians_by_budget(spark):
    rows = [r for r in discovery.estimate_revenue(spark, data_dir("sf0.1")).join(clean_catalog(spark, data_dir("sf0.1")).select("id", "budget_musd"), "id").collect()]
    known = [r for r in rows if r.revenue_musd and r.revenue_musd > 0]
    budget_class = lambda r: math.floor(math.log10(r.budget_musd)) if r.budget_musd and r.budget_musd > 0 else None
    error, plain = [], []
    for r in known:
        others = [o for o in known if o.id % 5 != r.id % 5]
        alike = [o.revenue_musd for o in others if budget_class(o) == budget_class(r)]
        error.append(abs(math.log(r.estimated_revenue_musd / r.revenue_musd)))
        plain.append(abs(math.log(statistics.median(alike or [o.revenue_musd for o in others]) / r.revenue_musd)))
    assert len(known) >= 200 and sum(error) <= sum(plain)
    assert all(math.isfinite(r.estimated_revenue_musd) and r.estimated_revenue_musd > 0 for r in rows)


def test_a_revenue_does_not_change_its_own_estimate(spark):
    kinds = "id int, revenue_musd double, budget_musd double, vote_count long, popularity double, belongs_to_collection string"
    rows = [(i, 10.0 * i + 1, 3.0 * i or None, i, i / 3, "Saga" if i % 4 else None) for i in range(40)] + [(-3, None, float("nan"), None, float("inf"), None), (41, -5.0, -1.0, -7, None, "")]
    before = {r.id: r.estimated_revenue_musd for r in estimate_revenue(spark.createDataFrame(rows, kinds)).collect()}
    changed = [(i, 9e9 if i == 7 else r, *more) for i, r, *more in rows]
    after = {r.id: r.estimated_revenue_musd for r in estimate_revenue(spark.createDataFrame(changed, kinds).repartition(5)).collect()}
    moved = {i for i in before if before[i] != after[i]}
    assert len(moved) > 20 and all(i % 5 != 2 for i in moved) and all(x > 0 for x in before.values())
    lonely = estimate_revenue(spark.createDataFrame([(0, 5.0, *[None] * 4), (1, None, *[None] * 4), (5, None, *[None] * 4)], kinds)).collect()
    assert {r.id: r.estimated_revenue_musd and round(r.estimated_revenue_musd, 2) for r in lonely} == {0: None, 1: 5.0, 5: None}


def test_relational_catalog_links_every_row(spark, scratch_dir):
    records = movie_records(spark, data_dir("sf0.001"))
    tables = relational.write_relational_catalog(records, scratch_dir)
    catalog = clean_catalog(spark, data_dir("sf0.001"))
    sizes = catalog.agg(F.sum(F.coalesce("cast_size", F.lit(0)) + F.coalesce("crew_size", F.lit(0)))).first()[0]
    assert tables["credits"].count() == sizes and tables["movies"].count() == catalog.count()
    for entity in relational.ENTITIES:
        rows, links = tables[entity.table], tables[entity.link_table]
        assert rows.count() == rows.select(entity.key).distinct().count() > 0 and links.count() == links.distinct().count() > 0
    assert relational.broken_links(tables).count() == 0
    lost = tables["genres"].first().genre_id
    broken = relational.broken_links({**tables, "genres": tables["genres"].filter(F.col("genre_id") != lost)}).collect()
    assert [(r.link, r.missing) for r in broken] == [("movie_genres.genre_id", str(lost))]


def test_names_lost_in_the_newest_record_are_recovered(spark):
    ddl = "loaded_at timestamp, credits struct<cast:array<struct<id:bigint,name:string>>,crew:array<struct<id:bigint,name:string>>>"
    people = lambda *named: [{"id": i, "name": n} for i, n in named]
    rows = spark.sql("select timestamp'2026-01-01' a, timestamp'2026-01-02' b, timestamp'2026-01-03' c").first()
    records = [(rows.a, {"cast": people((1, "Old"), (2, "Only")), "crew": None}), (rows.b, {"cast": people((1, "New B"), (None, "x")), "crew": people((1, "New A"))}),
               (rows.c, {"cast": people((1, ""), (2, None), (3, None)), "crew": []}), (rows.c, None)]
    assert {tuple(r) for r in relational.people_rows(spark.createDataFrame(records, ddl)).collect()} == {(1, "New A"), (2, "Only"), (3, None)}
