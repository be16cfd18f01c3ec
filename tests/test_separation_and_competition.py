"""Steps between people, and what movies were up against when they opened."""

import datetime as dt
import os

import pytest

from marquee.operators.competition import release_competition
from marquee.operators.people import movie_people
from marquee.operators.separation import degrees_of_separation
from marquee.plans import discovery
from marquee.plans.catalog_queries import clean_catalog
from marquee.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck_connect, duck_rows, spark_rows
from tests.conftest import data_dir

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(data_dir(d))]


def plain_degrees(credits: set[tuple], person: str) -> set[tuple]:
    casts = {}
    for movie, name in credits:
        casts.setdefault(movie, set()).add(name)
    degree, now = ({person: 0} if any(name == person for _, name in credits) else {}), {person}
    while now:
        now = {b for cast in casts.values() if cast & now for b in cast} - degree.keys()
        degree |= dict.fromkeys(now, max(degree.values(), default=0) + 1)
    out = set()
    for name in {name for _, name in credits}:
        ways = [(other, movie) for movie, cast in casts.items() if name in cast for other in cast if degree.get(name) and degree[other] == degree[name] - 1]
        out.add((name, degree.get(name), *min(ways, default=(None, None))))
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_degrees_equal_a_plain_search(spark, dataset):
    credits = {tuple(r) for r in movie_people(clean_catalog(spark, data_dir(dataset))).select("id", "name").collect()}
    got = discovery.degrees_of_separation(spark, data_dir(dataset))
    assert got.columns == ["name", "degree", "via", "movie_id"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_degrees(credits, "Rex Calloway")


def test_chains_rings_and_strangers(spark):
    """A chain of nine, a ring with two ways round, people whom nobody reaches, and repeated rows."""
    chain = [(i, f"c{i + k}") for i in range(8) for k in (0, 1)]
    ring = [(20, "c0"), (20, "r1"), (21, "c0"), (21, "r2"), (22, "r1"), (22, "r3"), (23, "r2"), (23, "r3"), (19, "r2"), (19, "r3")]
    credits = chain + ring + ring + [(40, "far"), (40, "away"), (41, "far")]
    frame = spark.createDataFrame(credits, "id int, name string").repartition(5)
    assert {tuple(r) for r in degrees_of_separation(frame, "c0").collect()} == plain_degrees(set(credits), "c0")
    assert {r.degree for r in degrees_of_separation(frame, "nobody").collect()} == {None}
    assert degrees_of_separation(frame.limit(0), "c0").count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_competition_matches_reference_sql(spark, dataset):
    expected = duck_rows(duck_connect(data_dir(dataset)), reference_sql("release_competition"))
    assert_same_rows(spark_rows(discovery.release_competition(spark, data_dir(dataset))), expected)


def test_competition_of_crowded_weeks(spark):
    """Many movies a day that share one, several or no genres, with ties and unknown amounts."""
    genres = ["a", "b", "a|b", "b|a|b", "c", "a|c", "", None, "|"]
    movies = [(i, dt.date(2026, 1, 1 + i % 23) if i % 17 else None, genres[i % 9], float(i % 5) or None, float(i % 4) if i % 6 else None) for i in range(300)]
    kinds = "id int, release_date date, genres string, budget_musd double, revenue_musd double"
    items = {i: {x for x in (g or "").split("|") if x} for i, _, g, _, _ in movies}
    expected = set()
    for i, day, *_ in movies:
        if day and items[i]:
            others = [m for m in movies if m[0] != i and m[1] and abs((m[1] - day).days) <= 7 and items[i] & items[m[0]]]
            budgets = [m[3] for m in others if m[3] is not None]
            best = min(((-m[4], m[0]) for m in others if m[4] is not None), default=(None, None))
            expected.add((i, len(others), sum(budgets) if budgets else None, best[1]))
    assert {tuple(r) for r in release_competition(spark.createDataFrame(movies, kinds)).collect()} == expected
