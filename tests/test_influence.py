"""Influence in the network of shared movies, against the solution of its equations."""

import numpy as np
import pytest

from marquee.operators.influence import influence
from marquee.operators.people import movie_people
from marquee.plans import discovery
from marquee.plans.catalog_queries import clean_catalog
from tests.conftest import data_dir


def solved(credits):
    """The influences as the solution of one linear equation per person."""
    names = sorted({name for _, name in credits})
    n, place, shared = len(names), {name: i for i, name in enumerate(names)}, np.zeros((len(names), len(names)))
    movies = {}
    for movie, name in credits:
        movies.setdefault(movie, []).append(place[name])
    for people in movies.values():
        shared[np.ix_(people, people)] += 1
    np.fill_diagonal(shared, 0)
    ties = shared.sum(axis=0)
    given = np.where(ties > 0, shared / np.maximum(ties, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * given, np.full(n, 0.15 / n))))


def check(got, expected):
    assert got.keys() == expected.keys() and sum(got.values()) == pytest.approx(1)
    assert all(got[name] == pytest.approx(value, rel=1e-5) for name, value in expected.items())


def test_catalog_people(spark):
    credits = [tuple(r) for r in movie_people(clean_catalog(spark, data_dir("sf0.01"))).collect()]
    check({r.name: r.influence for r in discovery.influential_people(spark, data_dir("sf0.01")).collect()}, solved(credits))


def test_pairs_stars_and_loners(spark):
    """Two people who only meet each other swing between two states unless steps are damped."""
    credits = [(1, "a"), (1, "b"), (2, "alone"), (3, "alone"), (4, "other"), *[(10 + i, name) for i in range(12) for name in ("star", f"guest {i}")]]
    check({r.name: r.influence for r in influence(spark.createDataFrame(credits, "id int, name string")).collect()}, solved(credits))


def test_only_loners_and_nobody(spark):
    alone = influence(spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")).collect()
    assert {r.name: r.influence for r in alone} == pytest.approx({"a": 0.5, "b": 0.5})
    assert influence(spark.createDataFrame([], "id int, name string")).count() == 0
