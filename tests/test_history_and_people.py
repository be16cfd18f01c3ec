"""Past versions of the catalog, people who work together, misspelled titles and text search."""

import math
import os
import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from marquee.operators.neighbours import with_neighbour
from marquee.operators.typos import similar_titles, within_two_mistakes
from marquee.plans import discovery, history, text_search
from marquee.plans.catalog_queries import clean_catalog
from marquee.plans.etl import preprocess
from marquee.plans.sql import reference_sql
from marquee.sources.tables import movie_records
from tests.compare import assert_same_rows, duck_connect, duck_rows, spark_rows
from tests.conftest import data_dir

DATASETS = [d for d in ("sf0.01", "odd") if os.path.isdir(data_dir(d))]


@pytest.fixture(scope="module", params=DATASETS)
def stored(request, spark):
    records = movie_records(spark, data_dir(request.param))
    return records, history.build_catalog_history(spark, data_dir(request.param)).cache()


@pytest.mark.parametrize("share", [0.02, 0.3, 0.77, 1.0])
def test_history_restores_every_catalog(stored, share):
    records, versions = stored
    times = sorted(r.loaded_at for r in records.select("loaded_at").distinct().collect())
    at = str(times[int(share * (len(times) - 1))])
    then = preprocess(records.filter(F.col("loaded_at") <= F.to_timestamp(F.lit(at))))
    assert_same_rows(spark_rows(history.catalog_at(versions, at)), spark_rows(then))


def test_versions_follow_each_other(stored):
    _, versions = stored
    spans = {}
    for row in versions.collect():
        spans.setdefault(row.id, []).append((row.valid_from, row.valid_to, row[:22]))
    for mine in spans.values():
        mine.sort(key=lambda v: v[0])
        for (start, end, values), (after, _, others) in zip(mine, mine[1:]):
            assert start < end <= after and (end < after or repr(values) != repr(others))
    assert any(len(mine) > 2 for mine in spans.values())


@pytest.mark.parametrize("period", ["hour", "year"])
def test_neighbours_across_periods(spark, period):
    rows = [(i % 3, i * 977 % 5000, i) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, minute int, v int").withColumn("t", F.timestamp_seconds(F.col("minute") * 60))
    got = {r.v: (r.b and r.b.v, r.a and r.a.v) for r in with_neighbour(with_neighbour(df, ["k"], "t", ["v"], "b", period=period), ["k"], "t", ["v"], "a", True, period).collect()}
    for k in range(3):
        mine = [None, *(v for _, v in sorted((minute, v) for key, minute, v in rows if key == k)), None]
        assert all(got[v] == (before, after) for before, v, after in zip(mine, mine[1:], mine[2:]))


@pytest.mark.parametrize("dataset", DATASETS)
def test_collaborations_match_reference_sql(spark, dataset):
    expected = duck_rows(duck_connect(data_dir(dataset)), reference_sql("frequent_collaborations"))
    assert expected[1]
    assert_same_rows(spark_rows(discovery.frequent_collaborations(spark, data_dir(dataset))), expected)


def mistakes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_typos_equal_all_pairs(spark):
    """Short, long and very long titles, on both sides of the length at which the way of finding them changes."""
    rnd, titles = random.Random(3), {"", "a", "b", "ab", "ba", "é", "漢字", "abc"}
    for length in [3, 5, 9, 20, *range(60, 70), 400]:
        for _ in range(3):
            base = [rnd.choice("abé漢 ") for _ in range(length)]
            for _ in range(4):
                copy = list(base)
                for _ in range(rnd.randrange(4)):
                    at = rnd.randrange(len(copy))
                    copy[at:at + rnd.randrange(2)] = rnd.choice(["", "x", "b"])
                titles.add("".join(copy))
    expected = {(a, b, n) for a in titles for b in titles if a < b and abs(len(a) - len(b)) < 3 and (n := mistakes(a, b)) <= 2}
    df = spark.createDataFrame([(t,) for t in titles] + [("ab",), (None,)], "title string")
    assert {tuple(r) for r in within_two_mistakes(df, "title").collect()} == expected
    counted = {(r.title, r.similar_title): (r.n_movies, r.n_similar_movies) for r in similar_titles(df).collect()}
    assert len(counted) == len(expected) and counted["a", "ab"] == (1, 2)


def test_search_order_equals_plain_scores(spark):
    tables = data_dir("sf0.01")
    movies = [(r.id, r.title, regex.findall(r"[\p{L}\p{M}\p{Nd}]+", r.overview.lower())) for r in clean_catalog(spark, tables).collect() if r.overview is not None]
    mean = sum(len(words) for _, _, words in movies) / len(movies)
    common = [word for word, _ in Counter(w for _, _, words in movies for w in set(words)).most_common(3)]
    searches = [*text_search.SEARCHES, f"{common[0].upper()}, {common[1]} {common[0]}", "nosuchword", "..."]
    expected = set()
    for search in searches:
        scores = []
        asked = set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", search.lower()))
        for movie, title, words in movies:
            score = 0.0
            for word in sorted(asked & set(words)):
                n, f = sum(word in other for _, _, other in movies), words.count(word)
                score += math.log(1 + (len(movies) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / mean)
            if asked & set(words):
                scores.append((-round(score, 6), movie, title))
        expected |= {(search, place, movie, title, -score) for place, (score, movie, title) in enumerate(sorted(scores)[:10], 1)}
    assert {tuple(r) for r in text_search.search_overviews(spark, tables, searches).collect()} == expected
    assert any(search == searches[3] for search, *_ in expected)


def test_keys_of_texts_are_never_sent_whole_to_every_machine(spark):
    """A text has hundreds of keys, so even a small table may have too many to broadcast."""
    texts = spark.createDataFrame([("storm",), ("stork",), ("a harbor",)], "title string")
    pairs = within_two_mistakes(texts, "title")
    assert [tuple(row) for row in pairs.collect()] == [("stork", "storm", 1)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
