"""Vector codes against k-means in plain Python."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.vector_codes import LARGEST, compress, decoded, error_by_label, nearest, padded, sequency_order, transformed


@pytest.mark.parametrize("n", [1, 2, 4, 8, 32])
def test_transform_orders_rows_by_sign_changes(n):
    rows = transformed(np.eye(n, dtype=np.int64)).T
    assert [int((row[1:] != row[:-1]).sum()) for row in rows] == list(range(n)) and (rows @ rows.T == n * np.eye(n)).all()
    assert sorted(sequency_order(n)) == list(range(n))


@pytest.mark.parametrize("width", [1, 3, 8, 13])
def test_nearest_equals_a_full_search(width):
    """Small numbers give many ties; numbers at the limit must not overflow."""
    rnd = np.random.default_rng(width)
    for most in (1, 3, 1000, LARGEST // padded(width)):
        parts, entries = (rnd.integers(-most, most + 1, (n, width)) for n in (300, 16))
        parts[0], entries[0] = most, -most
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        which, least = nearest(transformed(parts), transformed(entries))
        assert (which == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def plain(vectors, parts, entries, rounds, width):
    """Codes, errors and codebooks of ``{id: whole numbers}``."""
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def found(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for x in cut.values():
                groups.setdefault(found(p, x[p])[1], []).append(x[p])
            for e, group in groups.items():
                books[p][e] = [sum(column) // len(group) for column in zip(*group)]
    best = {i: [found(p, x) for p, x in enumerate(xs)] for i, xs in cut.items()}
    return {i: (bytes(e for _, e in b), sum(d for d, _ in b)) for i, b in best.items()}, books


def test_codes_equal_plain_k_means(spark):
    rnd = np.random.default_rng(2)
    vectors = {int(i): [float(x) for x in rnd.integers(-9, 9, 12) / 8] for i in rnd.permutation(200)}
    odd = [(900, None, 1), (901, [None] * 12, 1), (902, [math.inf] * 12, 1), (903, [], None), (904, [0.5] * 5, None)]
    rows = [(i, v, i % 3 or None) for i, v in vectors.items()] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumns({"code": F.lit("x"), "_vector": F.lit(1)}).repartition(5)
    whole = {i: [math.floor(x * 16) for x in v] for i, v in vectors.items()} | {903: [0] * 12, 904: [8] * 5 + [0] * 7}
    expected, books = plain(whole, 4, 8, 3, 3)
    coded, codebooks = compress(df, parts=4, entries=8, rounds=3, scale=16)
    got = error_by_label(coded, "label").withColumn("back", decoded(F.col("code"), codebooks, 16)).collect()
    assert codebooks.tolist() == books and {r.vec_id: (bytes(r.code), r.error) for r in got} == expected
    for r in got:
        assert r.label_error == sum(o.error for o in got if o.label == r.label) and r["_vector"] == 1
        assert sum((a - b * 16) ** 2 for a, b in zip(whole[r.vec_id], r.back)) == r.error


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0]), (5, [1.0, 2.0]), (5, [3.0, 4.0])], "vec_id long, embedding array<double>")
    coded, codebooks = compress(df, parts=1)
    assert codebooks.shape == (1, 3, 2) and [r.error for r in coded.collect()] == [0, 0, 0]
    none, codebooks = compress(df.filter("vec_id > 9"))
    assert none.count() == 0 and codebooks.size == 0
