"""Reproducible shuffle of a table into training shards by computation, not by sorting on random numbers.

Rows get global numbers 0 to n-1. A Feistel permutation of that range says
where each row goes: position p is slot ``p // shards`` of shard
``p % shards``. Shard sizes therefore differ by at most one row, slots have no
gaps, and the place of any row number can be computed without reading a row.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import fresh, let, small, stored

#: Passes over both halves of a number; four already mix well, and more cost little.
ROUNDS = 4


def halves(n: int) -> tuple[int, int]:
    """``a, b`` with the least ``a * b >= n`` for which ``a`` is near the square root of ``n``.

    The permutation works on pairs from ``a x b``. The fewer numbers beyond
    ``n`` there are, the fewer steps a walk back into range can take.
    """
    if n < 4:
        return 1, max(n, 1)
    root = isqrt(n)
    near = range(max(2, root // 2, root - 20_000), root + 1)
    return min(((a, -(-n // a)) for a in near), key=lambda ab: ab[0] * ab[1])


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of ``number`` in a permutation of 0 to ``n - 1`` that ``seed`` picks.

    One pass adds to each half, modulo its size, a hash of the other, which
    can be undone and so maps the ``a * b`` pairs one to one. A result of
    ``n`` or more is permuted again until it is in range. The walk from a
    number in range meets each of the ``a * b - n`` others at most once, so
    that many further steps always suffice.
    """
    a, b = halves(n)

    def one_pass(pair: Column, k: Column) -> Column:
        left = F.pmod(pair["left"] + F.pmod(F.xxhash64(pair["right"], k, F.lit(seed)), F.lit(a)), F.lit(a))
        right = lambda new: F.pmod(pair["right"] + F.pmod(F.xxhash64(new, k, F.lit(seed)), F.lit(b)), F.lit(b))
        return let(left, lambda new: F.struct(new.alias("left"), right(new).alias("right")))

    def mixed(x: Column) -> Column:
        start = F.struct(F.floor(x / F.lit(b)).cast("long").alias("left"), F.pmod(x, F.lit(b)).cast("long").alias("right"))
        return F.aggregate(F.array(*[F.lit(k) for k in range(ROUNDS)]), start, one_pass, lambda pair: pair["left"] * F.lit(b) + pair["right"])

    steps = F.array_repeat(F.lit(0), a * b - n)
    return F.aggregate(steps, mixed(number.cast("long")), lambda x, _: F.when(x < n, x).otherwise(mixed(x)))


def numbered(df: DataFrame, by: list[str], number_col: str, ranges: int) -> tuple[DataFrame, int]:
    """``df`` with global row numbers from 0, and its number of rows.

    Rows are dealt into ``ranges`` by a hash of the columns ``by``, numbered
    within each and offset by the sizes of the ranges before it. The numbers
    depend on the values of ``by`` alone, not on how the table is partitioned;
    rows equal in all of ``by`` may trade places.
    """
    part, offset = fresh(df, "_range"), fresh(df, "_offset")
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*by), F.lit(ranges)).cast("int"))
    sizes = stored(dealt.groupBy(part).agg(F.count(F.lit(1)).alias("_rows")))
    total = sizes.agg(F.sum("_rows")).first()[0] or 0
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(part, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias(offset))
    within = Window.partitionBy(part).orderBy(*[F.col(c).asc_nulls_last() for c in by])
    out = dealt.withColumn(number_col, F.row_number().over(within) - 1).join(small(offsets, ranges), part)
    return out.withColumn(number_col, F.col(number_col) + F.col(offset)).drop(part, offset), total


def shard(df: DataFrame, by: list[str], shards: int, seed: int = 0, ranges: int = 4096) -> DataFrame:
    """``df`` with the columns ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 in each shard).

    ``by`` names columns that tell rows apart, such as the id and a checksum;
    nulls in them are values like any other. Repeated rows get places of their
    own. A table without rows gives none. Columns named ``shard`` or ``slot``
    are replaced.
    """
    place = fresh(df, "_place")
    rows, total = numbered(df, by, place, ranges)
    rows = rows.withColumn(place, permuted(F.col(place), total, seed))
    return rows.withColumns({"shard": F.pmod(F.col(place), F.lit(shards)).cast("int"),
                             "slot": F.floor(F.col(place) / F.lit(shards)).cast("long")}).drop(place)
