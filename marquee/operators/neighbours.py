"""The row before or after each row of a group, for groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str], into: str, following: bool = False,
                   period: str = "hour") -> DataFrame:
    """Add ``into``: the ``columns`` of the row before (or ``following``) by ``time_col`` with the same ``keys``.

    The result is a struct, NULL where a group begins (or ends). ``keys`` and
    ``time_col`` together must be unique and not NULL. Rows are compared within
    each ``period`` of a group, and only the last (or first) row of every
    period is compared across periods, so no task sorts more than one period
    of a group or one row for each of its periods.
    """
    picked = F.struct(*columns)
    spans = df.withColumn("_period", F.date_trunc(period, time_col))
    order = F.col(time_col).desc() if following else F.col(time_col)
    inside = F.lag(picked).over(Window.partitionBy(*keys, "_period").orderBy(order))
    edge = (F.min_by if following else F.max_by)(picked, F.col(time_col)).alias("_edge")
    across = Window.partitionBy(*keys).orderBy(F.col("_period").desc() if following else F.col("_period"))
    edges = spans.groupBy(*keys, "_period").agg(edge).withColumn("_beyond", F.lag("_edge").over(across)).drop("_edge")
    joined = spans.withColumn(into, inside).join(edges, [*keys, "_period"])
    return joined.select(*df.columns, F.coalesce(into, "_beyond").alias(into))


def latest_before(asked: DataFrame, held: DataFrame, keys: Sequence[str], asked_time: str, held_time: str, into: str, period: str = "hour") -> DataFrame:
    """``asked`` with ``into``: the latest ``held_time`` of the same ``keys`` before ``asked_time``, or NULL.

    A row of ``held`` at that very instant doesn't count. Keys and times must
    not be NULL. As in :func:`with_neighbour`, no task sorts more than one
    ``period`` of a group or one row for each of its periods.
    """
    times = held.select(*keys, F.col(held_time).alias("_at"), F.col(held_time).alias("_held")).distinct()
    points = asked.withColumn("_at", F.col(asked_time)).unionByName(times, allowMissingColumns=True).withColumn("_period", F.date_trunc(period, "_at"))
    # At equal times, those who ask come first.
    inside = Window.partitionBy(*keys, "_period").orderBy("_at", F.col("_held").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    across = Window.partitionBy(*keys).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    edges = points.groupBy(*keys, "_period").agg(F.max("_held").alias("_edge")).select(*keys, "_period", F.max("_edge").over(across).alias("_beyond"))
    found = points.withColumn("_inside", F.max("_held").over(inside)).filter("_held is null").join(edges, [*keys, "_period"])
    return found.select(*asked.columns, F.coalesce("_inside", "_beyond").alias(into))
