"""Estimate the revenue of every movie from its other attributes.

The logarithm of revenue is fitted by linear regression. Movies fall into
groups by id, and an estimate uses the revenues of the other groups only, so
known revenues show how good the estimates are.

The fit needs nothing but sums of products per group, which Spark aggregates in
one pass. Attributes are rounded to whole thousandths first, so the sums, and
with them the estimates, are the same in any order of rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Attributes are counted in units of 1 / UNIT.
UNIT = 1000

#: Pulls weights towards zero, so that a handful of movies can't give extreme ones.
SHRINKAGE = 0.1


def _log(value: Column) -> Column:
    """The logarithm of one plus a value; 0 for one that is unknown or not above 0."""
    return F.coalesce(F.when((value > 0) & ~F.isnan(value), F.log1p(F.least(value, F.lit(1e12)))), F.lit(0.0))


def _attributes() -> list[Column]:
    budget = F.col("budget_musd")
    has_budget = F.coalesce((budget > 0) & ~F.isnan(budget), F.lit(False))
    values = [F.lit(1.0), has_budget.cast("double"), F.when(has_budget, F.ln(F.greatest(budget, F.lit(1e-6)))).otherwise(0.0),
              _log(F.col("vote_count").cast("double")), _log(F.col("popularity")), F.col("belongs_to_collection").isNotNull().cast("double")]
    return [F.round(value * UNIT).cast("long") for value in values]


def _weights(x: list[list[int]], y: list[int]) -> list[float]:
    """The attributes' weights, from the sums of their products with each other and with the target."""
    shrinkage = np.diag([1e-6, *[SHRINKAGE] * (len(y) - 1)])
    return np.linalg.solve(np.array(x, float) / UNIT**2 + shrinkage, np.array(y, float) / UNIT**2).tolist()


def estimate_revenue(catalog: DataFrame, groups: int = 5) -> DataFrame:
    """``id``, ``revenue_musd`` and ``estimated_revenue_musd`` of every movie.

    Estimates learn from budget, votes, popularity and franchise, whichever are
    known, and stay between the lowest and the highest revenue they learn from.
    Revenues that are not above 0 count as unknown. An estimate is NULL only if
    no movie of another group has a known revenue.
    """
    attributes = _attributes()
    n, revenue = len(attributes), F.col("revenue_musd")
    rows = catalog.select("id", "revenue_musd", F.pmod("id", F.lit(groups)).alias("group"), F.array(*attributes).alias("x"))
    known = rows.filter((revenue > 0) & (revenue < float("inf"))).withColumn("y", F.round(F.ln("revenue_musd") * UNIT).cast("long"))
    total = lambda product: F.sum(product.cast("decimal(38,0)"))
    x, pairs = F.col("x"), [(i, j) for i in range(n) for j in range(i, n)]
    sums = known.groupBy("group").agg(F.min("y"), F.max("y"), *[total(x[i] * F.col("y")) for i in range(n)], *[total(x[i] * x[j]) for i, j in pairs]).collect()
    learned = []
    for group in range(groups):
        others = [[int(value) for value in row[1:]] for row in sums if row[0] != group]
        if not others:
            learned.append(None)
            continue
        low, high, *products = zip(*others)
        products = [sum(column) for column in products]
        square = [[0] * n for _ in range(n)]
        for (i, j), value in zip(pairs, products[n:]):
            square[i][j] = square[j][i] = value
        learned.append((min(low) / UNIT, max(high) / UNIT, _weights(square, products[:n])))

    def estimate(fit: tuple | None) -> Column:
        if fit is None:
            return F.lit(None).cast("double")
        low, high, weights = fit
        value = sum((x[i] * F.lit(weight / UNIT) for i, weight in enumerate(weights)), F.lit(0.0))
        return F.exp(F.greatest(F.lit(low), F.least(F.lit(high), value)))

    by_group = F.coalesce(*[F.when(F.col("group") == group, estimate(fit)) for group, fit in enumerate(learned)])
    return rows.select("id", "revenue_musd", by_group.alias("estimated_revenue_musd"))
