"""Chart-ready datasets, computed on the cluster instead of in a notebook."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import split_items
from marquee.operators.ranking import ordered_positions


def complete_case_extract(df: DataFrame, columns: Sequence[str], cap: int | None = None,
                          order_key: str = "id") -> DataFrame:
    """Rows with no NULL or NaN in ``columns``; with ``cap``, the ``cap`` lowest by ``order_key``.

    A cap is part of a chart's definition, not a sample; ordering by a key
    makes it deterministic. Sort-then-limit plans as a per-task top-k.
    """
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if types[c] in ("float", "double"):
            cond = cond & ~F.isnan(F.col(c))
    kept = df.filter(cond)
    if cap is not None:
        kept = kept.orderBy(F.col(order_key).asc_nulls_last()).limit(cap)
    return kept.select(*columns)


def revenue_vs_budget_points(df: DataFrame, cap: int | None = None) -> DataFrame:
    cols = ["budget_musd", "revenue_musd", "popularity", "vote_average"]
    return complete_case_extract(df, cols, cap).withColumn("point_size", F.col("popularity") * F.lit(10.0))


def popularity_vs_rating_points(df: DataFrame, cap: int | None = None) -> DataFrame:
    cols = ["popularity", "vote_average", "vote_count"]
    return complete_case_extract(df, cols, cap).withColumn(
        "point_size", F.col("vote_count").cast("double") / F.lit(10.0))


def roi_by_genre_rows(df: DataFrame) -> DataFrame:
    """One row per movie and genre item with ``id`` and the item's index kept.

    No budget floor: a negative budget gives a negative ROI; NULL ROIs drop.
    """
    items = df.select("id", F.posexplode(split_items("genres")).alias("_item", "genres"),
                      F.try_divide(F.col("revenue_musd"), F.col("budget_musd")).alias("roi"))
    return items.filter(F.col("roi").isNotNull()).select("genres", "roi", "id", "_item")


def roi_by_genre(df: DataFrame) -> DataFrame:
    return roi_by_genre_rows(df).select("genres", "roi")


def _fences(quartiles: DataFrame) -> DataFrame:
    """Per genre: the 1.5 IQR fences around the box, keyed like the ROI rows."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(F.col("genre").alias("genres"), "q1", "q3",
                            (F.col("q1") - F.lit(1.5) * iqr).alias("_lo_fence"),
                            (F.col("q3") + F.lit(1.5) * iqr).alias("_hi_fence"))


def _outside(lo: str, hi: str):
    return (F.col("roi") < F.col(lo)) | (F.col("roi") > F.col(hi))


def _whiskers(rows: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Whiskers at 1.5 IQR (never inside the box) and the outlier count, in one pass.

    The low whisker is the smallest value at or above the low fence, or q1
    if that is smaller; no value lies between the fence and that whisker, so
    the values below the whisker are exactly those below the fence, and
    likewise above. One join and one aggregation give all three figures.
    """
    j = rows.join(_fences(quartiles), "genres")
    agg = j.groupBy("genres").agg(
        F.min(F.when(F.col("roi") >= F.col("_lo_fence"), F.col("roi"))).alias("_wl"),
        F.max(F.when(F.col("roi") <= F.col("_hi_fence"), F.col("roi"))).alias("_wh"),
        F.count_if(_outside("_lo_fence", "_hi_fence")).alias("n_outliers"),
        F.first("q1").alias("_q1"), F.first("q3").alias("_q3"))
    bounds = agg.select(F.col("genres").alias("genre"),
                        F.least(F.col("_wl"), F.col("_q1")).alias("whisker_low"),
                        F.greatest(F.col("_wh"), F.col("_q3")).alias("whisker_high"), "n_outliers")
    return (quartiles.join(bounds, "genre")
                     .select("genre", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"))


def exact_quartiles(rows: DataFrame) -> DataFrame:
    """Linearly interpolated quartiles per genre, selected by position.

    Values are numbered inside each genre with a distributed ordering; the
    two order statistics around p(n-1) are then fetched by an equi-join on
    (genre, position), so no genre's values are gathered in one task.
    """
    pos = ordered_positions(rows, ["genres"], [F.col("roi").asc(), F.col("id").asc(), F.col("_item").asc()],
                            "_pos")
    counts = rows.groupBy("genres").agg(F.count(F.lit(1)).alias("n"))
    needed = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        h = F.lit(p) * (F.col("n") - F.lit(1))
        needed.append(F.struct(F.lit(name).alias("q"), (F.floor(h) + 1).cast("int").alias("lo"),
                               (F.ceil(h) + 1).cast("int").alias("hi"), (h - F.floor(h)).alias("frac")))
    want = counts.select("genres", "n", F.explode(F.array(*needed)).alias("w")).select(
        "genres", "n", "w.q", "w.lo", "w.hi", "w.frac")
    ends = want.select("genres", "n", "q", "frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("lo").alias("_pos")),
        F.struct(F.lit("hi").alias("end"), F.col("hi").alias("_pos")))).alias("e")).select(
        "genres", "n", "q", "frac", "e.end", "e._pos")
    picked = ends.join(pos.select("genres", "_pos", "roi"), ["genres", "_pos"])
    per_q = picked.groupBy("genres", "n", "q").agg(
        F.first(F.when(F.col("end") == "lo", F.col("roi")), ignorenulls=True).alias("vlo"),
        F.first(F.when(F.col("end") == "hi", F.col("roi")), ignorenulls=True).alias("vhi"),
        F.first("frac").alias("frac"))
    value = F.col("vlo") + F.col("frac") * (F.col("vhi") - F.col("vlo"))
    wide = per_q.groupBy("genres", "n").agg(
        *[F.first(F.when(F.col("q") == name, value), ignorenulls=True).alias(name) for name in ("q1", "median", "q3")])
    return wide.select(F.col("genres").alias("genre"), "n", "q1", "median", "q3")


def approx_quartiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a bounded sketch per genre; each is an actual ROI value."""
    q = rows.groupBy("genres").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("roi", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select(F.col("genres").alias("genre"), "n", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def roi_box_stats(df: DataFrame) -> DataFrame:
    rows = roi_by_genre_rows(df)
    return _whiskers(rows, exact_quartiles(rows))


def roi_box_stats_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = roi_by_genre_rows(df)
    return _whiskers(rows, approx_quartiles(rows, accuracy))


def outliers_from_stats(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """The ROI rows outside their genre's whiskers, given box statistics already computed."""
    bounds = stats.select(F.col("genre").alias("genres"), "whisker_low", "whisker_high")
    return rows.join(bounds, "genres").filter(_outside("whisker_low", "whisker_high")).select("genres", "roi")


def roi_outliers(df: DataFrame) -> DataFrame:
    """The roi_by_genre rows outside their genre's whiskers, repeats kept."""
    rows = roi_by_genre_rows(df)
    return outliers_from_stats(rows, _whiskers(rows, exact_quartiles(rows)))
