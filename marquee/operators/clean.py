"""Typing, cleaning and row filters of the movie catalog."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.config import CATALOG_COLUMNS, NULL_PLACEHOLDERS
from marquee.functions.columns import null_if_placeholder, parse_date_text


def cast_numeric(df: DataFrame, id_type: str = "int") -> DataFrame:
    """Money and popularity to double, ``id`` to ``id_type``.

    ``try_cast`` turns an id outside the target range into NULL rather than
    failing the job.
    """
    return df.withColumns({
        "budget": F.col("budget").cast("double"),
        "revenue": F.col("revenue").cast("double"),
        "popularity": F.col("popularity").cast("double"),
        "id": F.col("id").try_cast(id_type),
    })


def parse_release_date(df: DataFrame, column: str = "release_date") -> DataFrame:
    return df.withColumn(column, parse_date_text(column))


def zero_to_null(df: DataFrame, columns: Sequence[str] = ("budget", "revenue", "runtime")) -> DataFrame:
    """Zero means unknown; negative values are kept."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(0)) for c in columns})


def millions(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(0)).cast("double") / F.lit(1_000_000.0)


def scale_to_millions(df: DataFrame) -> DataFrame:
    """Add ``budget_musd`` and ``revenue_musd``, unrounded; zero gives NULL."""
    return df.withColumns({"budget_musd": millions("budget"), "revenue_musd": millions("revenue")})


def mask_unvoted_rating(df: DataFrame) -> DataFrame:
    """Hide ``vote_average`` when ``vote_count`` is 0 or NULL."""
    return df.withColumn("vote_average", F.when(F.col("vote_count") != 0, F.col("vote_average")))


def placeholders_to_null(df: DataFrame, columns: Sequence[str] = ("overview", "tagline"),
                         placeholders: Iterable[str] = NULL_PLACEHOLDERS) -> DataFrame:
    ph = list(placeholders)
    return df.withColumns({c: null_if_placeholder(c, ph) for c in columns})


def dedupe_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the one with the largest ``order_by`` values.

    Implemented as a grouped ``max`` over a struct led by the order columns,
    so the aggregation is partial (map-side) and a hot key cannot pile its
    rows into one task. The remaining columns in the struct break exact ties,
    so the survivor does not depend on partitioning or input order. NULL keys
    form one group.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c) for c in rest])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    out = agg.select(*keys, *[F.col("_latest").getField(f"_o{i}").alias(c) for i, c in enumerate(order_by)],
                     *[F.col("_latest").getField(c).alias(c) for c in rest])
    return out.select(*cols)


def latest_values(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: each column's value from the row with the largest ``order_by``.

    Every column is its own ``max_by`` aggregate. The optimizer therefore
    drops the columns a query never reads, and the scan and the shuffle
    carry only the rest. Partial aggregation combines a hot key map-side.
    The order columns must single out one row per key, or tie only on
    identical rows.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    aggs = [F.max_by(F.col(c), order).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def require_keys(df: DataFrame, columns: Sequence[str] = ("id", "title")) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def filter_released(df: DataFrame, status: str = "Released") -> DataFrame:
    """Keep ``status == 'Released'`` exactly (NULL fails) and drop the column."""
    return df.filter(F.col("status") == F.lit(status)).drop("status")


def non_null_count(columns: Sequence[str], df: DataFrame) -> Column:
    """Number of non-NULL values among ``columns``; NaN counts as missing."""
    types = dict(df.dtypes)
    terms = []
    for c in columns:
        col = F.col(c)
        known = col.isNotNull()
        if types.get(c) in ("float", "double"):
            known = known & ~F.isnan(col)
        terms.append(F.when(known, 1).otherwise(0))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def drop_sparse_rows(df: DataFrame, threshold: int = 10, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with at least ``threshold`` known values among ``subset``."""
    return df.na.drop(thresh=threshold, subset=list(subset or df.columns))


def select_ordered(df: DataFrame, order: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    """Project to ``order``, skipping columns the input lacks."""
    present = set(df.columns)
    return df.select(*[c for c in order if c in present])
