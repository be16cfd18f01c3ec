"""Scalar column helpers for nested lists, pipe-delimited text and dates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.config import LIST_SEPARATOR


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_names(array_col: str | Column, field: str = "name", sep: str = LIST_SEPARATOR) -> Column:
    """Join a struct field of every array element with ``sep``, in array order.

    A NULL array gives NULL, an empty array the empty string; NULL names are
    skipped and empty names kept. Field extraction (``arr.name``) keeps the
    Parquet scan pruned to that nested field.
    """
    arr = col_of(array_col)
    return F.when(arr.isNotNull(), F.array_join(arr.getField(field), sep))


def split_items(text_col: str | Column, sep: str = LIST_SEPARATOR) -> Column:
    """Split pipe-delimited text into whole items; ``''`` gives ``['']``."""
    pattern = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    return F.split(col_of(text_col), pattern)


def has_item(items: Column, value: str | Column) -> Column:
    """Exact, case-sensitive membership of ``value`` in an item array.

    NULL arrays match nothing (the result is NULL, which filters as false).
    """
    return F.array_contains(items, value)


def has_all_items(items: Column, values: Iterable[str]) -> Column:
    cond = F.lit(True)
    for v in values:
        cond = cond & has_item(items, v)
    return cond


# Release dates are accepted as yyyy-M-d, yyyy-M or a bare year yyyy.
_DATE_TEXT = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?$"


def parse_date_text(text_col: str | Column) -> Column:
    """Parse date text into a date, giving NULL instead of failing.

    White space is trimmed; impossible calendar dates (2021-02-30), other
    separators and words give NULL.
    """
    t = F.regexp_replace(col_of(text_col), r"^\s+|\s+$", "")
    return F.when(t.rlike(_DATE_TEXT), t.try_cast("date"))


def null_if_placeholder(c: str | Column, placeholders: Iterable[str]) -> Column:
    """NULL when the value equals one of ``placeholders`` exactly."""
    col = col_of(c)
    return F.when(~col.isin(list(placeholders)), col)


def money_units(c: str | Column, scale: float = 1_000_000.0) -> Column:
    """Money in millions, an exact multiple of 1e-6, as a whole number of units."""
    return F.round(col_of(c) * F.lit(scale)).cast("decimal(38,0)")


def money_total(c: str | Column, scale: float = 1_000_000.0) -> Column:
    """Sum of a money column (in millions) as double, independent of row order.

    Summing integer units as DECIMAL(38,0) is exact, so neither partitioning
    nor task order can change the result, and large tables cannot overflow.
    """
    return (F.sum(money_units(c, scale)).cast("double") / F.lit(scale)).cast("double")


def money_mean(c: str | Column, scale: float = 1_000_000.0) -> Column:
    """Mean of the non-NULL values of a money column, exact up to the final division."""
    return (money_total(c, scale) / F.count(col_of(c))).cast("double")
