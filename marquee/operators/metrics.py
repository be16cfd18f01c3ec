"""Per-movie box-office metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profit() -> Column:
    return F.col("revenue_musd") - F.col("budget_musd")


def roi() -> Column:
    """Gross multiple revenue / budget; NULL unless the budget is positive."""
    return F.when(F.col("budget_musd") > 0, F.col("revenue_musd") / F.col("budget_musd"))


def add_kpis(df: DataFrame) -> DataFrame:
    """Add ``profit`` and ``roi`` (break-even is an ROI of 1)."""
    return df.withColumns({"profit": profit(), "roi": roi()})
