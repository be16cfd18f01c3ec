"""Compare two builds of a table that has one row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Rows added, removed or changed between ``old`` and ``new``, with the columns that differ.

    Null equals null, also inside lists and structs, and NaN equals NaN.
    ``changed_columns`` follows the column order of ``new`` and is empty for
    added and removed rows. Equal rows are left out.
    """
    columns = [c for c in new.columns if c != key]
    before = old.select(key, F.struct(*columns).alias("_old"))
    after = new.select(key, F.struct(*columns).alias("_new"))
    differs = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    found = F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    compared = before.join(after, key, "full").select(key, change.alias("change"), found.alias("changed_columns"))
    return compared.filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))
