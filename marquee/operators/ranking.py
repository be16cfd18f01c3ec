"""Ranking without funnelling a whole table or group into one task.

``Window.orderBy`` without a partition, or a window over one hot group, runs
in a single task. The helpers here range-partition the rows instead, number
them inside each range and add the sizes of earlier ranges, so every task
holds a bounded slice whatever the group sizes are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import shared_dir


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_positions(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                      position_col: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group.

    ``group_cols`` plus ``order`` must order the rows totally (no two rows
    equal on all of them); include a unique key to ensure it. Rows are
    range-partitioned on the group and order keys, so a group of any size is
    spread over many tasks; each row's position is its place inside its range
    plus the row counts of the group's earlier ranges. The ranged rows are
    checkpointed, since ranges come from a sample and a second pass over the
    input could draw them differently. Pass narrow rows and join wide columns
    back by their key.
    """
    n = _partitions(df, num_partitions)
    sort_exprs = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ranged = (df.repartitionByRange(n, *sort_exprs)
                .sortWithinPartitions(*sort_exprs)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_seq", F.monotonically_increasing_id()))
    shared_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    gkeys = [f"_g{i}" for i in range(len(group_cols))]
    stats = (ranged.groupBy("_pid", *[F.col(c).alias(k) for c, k in zip(group_cols, gkeys)])
                   .agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy(*gkeys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    cond = F.col("r._pid") == F.col("s._pid")
    for c, k in zip(group_cols, gkeys):
        cond = cond & F.col(f"r.{c}").eqNullSafe(F.col(f"s.{k}"))
    joined = ranged.alias("r").join(stats.alias("s"), cond, "inner")
    pos = (F.col("s._offset") + (F.col("r._seq") - F.col("s._first")) + F.lit(1)).cast("int")
    return joined.select(*[F.col(f"r.{c}") for c in df.columns], pos.alias(position_col))


def dense_rank_by(df: DataFrame, value_col: str, descending: bool = True,
                  partition_cols: Sequence[str] = (), rank_col: str = "rank",
                  num_partitions: int | None = None) -> DataFrame:
    """Dense rank of ``value_col`` within ``partition_cols`` (or the whole table).

    Descending ranks NULL last, ascending ranks NULL first, like plain
    ``desc()`` and ``asc()``. Distinct (group, value) pairs are ranked with
    :func:`ordered_positions` and joined back null-safely; a hot value only
    makes the join side skewed, which adaptive execution splits.
    """
    v = F.col(value_col)
    order = [v.desc_nulls_last() if descending else v.asc_nulls_first()]
    pairs = df.select(*partition_cols, value_col).distinct()
    ranked = ordered_positions(pairs, list(partition_cols), order, rank_col, num_partitions)
    cond = F.col(f"d.{value_col}").eqNullSafe(F.col(f"k.{value_col}"))
    for c in partition_cols:
        cond = cond & F.col(f"d.{c}").eqNullSafe(F.col(f"k.{c}"))
    out = df.alias("d").join(ranked.alias("k"), cond, "inner")
    return out.select(*[F.col(f"d.{c}") for c in df.columns], F.col(f"k.{rank_col}"))


def top_k(df: DataFrame, metric: str, k: int, descending: bool = True, tie_key: str = "id",
          skip_nulls: bool = False, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``metric`` then ``tie_key``, with the metric's dense rank.

    Sorting then limiting plans as a per-partition top-k plus one merge of k
    rows per task, never a full sort. The dense rank of the kept rows over
    the whole input equals their dense rank among themselves, because every
    value ranked above a kept row is itself kept.
    """
    m = F.col(metric)
    if skip_nulls:
        df = df.filter(m.isNotNull())
    metric_order = m.desc_nulls_last() if descending else m.asc_nulls_first()
    kept = df.orderBy(metric_order, F.col(tie_key).asc_nulls_last()).limit(k)
    ranked = kept.withColumn(rank_col, F.dense_rank().over(Window.orderBy(metric_order)).cast("int"))
    return ranked.orderBy(metric_order, F.col(tie_key).asc_nulls_last())


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], metric: str, k: int,
                    descending: bool = True, tie_key: str = "id", rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, with the metric's dense rank in the group.

    Filtering on ``row_number() <= k`` lets Spark insert a partial
    per-group limit before the shuffle, so a hot group sends at most k rows
    per map task.
    """
    m = F.col(metric)
    metric_order = m.desc_nulls_last() if descending else m.asc_nulls_first()
    w = Window.partitionBy(*group_cols).orderBy(metric_order, F.col(tie_key).asc_nulls_last())
    kept = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    wr = Window.partitionBy(*group_cols).orderBy(metric_order)
    return kept.withColumn(rank_col, F.dense_rank().over(wr).cast("int")).drop("_rn")
