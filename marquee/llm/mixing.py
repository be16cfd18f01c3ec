"""Mix sources of documents to target weights, measured in words.

Each source gets a word budget. Its documents are put in random order by a
hash, and the mix takes them from the front until the budget is spent to the
word, starting over when a source is shorter than its budget. The order is
never materialised: word counts are summed by hash range, a running total
finds the one range in which the budget ends, and only that range is sorted.
A source of any size is thus cut without passing through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import fresh, small, stored, word_count, words_of

#: Hash ranges per source; the one that holds the cut is sorted by a single task.
RANGE_BITS = 12


def order_key(seed: int, id_col: str, text_col: str) -> Column:
    """The random place of a document in its source, the same in every run."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def budgets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``source_size`` and ``weight``: the words each source gives.

    The targets add up to ``share`` of all words and are in proportion to the
    weights, but none exceeds ``most`` times its source. What those lose goes
    to the others by weight, until none is above. A source is at its limit
    exactly if the level at which it gets there is reached with all sources
    that get there earlier full.
    """
    everything = Window.partitionBy()
    full = F.col("source_size") * F.lit(float(most))
    rows = sizes.withColumns({"_full": full, "_level": full / F.col("weight")})
    earlier = Window.orderBy("_level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.orderBy(F.col("_level").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    goal = F.sum("source_size").over(everything) * F.lit(float(share))
    rows = rows.withColumn("_goal", goal).withColumn(
        "_capped", F.sum("_full").over(earlier) + F.col("_level") * (F.sum("weight").over(later) - F.sum("weight").over(Window.partitionBy("_level"))) <= F.col("_goal"))
    spent = F.sum(F.when(F.col("_capped"), F.col("_full")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("_capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("_capped"), F.col("_full")).otherwise((F.col("_goal") - spent) * F.col("weight") / open_weight)
    return rows.withColumn("target", target).drop("_full", "_level", "_goal", "_capped")


def repeating_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Weigh sources by code point order, nulls last, with ``weights`` over and over."""
    place = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    return sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with what the mix takes of each.

    Adds ``size`` (words), ``source_size``, ``target`` (the source's budget),
    ``copies`` (how often the whole document is taken) and ``part`` (how many
    leading words are taken once more); columns of these names are replaced.
    Only where a budget ends is ``part`` above zero. Null sources form one
    source. Null and empty texts have size 0 and are never taken. Rows that
    repeat id and text share a cut evenly. A table without rows gives none.
    """
    key, bucket = order_key(seed, id_col, text_col), F.shiftrightunsigned("_key", 64 - RANGE_BITS)
    sized = stored(docs.select(F.col(source_col).alias("source"), key.alias("_key"), word_count(F.col(text_col)).alias("size")))
    ranges = stored(sized.groupBy("source", bucket.alias("_range")).agg(F.sum("size").alias("_words")))
    sizes = budgets(repeating_weights(ranges.groupBy("source").agg(F.sum("_words").alias("source_size")), weights), share, most)
    budget, size = F.round("target").cast("long"), F.col("source_size")
    recipe = sizes.select("source", "source_size", "target",
                          F.when(size > 0, F.floor(budget / size)).otherwise(0).cast("int").alias("copies"),
                          F.when(size > 0, F.pmod(budget, size)).otherwise(0).alias("_rest"))
    # The range in which each source's rest ends, and the words before it.
    so_far = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_words").over(so_far), F.lit(0))
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    ends = (ranges.withColumn("_before", before).alias("a").join(recipe.alias("b"), same("a", "b"))
                  .filter("_before <= _rest and _rest < _before + _words")
                  .select("a.source", "_range", (F.col("_rest") - F.col("_before")).alias("_left")))
    # Within that range, the document in which it ends; equal keys are equal rows.
    tied = (sized.withColumn("_range", bucket).alias("a").join(ends.alias("b"), same("a", "b") & (F.col("a._range") == F.col("b._range")))
                 .groupBy("a.source", "_key", "_left").agg(F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_rows")))
    running = F.coalesce(F.sum("_words").over(Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = (tied.withColumn("_before", running).filter("_before <= _left and _left < _before + _words")
                .select("source", F.col("_key").alias("_cut"), F.floor((F.col("_left") - F.col("_before")) / F.col("_rows")).alias("_cut_words")))
    recipe = stored(recipe.alias("a").join(cuts.alias("b"), same("a", "b"), "left").select("a.*", "_cut", "_cut_words"))
    at = fresh(docs, "_recipe")
    of = fresh(docs, f"{at}_source")
    plan = recipe.select(F.col("source").alias(of), F.struct("*").alias(at))
    unsigned = lambda c: c.bitwiseXOR(F.lit(-(2 ** 63)))
    own, cut = key, F.col(at)["_cut"]
    size = word_count(F.col(text_col))
    part = F.when(unsigned(own) < unsigned(cut), size).when(own == cut, F.col(at)["_cut_words"]).otherwise(0)
    joined = docs.join(small(plan, recipe.count()), F.col(source_col).eqNullSafe(F.col(of)))
    added = {"size": size, "part": part.cast("long"), "source_size": F.col(at)["source_size"], "target": F.col(at)["target"], "copies": F.col(at)["copies"]}
    return joined.withColumns(added).drop(at, of)


def taken_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns only.

    The document in which a source's budget ends appears once more with its
    leading words; ``n_chars``, if there, then counts what is left.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    whole = F.col("copies") + F.when(F.col("part") == F.col("size"), 1).otherwise(0)
    cut = F.when((F.col("part") > 0) & (F.col("part") < F.col("size")), 1).otherwise(0)
    times = F.concat(F.array_repeat(F.lit(False), whole), F.array_repeat(F.lit(True), cut))
    taken = mix(rows, **options).filter("size > 0").select("row", "part", F.explode(times).alias("cut"))
    text = F.col("row")[text_col]
    short = F.array_join(F.slice(words_of(text), 1, F.col("part").cast("int")), " ")
    changed = {text_col: F.when(F.col("cut"), short).otherwise(text)}
    if "n_chars" in docs.columns:
        n_chars = F.col("row")["n_chars"]
        changed["n_chars"] = F.when(F.col("cut"), F.length(short).cast(docs.schema["n_chars"].dataType)).otherwise(n_chars)
    return taken.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
