"""Texts that are one or two typing mistakes apart, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are found by a third of them that has no mistake; shorter ones by what is left after deletions.
LONG = 64


def _shortened(text: Column) -> Column:
    """Every text that one deletion makes of ``text``."""
    without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), without)).otherwise(F.array().cast("array<string>"))


def _deletion_keys(text: Column) -> Column:
    """Whatever at most two deletions make of a text; two texts within two mistakes have one in common."""
    once = _shortened(text)
    return F.concat(F.array(text), once, F.flatten(F.transform(once, _shortened)))


def _third_keys(text: Column) -> Column:
    """The thirds of a text, and what could be a third of a text within two mistakes.

    Two mistakes spare one of three parts, which they move by at most two
    places. Keys name the other text's length and the part's number.
    """
    def third(length: Column, i: int, shift: int) -> Column:
        start, end = F.floor(length * i / 3).cast("int"), F.floor(length * (i + 1) / 3).cast("int")
        return F.concat_ws(":", length.cast("string"), F.lit(str(i)), F.substring(text, start + 1 + shift, end - start))

    return F.array(*[third(F.length(text) + more, i, shift) for more in range(-2, 3) for i in range(3) for shift in range(-2, 3)])


def within_two_mistakes(texts: DataFrame, column: str) -> DataFrame:
    """``a``, ``b`` and ``mistakes`` for each pair of different texts that 1 or 2 mistakes turn into each other.

    A mistake is one character inserted, deleted or replaced. ``a`` comes first
    in code point order. NULL texts match nothing. Pairs only meet where they
    share a key, and few keys are shared by texts that differ more.

    A text has hundreds of keys, which Spark's size estimates don't count. Both
    sides of the join are therefore always shuffled, never sent whole to every
    machine.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.col("a")
    keys = F.concat(F.when(F.length(text) <= LONG, _deletion_keys(text)).otherwise(F.array().cast("array<string>")),
                    F.when(F.length(text) > LONG - 2, _third_keys(text)).otherwise(F.array().cast("array<string>")))
    hashed = F.array_distinct(F.transform(keys, lambda key: F.xxhash64(key)))
    different = texts.select(F.col(column).alias("a")).filter("a is not null").distinct().repartition(parts, F.xxhash64("a"))
    keyed = different.select("a", F.explode(hashed).alias("key"))
    pairs = keyed.alias("one").hint("merge").join(keyed.alias("other"), F.col("one.key") == F.col("other.key")).filter("one.a < other.a")
    pairs = pairs.select("one.a", F.col("other.a").alias("b"), F.levenshtein("one.a", "other.a", 2).alias("mistakes"))
    return pairs.filter("mistakes > 0").distinct()


def similar_titles(titles: DataFrame) -> DataFrame:
    """``title``, ``similar_title``, ``mistakes``, ``n_movies`` and ``n_similar_movies`` of titles that may be misspelled.

    ``titles`` has one row per movie with its ``title`` in comparable form.
    """
    counts = titles.filter("title is not null").groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    pairs = within_two_mistakes(counts, "title")
    found = pairs.join(counts.select(F.col("title").alias("a"), F.col("n").alias("n_movies")), "a")
    found = found.join(counts.select(F.col("title").alias("b"), F.col("n").alias("n_similar_movies")), "b")
    return found.select(F.col("a").alias("title"), F.col("b").alias("similar_title"), "mistakes", "n_movies", "n_similar_movies")
