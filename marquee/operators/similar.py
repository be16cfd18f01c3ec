"""Recommendations: the movies that share most people, franchise and genres with each movie.

Movies are compared by the Jaccard similarity of their features, and only if
they share a person or the franchise. Two ways lead to such pairs:

* Movies that share somebody with few movies are joined on that feature.
* A busy person's movies would make too many pairs. What two movies share
  besides rare features depends only on their busy people, genres and number of
  features, so movies alike in these form a class. Classes are compared instead
  of movies, and each movie is offered the best movies of the best classes.

The second way may underrate a pair that shares rare features too, but the
first way has that pair with its true similarity, and the higher value counts.
The result is therefore exact, and no task gets all movies of a busy person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import split_items
from marquee.session import shared_dir

#: A person or franchise with more movies than this is busy.
BUSY_MOVIES = 500

#: The classes of a busy person are compared in this many tasks.
SHARES = 16


def _tagged(kind: str, items: Column) -> Column:
    known = F.filter(items, lambda x: x.isNotNull() & (x != ""))
    return F.coalesce(F.array_distinct(F.transform(known, lambda x: F.concat(F.lit(kind), x))), F.array().cast("array<string>"))


def movie_features(catalog: DataFrame) -> DataFrame:
    """``id``, ``people`` (cast, director and franchise), ``genres`` and ``size`` (number of features) per movie."""
    people = F.concat(_tagged("cast:", split_items("cast")), _tagged("director:", F.array("director")),
                      _tagged("franchise:", F.array("belongs_to_collection")))
    return catalog.select("id", people.alias("people"), F.array_sort(_tagged("genre:", split_items("genres"))).alias("genres")).withColumn(
        "size", F.size("people") + F.size("genres"))


def _busy_and_rare(movies: DataFrame, busy_movies: int) -> DataFrame:
    """The movies with ``people`` divided into ``busy`` and ``rare``."""
    credited = movies.select("id", F.explode("people").alias("feature"))
    busy = credited.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > busy_movies).select("feature")
    per_movie = credited.join(busy, "feature").groupBy("id").agg(F.array_sort(F.collect_list("feature")).alias("busy"))
    busy = F.coalesce("busy", F.array().cast("array<string>"))
    return movies.join(per_movie, "id", "left").withColumn("busy", busy).withColumn("rare", F.array_except("people", "busy")).drop("people")


def _similarity(*kinds: str) -> Column:
    """Jaccard similarity of the rows ``a`` and ``b``, from what they share in the columns ``kinds``."""
    both = sum((F.size(F.array_intersect(f"a.{kind}", f"b.{kind}")) for kind in kinds), F.lit(0))
    return both / (F.col("a.size") + F.col("b.size") - both)


def _best(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of every group; Spark limits each map task to as many before the shuffle."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", place).filter(F.col("position") <= k)


def _by_rare_features(movies: DataFrame) -> DataFrame:
    """Pairs that share a rare feature, in both directions."""
    keyed = movies.withColumn("feature", F.explode("rare"))
    # A pair that shares several rare features is kept for the first of them only.
    first = F.array_min(F.array_intersect("a.rare", "b.rare")) == F.col("a.feature")
    pairs = keyed.alias("a").join(keyed.alias("b"), (F.col("a.feature") == F.col("b.feature")) & (F.col("a.id") < F.col("b.id")) & first)
    ways = F.array(*[F.struct(F.col(f"{x}.id").alias("id"), F.col(f"{y}.id").alias("similar_id")) for x, y in ("ab", "ba")])
    return pairs.select(F.explode(ways).alias("way"), _similarity("busy", "rare", "genres").alias("similarity")).select("way.*", "similarity")


def _by_busy_features(movies: DataFrame, k: int) -> DataFrame:
    """For every movie with a busy feature, the ``k`` best movies that share one, rare features left out of account."""
    kind = ["busy", "genres", "size"]
    among = movies.filter(F.size("busy") > 0).select("id", *kind)
    # One more than asked for, since a movie may find itself.
    members = _best(among, kind, [F.col("id")], k + 1).groupBy(*kind).agg(F.array_sort(F.collect_list("id")).alias("ids"))
    members = members.withColumn("class", F.col("ids")[0])
    keyed = members.withColumn("feature", F.explode("busy"))
    share = F.pmod(F.xxhash64("class"), F.lit(SHARES))
    asking = keyed.drop("ids").withColumn("share", share.cast("int"))
    asked = keyed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    first = F.array_min(F.array_intersect("a.busy", "b.busy")) == F.col("a.feature")
    pairs = asking.alias("a").join(asked.alias("b"), (F.col("a.feature") == F.col("b.feature")) & (F.col("a.share") == F.col("b.share")) & first)
    scored = pairs.select(F.col("a.class").alias("class"), "b.ids", F.col("b.class").alias("first_id"), _similarity("busy", "genres").alias("similarity"))
    classes = _best(scored, ["class"], [F.col("similarity").desc(), F.col("first_id")], k + 1)
    offered = _best(classes.select("class", "similarity", F.explode("ids").alias("similar_id")), ["class"], [F.col("similarity").desc(), F.col("similar_id")], k + 1)
    offers = offered.groupBy("class").agg(F.collect_list(F.struct("similar_id", "similarity")).alias("offers"))
    found = among.join(members.join(offers, "class").select(*kind, "offers"), kind)
    return found.select("id", F.explode("offers").alias("offer")).select("id", "offer.*").filter("id <> similar_id")


def most_similar(catalog: DataFrame, k: int = 10, busy_movies: int = BUSY_MOVIES) -> DataFrame:
    """``id``, ``position`` (from 1), ``similar_id`` and ``similarity`` of every movie's ``k`` most similar others.

    Features are the items of ``genres`` and ``cast``, the director and the
    franchise, compared exactly and within their kind. Ties go to the smaller
    id. Movies that share nobody and no franchise with another have no row.
    ``busy_movies`` only chooses the way a pair is found.
    """
    shared_dir(catalog.sparkSession)
    movies = _busy_and_rare(movie_features(catalog).checkpoint(), busy_movies).checkpoint()
    order = [F.col("similarity").desc(), F.col("similar_id")]
    rare = _best(_by_rare_features(movies), ["id"], order, k).drop("position")
    found = rare.unionByName(_by_busy_features(movies, k)).groupBy("id", "similar_id").agg(F.max("similarity").alias("similarity"))
    return _best(found, ["id"], order, k).select("id", F.col("position").cast("int").alias("position"), "similar_id", "similarity")
