"""How central people are in the network of shared movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir

#: Steps between two looks at how much the values still change, and the most steps ever taken.
STEPS, MOST_STEPS = 4, 120


def influence(credits: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """``name`` and ``influence`` of everybody; the influences are above 0 and add up to 1.

    ``credits`` has one row per movie ``id`` and ``name``. Everybody starts with
    an equal share and passes the part ``damping`` of their influence on to
    those they made movies with, in proportion to the number of shared movies;
    the rest, and that of people without partners, goes to all alike.

    Pairs of people are never formed. What somebody receives is the sum over
    their movies of what everyone in it gives there, less what they give
    themselves, so a step costs two aggregations of the credits however large
    a cast is. Each step also uses the one before it (Chebyshev iteration),
    which halves the number of steps. It ends when no value changes by more
    than ``tolerance`` of itself.
    """
    shared_dir(credits.sparkSession)
    casts = credits.groupBy("id").agg(F.count(F.lit(1)).alias("people"))
    links = credits.join(casts, "id").checkpoint()
    people = links.groupBy("name").agg(F.sum(F.col("people") - 1).alias("ties"), F.count_if(F.col("people") > 1).alias("movies")).checkpoint()
    n, alone = people.agg(F.count(F.lit(1)), F.count_if(F.col("ties") == 0)).first()
    if not n:
        return people.select("name", F.lit(0.0).alias("influence"))
    # People without partners hold equal shares of what goes to all, so their part can be told in advance.
    base = (1 - damping) / n / (1 - damping * alone / n)
    links = links.filter("people > 1").select("id", "name")
    state = people.filter("ties > 0").select("name", "ties", "movies", F.lit(1 / n).alias("now"), F.lit(1 / n).alias("before"))
    weight = 1.0
    for step in range(1, MOST_STEPS + 1):
        given = links.join(state.select("name", (F.col("now") / F.col("ties")).alias("gives")), "name")
        by_movie = given.groupBy("id").agg(F.sum("gives").alias("gives"))
        received = links.join(by_movie, "id").groupBy("name").agg(F.sum("gives").alias("receives"))
        plain = F.lit(base) + damping * (F.col("receives") - F.col("movies") * F.col("now") / F.col("ties"))
        following = F.lit(weight) * (plain - F.col("before")) + F.col("before")
        # Stored at every step, since each step reads the one before it twice.
        state = state.join(received, "name").select("name", "ties", "movies", following.alias("now"), F.col("now").alias("before")).checkpoint()
        weight = 1 / (1 - damping**2 / 2) if step == 1 else 1 / (1 - damping**2 * weight / 4)
        if step % STEPS == 0:
            change = state.agg(F.max(F.abs(F.col("now") - F.col("before")) / F.abs("now"))).first()[0]
            if change is None or change < tolerance:
                break
    return state.select("name", F.col("now").alias("influence")).union(people.filter("ties = 0").select("name", F.lit(base)))
