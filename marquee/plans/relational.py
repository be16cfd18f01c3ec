"""Split the nested movie records into linked tables.

==================  =====================================================================
``movies``          the clean catalog, one row per movie
``people``          one row per person id, with the name last known
``credits``         one row per cast and crew entry of a movie, in billing order
``genres``, ``companies``, ``collections``, ``countries``, ``languages``
                    one row per key, with the attributes last known
``movie_genres`` …  one row per movie and key for each of these
==================  =====================================================================

People, genres and the like are gathered from all records, not just from those
the catalog keeps, so a name that the newest record has lost is still found.
Entries without a key can't be linked. Their names remain in the text columns
of ``movies``, and credits keep them as they are.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.etl import preprocess
from marquee.session import new_run_dir
from marquee.sources.parquet_io import INTERMEDIATE_COMPRESSION, read_parquet, write_parquet_safe
from marquee.sources.tables import movie_records


class Entity(NamedTuple):
    """A table whose rows are nested in the records' ``column``, told apart by ``source_key``."""

    table: str
    column: str
    source_key: str
    key: str
    attributes: tuple[str, ...]

    @property
    def link_table(self) -> str:
        return f"movie_{self.table}"


ENTITIES = (
    Entity("genres", "genres", "id", "genre_id", ("name",)),
    Entity("companies", "production_companies", "id", "company_id", ("name", "origin_country")),
    Entity("collections", "belongs_to_collection", "id", "collection_id", ("name", "poster_path", "backdrop_path")),
    Entity("countries", "production_countries", "iso_3166_1", "country_code", ("name",)),
    Entity("languages", "spoken_languages", "iso_639_1", "language_code", ("english_name", "name")),
)

#: Every link: the table that holds it, its column, and the table where the row must be found.
LINKS = (
    ("credits", "movie_id", "movies", "id"), ("credits", "person_id", "people", "person_id"),
    *((e.link_table, "movie_id", "movies", "id") for e in ENTITIES), *((e.link_table, e.key, e.table, e.key) for e in ENTITIES),
)


class BrokenLinkError(RuntimeError):
    """A table refers to rows that another table lacks."""


def last_known(value: Column, loaded_at: Column) -> Column:
    """Aggregate: the value of the row loaded last among those that have one, ties to the first in code point order."""
    return F.min(F.when(value != "", F.struct((-F.unix_micros(loaded_at)).alias("age"), value.alias("value")))).getField("value")


def _entries(entity: Entity) -> Column:
    column = F.col(entity.column)
    return F.array(column) if entity.table == "collections" else column


def entity_rows(records: DataFrame, entity: Entity) -> DataFrame:
    """One row per key that any record names."""
    named = records.select("loaded_at", F.explode(_entries(entity)).alias("entry"))
    keyed = named.select("loaded_at", F.col("entry")[entity.source_key].alias(entity.key), *[F.col("entry")[a].alias(a) for a in entity.attributes])
    return keyed.filter(F.col(entity.key).isNotNull()).groupBy(entity.key).agg(*[last_known(F.col(a), F.col("loaded_at")).alias(a) for a in entity.attributes])


def entity_links(kept: DataFrame, entity: Entity) -> DataFrame:
    """One row per movie and key; a key that a movie lists twice counts once."""
    keys = F.array_distinct(F.transform(_entries(entity), lambda entry: entry[entity.source_key]))
    return kept.select(F.col("id").alias("movie_id"), F.explode(keys).alias(entity.key)).filter(F.col(entity.key).isNotNull())


def people_rows(records: DataFrame) -> DataFrame:
    """``person_id`` and ``person_name`` of everybody in the cast or crew of any record."""
    person = lambda entry: F.struct(entry["id"].alias("person_id"), entry["name"].alias("name"))
    listed = [F.coalesce(F.transform(F.col("credits")[kind], person), F.array().cast("array<struct<person_id:bigint,name:string>>")) for kind in ("cast", "crew")]
    named = records.select("loaded_at", F.inline(F.concat(*listed))).filter("person_id is not null")
    return named.groupBy("person_id").agg(last_known(F.col("name"), F.col("loaded_at")).alias("person_name"))


def credit_rows(kept: DataFrame, people: DataFrame) -> DataFrame:
    """One row per cast and crew entry of the kept records, under the person's one name."""
    def of(kind: str, role: str, department: Column) -> DataFrame:
        entries = kept.select(F.col("id").alias("movie_id"), F.posexplode(F.col("credits")[kind]).alias("place", "entry"))
        return entries.select("movie_id", F.lit(kind).alias("credit_type"), (F.col("place") + 1).alias("position"), F.col("entry.id").alias("person_id"),
                              F.col("entry.name").alias("own_name"), F.col("entry")[role].alias("role"), department.cast("string").alias("department"))

    credits = of("cast", "character", F.lit(None)).unionByName(of("crew", "job", F.col("entry.department")))
    columns = ["movie_id", "credit_type", "position", "person_id", "person_name", "role", "department"]
    # Entries without a person stay out of the join, where they would all meet in one task.
    known = credits.filter("person_id is not null").join(people, "person_id", "left")
    unknown = credits.filter("person_id is null").withColumn("person_name", F.col("own_name"))
    return known.select(columns).unionByName(unknown.select(columns))


def broken_links(tables: dict[str, DataFrame]) -> DataFrame:
    """``link``, ``missing`` (a key that its table lacks) and ``n_rows`` that refer to it."""
    found = None
    for table, column, target, key in LINKS:
        used = tables[table].filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("used")).agg(F.count(F.lit(1)).alias("n_rows"))
        lost = used.join(tables[target].select(F.col(key).alias("known")), F.col("used") == F.col("known"), "left_anti")
        lost = lost.select(F.lit(f"{table}.{column}").alias("link"), F.col("used").cast("string").alias("missing"), "n_rows")
        found = lost if found is None else found.unionByName(lost)
    return found


def write_relational_catalog(records: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write all tables under ``folder``, check every link, and return the tables as stored.

    Raises :class:`BrokenLinkError` if a link finds no row.
    """
    spark = records.sparkSession

    def written(name: str, df: DataFrame, compression: str = "gzip") -> DataFrame:
        path = os.path.join(folder, name)
        write_parquet_safe(df, path, compression)
        return read_parquet(spark, path)

    nested = ("credits", *(e.column for e in ENTITIES))
    packed = records.withColumn("nested", F.struct(*nested))
    kept = written("_kept", preprocess(packed, extra_columns=("nested",)), INTERMEDIATE_COMPRESSION)
    tables = {"movies": written("movies", kept.drop("nested")), "people": written("people", people_rows(records))}
    raw = kept.select("id", "nested.*")
    tables["credits"] = written("credits", credit_rows(raw, tables["people"]))
    for entity in ENTITIES:
        tables[entity.table] = written(entity.table, entity_rows(records, entity))
        tables[entity.link_table] = written(entity.link_table, entity_links(raw, entity))
    broken = broken_links(tables).limit(20).collect()
    if broken:
        raise BrokenLinkError("rows without a counterpart: " + ", ".join(f"{row.link} = {row.missing} ({row.n_rows} rows)" for row in broken))
    return tables


def build_relational_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job over ``movie_records``; returns the credits table, which links movies and people."""
    return write_relational_catalog(movie_records(spark, tables_dir), new_run_dir(spark, "relational"))["credits"]
