"""Declared schemas of the tables the pipeline reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Nested element types of the raw movie record.
COMPANY = "struct<id:bigint,name:string,origin_country:string>"
COUNTRY = "struct<iso_3166_1:string,name:string>"
LANGUAGE = "struct<english_name:string,iso_639_1:string,name:string>"
COLLECTION = "struct<id:bigint,name:string,poster_path:string,backdrop_path:string>"
GENRE = "struct<id:bigint,name:string>"
CAST_MEMBER = "struct<id:bigint,name:string,character:string>"
CREW_MEMBER = "struct<id:bigint,name:string,job:string,department:string>"
CREDITS = f"struct<cast:array<{CAST_MEMBER}>,crew:array<{CREW_MEMBER}>>"

# The 20 raw columns, in the raw table's order, as (name, DDL type).
RAW_FIELDS: tuple[tuple[str, str], ...] = (
    ("id", "bigint"),
    ("revenue", "bigint"),
    ("budget", "bigint"),
    ("popularity", "float"),
    ("runtime", "bigint"),
    ("title", "string"),
    ("vote_count", "bigint"),
    ("release_date", "string"),
    ("vote_average", "float"),
    ("tagline", "string"),
    ("overview", "string"),
    ("poster_path", "string"),
    ("original_language", "string"),
    ("status", "string"),
    ("production_companies", f"array<{COMPANY}>"),
    ("production_countries", f"array<{COUNTRY}>"),
    ("spoken_languages", f"array<{LANGUAGE}>"),
    ("belongs_to_collection", COLLECTION),
    ("genres", f"array<{GENRE}>"),
    ("credits", CREDITS),
)
RAW_COLUMNS: tuple[str, ...] = tuple(n for n, _ in RAW_FIELDS)


def ddl(fields) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in fields)


RAW_DDL = ddl(RAW_FIELDS)
MOVIE_RECORDS_DDL = ddl(RAW_FIELDS + (("loaded_at", "timestamp"),))

FETCH_REQUESTS_DDL = "request_id bigint, run_id bigint, movie_id bigint, requested_at timestamp"
RESPONSES_DDL = (
    "response_id bigint, request_id bigint, movie_id bigint, attempt int, http_status int, "
    "retry_after string, fetched_at timestamp, landed_at timestamp, body string"
)
SAVED_SEARCHES_DDL = (
    "search_id bigint, label string, all_genres array<string>, cast_name string, "
    "director string, sort_column string, sort_descending boolean"
)

TABLE_DDL: dict[str, str] = {
    "movie_records": MOVIE_RECORDS_DDL,
    "fetch_requests": FETCH_REQUESTS_DDL,
    "movie_responses": RESPONSES_DDL,
    "credit_responses": RESPONSES_DDL,
    "saved_searches": SAVED_SEARCHES_DDL,
}

CLEAN_FIELDS: tuple[tuple[str, str], ...] = (
    ("id", "int"),
    ("title", "string"),
    ("tagline", "string"),
    ("release_date", "date"),
    ("genres", "string"),
    ("belongs_to_collection", "string"),
    ("original_language", "string"),
    ("budget_musd", "double"),
    ("revenue_musd", "double"),
    ("production_companies", "string"),
    ("production_countries", f"array<{COUNTRY}>"),
    ("vote_count", "bigint"),
    ("vote_average", "float"),
    ("popularity", "double"),
    ("runtime", "bigint"),
    ("overview", "string"),
    ("spoken_languages", "string"),
    ("poster_path", "string"),
    ("cast", "string"),
    ("cast_size", "int"),
    ("director", "string"),
    ("crew_size", "int"),
)
CLEAN_DDL = ddl(CLEAN_FIELDS)


def struct_type(ddl_text: str) -> T.StructType:
    return T._parse_datatype_string(ddl_text)
