"""The cleaning job: raw nested movie records to the 22-column catalog.

Stage order matters and follows the catalog's definition: flatten and type
every record, keep the latest record per (32-bit) id, then drop records
without id or title, keep released movies, and drop sparse records. The row
rules are evaluated on every record before the deduplication; only the
surviving record's verdict counts, which is the same as filtering after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.config import CATALOG_COLUMNS, DEFAULT, PipelineConfig
from marquee.operators import clean, nested

# Values counted by the sparse-row rule, taken after cleaning and before the
# final projection, so raw lists and money columns count as well.
SPARSE_RULE_COLUMNS: tuple[str, ...] = (
    "id", "revenue", "budget", "popularity", "runtime", "title", "vote_count",
    "release_date", "vote_average", "tagline", "overview", "poster_path",
    "original_language", "production_countries", "credits",
    "genres_raw", "production_companies_raw",
    "belongs_to_collection", "spoken_languages", "genres", "production_companies",
    "cast", "cast_size", "director", "crew_size", "budget_musd", "revenue_musd",
)


def derive_columns(raw: DataFrame, id_type: str = "int") -> DataFrame:
    """Flatten, type and clean every record; no row is dropped."""
    df = raw.withColumnsRenamed({"genres": "genres_raw", "production_companies": "production_companies_raw"})
    df = nested.flatten_names(df, "genres_raw", "genres")
    df = nested.flatten_names(df, "production_companies_raw", "production_companies")
    df = nested.extract_collection(df)
    df = nested.flatten_languages(df)
    df = nested.extract_cast(df)
    df = nested.extract_crew(df)
    df = clean.cast_numeric(df, id_type)
    df = clean.parse_release_date(df)
    df = clean.zero_to_null(df)
    df = clean.scale_to_millions(df)
    df = clean.mask_unvoted_rating(df)
    df = clean.placeholders_to_null(df)
    return df


def row_rule_flags(derived: DataFrame, config: PipelineConfig = DEFAULT) -> DataFrame:
    """Add the three row-rule verdicts as boolean columns."""
    counted = clean.non_null_count(SPARSE_RULE_COLUMNS, derived)
    return derived.withColumns({
        "_keys_ok": F.col("id").isNotNull() & F.col("title").isNotNull(),
        "_released": F.coalesce(F.col("status") == F.lit("Released"), F.lit(False)),
        "_dense": counted >= F.lit(config.min_non_null),
    })


def rule_verdicts(raw: DataFrame, id_type: str = "int", config: PipelineConfig = DEFAULT) -> DataFrame:
    """Every raw record flattened, typed and cleaned, with its row-rule verdict ``_ok``.

    The verdict is a pure function of the record, so computing it before
    deduplication gives the same result as after, and lets the shuffle
    carry one boolean instead of the columns the rules read.
    """
    flagged = row_rule_flags(derive_columns(raw, id_type), config)
    return flagged.withColumn("_ok", F.col("_keys_ok") & F.col("_released") & F.col("_dense"))


def preprocess(raw: DataFrame, order_by: Sequence[str] = ("loaded_at",), id_type: str = "int",
               config: PipelineConfig = DEFAULT, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Raw records to the clean catalog, one row per surviving id.

    Per (typed) id the record with the largest ``order_by`` survives, and it
    is kept when it passes the row rules (id and title present, released,
    enough known values). ``extra_columns`` carries further columns of the
    surviving record, such as the raw ``credits``, after the 22 catalog
    columns.
    """
    rows = rule_verdicts(raw, id_type, config)
    values = [c for c in CATALOG_COLUMNS if c != "id"] + list(extra_columns) + ["_ok"]
    latest = clean.latest_values(rows, ["id"], order_by, values)
    return latest.filter(F.col("_ok")).select(*CATALOG_COLUMNS, *extra_columns)


def preprocess_audit(raw: DataFrame, order_by: Sequence[str] = ("loaded_at",), id_type: str = "int",
                     config: PipelineConfig = DEFAULT) -> DataFrame:
    """One row of counts after each cleaning stage, from a single pass."""
    rows = row_rule_flags(derive_columns(raw, id_type), config)
    verdict = F.struct("_keys_ok", "_released", "_dense")
    order = F.struct(*[F.col(c) for c in order_by])
    per_id = rows.groupBy("id").agg(F.max_by(verdict, order).alias("_v"), F.count(F.lit(1)).alias("_n_raw"))
    keys_ok = F.col("_v._keys_ok")
    released = keys_ok & F.col("_v._released")
    return per_id.agg(
        F.coalesce(F.sum("_n_raw"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("after_dedupe"),
        F.count_if(keys_ok).alias("after_require_keys"),
        F.count_if(released).alias("after_released"),
        F.count_if(released & F.col("_v._dense")).alias("clean_rows"),
    )
