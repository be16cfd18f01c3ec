"""Named queries over the movie catalog.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame. The clean catalog is derived from ``movie_records``
with :func:`marquee.plans.etl.preprocess`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import CATALOG_COLUMNS, DEFAULT
from marquee.functions.columns import split_items
from marquee.operators import chart_data, clean, nested, ranking, search, summaries
from marquee.operators.changes import table_changes
from marquee.operators.metrics import add_kpis
from marquee.plans.etl import preprocess, preprocess_audit as _audit
from marquee.schemas import RAW_COLUMNS
from marquee.sources.tables import movie_records, saved_searches


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 22-column clean catalog."""
    return preprocess(movie_records(spark, tables_dir))


def catalog_changes(spark: SparkSession, tables_dir: str, since: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """What the records loaded from ``since`` on added to, removed from or changed in the catalog."""
    records = movie_records(spark, tables_dir)
    earlier = records.filter(F.col("loaded_at") < F.to_timestamp(F.lit(since)))
    return table_changes(preprocess(earlier), preprocess(records))


# ---------------------------------------------------------------- raw stages

def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_records(spark, tables_dir)


def placeholders_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean.placeholders_to_null(_keyed(spark, tables_dir))
    return df.select("id", "loaded_at", "overview", "tagline")


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.dedupe_latest(_keyed(spark, tables_dir), ["id"], ["loaded_at"])


def require_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.require_keys(_keyed(spark, tables_dir))


def filter_released(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.filter_released(_keyed(spark, tables_dir))


def drop_sparse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_sparse_rows(_keyed(spark, tables_dir), DEFAULT.min_non_null, RAW_COLUMNS)


def select_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.select_ordered(_keyed(spark, tables_dir), CATALOG_COLUMNS)


def cast_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean.cast_numeric(_keyed(spark, tables_dir), "int")
    return df.select("loaded_at", F.col("id").alias("id_int"), "budget", "revenue", "popularity")


def parse_release_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.parse_release_date(_keyed(spark, tables_dir)).select("id", "loaded_at", "release_date")


def zero_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.zero_to_null(_keyed(spark, tables_dir)).select("id", "loaded_at", "budget", "revenue", "runtime")


def scale_to_millions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.scale_to_millions(_keyed(spark, tables_dir)).select("id", "loaded_at", "budget_musd",
                                                                       "revenue_musd")


def mask_unvoted_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.mask_unvoted_rating(_keyed(spark, tables_dir)).select("id", "loaded_at", "vote_average")


def extract_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.extract_collection(_keyed(spark, tables_dir)).select("id", "loaded_at", "belongs_to_collection")


def flatten_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = nested.flatten_names(_keyed(spark, tables_dir), "genres")
    df = nested.flatten_names(df, "production_companies")
    return df.select("id", "loaded_at", "genres", "production_companies")


def flatten_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.flatten_languages(_keyed(spark, tables_dir)).select("id", "loaded_at", "spoken_languages")


def extract_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.extract_cast(_keyed(spark, tables_dir)).select("id", "loaded_at", "cast", "cast_size")


def extract_crew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nested.extract_crew(_keyed(spark, tables_dir)).select("id", "loaded_at", "crew_size", "director")


# ------------------------------------------------------------------ cleaning

def preprocess_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_catalog(spark, tables_dir)


def preprocess_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit(movie_records(spark, tables_dir))


def multi_director_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies whose raw crew credits two or more directors."""
    df = preprocess(movie_records(spark, tables_dir), extra_columns=("credits",))
    dirs = nested.directors("credits")
    names = F.filter(F.transform(dirs, lambda m: m.getField("name")), lambda n: n.isNotNull())
    out = df.select("id", "title", "director", names.alias("directors"),
                    F.array_size(dirs).cast("int").alias("n_directors"))
    return out.filter(F.col("n_directors") >= 2)


# ------------------------------------------------------------- metrics, rank

def profit_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_kpis(clean_catalog(spark, tables_dir)).select("id", "budget_musd", "revenue_musd", "profit", "roi")


def dense_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean_catalog(spark, tables_dir).select("id", "revenue_musd")
    return ranking.dense_rank_by(df, "revenue_musd", descending=True)


def dense_rank_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean_catalog(spark, tables_dir).select("id", "original_language", "popularity")
    return ranking.dense_rank_by(df, "popularity", descending=True, partition_cols=["original_language"])


# name, metric, descending, filter, skip NULL metrics
BOARDS: tuple[tuple[str, str, bool, str | None, bool], ...] = (
    ("highest_revenue", "revenue_musd", True, None, False),
    ("highest_budget", "budget_musd", True, None, False),
    ("highest_profit", "profit", True, None, False),
    ("lowest_profit", "profit", False, None, False),
    ("highest_roi", "roi", True, "budget", False),
    ("lowest_roi", "roi", False, "budget", False),
    ("most_voted", "vote_count", True, None, False),
    ("highest_rated", "vote_average", True, "votes", False),
    ("lowest_rated", "vote_average", False, "votes", False),
    ("most_popular", "popularity", True, None, False),
    ("lowest_profit_skip_nulls", "profit", False, None, True),
    ("lowest_roi_skip_nulls", "roi", False, "budget", True),
)
_BOARD = {b[0]: b for b in BOARDS}
REPORT_BOARDS = tuple(b[0] for b in BOARDS[:10])


def board(df_kpis: DataFrame, name: str, k: int = DEFAULT.leaderboard_size) -> DataFrame:
    """One leaderboard over a catalog that already has profit and roi."""
    _, metric, desc, flt, skip = _BOARD[name]
    if flt == "budget":
        df_kpis = df_kpis.filter(F.col("budget_musd") >= F.lit(DEFAULT.min_budget_musd))
    elif flt == "votes":
        df_kpis = df_kpis.filter(F.col("vote_count") >= F.lit(DEFAULT.min_vote_count))
    top = ranking.top_k(df_kpis.select("id", "title", "genres", metric), metric, k, desc, skip_nulls=skip)
    return top.select("title", "genres", metric, "rank")


def _board_query(name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return board(add_kpis(clean_catalog(spark, tables_dir)), name)
    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} leaderboard."
    return run


highest_revenue = _board_query("highest_revenue")
highest_budget = _board_query("highest_budget")
highest_profit = _board_query("highest_profit")
lowest_profit = _board_query("lowest_profit")
lowest_profit_skip_nulls = _board_query("lowest_profit_skip_nulls")
highest_roi = _board_query("highest_roi")
lowest_roi = _board_query("lowest_roi")
lowest_roi_skip_nulls = _board_query("lowest_roi_skip_nulls")
most_voted = _board_query("most_voted")
highest_rated = _board_query("highest_rated")
lowest_rated = _board_query("lowest_rated")
most_popular = _board_query("most_popular")


def _board_filter(flt: str | None):
    if flt == "budget":
        return F.col("budget_musd") >= F.lit(DEFAULT.min_budget_musd)
    if flt == "votes":
        return F.col("vote_count") >= F.lit(DEFAULT.min_vote_count)
    return F.lit(True)


def board_table(kpis: DataFrame, names=REPORT_BOARDS, k: int = DEFAULT.leaderboard_size) -> DataFrame:
    """Several leaderboards as one table (board, title, genres, value, rank), in one pass.

    Every catalog row becomes one entry per board whose filter it passes.
    Each entry carries a sort key that orders its board ascending: NULL
    placement first (last on descending boards, first on ascending ones),
    then the value, negated on descending boards. A per-board top-k then
    keeps ``k`` rows per board, with Spark's partial per-group limit before
    the shuffle, so the catalog is scanned once, not once per board.
    """
    entries = []
    for name in names:
        _, metric, desc, flt, _ = _BOARD[name]
        v = F.col(metric).cast("double")
        if desc:
            key = F.struct(v.isNull().cast("int").alias("n"), (-v).alias("k"))
        else:
            key = F.struct(v.isNotNull().cast("int").alias("n"), v.alias("k"))
        entries.append(F.when(_board_filter(flt), F.struct(F.lit(name).alias("board"), v.alias("value"),
                                                          key.alias("sort_key"))))
    rows = kpis.select("id", "title", "genres",
                       F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_e"))
    rows = rows.select("id", "title", "genres", "_e.board", "_e.value", "_e.sort_key")
    top = ranking.top_k_per_group(rows, ["board"], "sort_key", k, descending=False)
    return top.select("board", "title", "genres", "value", "rank")


def leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten report leaderboards as one table, computed in one pass over the catalog."""
    return board_table(add_kpis(clean_catalog(spark, tables_dir)))


def genre_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean_catalog(spark, tables_dir).select(
        F.explode(F.array_distinct(split_items("genres"))).alias("genre"), "id", "title", "revenue_musd")
    top = ranking.top_k_per_group(df, ["genre"], "revenue_musd", DEFAULT.leaderboard_size)
    return top.select("genre", "id", "title", "revenue_musd", "rank")


def yearly_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = clean_catalog(spark, tables_dir).select(
        F.year("release_date").cast("int").alias("year"), "id", "title", "revenue_musd")
    top = ranking.top_k_per_group(df, ["year"], "revenue_musd", DEFAULT.leaderboard_size)
    return top.select("year", "id", "title", "revenue_musd", "rank")


# ------------------------------------------------------------------ searches

def search_genres_and_cast(spark: SparkSession, tables_dir: str,
                           genres: tuple[str, ...] = ("Science Fiction", "Action"),
                           cast_name: str = "Rex Calloway") -> DataFrame:
    return search.search_genres_and_cast(clean_catalog(spark, tables_dir), genres, cast_name)


def search_cast_and_director(spark: SparkSession, tables_dir: str, cast_name: str = "Ines Marlowe",
                             director: str = "Viktor Anselm") -> DataFrame:
    return search.search_cast_and_director(clean_catalog(spark, tables_dir), cast_name, director)


def search_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored search with its matches, in each search's own order."""
    searches = saved_searches(spark, tables_dir)
    # One small bounded read: the sort columns in use, at most the 22 catalog columns.
    sort_cols = sorted(r[0] for r in searches.select("sort_column").distinct().limit(len(CATALOG_COLUMNS) + 1)
                       .collect())
    return search.run_saved_searches(clean_catalog(spark, tables_dir), searches, sort_cols)


# ---------------------------------------------------------------- summaries

def franchise_vs_standalone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.franchise_vs_standalone(clean_catalog(spark, tables_dir))


def franchise_vs_standalone_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.franchise_vs_standalone_exact(clean_catalog(spark, tables_dir))


def top_franchises(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.top_franchises(clean_catalog(spark, tables_dir))


def top_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.top_directors(clean_catalog(spark, tables_dir))


def yearly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.yearly_trends(clean_catalog(spark, tables_dir))


def franchise_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.franchise_type_summary(clean_catalog(spark, tables_dir))


def top_cast_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.top_cast_members(clean_catalog(spark, tables_dir))


def genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.genre_summary(clean_catalog(spark, tables_dir))


def language_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies, revenue and rating by original language."""
    return summaries.language_summary(clean_catalog(spark, tables_dir))


def director_genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The director summary broken down by genre item."""
    return summaries.director_genre_summary(clean_catalog(spark, tables_dir))


def genre_year_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly box-office trend split by genre item."""
    return summaries.genre_year_trends(clean_catalog(spark, tables_dir))


def collection_release_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many years each franchise spans and how far apart its movies came out."""
    return summaries.collection_release_span(clean_catalog(spark, tables_dir))


# --------------------------------------------------------------- chart data

def complete_case_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_data.complete_case_extract(clean_catalog(spark, tables_dir), ["budget_musd", "revenue_musd"],
                                            DEFAULT.chart_row_cap)


def revenue_vs_budget_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_data.revenue_vs_budget_points(clean_catalog(spark, tables_dir), DEFAULT.chart_row_cap)


def popularity_vs_rating_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_data.popularity_vs_rating_points(clean_catalog(spark, tables_dir), DEFAULT.chart_row_cap)


def roi_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_data.roi_by_genre(clean_catalog(spark, tables_dir))


def roi_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_data.roi_box_stats(clean_catalog(spark, tables_dir))


def roi_box_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_data.roi_box_stats_approx(clean_catalog(spark, tables_dir))


def roi_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_data.roi_outliers(clean_catalog(spark, tables_dir))
