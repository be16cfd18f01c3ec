"""Frozen defaults of the movie pipeline."""

from __future__ import annotations

from dataclasses import dataclass


# Text values that stand for "no data" in overview and tagline. Matching is
# exact: case-sensitive and untrimmed.
NULL_PLACEHOLDERS: tuple[str, ...] = (
    "No Data", "N/A", "n/a", "NA", "None", "null", "NULL", "Unknown", "",
)

# Separator used when nested name lists are flattened into one string.
LIST_SEPARATOR = "|"

# Column order of the clean catalog.
CATALOG_COLUMNS: tuple[str, ...] = (
    "id", "title", "tagline", "release_date", "genres",
    "belongs_to_collection", "original_language",
    "budget_musd", "revenue_musd",
    "production_companies", "production_countries",
    "vote_count", "vote_average", "popularity", "runtime",
    "overview", "spoken_languages", "poster_path",
    "cast", "cast_size", "director", "crew_size",
)


@dataclass(frozen=True)
class PipelineConfig:
    """Thresholds and limits shared by the cleaning job and the reports."""

    min_budget_musd: float = 10.0      # budget floor for ROI leaderboards (inclusive)
    min_vote_count: int = 10           # vote floor for rating leaderboards (inclusive)
    min_non_null: int = 10             # rows need at least this many known values
    leaderboard_size: int = 10         # rows per leaderboard
    chart_row_cap: int = 5000          # rows kept for scatter charts, lowest ids first
    max_attempts: int = 5              # HTTP attempts per key
    http_timeout_s: float = 15.0       # per-request timeout of the live fetcher


DEFAULT = PipelineConfig()
