"""Reference SQL (DuckDB dialect) stating what catalog queries return.

Each ``<name>.sql`` file is a complete query over views named like the input
tables. ``{clean_catalog}`` inside a file expands to the clean-catalog query,
so analytics statements can read the catalog as a subquery.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_DIR = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def _raw(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The complete statement for ``name`` with shared parts expanded."""
    text = _raw(name)
    if "{clean_catalog}" in text:
        text = text.replace("{clean_catalog}", "(" + _raw("clean_catalog").rstrip().rstrip(";") + ")")
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
