"""Structured Streaming jobs.

Each job reads its tables as file streams, checkpoints source progress, and
writes every micro-batch into a folder named by the batch id, replacing
that folder. A replayed micro-batch after a stop or failure therefore
rewrites the same output instead of adding to it, which gives
exactly-once results on top of Spark's at-least-once batch delivery.
"""

from __future__ import annotations

import os


def stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream source accepts for ``<tables_dir>/<name>.parquet``.

    The brace glob matches the table whether it is one file or a folder of
    files; file stream sources reject a plain file path.
    """
    return os.path.join(tables_dir, "{" + f"{name}.parquet" + "}")
