"""Web archives: write pages as WARC records, read them back through a merged capture index.

Tasks write compressed archives, one member per record, into a shared folder.
A payload that several pages have is stored once; the others are revisits that
refer to it. Each archive yields a run of captures sorted by URL key and time.
Spark deals the runs to ranges of keys, and the pieces of each range are merged by a
loser tree, so that the ranges one after another list every capture of every
URL in order. No range grows with the number of archives.
"""

from __future__ import annotations

import base64
import gzip
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import small, stored
from marquee.llm.hashing import batches_of, rows_of
from marquee.session import new_run_dir

#: An archive ends once it has so many bytes of payload.
ARCHIVE_BYTES = 64_000_000

#: Captures per range of the merged index.
RANGE_CAPTURES = 100_000

#: Small archives are still merged in so many ranges.
RANGES = 24

_CAPTURE = "url_key string, captured_at string, page_id long, archive string, offset long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_CAPTURES = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def url_key(url: str) -> str:
    """A key that sorts the pages of a site together: host labels from the last, then path and query."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(name: str) -> int | None:
    digits = name.strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, date: str, payload: bytes, sha1: str, first: int | None) -> bytes:
    """One WARC record; ``first`` is the page that already holds the payload, if any.

    A revisit keeps the HTTP header alone, whose length field still tells the size of the payload.
    """
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head if first is not None else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_name(page_id)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url or '', safe=';/?:@&=+$,#%!*()~[]')}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if first is not None:
        lines += [f"WARC-Refers-To: {_name(first)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(stream) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Start (in the uncompressed stream), header fields and block of every record."""
    at = 0
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record at {at}")
        fields, size = {}, len(version)
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
            size += len(line)
        block = stream.read(int(fields["content-length"]))
        if len(block) != int(fields["content-length"]) or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record at {at} is cut off")
        yield at, fields, block
        at += size + 2 + len(block) + 4


def _written(folder: str):
    """Writes archives; names are new for each attempt, and only those of finished tasks are returned."""
    def write(batches):
        store, base = fs.FileSystem.from_uri(folder)
        path, out, size = None, None, 0
        for page_id, url, date, html, sha1, first in rows_of(batches, "page_id", "url", "date", "html", "sha1", "first", at_once=64):
            if out is None:
                path, size = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(path, compression=None)
            payload = (html or "").encode("utf-8", "surrogatepass")
            out.write(gzip.compress(record(page_id, url, date, payload, sha1, first), 3))
            size += len(payload)
            if size >= ARCHIVE_BYTES:
                out.close()
                out = None
                yield pa.RecordBatch.from_arrays([pa.array([path])], names=["archive"])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], names=["archive"])

    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_bytes: int = 0, captured_at: str | None = None) -> DataFrame:
    """Write every page as a record under ``folder`` and return the archives' paths.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id is the response and the others are revisits; rows that repeat
    that id are responses too. Null pages have an empty payload. Without
    ``captured_at``, a timestamp column, all records bear the start of 2026.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    date = F.date_format(F.col(captured_at) if captured_at else F.lit(None).cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    body = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(date, F.lit("2026-01-01T00:00:00Z")).alias("date"), F.col(html_col).alias("html"), F.sha1(body).alias("sha1"))
    shared = stored(rows.filter(F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes).groupBy(F.col("sha1").alias("same")).agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    marked = rows.join(small(shared, shared.count()), F.col("sha1") == F.col("same"), "left")
    first = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return stored(marked.select("page_id", "url", "date", "html", "sha1", first.alias("first")).mapInArrow(_written(folder), "archive string"))


def _run(folder: str):
    """The captures of each archive, checked and sorted by URL key, time and id."""
    def read(batches):
        store, _ = fs.FileSystem.from_uri(folder)

        def captures(path):
            with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for at, fields, block in records(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    kind, refers = fields["warc-type"], fields.get("warc-refers-to")
                    if kind == "response" and size != len(payload):
                        raise ValueError(f"{path}: payload at {at} has {len(payload)} of {size} bytes")
                    yield (url_key(fields["warc-target-uri"]), fields["warc-date"], _number(fields["warc-record-id"]), path.rpartition("/")[2], at,
                           size, fields["warc-payload-digest"].removeprefix("sha1:"), kind, _number(refers) if refers else None)

        for (path,) in rows_of(batches, "archive", at_once=1):
            yield from batches_of(iter(sorted(captures(path), key=_order)), _CAPTURES)

    return read


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is None, capture[2] or 0


class LoserTree:
    """Merges sorted runs; each inner node remembers the loser of its match, so one path of matches finds the next winner."""

    def __init__(self, runs: list[list[tuple]], order=_order):
        self.runs, self.order, self.at = runs, order, [0] * len(runs)
        self.heads = [order(run[0]) if run else None for run in runs]
        self.losers = [-1] * len(runs)
        for run in range(len(runs)):
            self._play(run)

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x, a) <= (y, b))

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:
                self.losers[node] = run
                return
            if self._beats(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[run := self.losers[0]] is not None:
            yield self.runs[run][self.at[run]]
            self.at[run] += 1
            self.heads[run] = self.order(self.runs[run][self.at[run]]) if self.at[run] < len(self.runs[run]) else None
            self._play(run)


_MERGED = pa.schema([("range", pa.int32()), ("place", pa.int64()), *_CAPTURES])


def _merged(batches):
    """The captures of each range in order, from its pieces of the runs."""
    def rows():
        def flush():
            for place, capture in enumerate(LoserTree(list(pieces.values()))):
                yield now, place, *capture

        now, pieces = None, {}
        for number, *capture in rows_of(batches, "range", *_CAPTURES.names, at_once=5_000):
            if number != now:
                yield from flush()
                now, pieces = number, {}
            pieces.setdefault(capture[3], []).append(tuple(capture))
        yield from flush()

    yield from batches_of(rows(), _MERGED)


def capture_histories(archives: DataFrame, folder: str) -> DataFrame:
    """Every capture of the archives with ``range`` and ``place``, which order them all by URL key, time and id.

    Also returns ``url_key``, ``captured_at``, ``page_id``, ``archive``,
    ``offset``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type`` and ``refers_to``. No archives give no rows.
    """
    # Each partition of the list is read by a task. An exchange of so few bytes would end in one.
    runs = stored(archives.mapInArrow(_run(folder), _CAPTURE))
    ranges = max(RANGES, -(-runs.count() // RANGE_CAPTURES))
    keys = ["url_key", "captured_at", F.coalesce("page_id", F.lit(2**63 - 1))]
    pieces = runs.repartitionByRange(ranges, *keys).withColumn("range", F.spark_partition_id()).sortWithinPartitions("archive", *keys)
    # Spark places the borders anew whenever it runs this, so the merged index is stored.
    return stored(pieces.mapInArrow(_merged, f"range int, place long, {_CAPTURE}"))


def archive_pages(pages: DataFrame, **options) -> DataFrame:
    """Write pages to new archives in the session's shared folder and return their :func:`capture_histories`."""
    folder = new_run_dir(pages.sparkSession, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return capture_histories(write_archives(pages, folder, **options), folder)
