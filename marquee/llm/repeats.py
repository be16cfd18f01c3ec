"""Remove passages that an earlier document already has, word for word.

A passage counts if it has at least ``length`` words. Looking for all such
passages by their own hashes would send every position of the corpus with its
place. Instead each document is cut into blocks of half that length, which are
indexed; wherever a passage starts, it spans at least one whole block. The
hashes of every rolling window of block length are held against that index.
Only around hits are full-length windows compared, which extends each hit to
the whole repeat, and the document with the smallest id keeps its words.

Hashes cross the network packed: one row has all hashes that one group of
texts sends to one part of the index, as arrays of numbers. Each part is read
as a stream, index first, so a passage found in very many documents takes one
entry of memory. What is found goes straight to the bundle of the document
that asked, where it meets the compressed texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from marquee.llm.bundles import bundle_of, bundles_for, by_bundle, gathered, packed_texts
from marquee.llm.hashing import WordHashes, batches_of, chunks, hashed_runs, rows_of

#: An index has at least this many parts, and more so that none covers more bytes of text than this.
#: The first has one block in ``length / 2`` words, the second up to one window a word.
PARTS, BLOCK_PART_BYTES, WINDOW_PART_BYTES = 64, 400_000_000, 50_000_000

_INDEX, _PROBE = 0, 1
_PACKED = pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("docs", pa.list_(pa.int64())), ("counts", pa.binary()), ("hashes", pa.binary())])
_PACKED_DDL = "part int, kind int, docs array<long>, counts binary, hashes binary"
_FOUND = pa.schema([("doc_id", pa.int64()), ("hashes", pa.binary())])


def _packed(kind: int, ids: np.ndarray, owners: np.ndarray, hashes: np.ndarray, parts: int, dtype: type) -> Iterator[tuple]:
    """One row per part of the index; ``owners`` are places in ``ids``, in rising order."""
    part = (hashes >> np.uint64(40)) % np.uint64(parts)
    order = np.argsort(part.astype(np.uint16) if parts <= 65_536 else part, kind="stable")
    part, owners, hashes = part[order], owners[order], hashes[order].astype(dtype)
    ends = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *ends], [*ends, len(part)]):
        if end > start:
            own = owners[start:end]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            yield int(part[start]), kind, ids[own[first]], np.diff(first, append=len(own)).astype(np.uint32).tobytes(), hashes[start:end].tobytes()


def _unpacked(docs: list[int], counts: bytes, hashes: bytes, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.array(docs, np.int64), np.frombuffer(counts, np.uint32)), np.frombuffer(hashes, dtype)


def _blocks_and_windows(block: int, parts: int):
    """Every text's blocks for the index, and its rolling windows to hold against it."""
    def send(batches):
        hashes = WordHashes()

        def rows():
            for docs, texts in chunks(rows_of(batches, "doc_id", "text"), 1, words=400_000):
                windows = [keys for keys, in hashed_runs(texts, hashes, block)]
                ids = np.array([row[0] for row in docs], np.int64)
                owners = np.repeat(np.arange(len(ids)), [len(keys) for keys in windows])
                aligned = [keys[::block] for keys in windows]
                yield from _packed(_INDEX, ids, np.repeat(np.arange(len(ids)), [len(keys) for keys in aligned]), np.concatenate(aligned), parts, np.uint32)
                yield from _packed(_PROBE, ids, owners, np.concatenate(windows), parts, np.uint32)

        yield from batches_of(rows(), _PACKED, lambda row: len(row[4]), 4_000_000)

    return send


def _found_for(replies: list[tuple]) -> dict[int, list[bytes]]:
    """The hashes found for each document of a bundle."""
    found: dict[int, list[bytes]] = {}
    for _, _, hashes, doc_id in replies:
        found.setdefault(int.from_bytes(doc_id, "big", signed=True), []).append(hashes)
    return found


def _around_hits(block: int, length: int, parts: int):
    """Full-length windows that hold a hit, to be indexed and looked up by their own hashes."""
    def send(batches):
        hashes = WordHashes()

        def windows(texts, hits):
            rows = ((doc_id, text, hits[doc_id]) for doc_id, text in zip(texts.column("doc_id").to_pylist(), texts.column("text").to_pylist()) if doc_id in hits)
            for docs, split in chunks(rows, 1, words=400_000):
                ids, owners, found = np.array([row[0] for row in docs], np.int64), [], []
                for i, (short, long) in enumerate(hashed_runs(split, hashes, block, length)):
                    own = np.frombuffer(b"".join(docs[i][2]), np.uint32)
                    before = np.concatenate([[0], np.cumsum(np.isin(short.astype(np.uint32), own))])
                    near = before[length - block + 1 :][: len(long)] > before[: len(long)]
                    found.append(long[near])
                    owners.append(np.full(len(found[-1]), i))
                if len(every := np.concatenate(found)):
                    owners = np.concatenate(owners)
                    # The index only needs the smallest id of each hash.
                    order = np.lexsort((ids[owners], every))
                    first = order[np.flatnonzero(np.diff(every[order], prepend=~every[order[0]]))]
                    first = first[np.argsort(owners[first], kind="stable")]
                    yield from _packed(_INDEX, ids, owners[first], every[first], parts, np.uint64)
                    yield from _packed(_PROBE, ids, owners, every, parts, np.uint64)

        def rows():
            for _, texts, replies in by_bundle(batches):
                if replies:
                    yield from windows(texts, _found_for(replies))

        yield from batches_of(rows(), _PACKED, lambda row: len(row[4]), 4_000_000)

    return send


def _looked_up(dtype: type, earlier: bool):
    """The hashes of each document that another has in the index; with ``earlier``, one with a smaller id."""
    def answer(batches):
        def rows():
            part, new, known, likely = None, [], None, None

            def index(old, new):
                """Distinct hashes in order, with the smallest and the largest id that has them."""
                keys, low, high = (np.concatenate(column) for column in zip(*([old] if old else []), *new))
                order = np.argsort(keys, kind="stable")
                keys, low, high = keys[order], low[order], high[order]
                start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                return keys[start], np.minimum.reduceat(low, start), np.maximum.reduceat(high, start)

            for now, kind, docs, counts, hashes in rows_of(batches, "part", "kind", "docs", "counts", "hashes", at_once=16):
                owners, keys = _unpacked(docs, counts, hashes, dtype)
                if now != part:
                    part, new, known, likely = now, [], None, None
                if kind == _INDEX:
                    new.append((keys, owners, owners))
                    if sum(len(x[0]) for x in new) > 2_000_000:
                        known, new = index(known, new), []
                    continue
                if new:
                    known, new = index(known, new), []
                if known is None:
                    continue
                if likely is None:
                    # A small table of their lowest bits turns most windows away.
                    likely = np.zeros(1 << 22, bool)
                    likely[known[0] & dtype(len(likely) - 1)] = True
                maybe = np.flatnonzero(likely[keys & dtype(len(likely) - 1)])
                keys, owners = keys[maybe], owners[maybe]
                at = np.minimum(np.searchsorted(known[0], keys), len(known[0]) - 1)
                other = known[1][at] < owners
                hit = (known[0][at] == keys) & (other if earlier else other | (known[2][at] > owners))
                keys, owners = keys[hit], owners[hit]
                ends = np.flatnonzero(np.diff(owners)) + 1
                for own, found in zip(owners[np.concatenate([[0], ends]).astype(int)] if len(owners) else [], np.split(keys, ends)):
                    yield int(own), np.unique(found).tobytes()

        yield from batches_of(rows(), _FOUND, lambda row: len(row[1]), 4_000_000)

    return answer


def _cut(length: int, text_at: int, names: list[str]):
    """Texts without the words that lie in a repeated window."""
    def cut(batches):
        hashes = WordHashes()

        def without(rows: pa.StructArray, ids: list[int], windows: dict[int, list[bytes]]) -> pa.RecordBatch:
            columns = rows.flatten()
            texts, n_words, n_removed = columns[text_at].to_pylist(), [], []
            for docs, split in chunks(zip(range(len(texts)), texts, map(windows.get, ids)), 1, words=400_000):
                touched = [k for k, row in enumerate(docs) if row[2]]
                n_words += [len(words) for words in split]
                n_removed += [0] * len(docs)
                for k, (keys,) in zip(touched, hashed_runs([split[k] for k in touched], hashes, length)):
                    starts = np.isin(keys, np.frombuffer(b"".join(docs[k][2]), np.uint64)).astype(np.int64)
                    edge = np.zeros(len(split[k]) + 1, np.int64)
                    edge[: len(starts)] += starts
                    edge[length : length + len(starts)] -= starts
                    gone = np.cumsum(edge[:-1]) > 0
                    at = docs[k][0]
                    n_removed[at] = int(gone.sum())
                    if n_removed[at]:
                        texts[at] = b" ".join([word for word, out in zip(split[k], gone) if not out]).decode("utf-8", "surrogatepass")
            columns[text_at] = pa.array(texts, pa.string())
            return pa.RecordBatch.from_arrays([*columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], names=names)

        for _, docs, replies in by_bundle(batches):
            windows = _found_for(replies)
            for part in (docs.slice(at, 512).combine_chunks() for at in range(0, docs.num_rows, 512)):
                yield without(part.column("row").combine_chunks(), part.column("doc_id").to_pylist(), windows)

    return cut


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated passages, with ``n_words`` (before) and ``n_removed``.

    A word goes if it lies in a window of ``length`` words that also starts in
    a document with a smaller id, judged on the texts as given. Texts that
    lose words are their other words joined by single spaces; the rest stay as
    they are. Null and empty texts have no words. Rows with a null id come
    after all others and, like rows that repeat an id, never lose words to one
    another. Columns named ``n_words`` or ``n_removed`` are replaced. A table
    without rows gives none.
    """
    block = length // 2
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("n_words", "n_removed")])
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("doc_id")
    texts = docs.select(key, F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bundles = bundles_for(size)

    def found(sent: DataFrame, dtype: type, earlier: bool) -> DataFrame:
        """What each document shares with others, as rows for its bundle."""
        by_part = sent.repartition("part").sortWithinPartitions("part", "kind")
        hits = by_part.mapInArrow(_looked_up(dtype, earlier), "doc_id long, hashes binary")
        doc_id = F.to_binary(F.lpad(F.hex("doc_id"), 16, "0"), F.lit("hex"))
        return hits.select(bundle_of("doc_id", bundles).alias("bundle"), F.lit(1).alias("kind"), F.lit(0).alias("place"), "hashes", doc_id)

    parts = [max(PARTS, -(-size // most)) for most in (BLOCK_PART_BYTES, WINDOW_PART_BYTES)]
    hits = found(texts.mapInArrow(_blocks_and_windows(block, parts[0]), _PACKED_DDL), np.uint32, False)
    near = gathered(packed_texts(texts, bundles).union(hits)).mapInArrow(_around_hits(block, length, parts[1]), _PACKED_DDL)
    windows = found(near, np.uint64, True)
    out = StructType(list(docs.schema.fields)).add("n_words", LongType()).add("n_removed", LongType())
    whole = packed_texts(docs.select(key, F.struct(*docs.columns).alias("row")), bundles)
    return gathered(whole.union(windows)).mapInArrow(_cut(length, docs.columns.index(text_col), out.names), out)
