"""Pack documents into training sequences of fixed length, best fit first.

Each sequence is a bin. A document goes where it leaves the least room, unless
the bin already holds a copy of it, or as many documents of its source as the
source's share of the corpus calls for. Bins are kept by the room they have
left, with bitmaps of their sources and groups of copies. The search starts at
the tightest fit and goes on until a bin fits without conflict.

Documents are dealt at random to groups of bounded size, each packed by one
task, so time and memory per task do not depend on the size of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import word_count
from marquee.llm.hashing import batches_of, rows_of

#: Pieces of documents that one task packs together; small corpora are spread over at least GROUPS tasks.
GROUP_PIECES, GROUPS = 20_000, 16


class Bins:
    """Bins of one capacity, found by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if some bin has room r
        self.used: list[int] = []
        self.marks: list[int] = []
        self.last: tuple | None = None

    def _free(self, bin_: int, clashes: tuple[int, ...]) -> bool:
        """Whether no bitmap of ``clashes`` is full in a bin."""
        marks = self.marks[bin_]
        return not any(marks & clash == clash for clash in clashes)

    def _fits(self, clashes: tuple[int, ...], start: tuple[int, int]) -> tuple[int, int] | None:
        """Room and place of the tightest bin, from ``start`` on, that is free of conflict."""
        room, place = start
        while True:
            bins = self.by_room[room]
            for at in range(place, len(bins)):
                if self._free(bins[at], clashes):
                    return room, at
            above = self.rooms >> (room + 1)
            if not above:
                return None
            room, place = room + (above & -above).bit_length(), 0

    def put(self, size: int, clashes: tuple[int, ...]) -> tuple[int, int]:
        """Bin for a piece, and the words before it there; it takes the first free bit of each clash bitmap."""
        kind, found, start = (size, clashes), None, (size, 0)
        if self.last and self.last[0] == kind:
            # Like pieces come one after another. The bin that took the last one is now the tightest;
            # those that refused it refuse this one too, so the search goes on where it stopped.
            _, start, latest = self.last
            room = self.capacity - self.used[latest]
            if room >= size and self._free(latest, clashes):
                found = room, len(self.by_room[room]) - 1
        if not found and start:
            found = start = self._fits(clashes, start)
        if found:
            room, at = found
            chosen = self.by_room[room].pop(at)
            if not self.by_room[room]:
                self.rooms &= ~(1 << room)
        else:
            chosen, room = len(self.used), self.capacity
            self.used.append(0)
            self.marks.append(0)
        for clash in clashes:
            free = clash & ~self.marks[chosen]
            self.marks[chosen] |= free & -free
        before, left = self.used[chosen], room - size
        self.used[chosen] += size
        if left:
            self.by_room[left].append(chosen)
            self.rooms |= 1 << left
        self.last = (kind, start, chosen)
        return chosen, before


def bitmaps(pieces: list[tuple], capacity: int) -> Iterator[tuple[int, ...]]:
    """For each ``(size, source, copies)``, the bits its source and its group of copies have in a bin.

    A source has one bit for every document of it that an average bin would
    hold, rounded up. A group of copies has one bit; single documents and null
    sources need none.
    """
    per_bin = capacity * len(pieces) / max(1, sum(size for size, _, _ in pieces))
    sources, copies = Counter(source for _, source, _ in pieces), Counter(same for _, _, same in pieces)
    place, of = 0, {}
    for names, bits in ((sources, lambda n: -(-int(1000 * n * per_bin) // (1000 * len(pieces)))), (copies, lambda n: 1)):
        for name, n in names.items():
            if name is not None and n > 1:
                of[id(names), name] = ((1 << max(1, bits(n))) - 1) << place
                place += max(1, bits(n))
    for _, source, same in pieces:
        yield tuple(of[key] for key in ((id(sources), source), (id(copies), same)) if key in of)


_PLACED = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("first_word", pa.int64()), ("n_words", pa.int32()), ("bin_id", pa.int64()), ("offset", pa.int32())])


def _packed(capacity: int):
    def pack(batches):
        def placed(group: int, rows: list[tuple]):
            bins = Bins(capacity)
            for row, clashes in zip(rows, bitmaps([(row[3], row[4], row[5]) for row in rows], capacity)):
                chosen, before = bins.put(row[3], clashes)
                yield row[0], row[1], row[2], row[3], (group << 32) + chosen, before

        def groups():
            now, held = None, []
            for group, *row in rows_of(batches, "group", "doc_id", "piece", "first_word", "n_words", "source", "same", at_once=5_000):
                if group != now:
                    yield from placed(now, held)
                    now, held = group, []
                held.append(tuple(row))
            yield from placed(now, held)

        yield from batches_of(groups(), _PLACED)

    return pack


def pack(docs: DataFrame, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", cluster_col: str | None = None) -> DataFrame:
    """Where every document goes: one row per piece.

    Returns ``doc_id``, ``piece`` (from 0), ``first_word`` (where the piece
    starts in the text), ``n_words``, ``bin_id`` and ``offset`` (where it
    starts in the bin). Documents of more than ``capacity`` words are cut into
    full pieces and a rest. Null and empty texts have no pieces. Rows that
    repeat an id are packed each by itself, apart if their texts are equal.
    Null sources do not conflict. A table without rows gives none.

    Copies are equal texts, or, with ``cluster_col``, documents with the same
    value there, such as the ``component_id`` of near duplicates; where it is
    null, the text counts.
    """
    same = F.xxhash64(text_col)
    if cluster_col:
        same = F.when(F.col(cluster_col).isNotNull(), F.xxhash64(cluster_col)).otherwise(same)
    size = F.col("size")
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), same.alias("same"), word_count(F.col(text_col)).alias("size")).filter("size > 0")
    pieces = sized.select("*", F.explode(F.sequence(F.lit(0), F.floor((size - 1) / capacity).cast("int"))).alias("piece"))
    pieces = pieces.withColumn("first_word", F.col("piece").cast("long") * capacity).withColumn("n_words", F.least(size - F.col("first_word"), F.lit(capacity)).cast("int"))
    # There are no more pieces than this: one a document, and one for every ``capacity`` words of two bytes or more.
    rows, size_of_all = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text_col).cast("long")), F.lit(0))).first()
    groups = max(GROUPS, -(-(rows + size_of_all // (2 * capacity)) // GROUP_PIECES))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "same", "piece"), F.lit(groups)))
    order = ["group", F.col("n_words").desc(), "source", "same", "doc_id", "piece"]
    columns = ["group", "doc_id", "piece", "first_word", "n_words", "source", "same"]
    return (dealt.select(columns).repartition("group").sortWithinPartitions(*order)
                 .mapInArrow(_packed(capacity), "doc_id long, piece int, first_word long, n_words int, bin_id long, offset int"))
