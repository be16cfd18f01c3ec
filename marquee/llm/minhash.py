"""Near-duplicate documents: circulant MinHash, banding and exact verification.

Documents are linked if the sets of their word shingles have a Jaccard
similarity of at least a threshold. Two fixed permutations of the 32-bit
numbers give all coordinates of a signature: the first scatters the shingles,
the second is applied to them after a circular shift by 0, 1, 2, ... and the
least result is the coordinate. Documents that agree on a whole band of
coordinates are candidates, and every link is confirmed on the full sets.

Groups of copies may be huge, so no group is ever expanded into pairs.
Documents with equal sets are one document from the start. In each band's
bucket all are compared with the most central member only. Pairs that are not
connected after that are compared by bitmaps of their sets, which bound their
similarity from above and grow with the sets. Only pairs that pass are looked
at in full, and their texts travel once for a whole block of such pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import fresh, stored
from marquee.llm.components import components
from marquee.llm.hashing import WordHashes, batches_of, chunks, hashed_runs, joined, rows_of, runs

#: Bands of coordinates. At similarity 0.75 two documents share no band with a chance of 5 in a million.
BANDS, BAND = 32, 4

#: A set is folded into a map of at least so many bits for each member, and again into COARSE numbers for a first look.
BITS_PER_SHINGLE, COARSE = 4, 8

#: Shingles in a block of documents that are compared with each other or with another block.
BLOCK_SHINGLES = 2_000_000

#: Members compared with one copy of their pivot's text.
MEMBERS_PER_TASK_GROUP = 400


def shingle_sets(texts: list[list[bytes]], hashes: WordHashes, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text shorter than a shingle is one."""
    for words, (keys,) in zip(texts, hashed_runs(texts, hashes, width)):
        yield np.unique(keys) if len(words) >= width else runs(hashes.of(words), len(words)) if words else keys


_SHIFT, _FIRST, _SECOND = np.uint32(15), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
_SHIFTS = (np.arange(BANDS * BAND, dtype=np.uint32) * _FIRST)[:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """BANDS * BAND coordinates of a set of shingle hashes.

    The first permutation is the hash itself, cut to 32 bits. The second
    multiplies by an odd number, folds the upper bits in and multiplies again;
    a shift by k before it adds k times the first factor after it.
    """
    placed = (shingles >> np.uint64(32)).astype(np.uint32) * _FIRST
    least = None
    for start in range(0, len(placed), 1024):
        part = placed[None, start : start + 1024] + _SHIFTS
        part ^= part >> _SHIFT
        part *= _SECOND
        part = part.min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return least


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A set as a map of bits, 64 in a number; its length is a power of two, so a longer one can be folded onto a shorter."""
    size = max(64 * COARSE, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    bits = np.zeros(size, bool)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits).view(np.int64)


def _sketches(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.binary()), ("bands", pa.list_(pa.int64())), ("map", pa.list_(pa.int64()))])

    def sketch(batches):
        hashes, band = WordHashes(), np.arange(BANDS, dtype=np.uint64)

        def rows():
            for docs, texts in chunks(rows_of(batches, "doc_id", "text"), 1, lower=True):
                for (doc_id, _), shingles in zip(docs, shingle_sets(texts, hashes, width)):
                    if not len(shingles):
                        yield doc_id, 0, None, None, None
                        continue
                    key = band
                    for coordinate in signature(shingles).reshape(BANDS, BAND).T:
                        key = joined(key, coordinate.astype(np.uint64))
                    yield doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), key.view(np.int64), bitmap(shingles)

        yield from batches_of(rows(), schema)

    return sketch


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)


def _linked(width: int, percent: int):
    """Links between each group's pivot, which comes first, and its other members."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches):
        hashes = WordHashes()

        def rows():
            group, pivots = None, []
            for docs, texts in chunks(rows_of(batches, "pivot", "slot", "member", "doc_id", "text"), 4, lower=True):
                for (pivot, slot, member, doc_id, _), own in zip(docs, shingle_sets(texts, hashes, width)):
                    if group != (pivot, slot):
                        group, pivots = (pivot, slot), []
                    if not member:
                        pivots.append(own)
                        continue
                    if any(_similar(own, other, percent) for other in pivots):
                        yield doc_id, pivot

        yield from batches_of(rows(), schema)

    return compare


def confirmed(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(doc_id, pivot)`` whose full shingle sets are similar enough, as links ``(a, b)``.

    Texts travel to their pivot. A pivot with many members is copied to
    several groups, and each is read as a stream that holds only the pivot.
    """
    groups = pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_TASK_GROUP).cast("int").alias("slots"))
    members = pairs.join(groups, "pivot").select("doc_id", "pivot", F.pmod(F.xxhash64("doc_id"), "slots").cast("int").alias("slot"), F.lit(True).alias("member"))
    pivots = groups.select(F.col("pivot").alias("doc_id"), "pivot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"), F.lit(False).alias("member"))
    sent = docs.join(members.union(pivots), "doc_id").select("pivot", "slot", "member", "doc_id", "text")
    return stored(sent.repartition("pivot", "slot").sortWithinPartitions("pivot", "slot", "member").mapInArrow(_linked(width, percent), "a long, b long"))


def _compared(width: int, percent: int):
    """Links among the pairs of a cell, whose texts come first."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches):
        hashes = WordHashes()

        def rows():
            cell, sets = None, {}
            for docs, texts in chunks(rows_of(batches, "cell", "doc_id", "pivot", "text"), 3, lower=True):
                for (now, doc_id, pivot, _), own in zip(docs, shingle_sets(texts, hashes, width)):
                    if now != cell:
                        cell, sets = now, {}
                    if pivot is None:
                        sets.setdefault(doc_id, []).append(own)
                    elif any(_similar(x, y, percent) for x in sets.get(doc_id, ()) for y in sets.get(pivot, ())):
                        yield doc_id, pivot

        yield from batches_of(rows(), schema)

    return compare


def confirmed_in_blocks(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """What :func:`confirmed` returns, for pairs of which many share the same documents.

    ``pairs`` also has the numbers of shingles, ``doc_size`` and ``pivot_size``.

    Documents with the same smallest partner form a family, divided into blocks
    of bounded size. Two blocks meet in a cell if a pair spans them, and each
    text is sent once to every cell that needs it, however many pairs it has.
    """
    ways = F.array(*[F.struct(F.col(x).alias("doc_id"), F.col(y).alias("partner"), F.col(n).alias("n")) for x, y, n in (("doc_id", "pivot", "doc_size"), ("pivot", "doc_id", "pivot_size"))])
    family = pairs.select(F.inline(ways)).groupBy("doc_id").agg(F.min("partner").alias("least"), F.max("n").alias("n"))
    family = stored(family.select("doc_id", F.least("least", "doc_id").alias("family"), "n"))
    blocks = family.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    place = stored(family.join(blocks, "family").select("doc_id", F.struct("family", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block")).alias("at")))
    spread = pairs.join(place, "doc_id").join(place.select(F.col("doc_id").alias("pivot"), F.col("at").alias("other")), "pivot")
    spread = stored(spread.select(F.to_json(F.array(F.least("at", "other"), F.greatest("at", "other"))).alias("cell"), "doc_id", "pivot"))
    needed = stored(spread.select("cell", F.col("doc_id").alias("id")).union(spread.select("cell", "pivot")).distinct())
    texts = docs.join(needed, F.col("doc_id") == F.col("id")).select("cell", "id", F.lit(None).cast("long").alias("pivot"), "text")
    rows = texts.union(spread.select("cell", "doc_id", "pivot", F.lit(None).cast("string"))).withColumnRenamed("id", "doc_id")
    return stored(rows.repartition("cell").sortWithinPartitions("cell", F.col("pivot").asc_nulls_first()).mapInArrow(_compared(width, percent), "a long, b long"))


def _folded(bits: Column, size: Column) -> Column:
    """A map folded onto ``size`` numbers."""
    part = lambda k: F.slice(bits, k * size + 1, size)
    either = lambda x, y: F.zip_with(x, y, Column.bitwiseOR)
    return F.when(F.size(bits) == size, bits).otherwise(F.aggregate(F.sequence(F.lit(1), (F.size(bits) / size).cast("int") - 1), part(F.lit(0)), lambda done, k: either(done, part(k))))


def open_pairs(members: DataFrame, maps: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket, are not connected yet and could still be similar enough.

    A bit that one map has and the other lacks stands for at least one shingle
    outside the intersection, which bounds the similarity of the pair.
    """
    known = members.join(labels, F.col("doc_id") == F.col("id"), "left").select("key", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    mixed = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("key")
    # Folded to COARSE numbers, the maps turn most pairs away at little cost.
    few = F.when(F.size("map") == COARSE, F.col("map")).otherwise(_folded(F.col("map"), F.lit(COARSE)))
    known = stored(known.join(mixed, "key").join(maps.select("doc_id", "map", few.alias("few")), "doc_id")
                        .select("*", *[F.col("few")[i].alias(f"c{i}") for i in range(COARSE)]).drop("few"))
    a, b = known.alias("a"), known.alias("b")
    only = lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y)))
    size = F.least(F.size("a.map"), F.size("b.map"))

    def coarse(x: str, y: str) -> Column:
        return F.col(f"{x}.n_shingles") - reduce(Column.__add__, [only(F.col(f"{x}.c{i}"), F.col(f"{y}.c{i}")) for i in range(COARSE)])

    def fine(x: str, y: str) -> Column:
        maps = [_folded(F.col(f"{z}.map"), size) for z in (x, y)]
        return F.col(f"{x}.n_shingles") - F.aggregate(F.zip_with(*maps, only), F.lit(0), lambda total, n: total + n)

    def possible(shared) -> Column:
        return (100 + percent) * F.least(shared("a", "b"), shared("b", "a")) >= percent * (F.col("a.n_shingles") + F.col("b.n_shingles"))

    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.doc_id") > F.col("b.doc_id")) & (F.col("a.component") != F.col("b.component")) & possible(coarse) & possible(fine))
    return stored(pairs.select(F.col("a.doc_id").alias("doc_id"), F.col("b.doc_id").alias("pivot"), F.col("a.n_shingles").alias("doc_size"), F.col("b.n_shingles").alias("pivot_size")).distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest id that a chain of links reaches; the
    document that has it is kept. Null and empty texts have no shingles and
    link with nothing. Ids should be unique: rows that repeat one count as
    linked with each other, and those of the kept id are all kept. Rows with a
    null id have a null component and are kept. A table without rows gives none.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(docs.mapInArrow(_sketches(width), "doc_id long, n_shingles long, same binary, bands array<long>, map array<long>"))
    usable = sketches.filter("doc_id is not null and same is not null")
    classes = stored(usable.groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.min_by(F.struct("n_shingles", "bands", "map"), "doc_id").alias("of")))
    banded = classes.select("doc_id", "of.n_shingles", F.explode("of.bands").alias("key"))
    crowded = banded.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = stored(banded.join(crowded, "key"))
    # Whoever shares most buckets with most others is closest to what a group was copied from.
    central = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    pivots = members.join(central, "doc_id").groupBy("key").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("minus"))).alias("top")).select("key", (-F.col("top.minus")).alias("pivot"))
    pairs = stored(members.join(pivots, "key").filter("doc_id <> pivot").select("doc_id", "pivot").distinct())
    links = confirmed(docs, pairs, width, percent)
    repeated = usable.groupBy("doc_id").agg(F.min("same").alias("low"), F.max("same").alias("high")).filter("low <> high").select("doc_id")
    named = usable.join(repeated, "doc_id").join(classes.select("same", F.col("doc_id").alias("b")), "same").select(F.col("doc_id").alias("a"), "b")
    links = stored(links.union(named))
    rest = open_pairs(members, classes.select("doc_id", "of.map"), components(links), percent)
    labels = components(links.union(confirmed_in_blocks(docs, rest, width, percent)))
    by_set = classes.join(labels, F.col("doc_id") == F.col("id"), "left").select("same", F.coalesce("component", "doc_id").alias("component_id"))
    out = sketches.join(by_set, "same", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without those that resemble an earlier one, one of each group staying."""
    gone = fresh(docs, "_gone")
    copies = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).filter("not kept").select(F.col("doc_id").alias(gone))
    return docs.join(copies, F.col(id_col) == F.col(gone), "left_anti")
