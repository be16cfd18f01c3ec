"""Compress vectors to a few bytes: each part is replaced by the nearest entry of a small codebook.

Vectors are whole numbers per component, cut into equal parts, and every part
has its own codebook, learned by k-means. All of it is done in whole numbers,
so codes, codebooks and errors are the same on any machine and in any order of
rows.

To find the nearest entry, parts and entries are padded with zeros to a power
of two and put through a Walsh-Hadamard transform. It multiplies all squared
distances by the padded length, and gathers most of a difference in few
coefficients. Squared differences are added up in order of sequency (the number
of sign changes), and an entry is out as soon as its partial sum exceeds the
whole distance of another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from marquee.llm.columns import BROADCAST_ROWS, fresh
from marquee.llm.topk_search import quantized

#: Scaled components times the padded length of a part are limited to this, so that sums of squares fit 64 bits.
LARGEST = 1 << 30

#: Vectors that a task works on at once, and coefficients added between two eliminations.
AT_ONCE, STEP = 4_096, 2


def padded(width: int) -> int:
    """The least power of two that is not below ``width``."""
    return 1 << max(0, width - 1).bit_length()


def sequency_order(n: int) -> np.ndarray:
    """The rows of the n-point Walsh-Hadamard transform (n a power of two), ordered by their number of sign changes."""
    index = np.arange(n)
    gray, bits = index ^ (index >> 1), n.bit_length() - 1
    return sum((((gray >> bit) & 1) << (bits - 1 - bit) for bit in range(bits)), np.zeros(n, np.int64))


def transformed(parts: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform along the last axis, zero-padded to a power of two, coefficients in order of sequency."""
    width = parts.shape[-1]
    n = padded(width)
    out = np.zeros((*parts.shape[:-1], n), np.int64)
    out[..., :width] = parts
    half = 1
    while half < n:
        pairs = out.reshape(*parts.shape[:-1], n // (2 * half), 2, half)
        out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(out.shape)
        half *= 2
    return out[..., sequency_order(n)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the entry at the least squared distance (ties to the first) and that distance.

    Both arguments are arrays of transformed vectors, one per row.
    """
    n = parts.shape[1]
    rows, which = np.divmod(np.arange(len(parts) * len(entries)), len(entries))
    sums, bound = np.zeros(len(rows), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    for start in range(0, n, STEP):
        difference = parts[rows, start : start + STEP] - entries[which, start : start + STEP]
        sums += np.einsum("ij,ij->i", difference, difference)
        if not start:
            # The entry that is closest so far gives every part a distance that no other may exceed.
            leader = sums.reshape(len(parts), len(entries)).argmin(axis=1)
            whole = parts - entries[leader]
            bound = np.einsum("ij,ij->i", whole, whole)
        alive = sums <= bound[rows]
        rows, which, sums = rows[alive], which[alive], sums[alive]
    # Entries still stand in rising order within each part.
    order = np.lexsort((which, sums, rows))
    first = order[np.flatnonzero(np.diff(rows[order], prepend=-1))]
    return which[first], sums[first] // n


def _parts(column: pa.ListArray, parts: int, width: int) -> np.ndarray:
    """Vectors as an array of rows, parts and components, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), parts * width), np.int64)
    out[np.arange(parts * width) < lengths[:, None]] = column.flatten().to_numpy()
    return out.reshape(len(column), parts, width)


def _encoded(column: pa.ListArray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of the vectors with the index of, and the squared distance to, each one's nearest entry."""
    parts = _parts(column, codebooks.shape[0], codebooks.shape[2])
    found = [nearest(transformed(parts[:, p]), transformed(codebook)) for p, codebook in enumerate(codebooks)]
    return parts, np.stack([which for which, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def _slices(batches):
    for batch in batches:
        yield from (batch.slice(at, AT_ONCE) for at in range(0, batch.num_rows, AT_ONCE))


_SUMS = pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])


def _sums(codebooks: np.ndarray):
    """Per part and entry, how many parts are nearest to it and the sums of their components."""
    def add(batches):
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        entries = np.arange(codebooks.shape[1])
        for part in _slices(batches):
            parts, codes, _ = _encoded(part.column(0), codebooks)
            for p in range(len(codebooks)):
                chosen = (codes[:, p, None] == entries).astype(np.int64)
                sums[p] += chosen.T @ parts[:, p]
                counts[p] += chosen.sum(axis=0)
        part, entry = np.nonzero(counts)
        columns = [part.astype(np.int32), entry.astype(np.int32), counts[part, entry], list(sums[part, entry])]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SUMS.types)], schema=_SUMS)

    return add


def learned_codebooks(vectors: DataFrame, first: list[list[int]], parts: int, width: int, rounds: int) -> np.ndarray:
    """Codebooks as an array of parts, entries and components, after ``rounds`` of k-means.

    ``first`` are the vectors whose parts the codebooks start from. Only sums
    per entry leave the tasks, so the size of what is gathered depends on the
    codebooks alone. An entry that is nearest to nothing stays.
    """
    codebooks = np.zeros((len(first), parts * width), np.int64)
    for row, vector in zip(codebooks, first):
        row[: len(vector)] = vector
    codebooks = codebooks.reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sent = vectors.select("vector").mapInArrow(_sums(codebooks), "part int, entry int, n long, sums array<long>")
        at = sent.select("part", "entry", "n", F.posexplode("sums").alias("at", "sum"))
        means = at.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
        for part, entry, place, n, total in means.collect():
            codebooks[part, entry, place] = int(total) // n
    return codebooks


def _coded(codebooks: np.ndarray, vector_at: int, names: list[str]):
    def encode(batches):
        for part in _slices(batches):
            _, codes, distances = _encoded(part.column(vector_at), codebooks)
            columns = [column for at, column in enumerate(part.columns) if at != vector_at]
            codes = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, codes, pa.array(distances.sum(axis=1))], names=names)

    return encode


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_col: str = "vec_id",
             vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks to read them with.

    The first result has the columns of ``vectors``, the vector replaced by
    ``code`` (a byte per part) and ``error`` (the squared distance between the
    vector and what its code stands for, in scaled units). Columns that already
    have these names are replaced. The second is an array of parts, entries
    (256 at most) and components; see :func:`decoded`.

    Components are multiplied by ``scale`` and rounded down; very
    large ones (see :data:`LARGEST`) count as the limit. Vectors that are null or have null or
    non-finite components are left out. Shorter vectors count as filled up with
    zeros, as does a length that the parts don't divide. Codebooks start from
    the vectors with the smallest ids, null ids last; with fewer vectors than
    ``entries`` they are smaller. Repeated rows have the same code. Without
    vectors there are no rows, and the codebooks are empty.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries, since a code is a byte")
    vectors = vectors.drop(*[c for c in vectors.columns if c.lower() in ("code", "error") and c not in (id_col, vector_col)])
    own = fresh(vectors, "_vector")
    width = max(1, -(-(vectors.agg(F.max(F.size(vector_col))).first()[0] or 0) // parts))
    limit = F.lit(LARGEST // padded(width)).cast("long")
    limited = F.transform(quantized(F.col(vector_col), scale), lambda x: F.greatest(-limit, F.least(limit, x)))
    kept = vectors.withColumn(own, limited).drop(vector_col).filter(F.col(own).isNotNull())
    whole = kept.select(F.col(own).alias("vector"), F.col(id_col).alias("id"))
    first = [row.vector for row in whole.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    codebooks = learned_codebooks(whole, first, parts, width, rounds)
    columns = [c for c in kept.columns if c != own]
    shape = StructType([f for f in kept.schema.fields if f.name != own]).add("code", BinaryType()).add("error", LongType())
    return kept.mapInArrow(_coded(codebooks, kept.columns.index(own), [*columns, "code", "error"]), shape), codebooks


def decoded(code: Column, codebooks: np.ndarray, scale: int = 4096) -> Column:
    """The vector that a code stands for."""
    books = F.lit([[[float(x) / scale for x in entry] for entry in book] for book in codebooks.tolist()])
    place = lambda part: F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10).cast("int")
    return F.flatten(F.transform(books, lambda book, part: F.get(book, place(part))))


def error_by_label(coded: DataFrame, label_col: str) -> DataFrame:
    """``coded`` with ``label_error``, the sum of errors over all rows with the same label; null labels are one.

    A label may hold most rows, so sums are joined back. They are broadcast if
    there are few labels.
    """
    label, total = fresh(coded, "_label"), coded.groupBy(F.col(label_col)).agg(F.sum("error").alias("label_error"))
    total = total.withColumnRenamed(label_col, label)
    few = total.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return coded.join(F.broadcast(total) if few else total, F.col(label_col).eqNullSafe(F.col(label))).drop(label)
