"""Rearrange texts so that a language model learns to fill in their middle.

Two cuts divide a text into prefix, middle and suffix, and the middle moves to
the end, behind the two parts that it has to fit. Where the cuts fall, and
which texts stay as they are, follows from the document's id alone, so a rerun
on any cluster gives the same training data.

Cuts fall between characters, or before words. A text's possible cuts are held
in a :class:`~marquee.llm.boundaries.Boundaries` set over its UTF-8 bytes,
which turns the number of a cut into a byte offset without decoding the text.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from marquee.llm.boundaries import Boundaries

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: Columns that the operator adds.
ADDED = ("form", "n_units", "prefix_units", "middle_units")

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def possible_cuts(text: bytes, unit: str) -> Boundaries:
    """Where a text may be cut: at every unit's first byte and at the end."""
    data, marks = np.frombuffer(text, np.uint8), np.ones(len(text) + 1, bool)
    if unit == "character":
        np.not_equal(data & 0xC0, 0x80, out=marks[:-1])
    else:
        space = _SPACE[data]
        np.greater(space[:-1], space[1:], out=marks[1:-1])
    return Boundaries(marks)


def rearranged(text: bytes, doc_id: int | None, unit: str, seed: int, plain: int, suffix_first: int) -> tuple:
    """The new text, its form, and the number of units in all, in the prefix and in the middle."""
    draw = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, other, form, order = struct.unpack(">4I", draw[:16])
    cuts = possible_cuts(text, unit)
    n = len(cuts) - 1
    if not text or form % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, "plain", n, None, None
    first, second = sorted((one % (n + 1), other % (n + 1)))
    start, end = cuts.select(first), cuts.select(second)
    prefix, middle, suffix = PREFIX + text[:start], MIDDLE + text[start:end], SUFFIX + text[end:]
    if order % 100 < suffix_first:
        return suffix + prefix + middle, "spm", n, first, second - first
    return prefix + suffix + middle, "psm", n, first, second - first


def fill_in_middle(docs: DataFrame, unit: str = "character", seed: int = 1, plain: int = 10, suffix_first: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with rearranged texts, and with ``form``, ``n_units``, ``prefix_units`` and ``middle_units``.

    ``unit`` is ``character`` (a code point) or ``word`` (with the white space
    after it; white space before the first word is a unit of its own). Of 100
    texts about ``plain`` stay as they are, and of the others about
    ``suffix_first`` in 100 have their suffix before their prefix.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``. Empty texts are plain, as are texts that hold one of
    the marks ``<P>``, ``<S>`` and ``<M>``; plain texts have no prefix or middle
    units. A null text becomes an empty one. Rows that repeat an id are cut by
    the same numbers, and so are rows without an id. Columns that already have
    one of the four added names are replaced. A table without rows gives none.
    """
    if unit not in ("character", "word"):
        raise ValueError(f"texts are cut at a character or a word, not a {unit}")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ADDED])
    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)
    docs = docs.withColumn(text_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                rows = zip(part.column(text_at).to_pylist(), part.column(id_at).to_pylist())
                texts, *added = zip(*[rearranged(text, doc_id, unit, seed, plain, suffix_first) for text, doc_id in rows])
                columns = part.columns
                columns[text_at] = pa.array(texts, pa.binary()).view(pa.string())
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, added, kinds)], names=[*part.schema.names, *ADDED])

    out = StructType()
    for field in docs.schema.fields:
        out.add(field.name, StringType() if field.name == text_col else field.dataType)
    for name, kind in zip(ADDED, (StringType(), LongType(), LongType(), LongType())):
        out.add(name, kind)
    return docs.mapInArrow(arrange, out)


def restored(text: Column, form: Column) -> Column:
    """The text as it was before :func:`fill_in_middle`, from the rearranged text and its form."""
    parts = F.split(text, "<[PSM]>")
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text)
