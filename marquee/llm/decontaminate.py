"""Remove passages of test items from training texts.

The items' words form a suffix automaton. Every text is streamed through it
word by word, which gives the longest passage shared with any item at each
point. Passages that reach a length, or that cover enough of a short item, are
cut out. Case, punctuation and white space don't count.

Texts are never shuffled. A collection of items too large for one automaton is
divided into blocks, and the texts pass one block after another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from marquee.llm.automaton import SuffixAutomaton
from marquee.llm.columns import fresh, stored

#: Words of test items that one automaton holds; a task needs about 400 bytes of memory for each.
BLOCK_WORDS = 500_000

#: Long items are divided into overlapping pieces that start so many words apart.
PIECE_WORDS = 2_000

#: Columns that the operator adds.
ADDED = ("n_words", "n_hit", "items")

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or c >= 97 and not 123 <= c <= 127 else 32 for c in range(256))


def _words(text: Column) -> Column:
    """The words of an item, as ``bytes.translate(_PLAIN).split()`` gives them for a text."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")


def _pieces(items: DataFrame, length: int, coverage: float, id_col: str, text_col: str) -> DataFrame:
    """``name``, ``words`` and ``width`` (words in a window) of pieces that together have every window of every item."""
    words = items.select(F.col(id_col).cast("string").alias("name"), _words(F.col(text_col)).alias("words")).filter("size(words) > 0")
    width = F.least(F.lit(length), F.greatest(F.lit(1), F.ceil(F.size("words") * F.lit(float(coverage))))).cast("int")
    starts = F.sequence(F.lit(0), F.size("words") - F.col("width"), F.lit(PIECE_WORDS))
    cut = F.transform(starts, lambda at: F.slice("words", at + 1, F.lit(PIECE_WORDS - 1) + F.col("width")))
    return words.withColumn("width", width).select("name", F.explode(cut).alias("words"), "width")


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """A text without the words of the spans and what stands between them."""
    at, kept, places = 0, [], [m.span() for m in _WORD.finditer(text)]
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(end, out.pop()[1])
        out.append((start, end))
    return out


def decontaminate(docs: DataFrame, items: DataFrame, length: int = 10, coverage: float = 1.0, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without passages of test items, with ``n_words`` (before), ``n_hit`` and ``items``.

    A passage goes if it is a run of at least ``length`` words of an item, or
    of at least the share ``coverage`` of the item's words. ``items`` lists, as
    text and in order, the ids of all items that share such a passage.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    with A-Z in lower case. A text that loses words keeps everything outside
    the removed passages as it was. Null and empty texts have no words, and
    items without words match nothing. An item without an id is removed from
    texts but not listed; items that repeat an id count as one. Columns that
    already have one of the three added names are replaced. Repeated rows are
    treated alike. Without items, texts stay as they are; without rows there
    are none.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ADDED])
    found, names, kind = fresh(docs, "_spans"), docs.columns, docs.schema
    pieces = _pieces(items, length, coverage, item_id_col, item_text_col)
    blocks = max(1, -(-(pieces.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS))
    block = F.pmod(F.xxhash64("words"), F.lit(blocks))
    text_at = names.index(text_col)

    out = StructType(list(kind.fields)).add(found, ArrayType(IntegerType())).add("n_words", LongType()).add("n_hit", LongType()).add("items", ArrayType(StringType()))
    added = [(found, pa.list_(pa.int32())), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))]

    def passed(held: list[tuple[str | None, list[str], int]], first: bool, last: bool):
        """Adds what one block of items has in common with each text; the last block's pass cuts the texts."""
        def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = SuffixAutomaton((name, [word.encode() for word in words], width) for name, words, width in held)
            for batch in batches:
                for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                    texts, results, changed = part.column(text_at).cast(pa.binary()), [], {}
                    earlier = [None] * part.num_rows if first else zip(*(part.column(len(names) + i).to_pylist() for i in (0, 3)))
                    for at, (text, before) in enumerate(zip(texts, earlier)):
                        text = text.as_py() or b""
                        words = text.translate(_PLAIN).split()
                        spans, having = automaton.found_in(words)
                        if before:
                            spans, having = _merged([*spans, *zip(before[0][::2], before[0][1::2])]), having | set(before[1])
                        if last and spans:
                            changed[at] = _without(text, spans)
                        results.append(([edge for span in spans for edge in span], len(words), sum(end - start for start, end in spans), sorted(having - {None})))
                    columns = part.columns[: len(names)]
                    if changed:
                        columns[text_at] = pa.array([changed.get(at, text.as_py()) for at, text in enumerate(texts)], pa.binary()).view(pa.string())
                    more = [pa.array(column, type_) for column, (_, type_) in zip(zip(*results), added)]
                    yield pa.RecordBatch.from_arrays([*columns, *more], names=[*names, *(name for name, _ in added)])

        return follow

    for number in range(blocks):
        held = [tuple(row) for row in pieces.filter(block == number).collect()]
        docs = docs.mapInArrow(passed(held, number == 0, number == blocks - 1), out)
        if number < blocks - 1:
            docs = stored(docs)
    return docs.drop(found)
