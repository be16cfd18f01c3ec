"""Hashes of words and of runs of words, as numpy arrays.

Python tasks use these on one text at a time. Everything is a plain function
of the text, so that any task, on any machine, gets the same numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

#: Words whose hashes a task remembers; the memory is emptied when full.
REMEMBERED_WORDS = 400_000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_S = np.uint64(32)


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The UTF-8 words of a text, split at ASCII white space; ``lower`` maps A-Z to a-z."""
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


class WordHashes(dict):
    """64-bit hashes of words, each computed once while remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs, in order."""
    out = left * _A
    out += right
    out ^= out >> _S
    out *= _B
    out ^= out >> _S
    return out


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbours; element i stands for the run that starts at i.

    Runs of 1, 2, 4, ... are joined from two halves, and the width is put
    together from those, so the cost grows with the logarithm of the width.
    """
    if len(hashes) < width:
        return hashes[:0]
    out, done, step, size = None, 0, hashes, 1
    while True:
        if width & size:
            out, done = (step, size) if out is None else (joined(out[: len(step) - done], step[done:]), done + size)
        if done == width:
            return out[: len(hashes) - width + 1]
        step, size = joined(step[:-size], step[size:]), size * 2


def hashed_runs(texts: list[list[bytes]], hashes: WordHashes, *widths: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each list of words, the hashes of its runs of each width.

    All lists are hashed as one long array, since numpy's cost per call would
    outweigh the work on a short text; runs across a border are left out.
    """
    everything = np.concatenate([hashes.of(words) for words in texts]) if texts else np.empty(0, np.uint64)
    by_width, start = [runs(everything, width) for width in widths], 0
    for words in texts:
        yield tuple(keys[start : max(start, start + len(words) - width + 1)] for keys, width in zip(by_width, widths))
        start += len(words)


def squeezed(numbers: np.ndarray) -> bytes:
    """Whole numbers as few bytes: all first bytes, then all second ones and so on, compressed, since the upper ones are mostly zero."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unsqueezed(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def chunks(rows: Iterator[tuple], at: int, words: int = 200_000, lower: bool = False) -> Iterator[tuple[list[tuple], list[list[bytes]]]]:
    """Rows in groups, with the words of the text in column ``at``; a group ends once it has so many words."""
    held, split, total = [], [], 0
    for row in rows:
        held.append(row)
        split.append(words_of(row[at], lower))
        total += len(split[-1])
        if total >= words or len(held) >= 5_000:
            yield held, split
            held, split, total = [], [], 0
    if held:
        yield held, split


def rows_of(batches: Iterator[pa.RecordBatch], *columns: str, at_once: int = 256) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, turned into Python objects a few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            part = batch.slice(start, at_once)
            yield from zip(*[part.column(c).to_pylist() for c in columns])


def batches_of(rows: Iterator[tuple], schema: pa.Schema, weight=lambda row: 1, most: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows; each ends once the weights of its rows reach ``most``."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += weight(row)
        if total >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
