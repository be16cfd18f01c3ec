"""A compressed set of the places at which a text may be cut, searched by rank.

The set is kept like a Roaring bitmap. Places are dealt by their upper bits to
containers of 65,536, and each container takes the form that needs the fewest
bytes: a sorted array, a bitmap, or runs of neighbouring places. Plain ASCII
text is a single run, text in a script of two or three bytes a character a
bitmap, and a few word starts an array. The number of places before each
container is kept with it, so the k-th place is found by a search among
containers and one within.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np

#: Places per container.
SPAN = 1 << 16


class Sorted:
    """The places themselves, two bytes each."""

    def __init__(self, marks: np.ndarray):
        self.places = np.flatnonzero(marks).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.places[k])


class Bitmap:
    """A bit per place, with the number of places before every 64 bytes."""

    def __init__(self, marks: np.ndarray):
        self.bits = np.packbits(marks)
        counts = np.add.reduceat(marks, np.arange(0, len(marks), 512), dtype=np.int64)
        self.before = (np.cumsum(counts) - counts).tolist()

    def select(self, k: int) -> int:
        at = bisect_right(self.before, k) - 1
        near = np.flatnonzero(np.unpackbits(self.bits[64 * at : 64 * at + 64]))
        return 512 * at + int(near[k - self.before[at]])


class Runs:
    """First places of runs, with the number of places before each run."""

    def __init__(self, marks: np.ndarray):
        edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
        self.starts, lengths = edges[::2].tolist(), edges[1::2] - edges[::2]
        self.before = (np.cumsum(lengths) - lengths).tolist()

    def select(self, k: int) -> int:
        at = bisect_right(self.before, k) - 1
        return self.starts[at] + k - self.before[at]


def container(marks: np.ndarray, count: int) -> Sorted | Bitmap | Runs:
    """The smallest form for ``count`` marked places."""
    runs = int(np.count_nonzero(marks[1:] > marks[:-1])) + int(marks[0])
    sizes = {Runs: 4 * runs, Sorted: 2 * count, Bitmap: SPAN // 8}
    return min(sizes, key=sizes.get)(marks)


class Boundaries:
    """The marked places of an array of booleans; ``len`` counts them."""

    def __init__(self, marks: np.ndarray):
        self.containers, self.firsts, self.before, self.count = [], [], [], 0
        for first in range(0, len(marks), SPAN):
            part = marks[first : first + SPAN]
            if count := int(np.count_nonzero(part)):
                self.containers.append(container(part, count))
                self.firsts.append(first)
                self.before.append(self.count)
                self.count += count

    def __len__(self) -> int:
        return self.count

    def select(self, k: int) -> int:
        """The k-th place in rising order, counted from 0."""
        at = bisect_right(self.before, k) - 1
        return self.firsts[at] + self.containers[at].select(k - self.before[at])
