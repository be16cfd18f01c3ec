"""A suffix automaton over the words of many items, to find their passages in a stream of words."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

_NEVER = 1 << 60


class SuffixAutomaton:
    """Every run of words that occurs in some item, in memory proportional to the items.

    A state stands for runs of words that always occur together; its
    transitions lead on by one word and its link to the longest shorter suffix
    that occurs elsewhere too. Following a stream of words from state to state
    gives, at every word, the longest match that ends there.

    Each item comes with a width: its windows are its runs of that many words.
    """

    def __init__(self, items: Iterable[tuple[Hashable, list[bytes], int]]):
        self.after, self.link, self.size = [{}], [-1], [0]
        items = [item for item in items if item[1]]
        for _, words, _ in items:
            last = 0
            for word in words:
                last = self._extended(last, word)
        #: Per state, the widths of the windows that it stands for, each with the items that have them.
        self.windows: dict[int, dict[int, set]] = {}
        for name, words, width in items:
            self._mark(name, words, width)
        #: Per state, the width of the shortest window that any of its runs ends with.
        self.shortest = [_NEVER] * len(self.size)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            self.shortest[state] = min(self.shortest[self.link[state]], *self.windows.get(state, ()), _NEVER)
        self._ending: dict[tuple[int, int], tuple[int, frozenset]] = {}
        self.widest = max((width for _, _, width in items), default=0)

    def _add(self, size: int, link: int, after: dict) -> int:
        self.size.append(size)
        self.link.append(link)
        self.after.append(after)
        return len(self.size) - 1

    def _extended(self, last: int, word: bytes) -> int:
        """The state of a run one word longer than ``last``'s longest, made if there is none."""
        known = self.after[last].get(word)
        if known is not None:
            return self._exact(last, known, word)
        new, state = self._add(self.size[last] + 1, 0, {}), last
        while state >= 0 and word not in self.after[state]:
            self.after[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._exact(state, self.after[state][word], word)
        return new

    def _exact(self, state: int, target: int, word: bytes) -> int:
        """``target``, split if it also stands for runs longer than ``state``'s longest and ``word``."""
        if self.size[target] == self.size[state] + 1:
            return target
        split = self._add(self.size[state] + 1, self.link[target], dict(self.after[target]))
        self.link[target] = split
        while state >= 0 and self.after[state].get(word) == target:
            self.after[state][word] = split
            state = self.link[state]
        return split

    def _mark(self, name: Hashable, words: list[bytes], width: int) -> None:
        state, size = 0, 0
        for word in words:
            state, size = self.after[state][word], size + 1
            if size > width:
                size = width
            while self.size[self.link[state]] >= size:
                state = self.link[state]
            if size == width:
                self.windows.setdefault(state, {}).setdefault(width, set()).add(name)

    def _windows_ending(self, state: int, size: int) -> tuple[int, frozenset]:
        """The widest window that a match of ``size`` words ends with, and the items that have any."""
        key = state, min(size, self.widest)
        if key not in self._ending:
            widest, names = 0, set()
            while state > 0:
                for width, having in self.windows.get(state, {}).items():
                    if width <= size:
                        widest, names = max(widest, width), names | having
                state = self.link[state]
            self._ending[key] = widest, frozenset(names)
        return self._ending[key]

    def found_in(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans ``(start, end)`` of the words inside windows, in order and apart, and the items that have those windows."""
        afters, links, sizes, shortest = self.after, self.link, self.size, self.shortest
        spans, names, state, size = [], set(), 0, 0
        for at, word in enumerate(words, 1):
            following = afters[state].get(word)
            while following is None and state:
                state = links[state]
                size = sizes[state]
                following = afters[state].get(word)
            if following is None:
                continue
            state = following
            size += 1
            if size >= shortest[state]:
                width, having = self._windows_ending(state, size)
                names |= having
                start = at - width
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, names
