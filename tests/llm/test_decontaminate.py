"""Removal of test items from texts, against a search of every window."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from marquee.llm import decontaminate as module
from marquee.llm.automaton import SuffixAutomaton
from marquee.llm.decontaminate import decontaminate

ITEMS = "item_id long, text string"


def plain(texts, items, length, coverage=1.0):
    """Per text, the places of words inside any window and the names of the items with one."""
    out = []
    for words in texts:
        hit, names = set(), set()
        for name, item in items:
            width = min(length, max(1, math.ceil(coverage * len(item))))
            windows = {tuple(item[i:i + width]) for i in range(len(item) - width + 1)} if item else set()
            for i in range(len(words) - width + 1):
                if tuple(words[i:i + width]) in windows:
                    hit.update(range(i, i + width))
                    names.add(name)
        out.append((hit, names))
    return out


@pytest.mark.parametrize("seed", range(60))
def test_automaton_equals_a_search_of_all_windows(seed):
    """Few different words make items overlap, repeat themselves and end inside each other."""
    rnd = random.Random(seed)
    sequence = lambda most: [b"%d" % rnd.randrange(2 + seed % 3) for _ in range(rnd.randrange(most))]
    items = [(name, sequence(9)) for name in range(6)]
    texts = [sequence(40) for _ in range(5)]
    length = rnd.randrange(1, 6)
    automaton = SuffixAutomaton((name, words, min(length, len(words))) for name, words in items)
    for words, (hit, names) in zip(texts, plain(texts, items, length)):
        spans, found = automaton.found_in(words)
        assert found == names and [i for start, end in spans for i in range(start, end)] == sorted(hit)
        assert all(end < start for (_, end), (start, _) in zip(spans, spans[1:]))


@pytest.mark.parametrize("block_words, coverage", [(500_000, 1.0), (40, 1.0), (40, 0.7)])
def test_texts_lose_exactly_the_shared_passages(spark, docs_of, monkeypatch, block_words, coverage):
    """Also with items divided into several automata and into pieces."""
    monkeypatch.setattr(module, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(module, "PIECE_WORDS", 7)
    rnd = random.Random(4)
    item = lambda n: " ".join(f"W{rnd.randrange(30)}é," for _ in range(n))
    items = [(i, item(n)) for i, n in enumerate([3, 5, 6, 12, 25, 60])] + [(10, None), (11, " ,;"), (None, item(8)), (3, item(9))]
    texts = [f"Start: {item(4)}\n" + " -- ".join(rnd.choice(items)[1] or "x" for _ in range(3)).lower() + f" {item(5)} End." for _ in range(40)]
    words = lambda text: re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    expected = plain(map(words, texts), [(name, words(text)) for name, text in items], 6, coverage)
    docs = docs_of(texts, [(50, None, None, None, None), (51, "", "en", "s", 0)]).withColumns({"items": F.lit(1), "_spans": F.lit("kept")})
    rows = {r.doc_id: r for r in decontaminate(docs, spark.createDataFrame(items, ITEMS), length=6, coverage=coverage).collect()}
    for i, (text, (hit, names)) in enumerate(zip(texts, expected)):
        row, left = rows[i], [word for at, word in enumerate(words(text)) if at not in hit]
        assert (row.n_words, row.n_hit, row.items, row["_spans"]) == (len(words(text)), len(hit), sorted(map(str, names - {None})), "kept")
        assert words(row.text) == left and (hit or row.text == text)
    assert [(rows[i].n_words, rows[i].n_hit, rows[i].items) for i in (50, 51)] == [(0, 0, [])] * 2 and rows[50].text is None


def test_without_items_or_documents(spark, docs_of):
    none = spark.createDataFrame([], ITEMS)
    row = decontaminate(docs_of(["a text, as it was"]), none).first()
    assert (row.text, row.n_words, row.n_hit) == ("a text, as it was", 5, 0)
    assert decontaminate(docs_of([]), spark.createDataFrame([(1, "a b c")], ITEMS)).count() == 0


def test_only_the_passage_goes(spark, docs_of):
    items = spark.createDataFrame([(1, "What is the answer?")], ITEMS)
    row = decontaminate(docs_of(["Q: (WHAT -- is\nthe answer), you ask. Next"]), items).first()
    assert row.text == "Q: (), you ask. Next" and row.items == ["1"]
