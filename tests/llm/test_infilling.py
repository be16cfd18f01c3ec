"""Cuts for fill-in-the-middle training: the boundary set against a plain list, and texts against an exact round trip."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.boundaries import SPAN, Bitmap, Boundaries, Runs, Sorted, container
from marquee.llm.fill_in_middle import fill_in_middle, possible_cuts, restored

ODD = [(None, "a text without an id", None, None, None), (90, None, None, None, None), (91, "", "en", "s0", 0), (92, "has a <M> mark", "en", "s1", 14), (92, "has a <M> mark", "en", "s1", 14)]


@pytest.mark.parametrize("share, form", [(0.001, Sorted), (0.5, Bitmap), (0.99999, Runs)])
def test_every_container_finds_every_place(share, form):
    marks = np.random.default_rng(7).random(SPAN) < share
    places = np.flatnonzero(marks).tolist()
    held = container(marks, len(places))
    assert isinstance(held, form) and [held.select(k) for k in range(len(places))] == places


def test_places_across_containers():
    marks = np.zeros(5 * SPAN + 3, bool)
    marks[:SPAN + 10], marks[3 * SPAN::3], marks[-1] = True, True, True
    cuts, places = Boundaries(marks), np.flatnonzero(marks)
    assert len(cuts) == len(places) and all(cuts.select(k) == places[k] for k in [*range(0, len(places), 97), len(places) - 1])


def test_cuts_fall_between_characters_or_before_words():
    text = " één  naïve 漢字\ntest ".encode()

    def pieces(unit):
        cuts = possible_cuts(text, unit)
        places = [cuts.select(k) for k in range(len(cuts))]
        return [text[start:end].decode() for start, end in zip(places, places[1:])]

    assert pieces("character") == list(text.decode())
    assert pieces("word") == [" ", "één  ", "naïve ", "漢字\n", "test "]


@pytest.mark.parametrize("unit", ["character", "word"])
def test_texts_come_back_exactly(docs_of, unit):
    texts = [f"{'wörd' * (i % 3)} text {i} < P> <S 漢字\n" * (i % 5 + 1) for i in range(80)] + ["é漢x" * 60_000]
    docs = docs_of(texts, ODD).withColumns({"form": F.lit("x"), "N_Units": F.lit(1), "extra": F.array("doc_id")})
    rows = fill_in_middle(docs, unit).withColumn("before", restored(F.col("text"), F.col("form"))).collect()
    assert sorted(r.before for r in rows) == sorted([*texts, *(row[1] or "" for row in ODD)])
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and all(r.form == "plain" for r in rows if (r.doc_id or 0) >= 90)
    for r in rows:
        if unit == "character" and r.form != "plain":
            first, middle = r.prefix_units, r.middle_units
            parts = {"P": r.before[:first], "M": r.before[first:first + middle], "S": r.before[first + middle:]}
            assert r.n_units == len(r.before) and r.text == "".join(f"<{key}>{parts[key]}" for key in ("PSM" if r.form == "psm" else "SPM"))


def test_no_documents_and_unknown_units(docs_of):
    assert fill_in_middle(docs_of([])).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(docs_of([]), "page")
