"""Each operator against a plain version of itself, on small tables with nulls, empty texts, repeats and clashing columns."""

import math
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import interpolation, minhash, mixing, packing, quality, repeats, sharding, topk_search, toxicity, warc
from marquee.llm.hashing import squeezed

ODD = [(None, "a text without an id", None, None, None), (1, None, None, None, None), (2, "", "en", "s0", 0), (3, "twice the same row", "en", "s1", 18), (3, "twice the same row", "en", "s1", 18)]


def prose(seed, n, words=400):
    rnd = random.Random(seed)
    return " ".join(f"w{int(words * rnd.random() ** 2)}" for _ in range(n))


OPERATORS = {
    "quality": quality.judge, "good": quality.keep_good, "mix": mixing.mix, "taken": mixing.taken_documents, "near": minhash.near_duplicates,
    "distinct": minhash.drop_near_duplicates, "repeats": repeats.remove_repeats, "pack": packing.pack,
    "shard": lambda docs: sharding.shard(docs, ["doc_id", "text"], 4), "score": lambda docs: interpolation.score_texts(docs, "doc_id % 5 <> 1"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(docs_of, name):
    """Clashing column names, nulls everywhere and repeated rows give rows; no rows give none."""
    docs = docs_of([prose(1, 60)], ODD).withColumns({c: F.lit("x") for c in ("size", "part", "key", "kept", "slot", "n_words", "_verdict", "_gone", "_windows", "row", "_offset", "_range", "_recipe", "_recipe_source")})
    rows = OPERATORS[name](docs).collect()
    if name in ("quality", "near", "repeats", "shard", "score", "mix"):
        assert len(rows) == 6
    assert OPERATORS[name](docs.filter("doc_id > 99")).count() == 0


def test_quality_measures(docs_of):
    line = "one two three four five six seven eight nine"
    docs = docs_of([f"{line}\n{line}\nend # |", prose(2, 30) + " the and of"])
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert (got[0].n_words, got[0].n_symbols, got[0].n_dup_lines, got[0].n_repeat_words, got[0].base_failed) == (21, 2, 1, 18, True)
    assert got[1].kept and [r.doc_id for r in quality.keep_good(docs).collect()] == [1]


def test_stop_words_judge_only_their_languages(docs_of):
    text = " ".join(f"sana{i}" for i in range(30))
    langs = ["fi", "ru-RU", "en", "DE_at", "", None]
    docs = docs_of([], [(i, text, lang, "s", 0) for i, lang in enumerate(langs)])
    kept = {r.doc_id: r.kept for r in quality.judge(docs).collect()}
    assert kept == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False}
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {0, 1} and not quality.keep_good(docs.drop("lang")).count()


def test_very_long_clean_texts_are_kept(docs_of):
    docs = docs_of([" ".join(f"the w{i}" for i in range(500_001))])
    row = quality.judge(docs).select("n_words", "kept", "failed_rules").first()
    assert (row.n_words, row.kept, row.failed_rules) == (1_000_002, True, [])


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 97, 1000])
def test_permutation_is_one_to_one(spark, n):
    rows = spark.range(n).select(sharding.permuted(F.col("id"), n, 7).alias("p"))
    assert sorted(r.p for r in rows.collect()) == list(range(n))


def test_shards_do_not_depend_on_partitions(docs_of):
    docs = docs_of([prose(i, 5) for i in range(101)])
    one, other = ({(r.doc_id, r.shard, r.slot) for r in sharding.shard(d, ["doc_id"], 8).collect()} for d in (docs, docs.repartition(7)))
    slots = defaultdict(list)
    for _, shard, slot in one:
        slots[shard].append(slot)
    assert one == other and all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} == {12, 13}


def test_mix_meets_budgets_to_the_word(docs_of):
    docs = docs_of([prose(i, 20 + i) for i in range(40)])
    rows = mixing.mix(docs, weights=(5, 1), share=1.2, most=2.0).collect()
    taken = Counter()
    for r in rows:
        taken[r.source] += r.copies * r.size + r.part
    targets = {r.source: r.target for r in rows}
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert math.isclose(sum(targets.values()), 1.2 * sum(r.size for r in rows))
    assert sum(len(r.text.split()) for r in mixing.taken_documents(docs, weights=(5, 1), share=1.2).collect()) == sum(taken.values())


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs_of):
    rnd, texts = random.Random(5), []
    for group in range(6):
        base = prose(group, 120, 5000).split()
        for _ in range(12):
            copy = list(base)
            for at in rnd.sample(range(120), rnd.randrange(7)):
                copy[at] = f"x{rnd.random()}"
            texts.append(" ".join(copy))
    texts += ["few words", "FEW words", "", None]
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    root = lambda x: x if parent[x] == x else root(parent[x])
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs_of(texts)).collect()}
    assert got == {i: root(i) for i in range(len(texts))}


def test_pages_of_a_template_are_compared_in_blocks(docs_of, monkeypatch):
    """Pages that share most of their words stay apart, are hardly sent, and lose no link to a true copy."""
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 4_000)
    template = prose(1, 300, 5000)
    texts = [f"{template} {prose(i + 10, 70 - i % 3 * 12, 9000)}" for i in range(60)]
    texts += [f"{text} once more" for text in texts[:5]]
    sets = [shingles(t) for t in texts]
    linked = {(a, b) for a in range(65) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    docs = docs_of(texts)
    pairs = [(a, b, len(sets[a]), len(sets[b])) for a in range(65) for b in range(a)]
    got = minhash.confirmed_in_blocks(docs, docs.sparkSession.createDataFrame(pairs, "doc_id long, pivot long, doc_size long, pivot_size long"), 5, 75)
    assert {tuple(r) for r in got.collect()} == linked and 5 <= len(linked) < len(texts) ** 2 / 2


def test_maps_bound_the_similarity_from_above(spark):
    """Maps grow with their sets, so that sets far below the threshold are turned away, and none above it is."""
    rnd, rows, sizes = np.random.default_rng(8), [], {}
    base = rnd.integers(0, 2**63, 3000, np.uint64)
    for i, shared in enumerate([3000, 2900, 2600, 2000, 1500, 700, 60, 3]):
        own = np.concatenate([base[:shared], rnd.integers(0, 2**63, 300, np.uint64)])
        sizes[i] = set(own.tolist())
        rows.append((i, len(own), minhash.bitmap(own).tolist()))
    maps = spark.createDataFrame(rows, "doc_id long, n_shingles long, map array<long>")
    members = maps.select(F.lit(1).alias("key"), "doc_id", "n_shingles")
    none = spark.createDataFrame([], "id long, component long")
    got = {tuple(r)[:2] for r in minhash.open_pairs(members, maps, none, 75).collect()}
    similarity = {(a, b): len(sizes[a] & sizes[b]) / len(sizes[a] | sizes[b]) for a in sizes for b in range(a)}
    assert {p for p, x in similarity.items() if x >= 0.75} <= got <= {p for p, x in similarity.items() if x >= 0.68}


def test_repeated_passages_equal_brute_force(docs_of):
    shared = prose(77, 70, 5000)
    texts = [prose(i, 30 * (i % 4), 5000) + f" {shared if i % 3 == 0 else ' '.join(shared.split()[:49])} " + prose(i + 50, 25, 5000) for i in range(12)]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        words = text.split()
        keys = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, key in enumerate(keys) if seen.get(key, i) < i for j in range(50)}
        for key in keys:
            seen.setdefault(key, i)
        expected[i] = [w for k, w in enumerate(words) if k not in gone]
    got = {r.doc_id: r.text.split() for r in repeats.remove_repeats(docs_of(texts)).collect()}
    assert got == expected


def test_bins_hold_every_word_once_and_no_copies_together(docs_of):
    texts = [prose(i // 3, 30 + 7 * (i // 3 % 20)) for i in range(90)] + [prose(99, 450)]
    bins, words = defaultdict(list), Counter()
    for r in packing.pack(docs_of(texts), capacity=200).collect():
        bins[r.bin_id].append((r.offset, r.n_words, r.doc_id))
        words[r.doc_id] += r.n_words
    assert words == {i: len(t.split()) for i, t in enumerate(texts)}
    for pieces in bins.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:k]) for k in range(len(pieces))] and sum(p[1] for p in pieces) <= 200
        assert len({texts[p[2]] for p in pieces}) == len(pieces)


def test_documents_of_a_cluster_are_kept_apart(docs_of):
    docs = docs_of([prose(i, 5) for i in range(200)]).withColumns({"source": F.lit(None), "cluster": F.when(F.col("doc_id") < 150, F.col("doc_id") % 2)})
    bins = defaultdict(list)
    for r in packing.pack(docs, capacity=100, cluster_col="cluster").collect():
        bins[r.bin_id].append(r.doc_id % 2 if r.doc_id < 150 else None)
    assert all(clusters.count(c) <= 1 for clusters in bins.values() for c in (0, 1)) and max(map(len, bins.values())) > 1


def test_groups_are_sized_by_pieces(docs_of, monkeypatch):
    """Ten texts of 4,000 words give 4,000 pieces."""
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    groups = Counter(r.bin_id >> 32 for r in packing.pack(docs_of([prose(i, 4000) for i in range(10)]), capacity=10).collect())
    assert sum(groups.values()) == 4000 and max(groups.values()) <= 150


def test_best_fit_takes_the_tightest_bin():
    bins = packing.Bins(10)
    assert [bins.put(size, ())[0] for size in (7, 6, 3, 4)] == [0, 1, 0, 1]
    assert [bins.put(4, (1,))[0], bins.put(4, (1,))[0], bins.put(2, ())[0]] == [2, 3, 2]


@pytest.mark.parametrize("clashes, expected", [((), [0, 0, 0, 1, 1, 1, 2]), ((0b11,), [0, 0, 1, 1, 2, 2, 3]), ((0b11, 0b100), [0, 1, 2, 3, 4, 5, 6])])
def test_like_pieces_fill_a_bin_before_the_next(clashes, expected):
    bins = packing.Bins(10)
    assert [bins.put(3, clashes)[0] for _ in range(7)] == expected


def test_bins_equal_a_plain_best_fit():
    """Every piece goes where a search of all bins finds the least room, however like pieces follow each other."""
    rnd = np.random.default_rng(5)
    kinds = [(int(size), clashes) for size in rnd.integers(1, 30, 60) for clashes in ((), (0b111,), (0b11000, 0b100000))]
    bins, rooms, marks = packing.Bins(64), [], []
    for size, clashes in (kinds[k] for k in rnd.integers(0, len(kinds), 300) for _ in range(rnd.integers(1, 9))):
        fits = [room for room, held in zip(rooms, marks) if room >= size and all(held & clash != clash for clash in clashes)]
        chosen, before = bins.put(size, clashes)
        if chosen == len(rooms):
            assert not fits
            rooms.append(64)
            marks.append(0)
        else:
            assert rooms[chosen] == min(fits) and all(marks[chosen] & clash != clash for clash in clashes)
        assert before == 64 - rooms[chosen]
        rooms[chosen] -= size
        marks[chosen] = bins.marks[chosen]


def test_fluency_counts_and_learns(docs_of):
    texts = [" ".join(f"a{(k * 7 + i) % 50} b{(k * 7 + i) % 50}" for k in range(40)) for i in range(60)]
    rows = interpolation.score_texts(docs_of(texts), "doc_id % 5 <> 1").collect()
    trained = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in [*t.split(), None])
    n, v = sum(trained.values()), len(trained)
    for r in rows:
        base = sum(math.log10((trained[w] + 0.5) / (n + 0.5 * (v + 1))) for w in [*texts[r.doc_id].split(), None])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (81, 81, n) and math.isclose(r.base_score, base)
        assert r.trained or r.score > 0.8 * base


def test_sums_of_very_frequent_words_do_not_wrap():
    key, count = squeezed(np.array([7], np.uint64)), squeezed(np.array([3_000_000_000], np.uint32))
    sent = pa.RecordBatch.from_pylist([{"part": 0, "n": 1, "bundle": b, "hashes": key, "counts": count} for b in (10, 11)], schema=interpolation._SENT)
    rows = [row for batch in interpolation._summed([sent]) for row in batch.to_pylist()]
    tokens = SimpleNamespace(token=np.array([0]), before=np.array([0]), pair=np.array([0]))
    for left_out, expected in ((False, 6e9), (True, 3e9)):
        sums = [(order, 0, rows[0]["data"], rows[0]["more"]) for order in (1, 2)]
        assert interpolation._estimates(tokens, sums, 10**10, left_out)[0][0] == expected


@pytest.mark.parametrize("n, gap", [(700, 1), (9_000, 6_144)])
def test_top_k_equals_brute_force(spark, n, gap):
    """Ids one after another, and ids so far apart that none share a range."""
    rnd = np.random.default_rng(3)
    vectors = {i * gap: rnd.integers(-3, 4, 5) / 4 for i in range(n)}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()] + [(-1, None), (-2, [None] * 5), (-3, [float("nan")] * 5)]
    got = topk_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % (100 * gap) == 0, k=4, scale=8).collect()
    whole, expected = {i: np.floor(v * 8).astype(int) for i, v in vectors.items()}, set()
    for q in range(0, n * gap, 100 * gap):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == expected


def test_toxicity_on_held_out_texts(spark, docs_of):
    """The insult is made up for the test."""
    texts = [prose(i, 40, 60) + (" grumblor" if i % 6 == 0 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(0, 600)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    rows = [r for r in toxicity.score(docs_of(texts), labels, "doc_id % 5 <> 1").collect() if r.doc_id % 5 == 1]
    right = sum(r.predicted == (r.doc_id % 6 == 0) for r in rows)
    assert right > 0.9 * len(rows) and all(0 <= r.score <= 1 for r in rows)


def test_toxic_share_holds_for_all_texts(spark, docs_of, monkeypatch):
    """As many texts reach the threshold as the labels call for, also where models learn from few. The insults are made up for the test."""
    monkeypatch.setattr(toxicity, "OTHER_TEXTS", 150)
    texts = [prose(i, 40, 60) + " grumblor" * (i % 6 == 0) + f" {'snarfwit' if i % 4 else 'plain'}" for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(0, 1200)], "doc_id long, toxic int")
    rows = [r for r in toxicity.score(docs_of(texts), labels, "doc_id % 5 <> 1").collect() if r.doc_id % 5 != 1]
    assert len(rows) == 960 and 160 <= sum(r.predicted for r in rows) <= 162


@pytest.mark.parametrize("range_captures", [100_000, 1])
def test_archives_round_trip_in_order(spark, monkeypatch, range_captures):
    monkeypatch.setattr(warc, "RANGE_CAPTURES", range_captures)
    pages = [(i, f"http://www.site{i % 3}.org/p{i % 7}?q=é {i}", f"<p>page {i % 20}\r\n\r\nWARC/1.1\r\n</p>") for i in range(50)] + [(None, None, None), (60, "", "")]
    rows = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)).collect()
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in rows}
    assert len(rows) == 52 and got[3] == (len(pages[3][2]), "response", None) and got[43] == (len(pages[43][2]), "revisit", 3)
    order = [(r.url_key, r.captured_at, r.page_id is None, r.page_id or 0) for r in sorted(rows, key=lambda r: (r.range, r.place))]
    assert order == sorted(order)
