"""The corpus queries as users call them, over whole tables with odd rows, against plain Python."""

import hashlib
import math
import os
import re
import zlib
from base64 import b32encode
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from marquee.llm import queries
from tests.conftest import data_dir

ODD = data_dir("odd") if os.path.isdir(data_dir("odd")) else data_dir("sf0.001")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def rest(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.fixture(scope="module")
def docs(spark):
    return {r.doc_id: r for r in spark.read.parquet(f"{ODD}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def texts(docs):
    return {i: WORD.findall(r.text or "") for i, r in docs.items()}


def rows_of(spark, query):
    rows = query(spark, ODD).collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards(spark, docs):
    slots = defaultdict(list)
    for i, r in rows_of(spark, queries.shard_documents).items():
        data = (docs[i].text or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and sum(map(len, slots.values())) == len(docs)


def test_mix(spark, docs, texts):
    sizes, taken, targets = Counter(), Counter(), {}
    for i, r in docs.items():
        sizes[r.source] += len(texts[i])
    for i, r in rows_of(spark, queries.mix_sources).items():
        source = docs[i].source
        assert (r["size"], r.source_size) == (len(texts[i]), sizes[source]) and 0 <= r.taken <= 2 * r["size"]
        taken[source] += r.taken
        targets[source] = r.target
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    open_, goal = set(sizes), 1.5 * sum(sizes.values())
    expected = {}
    while True:
        share = goal / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * share > 2 * sizes[s]}
        if not full:
            break
        expected |= {s: 2 * sizes[s] for s in full}
        goal, open_ = goal - sum(2 * sizes[s] for s in full), open_ - full
    expected |= {s: weights[s] * share for s in open_}
    assert targets == pytest.approx(expected) and all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_quality(spark, docs, texts):
    for i, r in rows_of(spark, queries.judge_quality).items():
        words, seen = texts[i], defaultdict(list)
        for k in range(len(words) - 7):
            seen[tuple(words[k:k + 8])].append(k)
        repeated = {k + j for starts in seen.values() if len(starts) > 1 for k in starts for j in range(8)}
        lines = [line for line in (docs[i].text or "").split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", docs[i].text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_repeated_passages(spark, texts):
    first, got = {}, rows_of(spark, queries.remove_repeated_passages)
    for i in sorted(texts):
        words = texts[i]
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, window in enumerate(windows) if first.setdefault(window, i) < i for j in range(50)}
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(words), len(gone), sha(kept))


def test_near_duplicates(spark, docs):
    sets, holders, parent = {}, defaultdict(list), {i: i for i in docs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, r in docs.items():
        words = WORD.findall(lower(r.text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        for shingle in sets[i]:
            holders[shingle].append(i)
    common = Counter((a, b) for ids in holders.values() for a in ids for b in ids if a < b)
    for (a, b), both in common.items():
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    for i, r in rows_of(spark, queries.group_near_duplicates).items():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), root(i), root(i) == i)


def test_fluency_counts(spark, texts, docs):
    tokens = {i: [*WORD.findall(lower(r.text)), None] for i, r in docs.items()}
    counts = Counter(token for i, own in tokens.items() if rest(i, 5) != 1 for token in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, r in rows_of(spark, queries.score_fluency).items():
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (distinct + 1))) for token in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (rest(i, 5) == 1, len(tokens[i]), sum(counts[t] > 0 for t in tokens[i]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_toxicity_columns(spark, docs):
    for i, r in rows_of(spark, queries.score_toxicity).items():
        assert r.held_out == (rest(i, 4) == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_archives(spark):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{ODD}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    got = rows_of(spark, queries.archive_pages)
    assert got.keys() == pages.keys()
    for i, r in got.items():
        digest, original = b32encode(hashlib.sha1(pages[i]).digest()).decode(), first[pages[i]]
        assert (r.payload_bytes, r.payload_digest) == (len(pages[i]), digest)
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", original))


def test_infilling(spark, docs):
    for i, r in rows_of(spark, queries.rearrange_for_infilling).items():
        text, draws = docs[i].text or "", [int(sha(f"1:{i}")[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted(h % (len(text) + 1) for h in draws[:2])
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
            expected = ("plain", None, None, sha(text))
        elif draws[3] % 100 < 20:
            expected = ("spm", a, b - a, sha(f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"))
        else:
            expected = ("psm", a, b - a, sha(f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"))
        assert (r.form, r.prefix_chars, r.middle_chars, r.output_sha256) == expected and (r.n, r.restored_sha256) == (len(text), sha(text))


def test_test_items(spark, docs):
    find, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall, defaultdict(set)
    for r in spark.read.parquet(f"{ODD}/benchmark.parquet").collect():
        words = find(lower(r.text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(str(r.item_id))
    hits = 0
    for i, r in rows_of(spark, queries.remove_test_items).items():
        words, hit, items = find(lower(docs[i].text)), set(), set()
        for width in {len(w) for w in windows}:
            for k in range(len(words) - width + 1):
                if found := windows.get(tuple(words[k:k + width])):
                    hit.update(range(k, k + width))
                    items |= found
        hits += bool(hit)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert hits


def test_nearest_and_compressed_vectors(spark):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{ODD}/embeddings.parquet").collect()}
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in usable if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        expected |= {(q, place, i, -score) for place, (score, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, ODD).collect()} == expected
    coded = rows_of(spark, queries.compress_vectors)
    assert coded.keys() == usable.keys() and all(re.fullmatch("(0[0-9a-f]){8}", r.code) for r in coded.values())


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_pipeline_stages(spark, docs, number):
    """Each stage keeps the columns of its input, takes odd rows and clashing columns, and gives no rows for none."""
    _, stage = corpus_pipeline.STAGES[number]
    table = spark.read.parquet(f"{ODD}/documents.parquet").limit(200)
    extra = table.selectExpr("*", "text as kept", "doc_id as _gone", "1 as n_words", "source as size")
    odd = extra.union(extra.limit(3)).union(extra.selectExpr("cast(null as bigint)", "text", "lang", "cast(null as string)", "n_chars", "kept", "_gone", "n_words", "size").limit(2))
    result = stage(spark, odd, ODD)
    assert result.count() > 0 and (number == len(corpus_pipeline.STAGES) - 1 or result.columns == odd.columns)
    assert stage(spark, odd.filter("1 = 0"), ODD).count() == 0
