"""Score texts with an n-gram language model smoothed by deleted interpolation.

The probability of a token after another mixes three estimates: how often the
pair follows its first token, how common the token is, and a uniform share for
tokens never seen. How far each is to be trusted depends on how often the
context was seen, so the weights are learned per bucket of context frequency.
Expectation-maximisation fits them to texts whose own counts were left out.

Counts are exact and cover the whole corpus. Texts are handled in bundles. A
bundle sends each distinct token and pair once, with its count, to the part of
the table that sums them, and gets the sums back in the same order. Traffic
thus grows with the distinct pairs of the bundles, and no vocabulary is ever
held in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.bundles import ROW_DDL, by_bundle, gathered, number_of_bundles, packed_texts
from marquee.llm.columns import stored
from marquee.llm.hashing import WordHashes, batches_of, joined, squeezed, unsqueezed, words_of

#: One bundle in so many is left out of the counts that the weights are fitted with.
FOLDS = 10

#: Context counts of 0, 1, 2-3, 4-7, ... share weights.
BUCKETS = 24

#: Estimates are grouped by their logarithm for fitting: steps per factor of ten, and the least step.
STEPS, LEAST = 8, -10 * 8

_ONE, _TWO = 1, 2
_END, _BEGIN = 0x5EED0000E0D, 0x5EED0000B61


class Tokens:
    """A bundle's tokens with what their distinct singles and pairs are called."""

    def __init__(self, docs: pa.Table, hashes: WordHashes):
        texts = [hashes.of(words_of(text, lower=True)) for text in docs.column("text").to_pylist()]
        self.lengths = np.array([len(words) + 1 for words in texts])
        self.trained = np.repeat(docs.column("trained").to_numpy(zero_copy_only=False).astype(bool), self.lengths)
        last = np.cumsum(self.lengths) - 1
        self.starts = last + 1 - self.lengths
        # One more element for the mark that stands before the first token, since it is a context.
        token = np.full(int(self.lengths.sum()) + 1, _END, np.uint64)
        token[-1] = _BEGIN
        inner = np.ones(len(token), bool)
        inner[last], inner[-1] = False, False
        token[inner] = np.concatenate(texts)
        del texts, inner
        before = np.roll(token, 1)[:-1]
        before[self.starts] = _BEGIN
        self.pairs, pair = np.unique(joined(before, token[:-1]), return_inverse=True)
        self.pair = pair.astype(np.int32)
        del before, pair
        self.singles, place = np.unique(token, return_inverse=True)
        place = place.astype(np.int32)
        self.token, self.before = place[:-1], np.roll(place, 1)[:-1]
        self.before[self.starts] = place[-1]

    def counted(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Distinct hashes by order, with how often the training texts have them."""
        singles = np.bincount(self.token[self.trained], minlength=len(self.singles))
        singles[np.searchsorted(self.singles, np.uint64(_BEGIN))] = self.trained[self.starts].sum()
        return {_ONE: (self.singles, singles), _TWO: (self.pairs, np.bincount(self.pair[self.trained], minlength=len(self.pairs)))}


def _slices(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the table begins in sorted hashes; parts are ranges of the upper half."""
    edges = (np.arange(1, parts, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts) << np.uint64(32)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def _short(hashes: np.ndarray, order: int, parts: int) -> bytes:
    """Sorted hashes by their distances. Of pairs, which are far more than single tokens, 40 bits within a part tell enough apart."""
    if order == _TWO:
        hashes = hashes >> np.uint64(max(0, 24 - parts.bit_length()))
    return squeezed(np.diff(hashes, prepend=np.uint64(0)))


def _long(data: bytes) -> np.ndarray:
    return np.cumsum(unsqueezed(data, np.uint64), dtype=np.uint64)


_SENT = pa.schema([("part", pa.int32()), ("n", pa.int32()), ("bundle", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])
_SUMS = pa.schema([("bundle", pa.int32()), ("kind", pa.int32()), ("place", pa.int32()), ("data", pa.binary()), ("more", pa.binary()), ("tokens", pa.int64()), ("distinct", pa.int64())])


def _counts(parts: int):
    def send(batches):
        hashes = WordHashes()

        def rows():
            for bundle, docs, _ in by_bundle(batches):
                for order, (keys, counts) in Tokens(docs, hashes).counted().items():
                    at = _slices(keys, parts)
                    for part in np.flatnonzero(np.diff(at)):
                        own = slice(at[part], at[part + 1])
                        yield int(part), order, bundle, _short(keys[own], order, parts), squeezed(counts[own].astype(np.uint32))

        yield from batches_of(rows(), _SENT, lambda row: len(row[3]), 4_000_000)

    return send


def _summed(batches):
    """Sums of a part, sent back to each bundle in the order it asked; all but its own fold's in ``more``."""
    def answers(order, bundles, hashes, counts):
        lengths = [len(x) for x in hashes]
        keys, place = np.unique(np.concatenate(hashes), return_inverse=True)
        every = np.concatenate(counts)
        held = np.repeat(np.array(bundles) % FOLDS == 0, lengths)
        total = np.bincount(place, every, len(keys)).astype(np.int64)
        rest = np.bincount(place, every * ~held, len(keys)).astype(np.int64)
        words = total[keys != _BEGIN] if order == _ONE else total[:0]
        figures = int(words.sum()), int((words > 0).sum())
        for bundle, own in zip(bundles, np.split(place, np.cumsum(lengths)[:-1])):
            yield bundle, order, part, squeezed(total[own].astype(np.uint64)), squeezed(rest[own].astype(np.uint64)) if bundle % FOLDS == 0 else None, *figures
            figures = 0, 0

    part, order, held = None, None, []
    for batch in batches:
        for now, n, bundle, hashes, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if (now, n) != (part, order):
                if held:
                    yield from batches_of(answers(order, *zip(*held)), _SUMS, lambda row: len(row[3]), 4_000_000)
                part, order, held = now, n, []
            held.append((bundle, _long(hashes), unsqueezed(counts, np.uint32)))
    if held:
        yield from batches_of(answers(order, *zip(*held)), _SUMS, lambda row: len(row[3]), 4_000_000)


def _estimates(tokens: Tokens, sums: list[tuple], total: int, left_out: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every token: its count, the bucket of its context, and the estimates from the pair and from the token."""
    by_order = {order: np.concatenate([unsqueezed(more if left_out else data, np.uint64) for n, _, data, more in sums if n == order]).astype(float) for order in (_ONE, _TWO)}
    count, context, pair = by_order[_ONE][tokens.token], by_order[_ONE][tokens.before], by_order[_TWO][tokens.pair]
    bucket = np.minimum(np.frexp(context)[1], BUCKETS - 1)
    return count, bucket, pair / np.maximum(context, 1), count / max(total, 1)


_TALLY = pa.schema([("bucket", pa.int32()), ("pair", pa.int32()), ("single", pa.int32()), ("n", pa.int64())])


def _tallied(total: int):
    """Held-out training tokens by bucket and rounded estimates."""
    def step(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, np.maximum(np.round(np.log10(np.maximum(x, 1e-30)) * STEPS), LEAST), LEAST - 1).astype(np.int64) - LEAST + 1

    def tally(batches):
        hashes, width = WordHashes(), 2 - LEAST

        # A function of its own, so that a bundle's arrays are gone before the next one's are made.
        def cells(docs, sums):
            tokens = Tokens(docs, hashes)
            _, bucket, pair, single = _estimates(tokens, sums, total, True)
            cell = ((bucket * width + step(pair)) * width + step(single))[tokens.trained]
            return np.unique(cell, return_counts=True)

        def rows():
            for _, docs, sums in by_bundle(batches):
                for at, n in zip(*cells(docs, sums)):
                    yield at // width // width, at // width % width, at % width, n

        yield from batches_of(rows(), _TALLY)

    return tally


def fitted(cells: np.ndarray, vocabulary: int, rounds: int = 60) -> np.ndarray:
    """Weights of the pair, token and uniform estimates for each bucket, by expectation-maximisation.

    ``cells`` has rows of bucket, rounded estimates and number of tokens. A
    bucket without tokens keeps even weights.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    if not len(cells):
        return weights
    bucket, n = cells[:, 0], cells[:, 3].astype(float)
    value = np.where(cells[:, 1:3] > 0, 10.0 ** ((cells[:, 1:3] + LEAST - 1) / STEPS), 0)
    value = np.column_stack([value, np.full(len(cells), 1 / (vocabulary + 1))])
    for _ in range(rounds):
        share = weights[bucket] * value
        share *= (n / share.sum(axis=1))[:, None]
        got = np.column_stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)])
        # One imagined token for each estimate keeps every weight above zero.
        weights = (got + 1) / (got + 1).sum(axis=1, keepdims=True)
    return weights


_SCORED = pa.schema([("doc_id", pa.int64()), ("trained", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def _scored(total: int, vocabulary: int, weights: np.ndarray):
    hashes = WordHashes()

    # A function of its own, so that a bundle's arrays are gone before the next one's are made.
    def scores(docs: pa.Table, sums: list[tuple]) -> pa.RecordBatch:
        tokens = Tokens(docs, hashes)
        count, bucket, pair, single = _estimates(tokens, sums, total, False)
        per_text = lambda x: np.add.reduceat(x, tokens.starts)
        known = per_text((count > 0).astype(np.int64))
        base = per_text(np.log10((count + 0.5) / (total + 0.5 * (vocabulary + 1))))
        mixed = per_text(np.log10(weights[bucket, 0] * pair + weights[bucket, 1] * single + weights[bucket, 2] / (vocabulary + 1)))
        columns = [docs.column("doc_id").combine_chunks(), docs.column("trained").combine_chunks(), tokens.lengths, known, base, mixed]
        return pa.RecordBatch.from_arrays([c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c, t) for c, t in zip(columns, _SCORED.types)], schema=_SCORED)

    def score(batches):
        for _, docs, sums in by_bundle(batches):
            yield scores(docs, sums)

    return score


def score_texts(docs: DataFrame, trained: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text under a model of those for which the condition ``trained`` holds.

    Returns ``doc_id``, ``trained``, ``n_tokens`` (words, lower-cased A-Z, and
    one end), ``n_known`` (those that the training texts have), ``train_tokens``,
    ``base_score`` (each token by its own count plus a half) and ``score``.
    Null and empty texts are an end alone. A null id is an id like any other, a
    null condition is false, and repeated rows are scored, and counted, each by
    itself. A table without rows gives none.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.expr(trained), F.lit(False)).alias("trained"))
    bundles = number_of_bundles(docs)
    texts = packed_texts(docs, bundles)
    sent = gathered(texts).mapInArrow(_counts(bundles), "part int, n int, bundle int, hashes binary, counts binary")
    sums = stored(sent.repartition("part").sortWithinPartitions("part", "n").mapInArrow(_summed, f"{ROW_DDL}, tokens long, distinct long"))
    total, vocabulary = (x or 0 for x in sums.agg(F.sum("tokens"), F.sum("distinct")).first())
    columns = ["bundle", "kind", "place", "data", "more"]
    held = F.col("bundle") % FOLDS == 0
    left_out = packed_texts(docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(bundles)) % FOLDS == 0), bundles).union(sums.filter(held).select(columns))
    cells = gathered(left_out).mapInArrow(_tallied(total), "bucket int, pair int, single int, n long").groupBy("bucket", "pair", "single").agg(F.sum("n"))
    weights = fitted(np.array(cells.collect(), np.int64).reshape(-1, 4), vocabulary)
    both = texts.union(sums.select(columns).withColumn("more", F.lit(None).cast("binary")))
    scored = gathered(both).mapInArrow(_scored(total, vocabulary, weights), "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))
