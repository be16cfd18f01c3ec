"""Find toxic texts with classifiers trained on confirmed examples and unlabelled text.

Few texts are labelled toxic and nothing says that the others are clean, so
the unlabelled ones are not taken for negative. Their loss, less what the
toxic ones among them must contribute given how common those are, estimates
the loss on clean texts. That estimate must not fall below zero; where it
does, training steps back instead of fitting noise (non-negative
positive-unlabelled learning).

Several logistic models learn from random samples of bounded size, each in a
task of its own. Their mean scores every text, which is one pass over the
corpus. What score counts as toxic is then settled on all texts, not on samples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import small, stored
from marquee.llm.hashing import REMEMBERED_WORDS, batches_of, rows_of, words_of

#: Words are hashed to so many features.
FEATURES = 1 << 18

#: Models, and the texts that each learns from at most (expected number, per kind).
MODELS, TOXIC_TEXTS, OTHER_TEXTS = 4, 1_500, 4_500

#: Features that fewer texts of a sample have teach it nothing general.
LEAST_TEXTS = 10

#: The score that as many unlabelled texts reach as should be toxic.
THRESHOLD = 0.3

#: Margins are counted in so many steps per unit to find the one for THRESHOLD.
STEPS = 1_000


class Features(dict):
    """The features of words, worked out once while remembered.

    A word stands for itself and, since languages inflect and compound, for
    its first four and first six bytes. Case and marks around it do not count.
    """

    def __init__(self):
        super().__init__()
        self.table = np.empty((REMEMBERED_WORDS, 3), np.int64)

    def __missing__(self, word: bytes) -> int:
        at = self[word] = len(self)
        if at == len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        bare = word.strip(b".,;:!?\"'()[]")
        self.table[at] = [xxhash.xxh3_64_intdigest(part) % FEATURES for part in (bare, bare[:4] + b"-", bare[:6] + b"-")]
        return at

    def of(self, text: str | None) -> np.ndarray:
        """The distinct features of a text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = set(words_of(text, lower=True))
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.unique(self.table[at])


def _featured(batches):
    schema = pa.schema([("model", pa.int32()), ("toxic", pa.bool_()), ("features", pa.list_(pa.int32()))])
    known = Features()

    def rows():
        for models, toxic, text in rows_of(batches, "models", "toxic", "text"):
            found = known.of(text)
            yield from ((model, toxic, found) for model in models)

    yield from batches_of(rows(), schema, lambda row: len(row[2]), 200_000)


def train(toxic: list[np.ndarray], other: list[np.ndarray], prior: float, steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model, without its constant, by gradient descent on the non-negative risk.

    Each text is a list of feature numbers and counts as a vector of equal
    values of length one. ``prior`` is the share of toxic texts among the
    others. The constant is left to :func:`constant`: training on positive and
    unlabelled texts ranks well but leaves scores too low.
    """
    texts = [*toxic, *other]
    lengths = np.array([len(x) for x in texts])
    where, column = np.repeat(np.arange(len(texts)), lengths), np.concatenate(texts).astype(np.int64)
    common = (np.bincount(column, minlength=FEATURES) >= LEAST_TEXTS)[column]
    where, (used, column) = where[common], np.unique(column[common], return_inverse=True)
    value = 1 / np.sqrt(np.maximum(lengths, 1))[where]
    positive = np.arange(len(texts)) < len(toxic)
    w, b = np.zeros(len(used)), np.log(prior / (1 - prior))
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(where, w[column] * value, len(texts)) + b
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_clean = -np.log(1 - p + 1e-12)
        clean_risk = as_clean[~positive].mean() - prior * as_clean[positive].mean()
        # Gradients of the losses by margin: p - 1 for "toxic", p for "clean".
        clean = np.where(positive, -prior * p / len(toxic), p / len(other))
        slope = -clean if clean_risk < 0 else clean + np.where(positive, prior * (p - 1) / len(toxic), 0)
        gradient = np.append(np.bincount(column, slope[where] * value, len(used)) + decay * w, slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    out = np.zeros(FEATURES)
    out[used] = w
    return out


def _trained(prior: float):
    def fit(batches):
        now, kinds = None, ([], [])

        def model():
            if kinds[0] and kinds[1]:
                yield pa.RecordBatch.from_arrays([pa.array([train(kinds[1], kinds[0], prior).tobytes()], pa.binary())], names=["weights"])

        for batch in batches:
            for number, toxic, found in zip(*(c.to_pylist() for c in batch.columns)):
                if number != now:
                    yield from model()
                    now, kinds = number, ([], [])
                kinds[toxic].append(np.array(found, np.int64))
        yield from model()

    return fit


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float] | None:
    """The mean weights of MODELS models, and the prior; None if there is nothing to learn from.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``. The prior is the share of toxic texts among the labelled ones.
    """
    n_other, (n_labels, n_toxic) = docs.count(), labels.agg(F.count("toxic"), F.sum("toxic")).first()
    if not n_toxic or n_toxic == n_labels:
        return None

    def samples(kind: int, most: int, of: int):
        """The models that a document is drawn for."""
        drawn = lambda model: F.pmod(F.xxhash64("doc_id", model, F.lit(kind)), F.lit(1_000_000)) < int(1e6 * min(1, most / max(of, 1)))
        return F.filter(F.sequence(F.lit(0), F.lit(MODELS - 1)), drawn)

    confirmed = labels.filter("toxic = 1").select("doc_id").distinct().withColumn("models", samples(1, TOXIC_TEXTS, n_toxic)).filter("size(models) > 0")
    toxic = docs.join(small(confirmed, n_toxic), "doc_id").withColumn("toxic", F.lit(True))
    other = docs.withColumn("models", samples(2, OTHER_TEXTS, n_other)).filter("size(models) > 0").withColumn("toxic", F.lit(False))
    rows = toxic.unionByName(other).select("models", "toxic", "text").mapInArrow(_featured, "model int, toxic boolean, features array<int>")
    models = stored(rows.repartition(16 * MODELS, "model").sortWithinPartitions("model", "toxic", "features").mapInArrow(_trained(n_toxic / n_labels), "weights binary"))
    found = [np.frombuffer(row.weights) for row in models.collect()]
    return (np.mean(found, axis=0), n_toxic / n_labels) if found else None


def constant(margins: DataFrame, prior: float) -> float:
    """What to add to every ``margin`` so that a share ``prior`` of them scores at least THRESHOLD."""
    step = F.floor(F.greatest(F.lit(-30), F.least(F.lit(30), "margin")) * STEPS)
    steps, n = np.array(sorted(margins.groupBy(step).count().collect(), reverse=True), np.int64).reshape(-1, 2).T
    lowest = steps[np.searchsorted(np.cumsum(n), prior * n.sum())] / STEPS
    # A little more, so that rounding leaves no text just below.
    return float(np.log(THRESHOLD / (1 - THRESHOLD)) - lowest + 1e-9)


def _margins(shared):
    schema = pa.schema([("doc_id", pa.int64()), ("usable", pa.bool_()), ("margin", pa.float64())])

    def measure(batches):
        known, weights = Features(), shared.value

        def one(text):
            found = known.of(text)
            return float(weights[found].sum() / max(1, len(found)) ** 0.5)

        yield from batches_of(((doc_id, usable, one(text)) for doc_id, usable, text in rows_of(batches, "doc_id", "usable", "text")), schema)

    return measure


def score(docs: DataFrame, labels: DataFrame, usable: str, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` for every document.

    Only labels and texts of ids that meet the condition ``usable`` are
    learned from. Null and empty texts get the score of a text without known
    words. Null labels are ignored; rows that repeat an id count each. Without
    toxic labels, every score is 0. A table without rows gives none.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    learned = learn(docs.filter(usable), labels.filter(usable).select("doc_id", "toxic").filter("doc_id is not null and toxic is not null"))
    if learned is None:
        scores = docs.select("doc_id", F.lit(0.0).alias("score"))
    else:
        weights, prior = learned
        margins = stored(docs.withColumn("usable", F.coalesce(F.expr(usable), F.lit(False))).mapInArrow(_margins(docs.sparkSession.sparkContext.broadcast(weights)), "doc_id long, usable boolean, margin double"))
        margin = F.col("margin") + constant(margins.filter("usable"), prior)
        scores = margins.select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
