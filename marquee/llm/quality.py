"""Rule-based quality filter: one projection that measures and judges every text.

The rules are rows of :data:`RULES`: a ratio of two measures and the range it
must stay in. They are compiled, with the measures they name, into columns of
a single Spark projection. There is no shuffle and no user function, so the
filter runs at scan speed on any number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import SPACES, fresh, let, words_of

#: Characters that mark up or decorate rather than write.
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "is", "that", "for", "with", "as",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "ein",
    "le", "la", "les", "de", "et", "un", "une", "du", "que", "est",
    "el", "los", "las", "y", "en", "del", "por", "con", "una", "se",
)

#: Codes of the languages that STOP_WORDS covers.
STOP_WORD_LANGUAGES = ("en", "eng", "de", "deu", "ger", "fr", "fra", "fre", "es", "spa")

#: Words in a window whose repetition counts as boilerplate.
REPEAT_WINDOW = 8


class Rule(NamedTuple):
    """``measure / per`` must lie within ``least`` and ``most``; a ratio to zero is zero."""

    name: str
    measure: str
    per: str
    least: float = float("-inf")
    most: float = float("inf")


#: A text that breaks one of these is unfit whatever the other rules say.
BASE_RULES = (
    Rule("enough_words", "n_words", "one", least=20),
    Rule("repeated_words", "n_repeat_words", "n_words", most=0.30),
)

RULES = (
    Rule("mean_word_length", "word_chars", "n_words", least=2, most=20),
    Rule("symbols_per_word", "n_symbols", "n_words", most=0.10),
    Rule("stop_words_per_word", "n_stop_words", "n_covered_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.50),
)


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of REPEAT_WINDOW words that the text holds at least twice."""
    width = REPEAT_WINDOW

    def covered(keys: Column) -> Column:
        # Equal windows stand side by side once sorted; their starts, back in
        # text order, each cover up to `width` words before the next start.
        ranked = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        twice = let(ranked, lambda r: F.filter(r, lambda x, i: (x["key"] == F.get(r, i - 1)["key"]).eqNullSafe(True)
                                               | (x["key"] == F.get(r, i + 1)["key"]).eqNullSafe(True)))
        starts = F.array_sort(F.transform(twice, lambda x: x["at"]))
        spans = let(starts, lambda s: F.transform(s, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(s, i + 1) - at, F.lit(width)))))
        return F.aggregate(spans, F.lit(0), lambda total, span: total + span)

    def count(hashes: Column) -> Column:
        # Element by element, since slice() copies the whole array each time.
        keys = F.transform(F.sequence(F.lit(0), F.size(hashes) - width), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))
        return let(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), F.lit(0)).otherwise(covered(k)))

    return F.when(F.size(words) < width, F.lit(0)).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), count))


def _covered(docs: DataFrame, lang_col: str) -> Column:
    """Whether STOP_WORDS can judge a text: not if it is known to be in another language."""
    if lang_col.lower() not in {c.lower() for c in docs.columns}:
        return F.lit(True)
    code = F.lower(F.regexp_extract(F.col(lang_col).cast("string"), r"^\s*([^\s_-]*)", 1))
    return F.coalesce(code.isin("", *STOP_WORD_LANGUAGES), F.lit(True))


def _measures(text: Column, covered: Column) -> Column:
    """Every measure the rules name, as one struct computed from one split of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of(words: Column, lines: Column) -> Column:
        return F.struct(
            F.lit(1).cast("long").alias("one"),
            F.size(words).cast("long").alias("n_words"),
            F.when(covered, F.size(words)).otherwise(0).cast("long").alias("n_covered_words"),
            F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
        )

    return let(words_of(text), lambda words: let(lines, lambda lines: of(words, lines)))


def _broken(measures: Column, rules: Sequence[Rule]) -> Column:
    """Names of the rules that a text breaks."""
    def breaks(rule: Rule) -> Column:
        value, per = measures[rule.measure], measures[rule.per]
        # Compared as products, so that a bound is met exactly.
        return F.when((per > 0) & ((value * 100 < F.lit(rule.least * 100) * per) | (value * 100 > F.lit(rule.most * 100) * per)), F.lit(rule.name))
    return F.array_compact(F.array(*[breaks(rule) for rule in rules]))


def _verdict(text: Column, covered: Column, rules: Sequence[Rule]) -> Column:
    """The measures of a text with the names of the rules it breaks, as one struct."""
    def of(m: Column) -> Column:
        return F.struct(m.alias("of"), _broken(m, BASE_RULES).alias("base"), _broken(m, rules).alias("more"))
    return let(_measures(F.coalesce(text, F.lit("")), covered), of)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with the measures of every text and its verdict.

    Adds :data:`MEASURES`, ``base_failed``, ``failed_rules`` (names, base
    rules first) and ``kept``; columns of these names that ``docs`` already
    has are replaced. Null and empty texts have no words and fail. The rule on
    stop words leaves out texts whose ``lang_col`` names a language without a
    list; without a language, a text must pass it. Repeated rows are judged
    alike, each by itself. A table without rows gives none.
    """
    names = {name: fresh(docs, f"_{name}") for name in (*MEASURES, "base", "more")}

    def flat(v: Column) -> Column:
        return F.array(F.struct(*[v["of"][name].alias(names[name]) for name in MEASURES], v["base"].alias(names["base"]), v["more"].alias(names["more"])))

    # Taken out of the struct by a generator, which the optimizer never repeats for each column.
    judged = docs.select("*", F.inline(let(_verdict(F.col(text_col), _covered(docs, lang_col), rules), flat)))
    base, more = F.col(names["base"]), F.col(names["more"])
    return judged.withColumns({
        **{name: F.col(names[name]) for name in MEASURES},
        "base_failed": F.size(base) > 0,
        "failed_rules": F.concat(base, more),
        "kept": (F.size(base) == 0) & (F.size(more) == 0),
    }).drop(*names.values())


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that break no rule, with their own columns only."""
    return docs.filter(let(_verdict(F.col(text_col), _covered(docs, lang_col), rules), lambda v: (F.size(v["base"]) == 0) & (F.size(v["more"]) == 0)))
