"""Quality rules applied as a short-circuit cascade.

Every rule is a boolean column over a document's text and words that is true
where the document fails. Rules differ in what they cost and in how many
documents they reject, and a document rejected by one rule needs no other.
:func:`order_rules` runs each rule on a sample, and puts those first that
reject most documents per second; :func:`cascade` builds one ``CASE WHEN`` in
that order, so Spark evaluates a rule only for documents that passed all
before it. The order changes the time taken, never which documents are kept.

Everything is built from Spark's own functions. A null text has no words. A
rule that yields null does not reject.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackstats.llm.text import WORD, spare_name, word_array
from trackstats.sources.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """``fails(text, words)`` is true for a document that the rule rejects."""

    name: str
    fails: Callable[[Column, Column], Column]


def symbol_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long")


def letters_in(words: Column) -> Column:
    """Code points in all words together."""
    return F.length(F.array_join(words, "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def with_repeated_words(docs: DataFrame, words: str, size: int, out: str) -> DataFrame:
    """``docs`` with ``out``: words in runs of ``size`` words that occur twice or more in ``words``.

    Hashes of short runs are combined into those of runs twice as long, so
    hashing takes ``log2(size)`` steps a word. Only where a hash repeats are
    the runs sorted: equal ones are then neighbours, and their starts, in text
    order, add ``size`` words each, less what the next one covers too. Each
    step is a column of its own, so that Spark computes it once a row.
    """
    step = spare_name(docs, "step")
    length = F.size(words)  # a slice of that length reaches the end
    docs, covered = docs.withColumn(step, F.transform(words, lambda w: F.xxhash64(w))), 1
    while covered < size:
        shift = min(covered, size - covered)
        docs = docs.withColumn(step, F.zip_with(step, F.slice(step, shift + 1, length + 1), lambda a, b: F.xxhash64(a, b)))
        covered += shift
    docs = docs.withColumn(step, F.slice(step, 1, F.greatest(length - size + 1, F.lit(0))))
    placed = F.array_sort(F.transform(step, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn(step, F.when(F.size(F.array_distinct(step)) < F.size(step), placed))
    pairs = F.zip_with(step, F.slice(step, 2, length + 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    docs = docs.withColumn(step, F.array_sort(F.array_distinct(F.flatten(F.array_compact(pairs)))))
    added = F.zip_with(step, F.slice(step, 2, length + 1), lambda a, b: F.coalesce(F.least(b - a, F.lit(size)), F.lit(size)))
    total = F.aggregate(added, F.lit(0), lambda before, n: before + n)
    return docs.withColumn(out, F.coalesce(total, F.lit(0)).cast("long")).drop(step)


#: Shares are of a document's words, or of its code points for capitals.
DEFAULT_RULES = (
    Rule("symbols", lambda text, words: symbol_count(text) > 0.1 * F.size(words)),
    Rule("word_length", lambda text, words: ~(letters_in(words) / F.size(words)).between(3, 12)),
    Rule("capitals", lambda text, words: 2 * F.regexp_count(text, F.lit(r"\p{Lu}")) > F.length(text)),
    Rule("sentence_ends", lambda text, words: F.regexp_count(text, F.lit(r"[.!?](?=[\x20\x09-\x0D]|$)")) > 0.7 * F.size(words)),
    Rule("repeated_lines", lambda text, words: 2 * repeated_lines(text) > F.size(F.split(text, "\n"))),
)


def _reject(rule: Rule, text: Column, words: Column) -> Column:
    return F.coalesce(F.when(F.size(words) > 0, rule.fails(text, words)), F.lit(False))


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", fraction: float = 0.01, seed: int = 7) -> list[Rule]:
    """``rules`` by rejected documents per second on a sample, best first.

    The sample only decides the order. It is written once, so that timing a
    rule reads neither the whole table nor what made it.
    """
    if len(rules) < 2:
        return list(rules)
    sample = materialize(docs.sparkSession, docs.select(F.col(text).alias("text")).sample(fraction=fraction, seed=seed), "rule_sample")
    sample = sample.select("text", word_array(F.col("text")).alias("words"))
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.select(F.count_if(_reject(rule, F.col("text"), F.col("words")))).first()[0]
        gain[rule] = rejected / max(time.perf_counter() - began, 1e-3)
    return sorted(rules, key=lambda rule: -gain[rule])


def cascade(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text", out: str = "rejected_by", unless: Column | None = None, words: str | None = None) -> DataFrame:
    """``docs`` with ``out``: the first rule, in the given order, that rejects the document, or null.

    ``unless`` marks documents that need no rule; their ``out`` is null.
    ``words`` names a column that already holds the words of the text. A column of the same name as ``out`` is replaced.
    """
    if words is None:
        words = spare_name(docs, "words")
        return cascade(docs.withColumn(words, word_array(F.col(text))), rules, text, out, unless, words).drop(words)
    verdict = F.when(unless, F.lit(None).cast("string")) if unless is not None else F
    for rule in rules:
        verdict = verdict.when(_reject(rule, F.col(text), F.col(words)), F.lit(rule.name))
    if not rules and unless is None:
        verdict = F.lit(None).cast("string")
    return docs.withColumn(out, verdict)


def measure(docs: DataFrame, words: str, text: str = "text", window: int = 8) -> DataFrame:
    """``docs`` with the measures that the base limits use, all of type long.

    ``words`` names the column with the words of the text. Added are
    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines equal to an earlier one; ``n_repeat_words``, words
    in runs of ``window`` words that the text holds twice or more. A null
    text counts as empty. Columns of these names are replaced.
    """
    return with_repeated_words(docs, words, window, "n_repeat_words").withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": letters_in(F.col(words)),
            "n_symbols": symbol_count(F.col(text)),
            "n_dup_lines": repeated_lines(F.col(text)),
        }
    )


def too_poor(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """The base limits over the columns of :func:`measure`."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


#: Columns that :func:`assess` adds.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def assess(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text") -> DataFrame:
    """``docs`` with their measures, ``base_failed`` and ``kept``.

    A document is kept if it meets the base limits and no rule rejects it.
    """
    ordered = order_rules(docs, rules, text)
    words, reason = spare_name(docs, "words"), spare_name(docs, "rejected_by")
    measured = measure(docs.withColumn(words, word_array(F.col(text))), words, text).withColumn("base_failed", too_poor())
    judged = cascade(measured, ordered, text, reason, F.col("base_failed"), words)
    return judged.withColumn("kept", ~F.col("base_failed") & F.col(reason).isNull()).drop(reason, words)


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`assess` keeps, with their own columns."""
    columns, once = docs.columns, spare_name(docs, "once")
    own = {c: f"own_{c}" for c in columns if c.lower() in MEASURES}
    judged = assess(docs.withColumnsRenamed(own), **options)
    # A filter would be moved below the measures, and repeat the expressions of each step in the next.
    good = judged.withColumn(once, F.explode(F.when(F.col("kept"), F.array(F.lit(1)))))
    return good.select(*[F.col(own.get(c, c)).alias(c) for c in columns])
