"""Heuristic quality rules, run as a short-circuit cascade of native expressions.

Each rule rejects texts by one property. A sample tells how often each rule
rejects and how long it takes, and the cascade tries the rules with the most
rejections per unit of time first, so most bad texts never reach the costly
ones. The order changes the cost only: a text is kept if no rule rejects it.

A null or empty text has no words and fails the length rule. Rows repeated in
the input are judged alike; other columns pass through untouched.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.llm.expressions import let, words

WINDOW = 8                # words in a window that counts as repeated text
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 1000        # rows on which cost and selectivity are estimated


def count_symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SYMBOLS}]+", ""))


def count_repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def count_repeated_words(tokens: Column) -> Column:
    """Words inside windows of :data:`WINDOW` words that the text holds twice or more.

    Windows are compared by a 64-bit hash. Only texts with an equal pair sort
    their windows; the positions of the equal ones then give the covered words.
    """
    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ranked, lambda s: let(repeated(s), span))

    def repeated(s: Column) -> Column:
        def same(x: Column, other: Column) -> Column:
            return F.coalesce(x["h"] == F.get(s, other)["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    def span(starts: Column) -> Column:
        widths = F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(widths, F.lit(0), lambda a, b: a + b)

    def doubled(hashes: Column, step: int) -> Column:
        return F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + step)))

    # Hashes of 2, then 4, then 8 words; the last few reach past the end and go.
    hashes = let(doubled(tokens, 1), lambda a: let(doubled(a, 2), lambda b: F.slice(
        doubled(b, 4), 1, F.greatest(F.lit(0), F.size(b) - WINDOW + 1))))
    return F.when(F.size(tokens) > WINDOW, let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)


@dataclass(frozen=True)
class Facts:
    """What rules may look at; each is a column expression, so a rule pays only for what it uses."""

    text: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column
    n_stutters: Column


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def facts(text: Column, tokens: Column) -> Facts:
    return Facts(
        text=text,
        n_words=F.size(tokens).cast("long"),
        word_chars=F.length(F.array_join(tokens, "")).cast("long"),
        n_symbols=count_symbols(text).cast("long"),
        n_dup_lines=count_repeated_lines(text).cast("long"),
        n_repeat_words=count_repeated_words(tokens).cast("long"),
        n_stutters=F.size(F.filter(tokens, lambda x, i: x == F.get(tokens, i - 1))))


@dataclass(frozen=True)
class Rule:
    """A named rule; ``rejects`` turns the facts of a text into a condition."""

    name: str
    rejects: Callable[[Facts], Column]


BASE_RULES = (
    Rule("few words", lambda x: x.n_words < MIN_WORDS),
    Rule("repeated text", lambda x: 100 * x.n_repeat_words > MAX_REPEATED_PERCENT * x.n_words),
)
STYLE_RULES = (
    Rule("symbols", lambda x: 10 * x.n_symbols > x.n_words),
    Rule("capitals", lambda x: 5 * F.length(F.regexp_replace(x.text, r"[^\p{Lu}]+", "")) > 2 * x.word_chars),
    Rule("few letters", lambda x: 2 * F.length(F.regexp_replace(x.text, r"[^\p{L}]+", "")) < x.word_chars),
    Rule("stutter", lambda x: 4 * x.n_stutters > x.n_words),
    Rule("word length", lambda x: (x.word_chars < 2 * x.n_words) | (x.word_chars > 15 * x.n_words)),
    Rule("repeated lines", lambda x: (x.n_dup_lines > 2) & (10 * x.n_dup_lines > 3 * F.size(F.split(x.text, "\n")))),
)
ALL_RULES = BASE_RULES + STYLE_RULES


def passes(rules: Sequence[Rule], known: Facts) -> Column:
    """True if no rule rejects the text; later rules run only on texts that earlier ones let through."""
    verdict = None
    for rule in rules:
        verdict = (F if verdict is None else verdict).when(rule.rejects(known), False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def verdict(rules: Sequence[Rule], text: Column) -> Column:
    """The cascade over a text column; null is judged as an empty text."""
    return let(F.coalesce(text, F.lit("")), lambda t: let(words(t), lambda w: passes(rules, facts(t, w))))


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by measured rejections per second, best first.

    About ``sample_rows`` rows are drawn evenly from the input and each rule
    runs over them alone. A first run compiles the rule; the second one is
    timed, less the time of a rule that looks at nothing. An empty input leaves
    the order as given.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.select(F.col(text).alias("t")).sample(min(1.0, sample_rows / total), seed=7).persist()
    try:
        def measure(condition: Column) -> tuple[int, float]:
            job = sample.select(F.count_if(condition))
            job.first()
            began = time.perf_counter()
            return job.first()[0], time.perf_counter() - began

        _, overhead = measure(F.col("t") == "")
        measured = [measure(~verdict([rule], F.col("t"))) for rule in rules]
        worth = [rejected / max(seconds - overhead, 1e-3) for rejected, seconds in measured]
    finally:
        sample.unpersist()
    return [rule for _, rule in sorted(zip(worth, rules), key=lambda x: -x[0])]


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """The rows whose text passes every rule, all columns unchanged."""
    return docs.filter(verdict(order_rules(docs, rules, text), F.col(text)))


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its counts, whether the base rules fail it, and the verdict of the whole cascade."""
    order = order_rules(docs, STYLE_RULES, text)

    def judged(t: Column, w: Column, counts: Column) -> Column:
        # The base counts are in the result anyway, so all rules take them from there.
        known = replace(facts(t, w), **{name: counts[name] for name in COUNTS})
        failed = ~passes(BASE_RULES, known)
        return F.struct(*[counts[name].alias(name) for name in COUNTS], failed.alias("base_failed"),
                        F.when(failed, False).otherwise(passes(order, known)).alias("kept"))

    def report(t: Column, w: Column) -> Column:
        known = facts(t, w)
        return let(F.struct(*[getattr(known, name).alias(name) for name in COUNTS]), lambda c: judged(t, w, c))

    whole = let(F.coalesce(F.col(text), F.lit("")), lambda t: let(words(t), lambda w: report(t, w)))
    return docs.select(F.col(key), F.inline(F.array(whole)))
