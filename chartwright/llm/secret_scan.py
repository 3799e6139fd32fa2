"""Secret scanning through a trigram index, with native expressions only.

Each rule is a regular expression. From it follow the literal strings that any
match must hold, and so the character trigrams that a text must hold to match.
Postings of these trigrams (which documents hold which) are intersected by
grouping, and only the documents left for a rule run its expression. A rule
without mandatory trigrams scans every text.

A null or empty text has no secrets. Rows that share a key, or have none, are
each scanned and reported on their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.llm.expressions import let

MAX_LITERALS = 64   # alternatives followed per expression before a part counts as unknown


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its expression, and the least length of one group of a match (0: the whole)."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# A run of hexadecimal digits or of a key's characters is as long as can be, so its least length can stand in the expression.
BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
EXTRA_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
ALL_RULES = BASE_RULES + EXTRA_RULES


def mandatory_literals(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; a match holds at least one string of every set."""
    found: list[set[str]] = []

    def close(strings: set[str]) -> None:
        if min(map(len, strings)) >= 3:
            found.append({x for x in strings if not any(y != x and y in x for y in strings)})

    def walk(items, at_top: bool) -> set[str] | None:
        """All strings the items can stand for, or None if there are too many."""
        run = {""}
        for kind, value in items:
            part: set[str] | None = None
            if kind is op.LITERAL:
                part = {chr(value).lower()}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                part = {chr(v).lower() for _, v in value}
            elif kind is op.SUBPATTERN:
                part = walk(value[3], False)
            elif kind is op.BRANCH:
                branches = [walk(x, False) for x in value[1]]
                part = None if None in branches else set().union(*branches)
            elif kind is op.MAX_REPEAT and value[1] <= 5:
                inner = walk(value[2], False)
                few = inner is not None and len(inner) ** value[1] <= MAX_LITERALS
                part = {"".join(x) for n in range(value[0], value[1] + 1) for x in product(inner, repeat=n)} if few else None
            if part is not None and len(run) * len(part) <= MAX_LITERALS:
                run = {a + b for a in run for b in part}
            elif at_top:
                close(run)
                run = part if part is not None and len(part) <= MAX_LITERALS else {""}
            else:
                return None
        if at_top:
            close(run)
        return run

    walk(regex_parser.parse(pattern), True)
    return found


def trigrams(literal: str) -> set[str]:
    return {literal[i:i + 3] for i in range(len(literal) - 2)}


def _postings(docs: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """One row (trigram, key) per wanted trigram that a document holds."""
    text = F.lower(F.coalesce(F.col("_text"), F.lit("")))
    held = let(text, lambda t: F.array_compact(F.array(*[F.when(F.contains(t, F.lit(g)), F.lit(g)) for g in wanted])))
    return docs.select("_key", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame | None:
    """Per document, the kinds whose trigram query it meets; None if no rule has mandatory trigrams."""
    terms = [(rule.kind, part, literal, gram, len(trigrams(literal)), len(parts))
             for rule in rules for parts in [mandatory_literals(rule.pattern)]
             for part, literals in enumerate(parts) for literal in sorted(literals) for gram in sorted(trigrams(literal))]
    if not terms:
        return None
    query = docs.sparkSession.createDataFrame(terms, "kind string, part int, literal string, trigram string, grams int, parts int")
    postings = _postings(docs, sorted({x[3] for x in terms})).distinct()
    literals = (postings.join(F.broadcast(query), "trigram")   # a few rows for each rule
                .groupBy("_key", "kind", "part", "parts", "literal", "grams").count().filter("count = grams"))
    return (literals.groupBy("_key", "kind", "parts").agg(F.countDistinct("part").alias("met")).filter("met = parts")
            .groupBy("_key").agg(F.collect_set("kind").alias("_kinds")))


def matches(text: Column, rule: SecretRule) -> Column:
    """Sorted structs (start, end) of a rule's leftmost matches that do not overlap, in characters, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    judged = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))

    def placed(found: Column, between: Column, judged: Column) -> Column:
        # Each match starts where the text between it and the match before ends.
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
        steps = F.transform(found, lambda x, i: F.struct(
            F.length(F.get(between, i)).alias("gap"), F.length(x).alias("size"), F.length(F.get(judged, i)).alias("judged")))
        spans = F.aggregate(steps, start, lambda a, x: F.struct(
            (a["at"] + x["gap"] + x["size"]).alias("at"),
            F.when(x["judged"] >= rule.min_length, F.array_append(a["spans"], F.struct(
                (a["at"] + x["gap"]).alias("start"), (a["at"] + x["gap"] + x["size"]).alias("end")))).otherwise(a["spans"]).alias("spans")))
        return spans["spans"]

    return let(found, lambda f: let(between, lambda b: let(judged, lambda j: placed(f, b, j))))


def _labelled(spans: Column, place: int, kind: str) -> Column:
    return F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), x["end"].alias("end")))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[SecretRule] = ALL_RULES) -> DataFrame:
    """Per row: its key and ``spans``, an array of (start, place of the rule, kind, end) in that order."""
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    chosen = candidates(rows, rules)
    if chosen is None:
        rows = rows.withColumn("_kinds", F.array().cast("array<string>"))
    else:
        chosen = chosen.withColumnRenamed("_key", "_owner")
        rows = rows.join(chosen, F.col("_key").eqNullSafe(F.col("_owner")), "left").drop("_owner")
    whole = F.coalesce(F.col("_text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    spans = []
    for place, rule in enumerate(rules):
        indexed = bool(mandatory_literals(rule.pattern))
        due = F.array_contains("_kinds", rule.kind) if indexed else whole.rlike(rule.pattern)
        spans.append(F.when(due, _labelled(matches(whole, rule), place, rule.kind)).otherwise(none))
    return rows.select(F.col("_key").alias(key), F.inline(F.array(F.struct(F.sort_array(F.concat(*spans)).alias("spans")))))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_report(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[SecretRule] = EXTRA_RULES) -> DataFrame:
    """Per row: counts of the base kinds, a digest of their spans, and all spans as ``kind:start:end``."""
    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("spans", lambda x: x["kind"].isin(kinds))
    return scan(docs, key, text, (*BASE_RULES, *rules)).select(
        key, *map(_count, kinds), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


