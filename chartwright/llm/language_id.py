"""Language identification by known words, with a backoff to character n-grams.

A word seen in training scores by its log frequency in each language. An unseen
word falls back to its longest character n-grams that training knows, from
:data:`LONGEST` characters down to one. The scores of all words of the whole
text add up; the best language wins, and its share is the posterior
probability at equal priors.

Training counts words in a bounded sample: at most about ``docs_per_language``
whole texts of each language, and the ``table_size`` most frequent words and
n-grams of each. So the model grows with the number of languages, not with the
corpus, and a language with little text keeps its words beside large ones. A term
that a language lacks scores no better there than in the language with the most
text, so little training text is no advantage. Languages without a word in the
sample are left out.
A null text, or one without a letter, gets :data:`UNKNOWN` and score 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST = 5
DOCS_PER_LANGUAGE = 2000
TABLE_SIZE = 15_000      # words, and as many n-grams, of each language
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Rows of log frequencies, one column per language, found by word or by n-gram with word ends marked."""

    languages: list[str]
    words: tuple[dict[str, int], np.ndarray]
    grams: tuple[dict[str, int], np.ndarray]


def _log_frequencies(counts: DataFrame, languages: list[str], table_size: int) -> tuple[dict[str, int], np.ndarray]:
    """The ``table_size`` most frequent terms of each language, with a smoothed log frequency in all of them."""
    totals = {x["lang"]: x["n"] for x in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    added = 0.1 * counts.select("term").distinct().count()
    lacking = math.log(0.1 / (max(totals.values(), default=0) + added + 1e-9))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "term"))
    top = (counts.withColumn("place", place).groupBy("term")
           .agg(F.min("place").alias("place"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
           .filter(F.col("place") <= table_size).orderBy("term").collect())
    rows = [[math.log((x["by"][lang] + 0.1) / (totals[lang] + added)) if lang in x["by"] else lacking for lang in languages] for x in top]
    return {x["term"]: i for i, x in enumerate(top)}, np.array(rows, dtype=np.float32).reshape(len(top), len(languages))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = DOCS_PER_LANGUAGE,
          table_size: int = TABLE_SIZE, key: str = "doc_id") -> LanguageModel:
    """Fit a model on rows with a letter in their text and a language; other rows are left out."""
    rows = (labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
            .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    sizes = {x["lang"]: x["count"] for x in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], ({}, np.zeros((0, 0))), ({}, np.zeros((0, 0))))
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, docs_per_language / n))) for k, n in sorted(sizes.items())])
    sample = rows.filter(F.pmod(F.xxhash64("key", "text"), F.lit(1_000_000)) < share * 1_000_000)
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
             .groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n")).persist())
    try:
        marked = F.concat(F.lit("^"), "term", F.lit("$"))
        grams = words.select("lang", "n", F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST)), lambda k: F.transform(
            F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(marked) - k + 1)), lambda i: F.substring(marked, i, k))))).alias("term"))
        grams = grams.groupBy("lang", "term").agg(F.sum("n").alias("n"))
        languages = sorted(x["lang"] for x in words.select("lang").distinct().collect())
        return LanguageModel(languages, _log_frequencies(words, languages, table_size), _log_frequencies(grams, languages, table_size))
    finally:
        words.unpersist()


def longest_known(word: str, grams: dict[str, int]) -> list[int]:
    """Rows of the word's longest n-grams that training knows."""
    marked = f"^{word}$"
    for n in range(LONGEST, 0, -1):
        found = [x for i in range(len(marked) - n + 1) if (x := grams.get(marked[i:i + n])) is not None]
        if found:
            return found
    return []


def score(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The best language of a whole text and its posterior probability."""
    counts = Counter(_WORD.findall((text or "").lower()))
    if not model.languages or not any(x.isalpha() for word in counts for x in word):    # signs such as a raised 2 are no letters
        return UNKNOWN, 0.0
    (words, by_word), (grams, by_gram) = model.words, model.grams
    known = [(row, n) for word, n in counts.items() if (row := words.get(word)) is not None]
    total = np.zeros(len(model.languages))
    if known:
        rows, times = np.array(known).T
        total += times @ by_word[rows]
    unseen = [(found, n) for word, n in counts.items() if word not in words and (found := longest_known(word, grams))]
    if unseen:
        # A word scores by the mean of its n-grams.
        sizes = np.array([len(found) for found, _ in unseen])
        shares = np.repeat(np.array([n for _, n in unseen]) / sizes, sizes)
        total += shares @ by_gram[np.fromiter(chain.from_iterable(found for found, _ in unseen), dtype=np.int64)]
    weights = np.exp(total - total.max())
    best = int(total.argmax())
    return model.languages[best], float(weights[best] / weights.sum())


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, ``lang_pred`` and ``score`` between 0 and 1."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.words, model.grams))   # at most twice TABLE_SIZE entries a language

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = LanguageModel(*shared.value)
        for texts in batches:
            yield pd.DataFrame([score(fitted, x) for x in texts], columns=["lang_pred", "score"])

    return docs.select(F.col(key), predict(text).alias("_p")).select(key, "_p.lang_pred", "_p.score")
