"""Ranked search of texts by their words, for a table of queries at once.

Terms are runs of letters, digits and any character beyond ASCII; only A to Z
lose their case. A rare term weighs more, a term repeated in a text adds less each
time, and long texts need more repeats. All scores are whole numbers, so a
ranking does not depend on the order in which anything is added up.

Documents are read in segments. In a segment, each query term has a posting list,
cut into blocks of similar documents; a block's summary holds, term by term, the
greatest contribution of any of its documents. A query passes over a block only
if even a document with all these maxima would stay below the query's tenth best
score so far. Everything else is scored in full, so the result is exact. Terms that
together cannot lift a document over that score need no posting list at all.

Segments lie where Spark has put the rows, so a term that occurs in every document
never meets in one task. Each task sends on its best documents per query only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwright.sources.scratch import stored

BEST = 10
QUERIES = 500              # searched together; more take further passes over the documents
CELLS = 8_000_000          # documents in a segment times terms of the queries
BLOCK = 32                 # mean number of documents in a block
DIRECTIONS = 16            # of the sketch that tells which documents are alike
PRIMING_ROWS = 20_000      # expected size of the first look, which gives each query a score to beat

# Bytes of UTF-8 that belong to a term stay, with A to Z as a to z; all others separate terms.
_TERMS = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or 48 <= i <= 57 or 97 <= i <= 122 else 32 for i in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Per document: its key, its number of terms, and how often it holds which terms of the vocabulary."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for value in batch["text"]:
                words = terms(value)
                held = Counter(vocabulary[w] for w in words if w in vocabulary)
                found.append((len(words), list(held), list(held.values())))
            yield pd.DataFrame({"key": batch["key"], "n": [x[0] for x in found], "terms": [x[1] for x in found], "times": [x[2] for x in found]})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(count, f"key {rows.schema['key'].dataType.simpleString()}, n bigint, terms array<int>, times array<int>")


class Segments:
    """Scores segments of documents against a block of queries, keeping the best of each query."""

    def __init__(self, repeats: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, floors: np.ndarray):
        self.repeats, self.weights, self.n_docs, self.n_terms = repeats, weights, n_docs, n_terms
        self.query_terms = [np.flatnonzero(column) for column in repeats.T]
        self.floors = floors.copy()                                   # a document below its query's floor cannot be among the best
        self.best: list[list[tuple[int, object]]] = [[] for _ in floors]
        self.sketch = np.random.default_rng(7).standard_normal((len(weights), DIRECTIONS))

    def contributions(self, lengths: list[int], held: list[np.ndarray], times: list[np.ndarray]) -> np.ndarray:
        """What each term adds to a document's score, once per repeat in the query."""
        made = np.zeros((len(lengths), len(self.weights)))
        for row, (n, which, tf) in enumerate(zip(lengths, held, times)):
            tf = np.asarray(tf, dtype=np.int64)
            made[row, which] = self.weights[which] * (1_000_000_000 * tf // (1000 * tf + 8 * (25 + 75 * int(n) * self.n_docs // self.n_terms)))
        return made

    def candidates(self, made: np.ndarray) -> np.ndarray:
        """Which documents may reach the floor of which queries, by the blocks of the posting lists."""
        greatest = made.max(axis=0)
        needed = np.zeros_like(self.repeats, dtype=bool)              # terms of which a document must hold one
        for query, which in enumerate(self.query_terms):
            most = greatest[which] * self.repeats[which, query]
            order = np.argsort(most, kind="stable")
            needed[which[order], query] = (np.cumsum(most[order]) >= self.floors[query]) & (most[order] > 0)
        alike = made @ self.sketch
        chosen = np.zeros((len(made), len(self.floors)), dtype=bool)
        for term in np.flatnonzero(needed.any(axis=1)):
            queries = np.flatnonzero(needed[term])
            posted = np.flatnonzero(made[:, term])
            centres = alike[posted[::BLOCK]]
            distance = (centres * centres).sum(axis=1) - 2 * alike[posted] @ centres.T
            block = distance.argmin(axis=1)
            order = np.argsort(block, kind="stable")
            starts = np.flatnonzero(np.diff(block[order], prepend=-1))
            asked = np.unique(np.concatenate([self.query_terms[q] for q in queries]))   # other terms add nothing to these queries
            summaries = np.maximum.reduceat(made[np.ix_(posted[order], asked)], starts, axis=0)
            alive = summaries @ self.repeats[np.ix_(asked, queries)] >= self.floors[queries]
            sizes = np.diff(np.append(starts, len(order)))
            chosen[np.ix_(posted[order], queries)] |= np.repeat(alive, sizes, axis=0)
        return chosen

    def add(self, keys: list, lengths: list[int], held: list[np.ndarray], times: list[np.ndarray]) -> None:
        made = self.contributions(lengths, held, times)
        chosen = self.candidates(made)
        for query, which in enumerate(self.query_terms):
            rows = np.flatnonzero(chosen[:, query])
            if not len(rows):
                continue
            scores = made[np.ix_(rows, which)] @ self.repeats[which, query]
            good = scores >= max(self.floors[query], 1)
            found = [(-int(s), keys[r]) for s, r in zip(scores[good], rows[good])]
            self.best[query] = sorted(self.best[query] + found)[:BEST]
            if len(self.best[query]) == BEST:
                self.floors[query] = max(self.floors[query], -self.best[query][-1][0])


def _best_per_task(counts: DataFrame, repeats: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, floors: np.ndarray) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segments = Segments(repeats, weights, n_docs, n_terms, floors)
        size = max(1, CELLS // len(weights))
        for batch in batches:
            for i in range(0, len(batch), size):
                part = batch[i:i + size]
                segments.add(part["key"].tolist(), part["n"].tolist(), part["terms"].tolist(), part["times"].tolist())
        found = [(query, key, -score) for query, best in enumerate(segments.best) for score, key in best]
        yield pd.DataFrame(found, columns=["query", "key", "score"])

    return counts.mapInPandas(search, f"query int, key {counts.schema['key'].dataType.simpleString()}, score bigint")


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "key")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= BEST)


def _search_block(docs: DataFrame, queries: list, key: str, text: str) -> DataFrame | None:
    """Rows (query, rank, key, score); ``query`` is a position in the list of query texts."""
    asked = [Counter(terms(q)) for q in queries]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    if not vocabulary:
        return None
    repeats = np.zeros((len(vocabulary), len(queries)))
    for query, counter in enumerate(asked):
        for term, times in counter.items():
            repeats[vocabulary[term], query] = times
    counts = stored(term_counts(docs, vocabulary, key, text), "term-counts").filter("key is not null")
    n_docs, n_terms = counts.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs:
        return None
    held_by = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())   # one row per query term
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by.get(i, 0) + 1))) for i in range(len(vocabulary))], dtype=np.int64)
    holding = counts.filter(F.size("terms") > 0)
    floors = np.zeros(len(queries))
    share = -(-n_docs // PRIMING_ROWS)
    if share > 1:
        first_look = holding.filter(F.pmod(F.xxhash64("key"), F.lit(share)) == 0)
        least = _ranked(_best_per_task(first_look, repeats, weights, n_docs, n_terms, floors)).filter(F.col("rank") == BEST)
        for query, score in least.select("query", "score").collect():   # at most one row per query
            floors[query] = score
    return _ranked(_best_per_task(holding, repeats, weights, n_docs, n_terms, floors))


def search(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ten documents with the highest scores for each query, equal scores by ascending key.

    Returns (query key, rank, document key, score); documents with score 0 have no
    rank. Texts that are null or hold no term match nothing, as documents and as
    queries, and documents without a key are passed over. Queries are taken in
    blocks of :data:`QUERIES`; a query row that comes twice is answered once.
    """
    spark = docs.sparkSession
    asked = stored(queries.select(F.col(query_key).alias("asked"), F.col(query_text).alias("query_text")).filter("query_text is not null").distinct(), "queries")
    blocks = max(1, -(-asked.count() // QUERIES))
    answers = None
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("asked", "query_text"), F.lit(blocks)) == block).collect()   # about QUERIES rows
        found = _search_block(docs, [row.query_text for row in part], key, text)
        if found is None:
            continue
        names = spark.createDataFrame([(i, row.asked) for i, row in enumerate(part)], f"query int, asked {asked.schema['asked'].dataType.simpleString()}")
        rows = found.join(F.broadcast(names), "query").select(F.col("asked").alias(query_key), "rank", F.col("key").alias(key), "score")
        answers = rows if answers is None else answers.unionByName(rows)
    if answers is None:
        kinds = [x.schema[0].dataType.simpleString() for x in (asked, docs.select(F.col(key)))]
        answers = spark.createDataFrame([], f"`{query_key}` {kinds[0]}, rank int, `{key}` {kinds[1]}, score bigint")
    return answers
