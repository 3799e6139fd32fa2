"""Similarity join of texts: Jaccard similarity of their sets of five-word shingles.

Equal texts collapse into one class first. MinHash bands then bring together
different texts that may be similar, and pairs of these are compared over more
and more of their MinHash values. A pair is dropped once the posterior
probability that it reaches the threshold falls below a tolerance; all others
are settled by their exact similarity.

Pairs are only ever made inside a task, between two blocks of bounded size, so
a group of any size is compared whole without writing its pairs. What leaves a
task is each text's number of links and a spanning tree of them.

Words are runs without white space, case kept. A text of one to four words has
one shingle, its words. Null and empty texts have no words and are copies of
each other. Rows that share a key count as one document per distinct text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.operators.components import connected_components
from chartwright.operators.joins import join_large_sides
from chartwright.llm.key_lists import with_keys, without_keys
from chartwright.sources.scratch import stored

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 25, 5        # a pair at the threshold shares no band with a probability of 5e-5
TOLERANCE = 1e-4
BLOCK = 400                # texts in a block; a task compares two blocks
TASK_TEXTS = 2000          # texts of small groups that share a task

_SEEDS = np.random.default_rng(11).integers(1, 2**63, size=(2, BANDS * ROWS), dtype=np.uint64)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def shingles(words: list[str]) -> np.ndarray:
    """Sorted distinct hashes of all runs of :data:`SHINGLE` words."""
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(SHINGLE, len(words))
    mixed = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(hashes) - width + 1 + i]) * _FACTORS[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values, ``BANDS * ROWS`` of them."""
    least = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint64)
    for i in range(0, len(hashes), 4096):
        values = (hashes[None, i:i + 4096] * (_SEEDS[0] | np.uint64(1))[:, None] + _SEEDS[1][:, None]) >> np.uint64(32)
        least = np.minimum(least, values.min(axis=1))
    return least.astype(np.uint32)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each number of compared bands, the fewest equal values that keep a pair.

    With a uniform prior, m equal of n values leave a Beta(m + 1, n - m + 1)
    posterior; its upper tail is a binomial sum.
    """
    def tail(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return [next(m for m in range(n + 1) if tail(m, n) >= tolerance) for n in range(ROWS, BANDS * ROWS + 1, ROWS)]


def shared_shingles(sets: list[np.ndarray], columns: int = 16_384) -> np.ndarray:
    """Sizes of all intersections, by products of bounded slices of the incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, term, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held > 1
    place = np.cumsum(common) - 1
    keep = common[term]
    owner, term = owner[keep], place[term[keep]]
    order = np.argsort(term, kind="stable")
    owner, term = owner[order], term[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for i in range(0, int(common.sum()), columns):
        part = slice(*np.searchsorted(term, [i, i + columns]))
        held_by = np.zeros((len(sets), min(columns, int(common.sum()) - i)), dtype=np.float32)
        held_by[owner[part], term[part] - i] = 1
        total += held_by @ held_by.T
    return total


def similar_pairs(texts: list[str], blocks: np.ndarray, threshold: float, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the similar pairs among texts of one group; of two blocks, only pairs across them."""
    sets = [shingles(x.split()) for x in texts]
    values = np.stack([signature(x) for x in sets])
    a, b = np.triu_indices(len(texts), 1)
    if blocks.min() != blocks.max():
        across = blocks[a] != blocks[b]
        a, b = a[across], b[across]
    equal = np.zeros(len(a), dtype=np.int32)
    for band, least in enumerate(needed):
        part = slice(band * ROWS, (band + 1) * ROWS)
        equal += (values[a, part] == values[b, part]).sum(axis=1)
        alive = equal >= least
        a, b, equal = a[alive], b[alive], equal[alive]
    if len(a):
        sizes = np.array([len(x) for x in sets])
        both = shared_shingles(sets)[a, b]
        similar = both >= threshold * (sizes[a] + sizes[b] - both) - 1e-6
        a, b = a[similar], b[similar]
    return a, b


def spanning_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each position is linked with, directly or through others."""
    root = np.arange(n)
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        lower = lower[lower]
        if np.array_equal(lower, root):
            return root
        root = lower


def text_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, a digest of its words, and a hash of each MinHash band."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                words = (value or "").split()
                bands = signature(shingles(words)).reshape(BANDS, ROWS).astype(np.uint64)
                hashes = np.zeros(BANDS, dtype=np.uint64)
                for i in range(ROWS):
                    hashes = (hashes ^ bands[:, i]) * _FACTORS[i]
                    hashes ^= hashes >> np.uint64(31)
                rows.append((hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest(), hashes.view(np.int64) if words else []))
            yield pd.DataFrame({"key": batch["key"], "words": [x for x, _ in rows], "bands": [x for _, x in rows]})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["key"]
    return rows.mapInPandas(sketch, f"key {kind}, words binary, bands array<bigint>")


def _tasks(groups: DataFrame) -> DataFrame:
    """Give each (node, component) the tasks that compare it; large groups are cut into blocks."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    total = groups.count()
    mixed = F.pmod(F.xxhash64("component"), F.lit(max(1, total // TASK_TEXTS)))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    return (join_large_sides(groups, sizes, "component").withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("node", "component", "block", F.when(F.col("blocks") == 1, F.struct(F.lit(None).cast("long").alias("group"), mixed.alias("i"), F.lit(0).alias("j")))
                    .otherwise(F.struct(F.col("component").cast("long").alias("group"), F.least("block", "other").cast("long").alias("i"),
                                        F.greatest("block", "other").alias("j"))).alias("task")))


def link_texts(docs: DataFrame, groups: DataFrame, similar: Callable[[list[str], np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Compare the texts of each group: per text and task, its number of links and the root of its tree.

    ``similar`` takes texts and the block of each; it returns the positions of the pairs to link.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("component", sort=False):
            if len(group) < 2:
                continue
            group = group.sort_values("node", ignore_index=True)
            a, b = similar(group["text"].tolist(), group["block"].to_numpy())
            if len(a):
                links = np.bincount(a, minlength=len(group)) + np.bincount(b, minlength=len(group))
                root = group["node"].to_numpy()[spanning_roots(len(group), a, b)]
                found.append(pd.DataFrame({"node": group["node"], "root": root, "links": links})[links > 0])
        return pd.concat(found) if found else pd.DataFrame({"node": [], "root": [], "links": []}).astype("int64")

    texts = join_large_sides(docs, _tasks(groups), "node")
    return texts.groupBy("task").applyInPandas(compare, "node bigint, root bigint, links bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Per row: its key (a whole number), class, number of copies and number of links.

    ``class_id`` is the smallest key among the texts linked with it, directly or
    through others; ``n_copies`` counts the rows with the same words, itself
    included; ``n_links`` counts the different texts at or above the threshold.
    Rows without a key are left out.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("key is not null")
    sketches = stored(text_classes(rows, "key"), "text-classes")
    classes = stored(sketches.groupBy("words").agg(F.min("key").alias("node"), F.count(F.lit(1)).alias("n_copies")), "classes")
    first = join_large_sides(sketches, classes.select("words", F.col("node").alias("key")), ["words", "key"]).select(F.col("key").alias("node"), "bands")
    buckets = first.distinct().select("node", F.posexplode("bands").alias("band", "value"))
    hubs = buckets.groupBy("band", "value").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last")
    candidates = join_large_sides(buckets, hubs, ["band", "value"]).filter("node <> hub").select("node", "hub").distinct()
    groups = connected_components(candidates, "node", "hub")
    texts = with_keys(rows, groups.select(F.col("node").alias("key")), "key").select(F.col("key").alias("node"), "text")
    needed = least_matches(threshold, TOLERANCE)
    links = stored(link_texts(texts, groups, lambda texts, blocks: similar_pairs(texts, blocks, threshold, needed)), "links")
    linked = connected_components(links, "node", "root")
    degrees = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    labels = (join_large_sides(join_large_sides(classes, linked, "node", "left"), degrees, "node", "left")
              .select("words", F.coalesce("component", "node").alias("class_id"), "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return join_large_sides(sketches.select("key", "words"), labels, "words").select(F.col("key").alias(key), "class_id", "n_copies", "n_links")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose key is that of their class, so one document of each group stays; rows without a key stay too."""
    classes = near_duplicates(docs, key, text, threshold)
    copies = classes.groupBy(key).agg(F.max(F.col(key) == F.col("class_id")).alias("first")).filter("not first").select(key)
    return without_keys(docs, copies, key)
