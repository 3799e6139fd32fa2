"""Near-duplicate texts by an inverted index over MinHash signatures.

A text is the set of its two-word runs; A to Z count without case. Texts are linked
if at least 80% of their common set is shared. Equal sets collapse first, so copies
cost one row. Each remaining set gets a signature of coordinates, each the least hash
of its runs under one function; two linked sets agree in most coordinates.

Sets are posted under coordinate and value. If two signatures agree in at least
:data:`MATCHES` of their coordinates, then they share one of the first
``COORDINATES - MATCHES + 1`` in any common order, so only these are posted, the
rarest values first: a run of words that a third of all texts holds brings nobody
together. The sets of a posting are compared over their whole signatures. What leaves
a task is a tree of the pairs above the match threshold, not the pairs. A posting too
long for that links its sets without a look. All groups found this way are
then settled on the full sets.

Texts without words are linked with nothing, and rows without a key are left out.
Rows that share a key count as one document per distinct set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.operators.components import connected_components
from chartwright.operators.joins import join_large_sides
from chartwright.llm.key_lists import with_keys
from chartwright.llm.near_duplicates import link_texts, shared_shingles, spanning_roots
from chartwright.sources.scratch import stored

PERCENT = 80
COORDINATES = 32
MATCHES = 17               # sets that share 80% agree in fewer coordinates with a probability of 2e-4
COUNTERS = 2**18           # of posted values by hash; they tell rare from common values
LONGEST_POSTING = 300      # sets of a posting that are compared pair by pair
TASK_POSTS = 40_000        # posted sets that share a task

_SEEDS = np.random.default_rng(12).integers(1, 2**63, size=(2, COORDINATES), dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_pairs(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of two words; of the word alone if there is only one."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    if len(hashes) == 1:
        return hashes
    mixed = hashes[:-1] * _MIX
    return np.unique((mixed ^ (mixed >> np.uint64(32))) + hashes[1:] * np.uint64(0xC2B2AE3D27D4EB4F))


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each coordinate, the least value of any hash."""
    least = np.full(COORDINATES, 2**32 - 1, dtype=np.uint64)
    for i in range(0, len(hashes), 4096):
        values = (hashes[None, i:i + 4096] * (_SEEDS[0] | np.uint64(1))[:, None] + _SEEDS[1][:, None]) >> np.uint64(32)
        least = np.minimum(least, values.min(axis=1))
    return least.astype(np.uint32)


def sketches(docs: DataFrame) -> DataFrame:
    """Per row: its key, the size and a digest of its set, and its signature (null for an empty set)."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [word_pairs(text) for text in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "n_shingles": [len(s) for s in sets],
                                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                                "signature": [signature(s).tobytes() if len(s) else None for s in sets]})

    return docs.mapInPandas(sketch, "key bigint, n_shingles bigint, digest binary, signature binary")


def _places(signatures: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Signatures as a matrix, and for each coordinate and value a 64-bit number of its own."""
    values = np.frombuffer(b"".join(signatures), dtype=np.uint32).reshape(-1, COORDINATES)
    return values, ((np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)) | values)


def _counter(places: np.ndarray) -> np.ndarray:
    return ((places * _MIX) >> np.uint64(64 - (COUNTERS - 1).bit_length())).astype(np.int64)


def value_counts(sets: DataFrame) -> np.ndarray:
    """How many signature values fall on each counter: at least the number of sets with a value that belongs to it."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            if len(batch):
                held += np.bincount(_counter(_places(batch["signature"])[1]).ravel(), minlength=COUNTERS)
        used = np.flatnonzero(held)
        yield pd.DataFrame({"counter": used, "n": held[used]})

    total = np.zeros(COUNTERS, dtype=np.int64)
    for counter, n in sets.select("signature").mapInPandas(count, "counter int, n bigint").groupBy("counter").agg(F.sum("n")).collect():   # COUNTERS rows at most
        total[counter] = n
    return total


def postings(sets: DataFrame) -> DataFrame:
    """Each set under its rarest coordinate values, as (post, node, signature); a byte of each value is enough to compare."""
    counts, prefix = value_counts(sets), COORDINATES - MATCHES + 1

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values, places = _places(batch["signature"])
                rarest = np.lexsort((places, counts[_counter(places)]))[:, :prefix]
                short = [row.tobytes() for row in values.astype(np.uint8)]
                yield pd.DataFrame({"post": np.take_along_axis(places, rarest, axis=1).ravel().view(np.int64),
                                    "node": np.repeat(batch["node"].to_numpy(), prefix), "signature": np.repeat(np.array(short, dtype=object), prefix)})

    return sets.select("node", "signature").mapInPandas(post, "post bigint, node bigint, signature binary")


def matching_sets(posts: pd.DataFrame) -> pd.DataFrame:
    """The sets that agree with another one of their posting in enough coordinates, each with the first that it leads to."""
    posts = posts.sort_values(["post", "node"], ignore_index=True)
    nodes, at = np.unique(posts["node"].to_numpy(), return_inverse=True)
    post = posts["post"].to_numpy()
    values = np.frombuffer(b"".join(posts["signature"]), dtype=np.uint8).reshape(-1, COORDINATES)
    first, found = np.arange(len(posts)), []
    for step in range(1, len(posts)):
        first = first[:np.searchsorted(first, len(posts) - step)]
        first = first[post[first] == post[first + step]]              # postings that are longer than the step
        if not len(first):
            break
        alike = first[(values[first] == values[first + step]).sum(axis=1) >= MATCHES]
        found.append(np.stack([at[alike], at[alike + step]]))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=int)
    root = spanning_roots(len(nodes), a, b)
    linked = root != np.arange(len(nodes))
    return pd.DataFrame({"node": nodes[linked], "root": nodes[root[linked]]})


def candidate_groups(sets: DataFrame) -> DataFrame:
    """Rows (node, component): groups that hold both ends of every pair above the match threshold."""
    posts = stored(postings(sets), "postings")
    lengths = posts.groupBy("post").agg(F.count(F.lit(1)).alias("length"), F.min("node").alias("root")).filter("length > 1")
    shared = stored(join_large_sides(posts, lengths, "post"), "shared-postings")
    tasks = max(1, shared.count() // TASK_POSTS)
    short = shared.filter(F.col("length") <= LONGEST_POSTING).withColumn("task", F.pmod(F.xxhash64("post"), F.lit(tasks)))
    trees = short.select("task", "post", "node", "signature").groupBy("task").applyInPandas(lambda rows: matching_sets(rows), "node bigint, root bigint")
    long = shared.filter(F.col("length") > LONGEST_POSTING).select("node", "root").filter("node <> root").distinct()
    return connected_components(trees.unionByName(long), "node", "root")


def similar_sets(texts: list[str], blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs, settled on the full sets; of two blocks, only pairs across them."""
    sets = [word_pairs(text) for text in texts]
    sizes, both = np.array([len(s) for s in sets]), shared_shingles(sets).astype(np.int64)
    linked = np.triu(100 * both >= PERCENT * (sizes[:, None] + sizes[None, :] - both), 1)
    if blocks.min() != blocks.max():
        linked &= blocks[:, None] != blocks[None, :]
    return np.nonzero(linked)


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key (a whole number), the size of its set, its component and whether it is the one to keep.

    ``component_id`` is the smallest key that links lead to, the row's own included.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("key is not null")
    found = stored(sketches(rows), "sketches")
    sets = stored(found.filter("digest is not null").groupBy("digest").agg(F.min("key").alias("node"), F.first("signature").alias("signature")), "sets")
    groups = candidate_groups(sets)
    first = with_keys(rows, groups.select(F.col("node").alias("key")), "key").select(F.col("key").alias("node"), "text")
    linked = connected_components(link_texts(first, groups, similar_sets), "node", "root")
    labels = join_large_sides(sets.select("digest", "node"), linked, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "key")
    return join_large_sides(found, labels, "digest", "left").select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("key")).alias("kept"))
