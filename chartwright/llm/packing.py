"""Packing of documents into padded batches of a fixed token budget.

Sequences of similar length share a bucket and are padded to its length. The
bucket lengths come from the histogram of all lengths: dynamic programming
finds the boundaries with the least padding in total. Inside each bucket,
sequences form batches that hold as many as the budget allows.

:func:`pack_tokens` counts length in the tokens of a vocabulary; :func:`pack` in
words, unless the caller gives another column. A document longer than the longest sequence is cut into
several; nothing is dropped. A null or empty text is one sequence of length 0.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartwright.llm.expressions import words
from chartwright.sources.scratch import stored
from chartwright.llm.token_counts import token_report

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
SHARD_BATCHES = 64      # batches that one group of rows forms; only the last of them may be short


def bucket_lengths(histogram: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """The upper lengths of at most ``buckets`` buckets with the least total padding."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    if len(lengths) <= buckets:
        return lengths.tolist()
    counts = np.array([histogram[int(x)] for x in lengths], dtype=np.float64)
    below = np.concatenate([[0.0], np.cumsum(counts)])       # sequences among the first i lengths
    # Padded size up to each length; the true sizes add the same to every choice, so they are left out.
    cost = lengths * below[1:]
    choices = []
    for _ in range(buckets - 1):
        best, choice = np.empty_like(cost), np.empty(len(lengths), dtype=np.int64)
        for i, top in enumerate(lengths):
            options = np.concatenate([[0.0], cost[:i]]) + top * (below[i + 1] - below[:i + 1])
            choice[i] = options.argmin()
            best[i] = options[choice[i]]
        cost = best
        choices.append(choice)
    tops, i = [], len(lengths)
    for choice in reversed(choices):
        if i == 0:
            break
        tops.append(int(lengths[i - 1]))
        i = int(choice[i - 1])
    if i:
        tops.append(int(lengths[i - 1]))
    return sorted(tops)


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", length: Column | None = None,
         max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per sequence: document, part, first token and number of tokens, padded length, batch and slot."""
    whole = F.size(words(F.col(text))) if length is None else F.coalesce(length, F.lit(0))
    sized = stored(docs.select(F.col(key).alias("key"), whole.cast("long").alias("n")), "lengths")   # read twice, counted once
    parts = F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0).cast("long"), F.ceil(F.col("n") / max_length) - 1))
    sequences = (sized.select("key", "n", F.explode(parts).alias("part"))
                 .select("key", "part", (F.col("part") * max_length).alias("first"),
                         F.least(F.lit(max_length), F.col("n") - F.col("part") * max_length).cast("int").alias("tokens")))
    histogram = {x["tokens"]: x["count"] for x in sequences.groupBy("tokens").count().collect()}   # max_length + 1 rows at most
    tops = bucket_lengths(histogram, buckets)
    capacity = {top: max(1, batch_tokens // max(1, top)) for top in tops}
    held = {top: sum(n for x, n in histogram.items() if low < x <= top) for low, top in zip([-1, *tops], tops)}
    shards = {top: max(1, held[top] // (capacity[top] * SHARD_BATCHES)) for top in tops}

    def by_bucket(values: dict[int, int]) -> Column:
        return F.coalesce(F.lit(None).cast("long"), *[F.when(F.col("tokens") <= top, F.lit(values[top]).cast("long")) for top in tops])

    mixed = F.xxhash64("key", "part")
    placed = (sequences.withColumn("padded", by_bucket({top: top for top in tops}))
              .withColumn("shard", F.pmod(mixed, by_bucket(shards)))
              .withColumn("_at", F.row_number().over(Window.partitionBy("padded", "shard").orderBy(mixed, "key", "part")) - 1))
    room = by_bucket(capacity)
    return placed.select(F.col("key").alias(key), "part", "first", "tokens", "padded",
                         F.concat_ws("-", "padded", "shard", F.floor(F.col("_at") / room)).alias("batch"),
                         F.pmod(F.col("_at"), room).cast("int").alias("slot"))


def pack_tokens(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text",
                max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """As :func:`pack`, with lengths, limit and budget in tokens of a byte-level BPE vocabulary."""
    counted = token_report(docs, vocabulary_path, key, text)
    return pack(counted, key, length=F.col("n_tokens"), max_length=max_length, buckets=buckets, batch_tokens=batch_tokens)
