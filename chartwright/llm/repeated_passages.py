"""Exact removal of long passages that occur earlier in the corpus.

A byte is removed if a string of :data:`LENGTH` bytes covers it that also
starts earlier, in a document with a smaller key or before it in the same one.

Sorting every suffix of a corpus would move a hundred times its size, so only
suffixes that can have a partner are sorted. Each window of 100 bytes has an
anchor: of the 40-byte strings in it, the one with the least hash. Equal windows
have equal anchors at equal places. Runs of windows with one anchor are compared
first, as whole strings: a run that occurs earlier is removed, and a run whose
anchor stands in no other string has no partner. What remains, mostly the ends
of copied passages, is taken apart into suffixes. Sampled splitters deal them
into ranges by their leading bytes, each range is sorted by multikey quicksort,
and the first suffix of a range is compared with the last of the range before.

Strings compare by their first 8 bytes and a 64-bit hash. Null texts count as
empty. Rows without a key are returned whole and hide nothing; rows that share a
key count as the same place, so they do not remove each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.sources.scratch import stored

LENGTH = 100
ANCHOR = 40
SEGMENT = 1 << 20            # windows handled at a time; bounds memory for texts of any size
RANGE_SUFFIXES = 1_000_000   # suffixes sorted in one task

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(5).integers(0, 2**64, size=256, dtype=np.uint64)
_PLACE = np.uint64((1 << 31) - 1)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Hasher:
    """Hashes of any substring from running sums; keeps the powers it needs."""

    def __init__(self) -> None:
        size = SEGMENT + LENGTH + 1
        self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)

    def sums(self, data: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * self.up[:len(data)], out=total[1:])
        return total

    def of(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (sums[end] - sums[start]) * self.down[start]
        return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def segments(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping pieces that together hold every window once."""
    data = np.frombuffer(text, dtype=np.uint8)
    for start in range(0, max(0, len(data) - LENGTH + 1), SEGMENT):
        yield start, data[start:start + SEGMENT + LENGTH - 1]


def anchored_runs(hasher: Hasher, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first window, number, anchor's hash, hash of the run's string."""
    sums = hasher.sums(data)
    n = len(data) - ANCHOR + 1
    anchors = hasher.of(sums, slice(0, n), slice(ANCHOR, None))
    least = (anchors & ~_PLACE) | np.arange(n, dtype=np.uint64)
    width = 1
    reach = LENGTH - ANCHOR + 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (reach - width)], least[reach - width:]) & _PLACE
    first = np.flatnonzero(np.diff(least, prepend=_PLACE))
    count = np.diff(first, append=len(least))
    return first, count, anchors[least[first]], hasher.of(sums, first, first + count + LENGTH - 1)


_RUNS = pa.schema([("anchor", pa.int64()), ("string", pa.int64()), ("doc", pa.int64()), ("first", pa.int32()), ("count", pa.int32())])


def _combine(runs: list[np.ndarray]) -> list[np.ndarray]:
    """Keep the first run of each string; the others are repeated, whatever else the corpus holds.

    Those go on as longer stretches with a negative count, dealt by document, so
    a string in very many documents makes one row for each batch of texts.
    """
    order = np.lexsort((runs[3], runs[2], runs[1]))
    anchor, string, doc, first, count = (x[order] for x in runs)
    again = np.diff(string, prepend=string[:1]) == 0
    again[0] = False
    leader = np.maximum.accumulate(np.where(again, 0, np.arange(len(again))))
    again &= (doc != doc[leader]) | (first != first[leader])
    at = np.flatnonzero(again)
    at = at[np.lexsort((first[at], doc[at]))]
    d, f, n = doc[at], first[at], count[at]
    starts = np.flatnonzero(np.concatenate([[True], (d[1:] != d[:-1]) | (f[1:] != f[:-1] + n[:-1])])[:len(at)])
    length = np.add.reduceat(n, starts) if len(at) else n
    mixed = (d[starts].astype(np.uint64) * np.uint64(_BASE)).view(np.int64)
    keep = ~again
    return [np.concatenate(x) for x in ((anchor[keep], mixed), (string[keep], mixed), (doc[keep], d[starts]),
                                        (first[keep], f[starts]), (count[keep], -length))]


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for batch in batches:
        parts = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for start, data in segments(text):
                first, count, anchor, string = anchored_runs(hasher, data)
                parts.append((anchor.view(np.int64), string.view(np.int64), np.full(len(first), doc), first + start, count))
        if parts:
            columns = _combine([np.concatenate(x) for x in zip(*parts)])
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, _RUNS.types)], schema=_RUNS)


_PLACES = pa.schema([("doc", pa.int64()), ("first", pa.int32()), ("count", pa.int32()), ("open", pa.bool_())])


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs in; out come the repeated ones, and as ``open`` those whose anchor stands in other strings too."""
    before = lone = None     # the run before; the first run of the current anchor while no other string has shown up
    for batch in batches:
        rows = np.stack([x.to_numpy().astype(np.int64) for x in batch.columns])
        settled = rows[:, rows[4] < 0]
        settled[4] *= -1
        yield _places(settled, False)
        rows = rows[:, rows[4] > 0]
        if not rows.shape[1]:
            continue
        kept = rows if before is None else np.concatenate([before, rows], axis=1)
        new_anchor = np.diff(kept[0], prepend=kept[0][0]) != 0
        new_string = new_anchor | (np.diff(kept[1], prepend=kept[1][0]) != 0)
        if before is None:
            new_anchor[0] = new_string[0] = True
        # Place in this batch of each anchor's first run; -1 stands for the one carried over.
        start = np.maximum.accumulate(np.where(new_anchor, np.arange(len(new_anchor)), -1))
        follows = new_string & ~new_anchor
        opened = np.unique(start[follows])
        is_open = follows.copy()
        is_open[opened[opened >= 0]] = True
        # Rows that share a key also share places; a place does not repeat itself.
        repeated = ~new_string & ((np.diff(kept[2], prepend=-1) != 0) | (np.diff(kept[3], prepend=-1) != 0))
        if before is not None:
            is_open[0] = repeated[0] = False
            if lone is not None and len(opened) and opened[0] == -1:
                yield _places(lone, True)
                lone = None
        last = start[-1]
        if last >= 0:
            lone = None if is_open[last] and last < kept.shape[1] else kept[:, last:last + 1]
        yield _places(kept[:, repeated], False)
        yield _places(kept[:, is_open], True)
        before = kept[:, -1:]


def _places(runs: np.ndarray, is_open: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(runs[2]), pa.array(runs[3], pa.int32()), pa.array(runs[4], pa.int32()),
                                       pa.array(np.full(runs.shape[1], is_open))], schema=_PLACES)


_SUFFIXES = pa.schema([("lead", pa.int64()), ("string", pa.int64()), ("doc", pa.int64()), ("first", pa.int32())])


def _open_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the open runs of each text, one row each."""
    hasher = Hasher()
    weights = (np.uint64(256) ** np.arange(7, -1, -1, dtype=np.uint64))
    for batch in batches:
        for doc, text, firsts, counts in zip(*(x.to_pylist() for x in batch.columns)):
            wanted = np.unique(np.concatenate([np.arange(a, a + n) for a, n in zip(firsts, counts)]))
            for start, data in segments(text):
                at = wanted[(wanted >= start) & (wanted < start + SEGMENT)] - start
                if len(at):
                    lead = (data[at[:, None] + np.arange(8)].astype(np.uint64) * weights).sum(axis=1) ^ np.uint64(1 << 63)
                    string = hasher.of(hasher.sums(data), at, at + LENGTH)
                    yield pa.RecordBatch.from_arrays([pa.array(lead.view(np.int64)), pa.array(string.view(np.int64)),
                                                      pa.array(np.full(len(at), doc, dtype=np.int64)), pa.array(at + start, pa.int32())], schema=_SUFFIXES)


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Sort by the first key with quicksort, then only what ties by the next, and so on."""
    order = np.argsort(keys[0], kind="quicksort")
    tied = np.zeros(len(order), dtype=np.int64)
    for key, finer in zip(keys, keys[1:]):
        tied = tied + np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        open_at = np.flatnonzero(np.bincount(tied, minlength=1)[tied] > 1)
        if not len(open_at):
            break
        part = order[open_at]
        order[open_at] = part[np.lexsort((finer[part], tied[open_at]))]
    return order


_SORTED = pa.schema([*_SUFFIXES, ("edge", pa.int32()), ("range", pa.int32())])


def _sort_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one range of suffixes; out come the repeated ones (edge 0), the range's first (1) and the leader of its last string (2)."""
    from pyspark import TaskContext

    columns = [pa.chunked_array(x).to_numpy() for x in zip(*(b.columns for b in batches))]
    if not columns or not len(columns[0]):
        return
    order = multikey_order(columns)
    lead, string, doc, first = (x[order] for x in columns)
    leads = np.concatenate([[True], (np.diff(lead) != 0) | (np.diff(string) != 0)])
    leader = np.maximum.accumulate(np.where(leads, np.arange(len(leads)), 0))
    repeated = np.flatnonzero((doc != doc[leader]) | (first != first[leader]))
    # If the range before ends with the same string, all of the first string's places are repeated.
    for rows, edge in ((repeated, 0), (np.array([0]), 1), (leader[-1:], 2)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(lead[rows]), pa.array(string[rows]), pa.array(doc[rows]), pa.array(first[rows], pa.int32()),
             pa.array(np.full(len(rows), edge), pa.int32()), pa.array(np.full(len(rows), TaskContext.get().partitionId()), pa.int32())], schema=_SORTED)


def _repeated_suffixes(suffixes: DataFrame, total: int) -> DataFrame:
    """Places of the suffixes whose first 100 bytes also start earlier."""
    ranges = max(1, -(-total // RANGE_SUFFIXES))
    dealt = suffixes.repartitionByRange(ranges, "lead", "string", "doc", "first")
    judged = stored(dealt.mapInArrow(_sort_range, "lead bigint, string bigint, doc bigint, first int, edge int, range int"), "repeated-suffixes")
    across, before = [], None
    for x in judged.filter("edge > 0").orderBy("range", "edge").collect():     # two rows for each range
        if x["edge"] == 1 and before is not None and (before["lead"], before["string"]) == (x["lead"], x["string"]):
            if (before["doc"], before["first"]) != (x["doc"], x["first"]):
                across.append((x["doc"], x["first"]))
        if x["edge"] == 2:
            before = x
    more = suffixes.sparkSession.createDataFrame(across, "doc bigint, first int")
    return judged.filter("edge = 0").select("doc", "first").unionByName(more)


def _cut(text: bytes, first: np.ndarray | None, count: np.ndarray | None) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text, and the removed spans."""
    if first is None:
        return text, []
    edges = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + count + LENGTH - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    return np.frombuffer(text, dtype=np.uint8)[~gone].tobytes(), list(zip(turns[::2].tolist(), turns[1::2].tolist()))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key (a whole number), bytes, removed spans (start, end) in bytes, and the bytes that stay."""
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.encode(F.coalesce(F.col(text), F.lit("")), "utf-8").alias("data"))
    searched = rows.filter("doc is not null")
    runs = searched.mapInArrow(_find_runs, "anchor bigint, string bigint, doc bigint, first int, count int")
    ordered = runs.repartition("anchor").sortWithinPartitions("anchor", "string", "doc", "first")
    judged = stored(ordered.mapInArrow(_judge_runs, "doc bigint, first int, count int, open boolean"), "repeated-runs")
    listed = judged.filter("open").groupBy("doc").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    suffixes = (searched.join(listed, "doc").select("doc", "data", "runs.first", "runs.count").mapInArrow(
        _open_suffixes, "lead bigint, string bigint, doc bigint, first int"))
    total = judged.filter("open").agg(F.sum("count")).first()[0] or 0
    repeated = (judged.filter("not open").select("doc", "first", "count")
                .unionByName(_repeated_suffixes(suffixes, total).withColumn("count", F.lit(1)))
                .groupBy(F.col("doc").alias("owner")).agg(F.collect_list(F.struct("first", "count")).alias("runs")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [_cut(*x) for x in zip(batch["data"], batch["first"], batch["count"])]
            yield pd.DataFrame({"doc": batch["doc"], "n_bytes": batch["data"].map(len), "spans": [[{"start": a, "end": b} for a, b in x] for _, x in done],
                                "kept": [x for x, _ in done]})

    return (rows.join(repeated, rows["doc"] == repeated["owner"], "left").select("doc", "data", "runs.first", "runs.count")
            .mapInPandas(cut, "doc bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
            .withColumnRenamed("doc", key))


def removal_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, bytes, removed bytes and spans, and a digest of the bytes that stay."""
    return remove_repeats(docs, key, text).select(
        key, "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
