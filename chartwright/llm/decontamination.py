"""Finds benchmark passages in documents, also when a few characters differ.

By the q-gram lemma, a passage of m characters that occurs with at most k edits
shares at least m - q + 1 - k * q of its q-grams with that place of the text,
and all on diagonals at most k apart. Shared q-grams are counted in overlapping
bands of diagonals; bands that reach the bound are verified by an alignment
inside the band. Neighbouring bands, as repetitive texts have them by the
thousand, are aligned together.

Passages under :data:`MIN_LENGTH` characters are looked for as they are, between
word boundaries. Upper case counts as lower case and any white space as a blank;
blanks around a passage do not count. Null texts hold nothing, and null or blank
passages are not looked for. Repeated benchmark rows count once. A benchmark
larger than :data:`MAX_CHARACTERS` is searched in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from chartwright.sources.scratch import stored

Q = 12
EDIT_RATE = 0.05          # edits allowed per character of a passage
MIN_LENGTH = 40
MAX_CHARACTERS = 20_000_000
WIDEST = 2**18            # diagonals that are aligned together
PAIRS = 2**22             # pairs of equal q-grams that are counted together
BLANKS = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]   # white space beyond ASCII
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_FILTER_BITS = 20


def characters(text: str) -> np.ndarray:
    """Code points, lower case, white space as blanks, one for each character of the text."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(y if len(y := x.lower()) == 1 else x for x in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.maximum(codes, np.uint32(32))
    return np.where(np.isin(codes, BLANKS), np.uint32(32), codes) if len(codes) and codes.max() > 127 else codes


def grams(codes: np.ndarray) -> np.ndarray:
    """A hash of each run of :data:`Q` characters."""
    if len(codes) < Q:
        return np.zeros(0, dtype=np.uint64)
    two = codes[:-1] * _BASE + codes[1:]
    four = two[:-2] * _BASE + two[2:]
    eight = four[:-4] * _BASE + four[4:]
    return eight[:-4] * _BASE + four[8:]


def word_edges(codes: np.ndarray) -> np.ndarray:
    """For each place between two characters, and both ends, whether it does not lie inside a word."""
    if not len(codes):
        return np.ones(1, dtype=bool)
    letter = np.concatenate([[False], np.fromiter(map(str.isalnum, codes.tobytes().decode("utf-32-le", "surrogatepass")), dtype=bool, count=len(codes)), [False]])
    return ~(letter[1:] & letter[:-1])


def run_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any run of characters follows, and the factors that move it to the front."""
    powers = np.cumprod(np.full(len(codes), _BASE), dtype=np.uint64)
    return np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes * powers, dtype=np.uint64)]), np.cumprod(np.full(len(codes), _INVERSE), dtype=np.uint64)


@dataclass
class Passages:
    """The q-grams of all long passages, sorted, with the passage and place of each; the short ones by length and hash."""

    codes: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray
    short: dict[int, dict[int, list[int]]]


def index_passages(texts: list[str]) -> Passages:
    codes = [characters(x.strip()) for x in texts]
    sizes = np.array([len(x) for x in codes], dtype=np.int64)
    edits = np.minimum((sizes * EDIT_RATE).astype(np.int64), np.maximum(sizes - Q, 0) // Q)
    hashes = [grams(x) if len(x) >= MIN_LENGTH else grams(x[:0]) for x in codes]
    item = np.repeat(np.arange(len(codes)), [len(x) for x in hashes])
    place = np.concatenate([np.arange(len(x)) for x in hashes])
    flat = np.concatenate(hashes)
    order = np.argsort(flat, kind="stable")
    seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
    seen[flat >> np.uint64(64 - _FILTER_BITS)] = True
    short: dict[int, dict[int, list[int]]] = {}
    for i, passage in enumerate(codes):
        if 0 < len(passage) < MIN_LENGTH:
            short.setdefault(len(passage), {}).setdefault(int(run_sums(passage)[0][-1]), []).append(i)
    return Passages(codes, edits, sizes - Q + 1 - edits * Q, flat[order], item[order], place[order], seen, short)


def short_copies(passages: Passages, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Exact copies (edits, passage, start, end) of the short passages between word boundaries."""
    if not passages.short or not len(codes):
        return
    edge, (sums, front) = word_edges(codes), run_sums(codes)
    starts = np.flatnonzero(edge[:-1])
    for length, known in passages.short.items():
        at = starts[starts + length <= len(codes)]
        at = at[edge[at + length]]
        runs = (sums[at + length] - sums[at]) * np.where(at > 0, front[at - 1], np.uint64(1))
        held = np.isin(runs, np.array(list(known), dtype=np.uint64))
        for start, run in zip(at[held].tolist(), runs[held].tolist()):
            for i in known[run]:
                if np.array_equal(codes[start:start + length], passages.codes[i]):
                    yield 0, i, start, start + length


def shared_grams(passages: Passages, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many q-grams each passage shares with the text on each strip of diagonals: sorted strips and counts."""
    hashes = grams(codes)
    at = np.flatnonzero(passages.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
    first = np.searchsorted(passages.hashes, hashes[at], "left")
    n = np.searchsorted(passages.hashes, hashes[at], "right") - first
    at, first, n = at[n > 0], first[n > 0], n[n > 0]
    strips, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    total = np.cumsum(n)
    begin = 0
    while begin < len(at):
        end = max(begin + 1, int(np.searchsorted(total, PAIRS + (total[begin - 1] if begin else 0), "right")))
        part = slice(begin, end)
        entry = np.repeat(first[part] - np.cumsum(n[part]) + n[part], n[part]) + np.arange(n[part].sum())
        item = passages.item[entry]
        strip = (np.repeat(at[part], n[part]) - passages.place[entry]) // (passages.edits[item] + 1)
        found, count = np.unique((item << 40) + strip + (1 << 39), return_counts=True)
        strips.append(found)
        counts.append(count)
        begin = end
    found, place = np.unique(np.concatenate(strips), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), minlength=len(found)).astype(np.int64)


def bands(passages: Passages, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Passages with the first and last diagonal of each band that shares enough q-grams; neighbouring bands come as one."""
    found, count = shared_grams(passages, codes)
    if not len(found):
        return
    # Bands two strips wide start at every strip, so one of them holds any k + 1 neighbouring diagonals.
    after = np.minimum(np.searchsorted(found, found + 1), len(found) - 1)
    shared = count + np.where(found[after] == found + 1, count[after], 0)
    chosen = found[shared >= passages.least[found >> 40]]
    if not len(chosen):
        return
    width = passages.edits[chosen >> 40] + 1
    group = np.cumsum(np.concatenate([[0], np.diff(chosen) > 2]))
    place = np.arange(len(chosen)) - np.searchsorted(group, group)
    group = np.cumsum(np.concatenate([[0], (np.diff(group) > 0) | (np.diff(place * width // WIDEST) > 0)]))
    edges = np.searchsorted(group, np.arange(group[-1] + 2))
    for low, high in zip(chosen[edges[:-1]].tolist(), chosen[edges[1:] - 1].tolist()):
        i, strip = low >> 40, int(passages.edits[low >> 40] + 1)
        yield i, ((low & ((1 << 40) - 1)) - (1 << 39)) * strip, ((high & ((1 << 40) - 1)) - (1 << 39) + 2) * strip - 1


def align(passage: np.ndarray, codes: np.ndarray, diagonal: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passage against the text inside a band: fewest edits, start and end for each place where it can end.

    Column j of row i stands for the text up to character ``diagonal + i + j``.
    A cell holds edits and start in one number, so ties go to the earlier start.
    """
    begin = max(0, diagonal)
    if width < len(passage):             # no room for a second copy, and nothing can be better than no edit
        same = codes[begin:diagonal + width + len(passage)].tobytes().find(passage.tobytes())
        if same >= 0 and same % 4 == 0:
            return np.array([0]), np.array([begin + same // 4]), np.array([begin + same // 4 + len(passage)])
    edit, far = np.int64(1 << 40), np.int64(1 << 60)
    steps = np.arange(width + 1, dtype=np.int64)
    ends = diagonal + steps
    row = np.where((ends >= 0) & (ends <= len(codes)), np.maximum(ends, 0), far)
    padded = np.concatenate([np.full(max(0, -diagonal), 2**31, dtype=np.uint32), codes[max(0, diagonal):diagonal + len(passage) + width + 1]])
    padded = np.concatenate([padded, np.full(max(0, len(passage) + width + 1 - len(padded)), 2**31, dtype=np.uint32)])
    for i, code in enumerate(passage):
        replaced = row + np.where(padded[i:i + width + 1] == code, 0, edit)
        dropped = np.append(row[1:], far) + edit
        row = np.minimum(replaced, dropped)
        row = np.minimum.accumulate(row - steps * edit) + steps * edit
    return row >> 40, row & (edit - 1), np.minimum(len(codes), diagonal + len(passage) + steps)


def apart(edits: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """The occurrences (edits, start, end) that overlap no better one; of equal ones the first stays."""
    taken = np.zeros(size, dtype=bool)
    for level in np.unique(edits).tolist():
        at = np.flatnonzero(edits == level)
        at = at[np.lexsort((ends[at], starts[at]))]
        begins, i = starts[at], 0
        while i < len(at):
            start, end = int(begins[i]), int(ends[at[i]])
            if start < end and not taken[start:end].any():
                taken[start:end] = True
                yield level, start, end
                i = int(np.searchsorted(begins, end))
            else:
                i += 1


def find_passages(passages: Passages, text: str | None) -> list[tuple[int, int, int, int]]:
    """Occurrences (passage, start, end, edits), the best first; those of one passage do not overlap."""
    if not text:
        return []
    codes = characters(text)
    found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for i, first, last in bands(passages, codes):
        k = int(passages.edits[i])
        edits, starts, ends = align(passages.codes[i], codes, first - k, last - first + 1 + 2 * k)
        close = edits <= k
        if close.any():
            found.setdefault(i, []).append((edits[close], starts[close], ends[close]))
    for edits, i, start, end in short_copies(passages, codes):
        found.setdefault(i, []).append((np.array([edits]), np.array([start]), np.array([end])))
    kept = [(edits, i, start, end) for i, parts in found.items() for edits, start, end in apart(*map(np.concatenate, zip(*parts)), len(codes))]
    return [(i, start, end, edits) for edits, i, start, end in sorted(kept)]


def _parts(benchmark: DataFrame, item: str, passage: str) -> Iterator[tuple[list, list[str]]]:
    """Items and their passages, about :data:`MAX_CHARACTERS` at a time, so that only so much passes the driver."""
    items = benchmark.select(F.col(item).alias("item"), F.col(passage).alias("passage")).filter("passage is not null").distinct()
    size = items.agg(F.sum(F.length("passage"))).first()[0] or 0
    parts = max(1, -(-size // MAX_CHARACTERS))
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("item", "passage"), F.lit(parts)) == part).collect()
        if chosen or parts == 1:
            yield [x["item"] for x in chosen], [x["passage"] for x in chosen]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", passage: str = "text") -> DataFrame:
    """One row per occurrence: document, item, start and end in characters, edits."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {dict(rows.dtypes)['key']}, item {dict(benchmark.dtypes)[item]}, start int, end int, edits int"
    result = waiting = None
    for names, texts in _parts(benchmark, item, passage):
        if waiting is not None:      # search for one part before the next is fetched
            done = stored(waiting, "matches")
            result = done if result is None else result.unionByName(done)
        waiting = _search(rows, names, texts, schema)
    result = waiting if result is None else result.unionByName(waiting)
    return result.select(F.col("key").alias(key), F.col("item").alias(item), "start", "end", "edits")


def _search(rows: DataFrame, names: list, texts: list[str], schema: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast((names, texts))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, texts = shared.value
        passages = index_passages(texts) if texts else None
        for batch in batches:
            found = [(key, names[i], start, end, edits) for key, text in zip(batch["key"], batch["text"]) if passages
                     for i, start, end, edits in find_passages(passages, text)]
            yield pd.DataFrame(found, columns=["key", "item", "start", "end", "edits"])

    return rows.mapInPandas(search, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", passage: str = "text") -> DataFrame:
    """The rows without any benchmark passage. Each row is judged where it lies, so no text is shuffled."""
    parts = 0
    for _, texts in _parts(benchmark, passage, passage):
        if texts:
            docs = (stored(docs, "clean-so-far") if parts else docs).filter(~_holds_passage(docs, texts)(F.col(text)))
            parts += 1
    return docs


def _holds_passage(docs: DataFrame, texts: list[str]):
    shared = docs.sparkSession.sparkContext.broadcast(texts)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        passages = index_passages(shared.value)
        for batch in batches:
            yield pd.Series([bool(find_passages(passages, x)) for x in batch], dtype=bool)

    return F.pandas_udf(judge, BooleanType())
