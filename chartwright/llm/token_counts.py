"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A byte-level BPE vocabulary splits a text into pieces by a fixed pattern and
merges bytes inside each piece. No piece reaches from a visible character
across the white space after it, so a place between the two is a boundary in
every encoding of the text. Neighbouring chunks of a huge text overlap; they
are spliced at such a place where both encodings also agree on all tokens from
there to the end of the first chunk's safe part. Where an overlap holds no such
place, it is doubled, up to the rest of the text.

Texts count as the vocabulary's own library counts them: nothing is added or
cut, and the strings of special tokens count as one token each. A null or empty
text has no tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 50_000       # characters
OVERLAP = 500
SAFE_TAIL = 40       # characters at a chunk's end that its cut may have changed

# How byte-level BPE vocabularies of this kind split a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary_file(folder: str | None = None) -> str:
    """The vocabulary's path in a folder, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for the JSON text of a byte-level BPE tokenizer file."""
    spec = json.loads(vocabulary)
    split = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError("only plain byte-level BPE vocabularies are supported")
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    byte = _byte_characters()
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def _starts(encoding: tiktoken.Encoding, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a text, and the byte at which each begins."""
    tokens = encoding.encode(text, allowed_special="all")
    sizes = np.fromiter(map(len, encoding.decode_tokens_bytes(tokens)), dtype=np.int64, count=len(tokens))
    return np.array(tokens, dtype=np.int64), np.cumsum(sizes) - sizes


def _is_boundary(before: str, after: str) -> bool:
    """Whether a piece always begins between two characters: no piece goes on from a letter to anything else, or into a blank."""
    return before.isalpha() and not after.isalpha() or after.isspace() and not before.isspace()


def _splice(text: str, begin: int, end: int, left: tuple, left_at: int, right: tuple) -> tuple[int, int] | None:
    """Token positions in ``left`` and ``right`` of their first common stable boundary in text[begin:end].

    ``left`` starts at character ``left_at`` of the text, ``right`` at ``begin``.
    """
    shift = len(text[left_at:begin].encode())
    safe = shift + len(text[begin:end - SAFE_TAIL].encode())
    for place in range(begin + 1, end - SAFE_TAIL):
        if _is_boundary(text[place - 1], text[place]):
            byte = len(text[begin:place].encode())
            i, j = int(np.searchsorted(left[1], shift + byte)), int(np.searchsorted(right[1], byte))
            n = int(np.searchsorted(left[1], safe)) - i
            if (n > 0 and len(right[0]) >= j + n and left[1][i] == shift + byte and right[1][j] == byte
                    and np.array_equal(left[0][i:i + n], right[0][j:j + n])):
                return i, j
    return None


def count_tokens(encoding: tiktoken.Encoding, text: str | None, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one text; texts longer than a chunk are encoded piece by piece."""
    if not text:
        return 0
    if len(text) <= chunk:
        return len(encoding.encode(text, allowed_special="all"))
    total, at, end, skipped = 0, 0, chunk, 0
    left = _starts(encoding, text[:end])
    while end < len(text):
        shared = overlap
        while True:
            begin = max(at + 1, end - shared)
            far = min(len(text), begin + max(chunk, 2 * shared))
            right = _starts(encoding, text[begin:far])
            joint = _splice(text, begin, end, left, at, right)
            if joint or begin == at + 1:
                break
            shared *= 2
        if joint is None:    # no boundary in the whole chunk: encode it anew with what follows
            end = min(len(text), end + (end - at))
            left = _starts(encoding, text[at:end])
            continue
        total += joint[0] - skipped
        left, at, end, skipped = right, begin, far, joint[1]
    return total + len(left[0]) - skipped


def token_report(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text", limit: int = 1024) -> DataFrame:
    """Per row: its key, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())   # a vocabulary file of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary.value)
        for batch in batches:
            counts = [count_tokens(encoding, x) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.col(text).alias("text"))
    schema = rows.drop("text").withColumn("n_tokens", F.lit(0).cast("long")).schema
    return rows.mapInArrow(count, schema).select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
