"""Web archives (WARC) with a two-level index of their captures.

Captures are sorted by key: the host's labels from last to first, then the rest
of the address. Each task writes one archive in that order, every record
compressed on its own, beside compressed index blocks of up to
:data:`BLOCK_CAPTURES` sorted entries. A sparse directory names each block's
first and last key, its place, and the range of the archive that it covers. A
lookup searches the directory, whose files hold one range of keys each, then the
block, and reads one record; reading all goes block by block, each with one range
of the archive.

Pages with equal payloads are stored once: the smallest page id has the response,
the others are revisits that refer to it. Which page is which follows from rows of
ids and digests alone. These decisions are sorted in between the pages, right before
the one that they concern, so that each payload is shuffled once. Null payloads count
as empty, and a null address as an empty one. Pages without an id never become the
original.

Archives go to the shared folder under names of their own, and only the files of
tasks that succeeded are listed in the directory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.sources.scratch import new_folder, stored

BLOCK_CAPTURES = 500
BLOCK_BYTES = 8 << 20          # payload bytes after which a block ends early
LEAST_PAYLOAD = 0              # smaller payloads are always stored
PARTITION_BYTES = 64 << 20     # payload bytes of one archive, about
CAPTURED = "1970-01-01T00:00:00Z"

_DIRECTORY = "first_key string, last_key string, captures int, archive string, archive_start bigint, archive_length bigint, index string, index_start bigint, index_length bigint"
_RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def capture_key(url: Column) -> Column:
    """``com,example,www)/path`` for ``https://www.example.com/path``."""
    whole = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(whole, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rest = F.regexp_replace(whole, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


# How Arrow calls the stores that Spark knows under other names.
_STORES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/"}


def address(path: str) -> str:
    """The address of a Spark path, which may be a plain local one."""
    for ours, theirs in _STORES.items():
        if path.startswith(ours):
            return theirs + path[len(ours):].lstrip("/")
    return path if re.match(r"[a-z0-9]+:/", path) else f"file://{path}"


def file_system(path: str) -> tuple[FileSystem, str]:
    """The store of a path and the place in it."""
    return FileSystem.from_uri(address(path))


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, original: int | None, captured: str = CAPTURED) -> bytes:
    """One WARC record with the payload's SHA-1 digest; a revisit keeps the headers of the answer and leaves out its payload."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {captured}", f"WARC-Target-URI: {quote(url or 'about:blank', safe=chr(37) + '/:?#[]@!$&()*+,;=~')}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}", "Content-Type: application/http;msgtype=response"]
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    return "\r\n".join([*head, f"Content-Length: {len(answer) + len(payload)}", "", ""]).encode() + answer + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """What one uncompressed record says of its page."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    whole = fields["WARC-Type"] == "response"
    size = int(re.search(rb"Content-Length: (\d+)", answer)[1])
    return {"record_type": fields["WARC-Type"], "payload": payload if whole else None,
            "refers_to": None if whole else int(fields["WARC-Refers-To"][len("<urn:page:"):-1]),
            "payload_digest": sha1_base32(payload) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": len(payload) if whole else size}


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = file_system(folder)
        name = uuid.uuid4().hex
        blocks: list[dict] = []
        entries: list[list] = []
        archive = index = None
        at = index_at = began = waiting = 0
        page, originals = None, {}       # the page that the last decisions concern, and the original of each payload

        def close_block() -> None:
            nonlocal index_at, began, waiting
            packed = gzip.compress("\n".join(map(json.dumps, entries)).encode(), 6, mtime=0)
            index.write(packed)
            blocks.append({"first_key": entries[0][0], "last_key": entries[-1][0], "captures": len(entries),
                           "archive": f"{name}.warc.gz", "archive_start": began, "archive_length": at - began,
                           "index": f"{name}.cdx.gz", "index_start": index_at, "index_length": len(packed)})
            index_at, began, waiting = index_at + len(packed), at, 0
            entries.clear()

        for batch in batches:
            for key, page_id, url, payload, digest, original in zip(*(x.to_pylist() for x in batch.columns)):
                if page != (key, page_id):
                    page, originals = (key, page_id), {}
                if payload is None:
                    originals[digest] = original
                    continue
                digest = hashlib.sha1(payload).digest()
                if archive is None:
                    store.create_dir(place, recursive=True)
                    archive, index = (store.open_output_stream(f"{place}/{name}.{x}.gz", compression=None) for x in ("warc", "cdx"))
                packed = gzip.compress(record(page_id, url, payload, digest, originals.get(digest)), 1, mtime=0)
                archive.write(packed)
                entries.append([key, page_id, url, at, len(packed)])
                at, waiting = at + len(packed), waiting + len(payload)
                if len(entries) >= BLOCK_CAPTURES or waiting >= BLOCK_BYTES:
                    close_block()
        if archive is not None:
            if entries:
                close_block()
            archive.close()
            index.close()
            yield pa.RecordBatch.from_pylist(blocks, schema=pa.schema(
                [(k, pa.string() if isinstance(v, str) else pa.int32() if k == "captures" else pa.int64()) for k, v in blocks[0].items()]))

    return write


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write all pages into archives in ``folder`` and return the directory of their index blocks."""
    text = F.encode(F.coalesce(F.col(payload), F.lit("")), "utf-8")
    rows = pages.select(capture_key(F.col(url)).alias("key"), F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), text.alias("payload"))
    narrow = stored(rows.select("key", "page_id", F.unhex(F.sha1("payload")).alias("digest"), F.octet_length("payload").alias("size")), "payload-digests")
    shared = (narrow.filter(F.col("size") >= LEAST_PAYLOAD).groupBy("digest")
              .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    none = F.lit(None)
    revisits = (narrow.join(shared, "digest").filter("page_id > original")
                .select("key", "page_id", none.cast("string").alias("url"), none.cast("binary").alias("payload"), "digest", "original"))
    size = narrow.agg(F.sum("size")).first()[0] or 0
    ordered = (rows.select("*", none.cast("binary").alias("digest"), none.cast("long").alias("original")).unionByName(revisits)
               .repartitionByRange(max(1, -(-size // PARTITION_BYTES)), "key", "page_id")
               .sortWithinPartitions("key", "page_id", F.col("digest").isNull()))
    return stored(ordered.mapInArrow(_writer(folder), _DIRECTORY), "captures")


def _fetch(store: FileSystem, path: str, start: int, length: int) -> bytes:
    with store.open_input_file(path) as file:
        return file.read_at(length, start)


def _entries(store: FileSystem, place: str, block: dict) -> list[list]:
    packed = _fetch(store, f"{place}/{block['index']}", block["index_start"], block["index_length"])
    return [json.loads(x) for x in gzip.decompress(packed).decode().split("\n")]


def _record_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
         ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]))


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives, found through the index."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = file_system(folder)
        for batch in batches:
            for block in batch.to_pylist():
                data = _fetch(store, f"{place}/{block['archive']}", block["archive_start"], block["archive_length"])
                yield _record_batch([{"page_id": page_id, "url": url} | parse_record(gzip.decompress(data[at - block["archive_start"]:][:length]))
                                     for _, page_id, url, at, length in _entries(store, place, block)])

    return directory.repartition(max(1, directory.count() // 8), "archive", "archive_start").mapInArrow(read, _RECORD)


def look_up(directory: DataFrame, folder: str, urls: Sequence[str]) -> DataFrame:
    """The records of a few addresses: only blocks that can hold one are opened, and only matches are read."""
    spark = directory.sparkSession
    asked = spark.createDataFrame([(x,) for x in urls], "url string").select("url", capture_key(F.col("url")).alias("key")).collect()
    keys = sorted({x["key"] for x in asked})
    wanted = set(urls)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = file_system(folder)
        for batch in batches:
            for block in batch.to_pylist():
                entries = _entries(store, place, block)
                found = []
                for key in keys[bisect_left(keys, block["first_key"]):]:
                    if key > block["last_key"]:
                        break
                    for i in range(bisect_left(entries, key, key=lambda x: x[0]), len(entries)):
                        if entries[i][0] != key:
                            break
                        if entries[i][2] in wanted:
                            found.append(entries[i])
                yield _record_batch([{"page_id": page_id, "url": url} | parse_record(gzip.decompress(_fetch(store, f"{place}/{block['archive']}", at, length)))
                                     for _, page_id, url, at, length in found])

    # Plain comparisons reach the directory's files, which are passed over by their own least and greatest keys.
    held = reduce(or_, [(F.col("first_key") <= k) & (F.col("last_key") >= k) for k in keys], F.lit(False))
    return directory.filter(held).mapInArrow(read, _RECORD)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages in the shared folder, read the archives back and report each record."""
    folder = new_folder(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
