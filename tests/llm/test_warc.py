"""Web archives: every page comes back, whatever it holds, and one page is found through the index."""

import base64
import gzip
import hashlib
import random

import pytest

from chartwright.llm import warc


def _pages(n=400):
    made = random.Random(4)
    bodies = ["", "<p>same</p>", "ä\r\n\r\nWARC/1.1\r\n", "x" * 50_000] + [f"<p>{i}</p>" for i in range(120)]
    rows = [(i, made.choice([None, "", "no address", f"https://www{i % 7}.Example.org/a?b={i % 50}", "http://hot.example.com/"]), made.choice([*bodies, None])) for i in range(n)]
    return [*rows, rows[5], (None, "http://hot.example.com/", "<p>same</p>"), (None, None, None)]


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 7)
    monkeypatch.setattr(warc, "PARTITION_BYTES", 30_000)


def test_round_trip_against_plain_python(spark, small_blocks):
    rows = _pages()
    first = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    want = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original = None if page_id is None or first[html or ""] == page_id else first[html or ""]
        want.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if original is None else "revisit", original))
    pages = spark.createDataFrame([(*x, "other") for x in rows], "page_id bigint, url string, html string, digest string")
    got = list(map(tuple, warc.archive_round_trip(pages).collect()))
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_one_page_through_the_index(spark, small_blocks, tmp_path):
    rows = _pages()
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    directory = warc.write_archives(pages, str(tmp_path / "archives"))
    blocks = directory.collect()
    assert len(blocks) > 50 and len({b.archive for b in blocks}) > 1
    for asked in (["https://www3.Example.org/a?b=3"], ["http://hot.example.com/", "no address"], ["http://absent.example.com/"], []):
        found = warc.look_up(directory, str(tmp_path / "archives"), asked)
        assert sorted(map(repr, (x.page_id for x in found.collect()))) == sorted(repr(i) for i, url, _ in rows if url in asked)
    plan = warc.look_up(directory, str(tmp_path / "archives"), ["http://hot.example.com/"])._jdf.queryExecution().toString()
    assert "LessThanOrEqual(first_key" in plan      # the files' own statistics rule most of them out


def test_archives_are_plain_warc_files(spark, tmp_path):
    rows = _pages(40)
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "a"))
    data = b"".join(gzip.decompress(x.read_bytes()) for x in (tmp_path / "a").glob("*.warc.gz"))
    seen = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n")
        size = int(dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert rest[size:size + 4] == b"\r\n\r\n"
        data, seen = rest[size + 4:], seen + 1
    assert seen == len(rows)


def test_addresses_of_stores():
    assert warc.address("/a/b") == "file:///a/b" and warc.address("hdfs://host/a") == "hdfs://host/a"
    assert warc.address("s3a://bucket/a") == "s3://bucket/a" and warc.address("dbfs:/a") == warc.address("dbfs:///a") == "file:///dbfs/a"
