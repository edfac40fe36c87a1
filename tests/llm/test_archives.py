"""Web archives: round trips, shared payloads, archives in other layouts, odd pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from docloom.llm import queries
from docloom.llm.warc import archive_pages, next_record, normalise_archives, read_archives, repeated_payloads, rewrite, write_archives

SCHEMA = "page_id bigint, url string, html string, payload string, archive string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected(pages: list[tuple], min_bytes: int = 0) -> list[tuple]:
    """page_id, payload_bytes, payload_digest, record_type, refers_to of every page."""
    payloads = [(page, (html or "").encode()) for page, html in pages]
    top = {}
    for page, payload in payloads:
        if page is not None and len(payload) >= min_bytes:
            top[payload] = max(page, top.get(payload, page))
    rows = []
    for page, payload in payloads:
        keeper = top.get(payload)
        revisit = page is not None and keeper is not None and page < keeper
        rows.append((page, len(payload), digest(payload), "revisit" if revisit else "response", keeper if revisit else None))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    texts = ["<p>one</p>", "<p>zwei é 日本</p>\r\n\r\nWARC/1.1\r\n", "", None, "x" * 3_000_000, "<p>\x00\n</p>"]
    rows = [(k, f"http://a.example/{k} b\r\nX: y", texts[k % 6], "p", "a") for k in range(60)]
    return [*rows, (None, None, "<p>one</p>", None, None), (59, "u", "only here", "p", "a"), (54, "u", "<p>one</p>", "p", "a")]


@pytest.mark.parametrize("min_bytes", [0, 11])
def test_pages_come_back_and_equal_payloads_are_kept_once(spark, pages, min_bytes):
    rows = spark.createDataFrame(pages, SCHEMA).repartition(5)
    written = write_archives(rows, archive_bytes=4_000_000)
    assert written.select("archive").distinct().count() > 5
    archives = normalise_archives(repeated_payloads(written, min_bytes))
    records = read_archives(archives).collect()
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[c] for c in columns) for r in records), key=repr) == expected([(p, h) for p, _, h, *_ in pages], min_bytes)
    texts = {(p, (h or "").encode()) for p, _, h, *_ in pages}
    assert all((r.page_id, bytes(r.payload)) in texts for r in records if r.record_type == "response")
    assert {r.url for r in records if r.page_id == 7} == {"http://a.example/7%20b%0D%0AX:%20y"}


def test_every_record_is_a_member_of_its_own(spark, pages):
    archives = archive_pages(spark.createDataFrame(pages, SCHEMA).repartition(2)).collect()
    for row in archives:
        (files, path), (_, index) = fs.FileSystem.from_uri(row.archive), fs.FileSystem.from_uri(row["index"])
        data = files.open_input_file(path).read()
        entries = [json.loads(line) for line in files.open_input_file(index).read().splitlines()]
        assert len(entries) == row.records
        assert [e["offset"] for e in entries] + [len(data)] == [0, *(e["offset"] + e["length"] for e in entries)]
        for e in entries:
            record = gzip.decompress(data[e["offset"] : e["offset"] + e["length"]])
            assert dict(next_record(io.BytesIO(record)))["WARC-Record-ID"] == e["id"] and record.endswith(b"\r\n\r\n")


def test_archives_of_other_tools_keep_their_records():
    # made up for the test: an information record, unknown fields, line feeds between records, several members
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Tool: \xff\r\nContent-Length: 5\r\n\r\nab\r\nc\r\n\r\n"
    data = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:a>\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    target = io.BytesIO()
    source = io.BytesIO(gzip.compress(info + b"\n") + gzip.compress(data))
    entries = list(rewrite(source, target, {}))
    assert [e["type"] for e in entries] == ["warcinfo", "resource"] and [e["id"] for e in entries] == [None, "<urn:a>"]
    first = gzip.decompress(target.getvalue()[: entries[0]["length"]])
    assert first == info.replace(b"WARC/1.0", b"WARC/1.1")


def test_a_cut_archive_is_refused():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 50\r\n\r\ntoo short"
    with pytest.raises(ValueError, match="ends within"):
        list(rewrite(io.BytesIO(gzip.compress(record)), io.BytesIO(), {}))


def test_no_pages(spark):
    assert read_archives(archive_pages(spark.createDataFrame([], SCHEMA))).collect() == []


def test_page_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "html").collect()
    found = queries.archived_pages(spark, root)
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected([tuple(p) for p in pages])
    assert found.where(F.col("record_type") == "revisit").count() >= 0
