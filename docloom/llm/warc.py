"""Web archives (WARC) whose every record can be read on its own.

Pages are first written as plain archives: a file is one gzip stream from end to end,
as archives often arrive. `normalise_archives` inflates each such stream once, writes
every record again as a gzip member of its own, and puts an index of their offsets
beside the file. `read_archives` then fetches records by that index.

Page contents never pass through a shuffle. Tasks write, rewrite and read whole files
of a bounded size on shared storage. A task names its file anew in every attempt, and
only the tables returned here say which files count, so a repeated task leaves no wrong
records.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.stages import written
from docloom.workdir import run_folder

#: An archive is closed when it holds so many bytes of records before compression.
ARCHIVE_BYTES = 1 << 26
#: Bytes read at a time, so that a record of any length passes in little memory.
CHUNK = 1 << 20
#: How a revisit says that its payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = re.compile(r"<urn:page:(-?\d+)>")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def page_of(identifier: str | None) -> int | None:
    found = PAGE_ID.fullmatch(identifier or "")
    return int(found[1]) if found else None


def response_record(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str) -> bytes:
    """A response record. White space and control characters of the url are percent-encoded."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = "" if url is None else "WARC-Target-URI: %s\r\n" % re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    head = (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {record_id(page_id)}\r\nWARC-Date: {date}\r\n{target}"
        f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: {len(http) + len(payload)}\r\n\r\n"
    )
    return b"".join([head.encode(), http, payload, b"\r\n\r\n"])


def read_fields(stream) -> list[tuple[str, str]]:
    """Header fields up to the blank line that ends them."""
    fields = []
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
        fields.append((name, value.strip()))
    return fields


def next_record(stream) -> list[tuple[str, str]] | None:
    """The header of the next record, or None at the end of the stream."""
    line = stream.readline()
    while line and not line.strip():
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not the start of a record: {line[:40]!r}")
    return read_fields(stream)


def field(fields: list[tuple[str, str]], name: str) -> str | None:
    return next((value for key, value in fields if key.lower() == name), None)


def header(first: str, fields: list[tuple[str, str]]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields), "", ""]
    return "\r\n".join(lines).encode("utf-8", "surrogateescape")


def pieces(stream, size: int) -> Iterator[bytes]:
    """The next ``size`` bytes of ``stream``, a bounded piece at a time."""
    while size:
        piece = stream.read(min(size, CHUNK))
        if not piece:
            raise ValueError("the archive ends within a record")
        size -= len(piece)
        yield piece


def as_revisit(fields: list[tuple[str, str]], stream, refers_to: int) -> tuple[list[tuple[str, str]], bytes]:
    """Header and block of a revisit: the block keeps the HTTP header and leaves the payload out."""
    size = int(field(fields, "content-length"))
    start = stream.tell()
    status = stream.readline().rstrip(b"\r\n").decode("utf-8", "surrogateescape")
    block = header(status, read_fields(stream))
    for _ in pieces(stream, size - (stream.tell() - start)):
        pass
    kept = [(k, v) for k, v in fields if k.lower() not in ("warc-type", "content-length")]
    made = [("WARC-Type", "revisit"), *kept, ("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", SAME_PAYLOAD)]
    return [*made, ("Content-Length", str(len(block)))], block


def rewrite(source, target, repeats: dict[str, int], level: int = 6) -> Iterator[dict]:
    """Copies the records of one gzip stream to ``target``, each as its own member; yields their index entries.

    ``repeats`` maps payload digests to the page that keeps the payload: responses of
    smaller pages with such a digest become revisits of it.
    """
    stream = io.BufferedReader(gzip.GzipFile(fileobj=source), CHUNK)
    offset = 0
    while (fields := next_record(stream)) is not None:
        page = page_of(field(fields, "warc-record-id"))
        keeper = repeats.get((field(fields, "warc-payload-digest") or "").removeprefix("sha1:"))
        if keeper is not None and page is not None and page < keeper and field(fields, "warc-type") == "response":
            fields, block = as_revisit(fields, stream, keeper)
            blocks = iter([block])
        else:
            blocks = pieces(stream, int(field(fields, "content-length")))
        packer, length = zlib.compressobj(level, wbits=31), 0
        for piece in chain([header("WARC/1.1", fields)], blocks, [b"\r\n\r\n"]):
            length += target.write(packer.compress(piece))
        length += target.write(packer.flush())
        yield {"offset": offset, "length": length, "type": field(fields, "warc-type"), "id": field(fields, "warc-record-id")}
        offset += length


def _create(folder: str, name: str):
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path, recursive=True)
    return filesystem.open_output_stream(f"{path}/{name}", compression=None)


def _open(uri: str):
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def write_archives(pages: DataFrame, folder: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as archives of one gzip stream each.

    Returns a row per page: archive, page_id, payload_digest, payload_bytes. A null html
    has an empty payload; a null url leaves the target out; a null page_id gets a random
    record id. Other columns are ignored. ``folder`` is shared storage, by default a new
    folder below the checkpoint folder.
    """
    folder = (folder or run_folder(pages.sparkSession, "archives")).rstrip("/")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, name, size = None, None, 0
        for batch in batches:
            rows = []
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if stream is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    output = _create(folder, name)
                    stream = gzip.GzipFile(fileobj=output, mode="wb", compresslevel=1)
                payload = html or b""
                digest = payload_digest(payload)
                size += stream.write(response_record(page_id, url, payload, digest, date))
                rows.append((f"{folder}/{name}", page_id, digest, len(payload)))
                if size >= archive_bytes:
                    stream.close()
                    output.close()
                    stream = None
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)
        if stream is not None:
            stream.close()
            output.close()

    names = ["archive", "page_id", "payload_digest", "payload_bytes"]
    types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = [F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string").cast("binary")]
    made = pages.select(*columns).mapInArrow(write_part, "archive string, page_id bigint, payload_digest string, payload_bytes bigint")
    return written(made, "archived-pages")


def repeated_payloads(archived: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Per archive the payloads that other records share: archive, repeats (digest, page_id of the keeper).

    The page with the largest id keeps a payload of at least ``min_bytes``. A payload
    counts once per archive before archives are compared, so one that fills a third of
    all records is no larger group than there are archives.
    """
    held = archived.groupBy("archive", "payload_digest", "payload_bytes").agg(F.max("page_id").alias("top"), F.count("*").alias("n"))
    keepers = held.groupBy("payload_digest").agg(F.max("top").alias("page_id"), F.sum("n").alias("copies"))
    shared = keepers.where("copies > 1 and page_id is not null").select("payload_digest", "page_id")
    big = held.where(F.col("payload_bytes") >= min_bytes).select("archive", "payload_digest")
    repeats = big.join(shared.hint("merge"), "payload_digest").groupBy("archive").agg(F.collect_list(F.struct("payload_digest", "page_id")).alias("repeats"))
    return archived.select("archive").distinct().join(repeats, "archive", "left")


def normalise_archives(archives: DataFrame, folder: str | None = None) -> DataFrame:
    """Rewrites gzip archives of any member layout so that every record is a member of its own.

    ``archives`` has a row per file: archive (its address) and, optionally, repeats as
    `repeated_payloads` gives them. Returns archive, index and records per new file; the
    index holds one JSON object per record, in order, with offset, length, type and id.
    """
    folder = (folder or run_folder(archives.sparkSession, "normalised-archives")).rstrip("/")
    if "repeats" not in archives.columns:
        archives = archives.withColumn("repeats", F.lit(None).cast("array<struct<payload_digest string, page_id bigint>>"))

    def rewrite_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            name = f"{uuid.uuid4().hex}.warc.gz"
            repeats = {r["payload_digest"]: r["page_id"] for r in row["repeats"] or ()}
            with _open(row["archive"]) as source, _create(folder, name) as target, _create(folder, f"{name}.idx") as index:
                count = 0
                for entry in rewrite(source, target, repeats):
                    index.write(json.dumps(entry).encode() + b"\n")
                    count += 1
            yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "index": f"{folder}/{name}.idx", "records": count}])

    made = one_task_each(archives.select("archive", "repeats")).mapInArrow(rewrite_part, "archive string, index string, records bigint")
    return written(made, "archive-indexes")


def one_task_each(archives: DataFrame) -> DataFrame:
    """Deals the rows of a list of files over tasks; each row stands for a file of work."""
    listed = written(archives, "archive-list")
    return listed.repartition(max(1, min(listed.count(), 100_000)))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of normalised ``archives`` (archive, index), fetched by its offset.

    Returns page_id, url, record_type, payload_bytes, payload_digest, refers_to and, if
    asked for, payload (null for revisits, which keep size and digest of the full one).
    A payload that does not fit its digest is an error.
    """

    def read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            rows, size = [], 0
            with _open(row["archive"]) as archive, _open(row["index"]) as index:
                for entry in map(json.loads, index.read().splitlines()):
                    archive.seek(entry["offset"])
                    record = io.BytesIO(gzip.decompress(archive.read(entry["length"])))
                    rows.append(read_record(record))
                    size += rows[-1]["payload_bytes"] + 200
                    if size >= 4 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    def read_record(record: io.BytesIO) -> dict:
        fields = next_record(record)
        record.readline()
        length = int(field(read_fields(record), "content-length"))
        digest = field(fields, "warc-payload-digest").removeprefix("sha1:")
        found = {
            "page_id": page_of(field(fields, "warc-record-id")),
            "url": field(fields, "warc-target-uri"),
            "record_type": field(fields, "warc-type"),
            "payload_bytes": length,
            "payload_digest": digest,
            "refers_to": page_of(field(fields, "warc-refers-to")),
        }
        if found["record_type"] == "response":
            payload = record.read(length)
            if payload_digest(payload) != digest:
                raise ValueError(f"the payload of page {found['page_id']} is damaged")
            if payloads:
                found["payload"] = payload
        return found

    types = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64()}
    fields = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"
    if payloads:
        types["payload"] = pa.binary()
        fields += ", payload binary"
    schema = pa.schema(types)
    return one_task_each(archives.select("archive", "index")).mapInArrow(read_part, fields)


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archives ``pages`` with equal payloads stored once; returns the normalised archives.

    Of records with equal payloads of at least ``min_bytes``, the one with the largest
    page_id is the response and the others revisit it. Repeated rows of that page are all
    responses, as are pages without an id.
    """
    return normalise_archives(repeated_payloads(write_archives(pages), min_bytes))
