"""Token ids in seekable zstandard files.

A file is a row of independent zstandard frames, each holding whole documents as
little-endian unsigned 32-bit ids, then a skippable frame with the seek table:
per frame its compressed size, its plain size and a checksum (the low half of
XXH64), closed by the frame count, a descriptor byte and a magic number. Any
zstandard tool can unpack such a file; `read_documents` unpacks only the frames
that hold the documents asked for.

Files and their index are written by Spark tasks to shared storage. A task names
its file anew in every attempt, and only the index says which files count, so a
repeated task leaves no wrong rows.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docloom.llm.stages import written
from docloom.llm.tokens import read_vocabulary, text_encoder
from docloom.llm.words import slices
from docloom.workdir import run_folder

#: Magic numbers of the seek table: its skippable frame, and its end.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
#: Bit of the descriptor that says that frames have checksums.
HAS_CHECKSUMS = 0x80
#: A frame is closed when it holds so many bytes of ids; a long document makes a longer frame.
FRAME_BYTES = 1 << 18


class FrameWriter:
    """Writes frames and the seek table to a binary stream."""

    def __init__(self, stream, level: int = 1):
        import zstandard

        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table: list[tuple[int, int, int]] = []

    @property
    def frames(self) -> int:
        return len(self._table)

    def write(self, plain: bytes) -> None:
        import xxhash

        packed = self._compressor.compress(plain)
        self._stream.write(packed)
        self._table.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def close(self) -> None:
        body = b"".join(struct.pack("<III", *entry) for entry in self._table)
        body += struct.pack("<IBI", len(self._table), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body)


class FrameReader:
    """Reads single frames of a file by its seek table and checks them."""

    def __init__(self, file):
        import zstandard

        self._file = file
        self._unpacker = zstandard.ZstdDecompressor()
        size = file.size()
        file.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        file.seek(size - 9 - 12 * count)
        self._table = list(struct.iter_unpack("<III", file.read(12 * count)))
        self._starts = [0]
        for packed, _, _ in self._table:
            self._starts.append(self._starts[-1] + packed)

    def read(self, frame: int) -> bytes:
        import xxhash

        packed, plain_size, checksum = self._table[frame]
        self._file.seek(self._starts[frame])
        plain = self._unpacker.decompress(self._file.read(packed), max_output_size=plain_size)
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} is damaged")
        return plain


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def write_documents(docs: DataFrame, vocabulary: str | None = None, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) and writes the ids to files in ascending doc_id order.

    ``folder`` is shared storage that executors reach; by default a new folder
    below the checkpoint folder. Returns the index: doc_id, file, frame, at (byte
    in the frame), n_tokens, start (ids of all documents before it).

    A null or empty text is stored as the end id alone; a null doc_id comes first;
    repeated ids are all stored, in the order of their texts; other columns are
    ignored. Without rows there are no files and the index is empty.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    folder = (folder or run_folder(spark, "token-files")).rstrip("/")

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(shared.value), end_id.to_bytes(4, "little")
        part, stream, start = TaskContext.get().partitionId(), None, 0
        pending, size = [], 0
        for batch in (b for whole in batches for b in slices(whole, "text")):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                if stream is None:
                    filesystem, path = _open(folder)
                    filesystem.create_dir(path, recursive=True)
                    name = f"part-{part:06d}-{uuid.uuid4().hex}.zst"
                    stream = filesystem.open_output_stream(f"{path}/{name}", compression=None)
                    writer = FrameWriter(stream)
                rows.append((doc, part, f"{folder}/{name}", writer.frames, size, len(ids) // 4 + 1, start))
                pending += [ids, end]
                size += len(ids) + 4
                start += len(ids) // 4 + 1
                if size >= FRAME_BYTES:
                    writer.write(b"".join(pending))
                    pending, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
        if stream is not None:
            if pending:
                writer.write(b"".join(pending))
            writer.close()
            stream.close()

    names = ["doc_id", "part", "file", "frame", "at", "n_tokens", "start"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = written(
        ordered.mapInArrow(write_part, "doc_id bigint, part bigint, file string, frame bigint, at bigint, n_tokens bigint, start bigint"),
        "token-index",
    )
    # one row per file: what all earlier files hold
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("held")).select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    # a row per written file, so its size is bound by the number of tasks; a broadcast keeps the order of the index
    return index.join(F.broadcast(files), "part").select("doc_id", "file", "frame", "at", "n_tokens", (F.col("before") + F.col("start")).alias("start"))


def read_documents(index: DataFrame) -> DataFrame:
    """The ids of the documents in ``index``, any rows of what `write_documents` returned.

    Adds ``ids`` (little-endian unsigned 32-bit integers). Rows that follow each
    other and share a frame unpack it once.
    """

    def read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, held, reader, plain = None, None, None, b""
        for batch in batches:
            ids, size = [], 0
            for file, frame, at, n in zip(*(batch.column(c).to_pylist() for c in ("file", "frame", "at", "n_tokens")), strict=True):
                if file != opened:
                    filesystem, path = _open(file)
                    opened, held, reader = file, None, FrameReader(filesystem.open_input_file(path))
                if frame != held:
                    held, plain = frame, reader.read(frame)
                ids.append(plain[at : at + 4 * n])
                size += 4 * n
                if size >= 16 * FRAME_BYTES:
                    yield _with_ids(batch, ids)
                    batch, ids, size = batch.slice(len(ids)), [], 0
            if ids:
                yield _with_ids(batch, ids)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read_part, f"{fields}, ids binary")


def _with_ids(batch: pa.RecordBatch, ids: list[bytes]) -> pa.RecordBatch:
    rows = batch.slice(0, len(ids))
    return pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())], [*rows.schema.names, "ids"])
