"""Cut documents into bulk requests by count and by bytes (and assemble bodies).

Rule: walk the documents of a shard in order; add a document to the open
batch; then, if the batch holds ``max_docs`` documents or its document bytes
reach ``max_bytes`` (``>=``), close it. The document that reaches a limit stays
in the batch it closes, so a batch overshoots by at most one document, and a
document larger than the limit is neither split nor refused. Batches never span
shards.

The byte rule resets at every cut, so it is not ``floor(running_sum / limit)``:
sizes 6,6,6,6,6,6 under a limit of 10 give batches 0,0,1,1,2,2.

Distribution: a shard is the unit of order, like one writer, but not of work. Large
shards are split into ranges that begin where a batch begins
(:mod:`docloom.operators.ranges`), so any number of tasks can cut one shard. Each
range is scanned once by :func:`cut_stream` over Arrow batches. The scan is
vectorised: one ``searchsorted`` per batch finds where the byte limit is reached, so
Python runs once per bulk request, not once per row. Only the columns the cut needs
are shuffled for :func:`assign_batches`.

The count-only rule is plain SQL: ``(row_number() - 1) div max_docs`` over a
window per shard (:func:`assign_count_batches`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docloom.functions.documents import bulk_entry
from docloom.operators.ranges import dealt_in_order

DEFAULT_MAX_DOCS = 1000
DEFAULT_MAX_BYTES = 5242880


def check_limits(max_docs: int, max_bytes: int | None) -> None:
    if max_docs is None or max_docs < 1:
        raise ValueError(f"max_docs must be at least 1, got {max_docs!r}")
    if max_bytes is not None and max_bytes < 1:
        raise ValueError(f"max_bytes must be at least 1, got {max_bytes!r}")


@dataclass
class CutState:
    """The open batch carried from one chunk of a shard to the next."""

    batch_no: int = 0
    docs: int = 0
    bytes: int = 0


def cut(sizes: np.ndarray, max_docs: int, max_bytes: int | None, state: CutState) -> np.ndarray:
    """Batch number of each document of one shard chunk; ``state`` is updated in place.

    ``sizes`` are the document byte lengths in order. The returned batch numbers
    continue the numbering of ``state``; after the call ``state`` describes the
    batch left open at the end of the chunk (possibly empty).
    """
    n = len(sizes)
    out = np.empty(n, dtype=np.int64)
    if n == 0:
        return out
    cum = np.cumsum(sizes, dtype=np.int64)
    pos = 0
    while pos < n:
        base = int(cum[pos - 1]) if pos else 0
        end = pos + (max_docs - state.docs) - 1  # index of the document that fills the count
        if max_bytes is not None:
            target = base + (max_bytes - state.bytes)
            by_bytes = int(np.searchsorted(cum, target, side="left"))
            if by_bytes < pos:
                by_bytes = pos
            end = min(end, by_bytes)
        if end >= n:
            out[pos:] = state.batch_no
            state.docs += n - pos
            state.bytes += int(cum[-1]) - base
            break
        out[pos : end + 1] = state.batch_no
        state.batch_no += 1
        state.docs = 0
        state.bytes = 0
        pos = end + 1
    return out


def cut_sizes(sizes: Sequence[int], max_docs: int, max_bytes: int | None = None) -> list[int]:
    """Batch numbers of one shard given its document sizes in order."""
    check_limits(max_docs, max_bytes)
    return cut(np.asarray(sizes, dtype=np.int64), max_docs, max_bytes, CutState()).tolist()


def cut_stream(batches: Iterator[pa.RecordBatch], max_docs: int, max_bytes: int | None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batch numbers for a partition sorted by shard, range and document order.

    ``_home`` and ``_first`` give the range and the number of its first batch; without
    them a shard is one range.
    """
    state, current = CutState(), None
    for rb in batches:
        if rb.num_rows == 0:
            continue
        ranged = "_home" in rb.schema.names
        places = [rb.column(c).to_numpy(zero_copy_only=False) for c in (("shard", "_home") if ranged else ("shard",))]
        sizes = rb.column("_size").to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
        numbers = np.empty(rb.num_rows, dtype=np.int64)
        edges = np.flatnonzero(np.any([p[1:] != p[:-1] for p in places], axis=0)) + 1
        for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), rb.num_rows], strict=True):
            place = tuple(p[start] for p in places)
            if place != current:
                current = place
                state = CutState(rb.column("_first")[start].as_py() if ranged else 0)
            numbers[start:stop] = cut(sizes[start:stop], max_docs, max_bytes, state)
        yield rb, numbers


def assign_batches(
    docs: DataFrame,
    shard: Column | str,
    order_by: Sequence[str | Column],
    keys: Sequence[str],
    max_docs: int = DEFAULT_MAX_DOCS,
    max_bytes: int | None = DEFAULT_MAX_BYTES,
    size_col: str = "doc_bytes",
    with_size: bool = False,
) -> DataFrame:
    """``keys`` + ``shard`` (int) + ``batch_no`` (+ ``doc_bytes``) for every row of ``docs``.

    Only ``keys``, the shard, the order columns and the document size are
    shuffled; carry what later steps need in ``keys`` rather than joining back.
    """
    check_limits(max_docs, max_bytes)
    shard_col = F.col(shard) if isinstance(shard, str) else shard
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    narrow = docs.select(
        *keys,
        shard_col.cast("int").alias("shard"),
        *[c.alias(n) for c, n in zip(order_cols, order_names)],
        F.col(size_col).cast("bigint").alias("_size"),
    )
    ordered = dealt_in_order(narrow, order_names, max_docs, max_bytes)
    key_fields = [narrow.schema[k] for k in keys]
    out_schema = (
        ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
        + (", " if key_fields else "")
        + "shard int, batch_no bigint"
        + (", doc_bytes bigint" if with_size else "")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb, numbers in cut_stream(batches, max_docs, max_bytes):
            cols = [rb.column(k) for k in keys] + [rb.column("shard"), pa.array(numbers, pa.int64())]
            names = [*keys, "shard", "batch_no"]
            if with_size:
                cols.append(rb.column("_size"))
                names.append("doc_bytes")
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return ordered.mapInArrow(run, out_schema)


def assign_count_batches(
    df: DataFrame,
    shard: Column | str,
    order_by: Sequence[str | Column],
    max_docs: int = DEFAULT_MAX_DOCS,
    bucket_bits: int | None = None,
) -> DataFrame:
    """Adds ``shard`` (int) and ``batch_no = (rank - 1) div max_docs`` within each shard.

    Without ``bucket_bits`` the rank is a window per shard, so a shard is
    ranked by one task. With ``bucket_bits`` and a single integer order column
    whose values are distinct, the rank is computed in parallel and exactly:
    rows are grouped by shard and ``order >> bucket_bits`` (an integer floor),
    ranked inside their bucket, and offset by the row count of the shard's
    earlier buckets (a prefix sum over the small table of bucket counts).
    Distinct values put at most ``2 ** bucket_bits`` rows in a bucket, so no
    task holds more.
    """
    check_limits(max_docs, None)
    shard_col = F.col(shard) if isinstance(shard, str) else shard
    with_shard = df.withColumn("shard", shard_col.cast("int"))
    if bucket_bits is None:
        rank = F.row_number().over(Window.partitionBy("shard").orderBy(*order_by))
        return with_shard.withColumn("batch_no", F.floor((rank - 1) / F.lit(max_docs)).cast("bigint"))
    if len(order_by) != 1:
        raise ValueError("bucketed ranking needs one integer order column")
    order = F.col(order_by[0]) if isinstance(order_by[0], str) else order_by[0]
    bucketed = with_shard.withColumn("_bucket", F.shiftright(order.cast("bigint"), bucket_bits))
    counts = bucketed.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy(order))
    ranked = bucketed.withColumn("_rank", inside).join(offsets, ["shard", "_bucket"])
    batch_no = F.floor((F.col("_offset") + F.col("_rank") - 1) / F.lit(max_docs)).cast("bigint")
    return ranked.withColumn("batch_no", batch_no).drop("_bucket", "_rank", "_offset")


@dataclass
class _OpenBody:
    shard: int
    batch_no: int
    n_docs: int = 0
    doc_bytes: int = 0
    max_doc_bytes: int = 0
    body_bytes: int = 0
    md5: "hashlib._Hash" = field(default_factory=hashlib.md5)
    pieces: list = field(default_factory=list)


BODY_SCHEMA = (
    "shard int, batch_no bigint, n_docs bigint, doc_bytes bigint, max_doc_bytes bigint, "
    "body_bytes bigint, body_md5 string"
)


def string_slices(arr: pa.Array):
    """Offsets and data buffer of a string array, for zero-copy slicing of runs of values."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if arr.null_count:
        raise ValueError("bulk entries must not be null")
    kind = np.int64 if pa.types.is_large_string(arr.type) or pa.types.is_large_binary(arr.type) else np.int32
    offsets = np.frombuffer(arr.buffers()[1], dtype=kind)[arr.offset : arr.offset + len(arr) + 1]
    data = arr.buffers()[2]
    return offsets, (memoryview(data) if data is not None else memoryview(b""))


def bulk_bodies(
    docs: DataFrame,
    shard: Column | str | None,
    order_by: Sequence[str | Column],
    max_docs: int = DEFAULT_MAX_DOCS,
    max_bytes: int | None = DEFAULT_MAX_BYTES,
    with_body: bool = False,
    with_md5: bool = True,
    store: Callable[[list[bytes]], str] | None = None,
) -> DataFrame:
    """One row per bulk request: counts, sizes and the MD5 of its NDJSON body.

    ``docs`` needs ``action``, ``doc`` and ``doc_bytes`` (see
    :func:`docloom.functions.documents.to_documents`). The body of a request is
    ``action \\n doc \\n`` per document in order. Entries are built in the JVM
    and arrive in one Arrow buffer, so a body is a zero-copy slice of it; one
    shuffle of the entries and one ordered pass produce every body.
    ``with_body`` adds the body text (for file export); ``with_md5`` off
    leaves ``body_md5`` null and skips hashing. ``store`` takes the pieces of each
    body in the task that made it; what it returns, e.g. a file name, stands in
    ``body`` instead of the text. Every task has its own copy of ``store``.

    Without a ``shard`` the partitions of ``docs`` are the shards as they are:
    nothing is shuffled, and ``order_by`` sorts within them.
    """
    check_limits(max_docs, max_bytes)
    if shard is None:
        shard_col = F.spark_partition_id()
    else:
        shard_col = F.col(shard) if isinstance(shard, str) else shard
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    narrow = docs.select(
        shard_col.cast("int").alias("shard"),
        *[c.alias(n) for c, n in zip(order_cols, order_names)],
        F.col("doc_bytes").cast("bigint").alias("_size"),
        bulk_entry(F.col("action"), F.col("doc")).alias("_entry"),
    )
    if shard is not None:
        ordered = dealt_in_order(narrow, order_names, max_docs, max_bytes)
    else:
        ordered = narrow.sortWithinPartitions(*order_names) if order_names else narrow
    schema = BODY_SCHEMA + (", body string" if with_body else "")

    def emit(rows: list[_OpenBody]) -> pa.RecordBatch:
        cols = {
            "shard": pa.array([r.shard for r in rows], pa.int32()),
            "batch_no": pa.array([r.batch_no for r in rows], pa.int64()),
            "n_docs": pa.array([r.n_docs for r in rows], pa.int64()),
            "doc_bytes": pa.array([r.doc_bytes for r in rows], pa.int64()),
            "max_doc_bytes": pa.array([r.max_doc_bytes for r in rows], pa.int64()),
            "body_bytes": pa.array([r.body_bytes for r in rows], pa.int64()),
            "body_md5": pa.array([r.md5.hexdigest() if with_md5 else None for r in rows], pa.string()),
        }
        if with_body:
            texts = [store(r.pieces) if store else b"".join(r.pieces).decode("utf-8") for r in rows]
            cols["body"] = pa.array(texts, pa.string())
        return pa.RecordBatch.from_pydict(cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_body: _OpenBody | None = None
        for rb, numbers in cut_stream(batches, max_docs, max_bytes):
            shards = rb.column("shard").to_numpy(zero_copy_only=False)
            sizes = rb.column("_size").to_numpy(zero_copy_only=False)
            offsets, data = string_slices(rb.column("_entry"))
            closed: list[_OpenBody] = []
            # runs of rows with the same (shard, batch_no)
            key_change = np.flatnonzero((shards[1:] != shards[:-1]) | (numbers[1:] != numbers[:-1])) + 1
            starts = np.concatenate(([0], key_change)).tolist()
            stops = np.concatenate((key_change, [rb.num_rows])).tolist()
            for start, stop in zip(starts, stops):
                s, b = int(shards[start]), int(numbers[start])
                if open_body is None or (open_body.shard, open_body.batch_no) != (s, b):
                    if open_body is not None:
                        closed.append(open_body)
                    open_body = _OpenBody(s, b)
                piece = data[int(offsets[start]) : int(offsets[stop])]
                if with_md5:
                    open_body.md5.update(piece)
                if with_body:
                    open_body.pieces.append(bytes(piece))
                run_sizes = sizes[start:stop]
                open_body.n_docs += stop - start
                open_body.doc_bytes += int(run_sizes.sum())
                open_body.max_doc_bytes = max(open_body.max_doc_bytes, int(run_sizes.max()))
                open_body.body_bytes += int(offsets[stop] - offsets[start])
            if closed:
                yield emit(closed)
        if open_body is not None:
            yield emit([open_body])

    return ordered.mapInArrow(run, schema)
