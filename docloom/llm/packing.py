"""Best-fit packing of documents into fixed-length training sequences.

Texts are encoded slice by slice and their pieces written at once; after that only the
numbers and lengths of pieces travel. Packing is hierarchical: pieces are dealt evenly to
tasks, each packs its own best-fit, largest first, and emits the bins that are nearly
full. Underfull bins are items of the next round, where they meet bins of other tasks, and
so on until one task can take all that are left, or a round hardly saves any. Then pieces
and places are joined. A task holds PER_TASK items in any round, whatever the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.stages import written
from docloom.llm.tokens import read_vocabulary, text_encoder
from docloom.llm.words import slices

#: Pieces or underfull bins that meet in one task, on average.
PER_TASK = 1 << 17
#: Packing ends when a round brings down the number of underfull bins by less than this share.
LEAST_SAVING = 0.01


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item: largest items first, each into the fullest bin that still takes it."""
    order = np.argsort(-sizes, kind="stable")
    bins = np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has r places left
    made = 0
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = (fitting & -fitting).bit_length() - 1 + size
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, made
            made += 1
        bins[item] = chosen
        left = room - size
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins


def pack_bins(members: pa.ListArray, capacity: int, nearly_full: int) -> pa.Table:
    """Packs bins (each a list of pieces) into fuller bins; ``places`` are the offsets of the pieces in them."""
    starts, pieces = members.offsets.to_numpy(), members.flatten()
    starts = starts - starts[0]
    lengths = pieces.field("length").to_numpy()
    total = np.concatenate([[0], np.cumsum(lengths)])
    sizes = total[starts[1:]] - total[starts[:-1]]
    bins = best_fit(sizes, capacity)
    order = np.argsort(bins, kind="stable")
    counts = np.diff(starts)[order]
    ends = np.cumsum(counts)
    take = np.repeat(starts[:-1][order] - ends + counts, counts) + np.arange(len(pieces))
    firsts = np.flatnonzero(np.diff(bins[order], prepend=-1))
    bounds = np.append((ends - counts)[firsts], len(pieces))
    before = np.concatenate([[0], np.cumsum(lengths[take])])
    offsets = pa.array(bounds.astype(np.int32))
    return pa.table({
        "bin": np.arange(len(firsts)),
        "open": np.diff(before[bounds]) < capacity - nearly_full,
        "members": pa.ListArray.from_arrays(offsets, pieces.take(pa.array(take))),
        "places": pa.ListArray.from_arrays(offsets, pa.array(before[:-1] - np.repeat(before[bounds[:-1]], np.diff(bounds)))),
    })


def cut_document(ids: bytes, capacity: int) -> Iterator[tuple[int, bytes]]:
    """Start and ids of each piece of at most ``capacity`` ids; only the first may be shorter than that."""
    n, at = len(ids) // 4, 0
    while at < n:
        length = (n - at - 1) % capacity + 1
        yield at, ids[4 * at : 4 * (at + length)]
        at += length


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    nearly_full: int = 4,
    keep_ids: bool = False,
) -> DataFrame:
    """Packs every document of ``docs`` (doc_id, text) into sequences of at most ``capacity`` token ids.

    Each document is encoded and closed with ``end_id``; documents longer than a
    sequence are cut. Returns a row per piece: doc_id, piece, start (ids of the
    document before it), length, ids_crc32, sequence_id, offset (its place in the
    sequence), and with ``keep_ids`` the ids as little-endian 32-bit integers.

    A null or empty text is a document of the end id alone. Repeated rows are
    packed each on its own; other columns are ignored; no rows give no rows.
    A null doc_id stays null.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    end = end_id.to_bytes(4, "little")
    names = ["number", "doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * keep_ids]

    def encode_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = text_encoder(shared.value), TaskContext.get().partitionId() << 40
        for batch in (b for whole in batches for b in slices(whole, "text")):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                for piece, (start, own) in enumerate(cut_document(ids + end, capacity)):
                    rows.append((number, doc, piece, start, len(own) // 4, zlib.crc32(own), own)[: len(names)])
                    number += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        packed = pack_bins(table.column("members").combine_chunks(), capacity, nearly_full)
        return packed.append_column("group", pa.repeat(key[0], len(packed)))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    fields = "number bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids
    pieces = written(texts.mapInArrow(encode_part, fields), "pieces")

    items, n, rounds = pieces.select(F.array(F.struct("number", "length")).alias("members")), pieces.count(), []
    while True:
        groups = max(1, -(-n // PER_TASK))
        # another hash in every round, so that bins meet others than before
        group = F.pmod(F.xxhash64(F.col("members")[0]["number"], F.lit(len(rounds))), F.lit(groups))
        dealt = items.select("members", group.alias("group")).groupBy("group")
        level = written(dealt.applyInArrow(pack_group, "bin bigint, open boolean, members array<struct<number:bigint,length:bigint>>, places array<bigint>, group bigint"), "bins")
        left = level.where("open").count()
        done = groups == 1 or left > (1 - LEAST_SAVING) * n
        sequence = F.lit(len(rounds) << 58) + F.shiftleft("group", 20) + F.col("bin")
        rounds.append((level if done else level.where("not open")).select(sequence.alias("sequence_id"), F.explode(F.arrays_zip("members", "places")).alias("m")))
        if done:
            break
        items, n = level.where("open"), left
    placed = reduce(DataFrame.unionByName, rounds).select(F.col("m.members.number").alias("number"), "sequence_id", F.col("m.places").alias("offset"))
    found = pieces.join(placed, "number")
    return found.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * keep_ids)
