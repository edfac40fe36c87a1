"""Cuts the documents of one ordered shard in many tasks.

Where a batch ends depends on where it began, and so on every row before it. A stretch of
rows is therefore summed up as a function: for each place where an open batch could end in
it, how many batches follow and how much of the last one stays open. These functions are
small (one entry per document that a batch may hold) and chain from stretch to stretch. The
chain gives, for every range of a shard, a row at which a batch begins, with its number;
from there each range is cut on its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A range holds about so many rows and bytes of all shards together, more only when it would be one of over MOST_RANGES.
RANGE_ROWS = 1 << 22
RANGE_BYTES = 1 << 28
MOST_RANGES = 4096
#: Sizes are looked at for one key in so many, since they take encoding the rows; they decide on the ranges only.
SIZED_KEYS = 64
#: Rows summed up at a time.
STRETCH_ROWS = 1 << 20
NO_LIMIT = 1 << 62
ORDERED_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.TimestampType)

SUMMARY = (
    "shard int, range int, stretch int, rows bigint, bytes bigint, heads array<bigint>, closed array<bigint>, "
    "open_docs array<bigint>, open_bytes array<bigint>, skipped array<bigint>, start array<bigint>"
)


def follow(step: np.ndarray, done: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every node the ``done`` node its steps lead to, and their number; steps double every round."""
    to, count = np.where(done, np.arange(len(step)), step), (~done).astype(np.int64)
    while not np.array_equal(further := to[to], to):
        count, to = count + count[to], further
    return to, count


def sum_up(sizes: np.ndarray, keys: np.ndarray, before: int | None, max_docs: int, max_bytes: int) -> dict:
    """What a stretch does to an open batch, by the number of its rows that the batch still takes.

    ``closed`` batches follow that end in the stretch, then ``open_docs`` and ``open_bytes``
    are left. ``start`` is the key of the first batch beginning at a key of its own, after
    ``skipped`` others; None if there is none. ``heads`` are the bytes of the first rows.
    """
    n = len(sizes)
    total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    after = np.minimum(np.arange(n + 1) + max_docs, np.searchsorted(total, total + max_bytes))
    unclosed = after > n
    last, closed = follow(after, unclosed)
    own_key = np.concatenate([[before is None or keys[0] != before], keys[1:] != keys[:-1], [False]])
    start, skipped = follow(after, unclosed | own_key)
    places = slice(0, min(n, max_docs) + 1)
    start = start[places]
    return {
        "rows": n,
        "bytes": int(total[-1]),
        "heads": total[places],
        "closed": closed[places],
        "open_docs": n - last[places],
        "open_bytes": total[-1] - total[last[places]],
        "skipped": skipped[places],
        "start": [int(keys[s]) if own_key[s] else None for s in start],
    }


def pass_through(stretch: dict, batch_no: int, docs: int, size: int, max_docs: int, max_bytes: int) -> tuple[tuple[int, int, int], tuple[int, int] | None]:
    """The open batch after a stretch that it enters with ``docs`` documents and ``size`` bytes, and a start in the stretch (key, batch)."""
    place = 0
    if docs:
        place = min(max_docs - docs, int(np.searchsorted(stretch["heads"], max_bytes - size)))
        if place > stretch["rows"]:
            return (batch_no, docs + stretch["rows"], size + stretch["bytes"]), None
        batch_no += 1
    key = stretch["start"][place]
    start = None if key is None else (key, batch_no + int(stretch["skipped"][place]))
    return (batch_no + int(stretch["closed"][place]), int(stretch["open_docs"][place]), int(stretch["open_bytes"][place])), start


def sizes_between(values: list[int], rows: DataFrame) -> dict[int, int]:
    """The bytes of ``rows`` (_key, _size) by how many of the sorted ``values`` are not above the key."""

    def sum_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(values) + 1, np.int64)
        for batch in batches:
            key, size = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_key", "_size"))
            np.add.at(sums, np.searchsorted(values, key, side="right"), size)
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(sums[places], pa.int64())], ["place", "size"])

    parts = rows.select("_key", "_size").mapInArrow(sum_part, "place bigint, size bigint")
    return dict(map(tuple, parts.groupBy("place").agg(F.sum("size")).collect()))


def range_of(rows: DataFrame) -> Column | None:
    """Which range of ``_key`` a row (_key, _size) belongs to; None if the rows are few and small enough for one."""
    key = F.col("_key")
    n = rows.count()
    sized = rows.where(F.pmod(F.xxhash64("_key"), F.lit(SIZED_KEYS)) == 0)
    if n <= RANGE_ROWS and (sized.agg(F.sum("_size")).first()[0] or 0) * SIZED_KEYS <= RANGE_BYTES:
        return None
    fractions = [k / MOST_RANGES for k in range(1, MOST_RANGES)]
    # bounded: at most MOST_RANGES - 1 values, and as many sums
    values = Counter(rows.agg(F.percentile_approx(key, fractions, 8 * MOST_RANGES)).first()[0])
    sizes = sizes_between(sorted(values), sized)
    edges, n_rows, n_bytes = [], 0, 0
    for place, value in enumerate(sorted(values)):
        n_rows, n_bytes = n_rows + n / MOST_RANGES, n_bytes + sizes.get(place, 0) * SIZED_KEYS
        if n_rows >= RANGE_ROWS or n_bytes >= RANGE_BYTES:
            edges.append(value)
            n_rows = n_bytes = 0
        # a key that is several quantiles has as many rows of its own
        n_rows += (values[value] - 1) * n / MOST_RANGES
    if not edges:
        return None
    halves = F.array(*(F.lit(1 << k) for k in reversed(range(MOST_RANGES.bit_length()))))
    # a binary search: how many edges are not above the key
    return F.aggregate(halves, F.lit(0), lambda at, step: F.when(F.get(F.lit(edges), at + step - 1) <= key, at + step).otherwise(at))


def _stretches(max_docs: int, max_bytes: int):
    """Sums up rows sorted by shard, range and order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, number, before, held = None, 0, None, []

        def summed() -> Iterator[pa.RecordBatch]:
            nonlocal number, before, held
            if held:
                sizes, keys = (np.concatenate(c) for c in zip(*held, strict=True))
                found = {"shard": place[0], "range": place[1], "stretch": number, **sum_up(sizes, keys, before, max_docs, max_bytes)}
                yield pa.RecordBatch.from_pydict({name: [value] for name, value in found.items()}, schema)
                number, before, held = number + 1, keys[-1], []

        for batch in batches:
            shard, part, key, size = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "_range", "_key", "_size"))
            edges = np.flatnonzero((shard[1:] != shard[:-1]) | (part[1:] != part[:-1])) + 1
            for low, high in zip([0, *edges], [*edges, len(shard)], strict=True):
                if low == high:
                    continue
                if place != (shard[low], part[low]):
                    yield from summed()
                    place, number, before = (shard[low], part[low]), 0, None
                held.append((size[low:high], key[low:high]))
                if sum(len(s) for s, _ in held) >= STRETCH_ROWS:
                    yield from summed()
        yield from summed()

    lists = ("heads", "closed", "open_docs", "open_bytes", "skipped", "start")
    plain = [("shard", pa.int32()), ("range", pa.int32()), ("stretch", pa.int32()), ("rows", pa.int64()), ("bytes", pa.int64())]
    schema = pa.schema([*plain, *((name, pa.list_(pa.int64())) for name in lists)])
    return run


def _chained(max_docs: int, max_bytes: int):
    """Chains stretches sorted by shard, range and number: a row per range, with the start in it and the one before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, state, found, rows = (None, None), (0, 0, 0), None, []

        def closed() -> None:
            nonlocal home
            if place[0] is not None:
                key, batch_no = found or (None, None)
                rows.append({"shard": place[0], "_range": place[1], "start": key, "first": batch_no, "home": home[0], "home_first": home[1]})
                if found:
                    home = (place[1], batch_no)

        home = (0, 0)
        for stretch in (row for batch in batches for row in batch.to_pylist()):
            if (stretch["shard"], stretch["range"]) != place:
                closed()
                if stretch["shard"] != place[0]:
                    state, home = (0, 0, 0), (0, 0)
                place, found = (stretch["shard"], stretch["range"]), None
            state, start = pass_through(stretch, *state, max_docs, max_bytes)
            found = found or start
        closed()
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("shard", pa.int32()), ("_range", pa.int32()), ("start", pa.int64()), ("first", pa.int64()), ("home", pa.int32()), ("home_first", pa.int64())])
    return run


def dealt_in_order(rows: DataFrame, order: Sequence[str], max_docs: int, max_bytes: int | None) -> DataFrame:
    """``rows`` (shard, ``order`` columns, _size) dealt to tasks by shard and range, and sorted.

    Adds ``_home``, the range in whose task a row is cut, and ``_first``, the number of the
    batch that begins there. Rows with equal values in the first order column stay together.
    A shard is split only if that column is an integer or a time. Splitting reads ``rows``
    several times, so write them first if they are costly to compute.
    """
    whole = rows.withColumn("_home", F.lit(0)).withColumn("_first", F.lit(0).cast("bigint"))
    if order and isinstance(rows.schema[order[0]].dataType, ORDERED_TYPES):
        value = F.col(order[0])
        if isinstance(rows.schema[order[0]].dataType, T.TimestampType):
            value = F.unix_micros(value)
        # nulls come first in an ascending order
        keyed = rows.withColumn("_key", F.coalesce(value.cast("bigint"), F.lit(-(1 << 63))))
        part = range_of(keyed.select("_key", "_size"))
        if part is not None:
            limits = (max_docs, max_bytes or NO_LIMIT)
            keyed = keyed.withColumn("_range", part)
            narrow = keyed.select("shard", "_range", "_key", "_size", *order).repartition("shard", "_range").sortWithinPartitions("shard", "_range", *order)
            stretches = narrow.select("shard", "_range", "_key", "_size").mapInArrow(_stretches(*limits), SUMMARY)
            chain = stretches.repartition("shard").sortWithinPartitions("shard", "range", "stretch")
            starts = chain.mapInArrow(_chained(*limits), "shard int, _range int, start bigint, first bigint, home int, home_first bigint")
            # bounded: at most MOST_RANGES + 1 rows per shard
            placed = keyed.join(F.broadcast(starts), ["shard", "_range"])
            own = F.coalesce(F.col("_key") >= F.col("start"), F.lit(False))
            whole = placed.select(*rows.columns, F.when(own, F.col("_range")).otherwise(F.col("home")).alias("_home"), F.when(own, F.col("first")).otherwise(F.col("home_first")).alias("_first"))
    return whole.repartition("shard", "_home").sortWithinPartitions("shard", "_home", *order)
