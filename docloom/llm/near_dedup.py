"""Near-duplicate documents by min-max hashing.

A document is its set of distinct word shingles. Under each permutation both the
smallest and the largest value are kept, so half as many hash evaluations give a
signature of the same length. Runs of values (bands) bucket the documents. Within
a bucket the signatures tell which documents are likely to be alike, and each is
paired with its closest. Every pair is then confirmed on the full shingle sets,
and confirmed links form the groups.

Equal shingle sets are folded into one representative first, so thousands of
exact copies cost as much as one document. Linking has two steps. The closest
earlier partner of each document gives most groups. Then every bucket that still
holds several groups is searched whole: documents of different groups that look
alike by signature form clusters, and within a cluster all such pairs are compared
on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.components import connected_components
from docloom.llm.stages import repeated_keys, written
from docloom.llm.words import mix, slices, split_words

#: Values in a band, and permutations; each gives two values. Two sets at 0.8 share no band with a chance of 6e-7.
BAND = 5
PERMUTATIONS = 90
#: To find its closest partner, a document is compared by signature with so many others of each bucket, those with the
#: most similar next values, and paired with so many of them. Links that this misses are found in the second step.
COMPARED = 4096
PARTNERS = 8
#: Documents of a cluster that are held together; larger clusters are compared block by block.
BLOCK = 256


def _band_keys(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text and band a bucket key, and the next values packed for sorting within the bucket; a byte of every value."""
    factors = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
    lows, highs = [], []
    for factor in factors:
        values = shingles * factor
        values ^= values >> np.uint64(32)
        lows.append(np.minimum.reduceat(values, first))
        highs.append(np.maximum.reduceat(values, first))
    values = np.stack(lows + highs, axis=1)
    keys, order = [], []
    for band in range(values.shape[1] // BAND):
        own = values[:, band * BAND : (band + 1) * BAND]
        key = np.full(len(own), band + 1, np.uint64)
        for k in range(BAND):
            key = mix(key + own[:, k])
        following = mix(np.roll(values, -(band + 1) * BAND, axis=1)[:, :3])
        packed = following[:, 0] >> np.uint64(43) << np.uint64(42) | following[:, 1] >> np.uint64(43) << np.uint64(21) | following[:, 2] >> np.uint64(43)
        keys.append(key)
        order.append(packed)
    return np.stack(keys, axis=1), np.stack(order, axis=1), values.astype(np.uint8)


def _lists(values: np.ndarray) -> pa.ListArray:
    rows, width = values.shape
    offsets = pa.array(np.arange(0, rows * width + 1, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole shingle set, the band keys with their sort values, and the signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            found = split_words(batch.column("text")).windows(shingle_words)
            with_words = np.flatnonzero(np.diff(found.first))
            sizes, digests = [0] * batch.num_rows, [None] * batch.num_rows
            for k in with_words.tolist():
                own = np.unique(found.hashes[found.first[k] : found.first[k + 1]])
                sizes[k] = len(own)
                digests[k] = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
            keys = order = np.zeros((batch.num_rows, 2 * PERMUTATIONS // BAND), np.uint64)
            signatures = np.zeros((batch.num_rows, 2 * PERMUTATIONS), np.uint8)
            if len(with_words):
                keys, order = keys.copy(), order.copy()
                keys[with_words], order[with_words], signatures[with_words] = _band_keys(found.hashes, found.first[with_words])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(keys), _lists(order), pa.array([x.tobytes() for x in signatures], pa.binary())],
                ["doc_id", "n_shingles", "digest", "keys", "following", "signature"],
            )

    return docs.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, following array<bigint>, signature binary")


def _closest_in_bucket(batches: Iterator[pa.RecordBatch], least_equal: int) -> Iterator[pa.RecordBatch]:
    """Pairs each document with the closest before it in its bucket, by signature; rows arrive sorted by key."""
    keys, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
    signatures = np.zeros((0, 2 * PERMUTATIONS), np.uint8)
    for batch in batches:
        held = len(keys)
        keys = np.concatenate([keys, batch.column("key").to_numpy()])
        docs = np.concatenate([docs, batch.column("doc_id").to_numpy()])
        new = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, 2 * PERMUTATIONS)
        signatures = np.concatenate([signatures, new])
        begins = np.maximum.accumulate(np.where(np.diff(keys, prepend=~keys[:1]) != 0, np.arange(len(keys)), 0)).tolist()
        lows, highs = [], []
        for row in range(held, len(keys)):
            begin = max(begins[row], row - COMPARED)
            if begin == row:
                continue
            equal = np.count_nonzero(signatures[begin:row] == signatures[row], axis=1)
            best = np.argpartition(-equal, PARTNERS - 1)[:PARTNERS] if len(equal) > PARTNERS else np.arange(len(equal))
            for other in docs[begin + best[equal[best] >= least_equal]].tolist():
                lows.append(min(other, int(docs[row])))
                highs.append(max(other, int(docs[row])))
        yield pa.RecordBatch.from_arrays([pa.array(lows, pa.int64()), pa.array(highs, pa.int64())], ["a", "b"])
        if len(keys):
            rest = max(begins[-1], len(keys) - COMPARED)
            keys, docs, signatures = keys[rest:], docs[rest:], signatures[rest:]


def _merged(groups: np.ndarray, labels: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """``labels`` after all rows of different groups that are alike have been given one label.

    ``alike(row, open_rows)`` gives the places, after ``row``, of the open rows that are alike. Rows are sorted by group, the largest group last.
    """
    labels = labels.copy()
    for row in range(np.searchsorted(groups == groups[-1], True) if len(groups) else 0):
        open_rows = (groups[row + 1 :] != groups[row]) & (labels[row + 1 :] != labels[row])
        if open_rows.any():
            met = np.unique(labels[row + 1 :][alike(row, open_rows)])
            if len(met):
                labels[np.isin(labels, met)] = labels[row]
    return labels


def _largest_last(groups: np.ndarray) -> np.ndarray:
    """An order of the rows by group, smaller groups first."""
    _, group, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    return np.lexsort((group, sizes[group]))


def _clusters_in_bucket(batches: Iterator[pa.RecordBatch], least_equal: int) -> Iterator[pa.RecordBatch]:
    """Ties documents of different groups that look alike by signature; rows arrive sorted by key."""
    held: list[pa.RecordBatch] = []
    for batch in chain((b for b in batches if b.num_rows), [None]):
        if batch is not None:
            held.append(batch)
            if held[0].column("key")[0] == batch.column("key")[-1]:
                continue  # the bucket may go on
        if not held:
            break
        rows = pa.Table.from_batches(held).combine_chunks()
        keys, docs, groups = (rows.column(c).to_numpy() for c in ("key", "doc_id", "component"))
        signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(-1, 2 * PERMUTATIONS)
        begins = [*np.flatnonzero(np.diff(keys, prepend=~keys[:1])).tolist(), len(keys)]
        if batch is not None:
            begins.pop()
        lows, highs = [], []
        for begin, end in zip(begins[:-1], begins[1:], strict=True):
            order = begin + _largest_last(groups[begin:end])
            own = signatures[order]

            def alike(row: int, open_rows: np.ndarray, own: np.ndarray = own) -> np.ndarray:
                later = np.flatnonzero(open_rows)
                return later[np.count_nonzero(own[row + 1 + later] == own[row], axis=1) >= least_equal]

            labels = _merged(groups[order], np.arange(len(order)), alike)
            tied = np.flatnonzero(labels != np.arange(len(order)))
            lows.append(docs[order[labels[tied]]])
            highs.append(docs[order[tied]])
        if lows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(lows)), pa.array(np.concatenate(highs))], ["a", "b"])
        held = rows.slice(begins[-1]).combine_chunks().to_batches() if batch is not None else []


def _linked_groups(rows: pa.Table, percent: int) -> pa.Table:
    """Links between the groups of ``rows`` (component, shingles) that have documents alike enough on their full sets."""
    rows = rows.take(pa.array(_largest_last(rows.column("component").to_numpy()))).combine_chunks()
    names, groups = np.unique(rows.column("component").to_numpy(), return_inverse=True)
    sets = rows.column("shingles").combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    first = np.concatenate([[0], np.cumsum(sizes)])
    values, shingles = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    own = np.zeros(len(values), bool)

    def alike(row: int, open_rows: np.ndarray) -> np.ndarray:
        own[shingles[first[row] : first[row + 1]]] = True
        begin = first[row + 1]
        shared = np.add.reduceat(own[shingles[begin:]], first[row + 1 : -1] - begin, dtype=np.int64)
        own[shingles[first[row] : first[row + 1]]] = False
        return np.flatnonzero(open_rows & (100 * shared >= percent * (sizes[row] + sizes[row + 1 :] - shared)))

    labels = _merged(groups, groups, alike)
    return pa.table({"a": names[labels], "b": names[groups]}).filter(pa.array(labels != groups))


def _blocks(members: DataFrame) -> DataFrame:
    """``members`` (doc_id, cluster, component), each once for every ``task`` that compares it with others of its cluster.

    Any two members of a cluster that differ in component share a task, and a task has about two blocks at most.
    """
    wide = members.groupBy("cluster").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    large = members.groupBy("component", "cluster").agg(F.count("*").alias("own_n")).where(F.col("own_n") > BLOCK)
    # both are small: a row stands for more than a block of members
    placed = members.join(F.broadcast(wide), "cluster", "left").join(F.broadcast(large), ["component", "cluster"], "left")
    part = lambda of, n: F.pmod(F.xxhash64(of), F.ceil(F.col(n) / BLOCK))
    block = F.when(F.col("own_n").isNotNull(), F.xxhash64("component", part("doc_id", "own_n"))).otherwise(F.coalesce(part("component", "n"), F.lit(0)))
    placed = written(placed.select("doc_id", "cluster", "component", block.alias("block")), "clusters")
    blocks = placed.groupBy("cluster", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    side = lambda name: blocks.select("cluster", *(F.col(c).alias(f"{name}_{c}") for c in ("block", "low", "high")))
    tasks = side("a").join(side("b"), "cluster").where("a_block <= b_block and least(a_low, b_low) < greatest(a_high, b_high)")
    needed = tasks.select("cluster", F.xxhash64("cluster", "a_block", "b_block").alias("task"), F.explode(F.array_distinct(F.array("a_block", "b_block"))).alias("block"))
    return placed.join(needed, ["cluster", "block"]).select("doc_id", "component", "task")


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and its distinct shingle hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            found = split_words(batch.column("text")).windows(shingle_words)
            own = [np.unique(found.hashes[a:b]).view(np.int64) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.mapInArrow(sets, "doc_id bigint, shingles array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    one = pairs.hint("merge").join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
    both = one.hint("merge").join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("shared"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return shared.where(F.expr(f"100 * shared >= {percent} * (total - shared)")).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets are at least ``percent`` per cent alike.

    ``docs`` has a unique integer doc_id and a text. Two documents are linked when
    100 * shared shingles >= percent * distinct shingles of both. Returns doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (whether that is the document itself).

    A text with fewer than ``shingle_words`` words is one shingle. Null or blank
    texts have no shingles and no links. Repeated rows are one document; rows
    without doc_id are returned without a component, and kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = written(sketches(texts, shingle_words), "sketches")
    usable = sketched.where("digest is not null and doc_id is not null")
    same = written(usable.groupBy("digest").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "shingle-sets")

    # one document of each distinct set goes into the buckets
    distinct = usable.join(same.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    buckets = distinct.select("doc_id", F.explode(F.arrays_zip("keys", "following")).alias("band")).select("doc_id", F.col("band.keys").alias("key"), "band.following")
    sorted_buckets = buckets.repartition("key").sortWithinPartitions("key", "following", "doc_id")
    shared = sorted_buckets.mapInArrow(lambda rows: repeated_keys(rows, "key"), "doc_id bigint, key bigint, following bigint")
    in_buckets = written(shared, "buckets")
    with_signature = in_buckets.hint("merge").join(sketched.select("doc_id", "signature"), "doc_id")
    together = with_signature.repartition("key").sortWithinPartitions("key", "following", "doc_id").select("key", "doc_id", "signature")
    # a pair that is alike enough has fewer equal values than this once in 100,000 times
    share = percent / 100
    least_equal = int(2 * PERMUTATIONS * (share - 4.3 * (share * (1 - share) / (2 * PERMUTATIONS)) ** 0.5))
    near = together.mapInArrow(lambda rows: _closest_in_bucket(rows, least_equal), "a bigint, b bigint").where("a <> b")
    pairs = written(near.groupBy("a", "b").agg(F.count("*").alias("bands")), "pairs")

    def sets_of(ids: DataFrame) -> DataFrame:
        return written(shingle_sets(texts.hint("merge").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), shingle_words), "sets")

    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    closest = pairs.groupBy("b").agg(F.max_by("a", F.struct("bands", -F.col("a"))).alias("a"))
    links = written(_confirmed(closest, sets, percent), "links")
    components = connected_components(links)

    # buckets that still hold several groups
    grouped = written(in_buckets.hint("merge").join(components.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")), "grouped-buckets")
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    unsettled = grouped.hint("merge").join(mixed, "key", "left_semi").hint("merge").join(sketched.select("doc_id", "signature"), "doc_id")
    by_bucket = unsettled.repartition("key").sortWithinPartitions("key", "doc_id").select("key", "doc_id", "component", "signature")
    ties = written(by_bucket.mapInArrow(lambda rows: _clusters_in_bucket(rows, least_equal), "a bigint, b bigint").distinct(), "ties")
    if ties.take(1):
        clusters = connected_components(ties).select(F.col("vertex").alias("doc_id"), F.col("component").alias("cluster"))
        members = clusters.join(components.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        without_set = written(clusters.select("doc_id").join(sets, "doc_id", "left_anti"), "without-set")
        if without_set.take(1):
            sets = sets.unionByName(sets_of(without_set))
        compared = _blocks(members).hint("merge").join(sets, "doc_id").select("task", "component", "shingles")
        more = written(compared.groupBy("task").applyInArrow(lambda rows: _linked_groups(rows, percent), "a bigint, b bigint"), "links")
        if more.take(1):
            components = connected_components(links.unionByName(more))

    member = usable.select("doc_id", "digest").join(same, "digest").join(components, F.col("rep") == F.col("vertex"), "left")
    found = member.select("doc_id", F.coalesce("component", "rep").alias("component_id")).distinct()
    rows = sketched.select("doc_id", "n_shingles").distinct().join(found, "doc_id", "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))
    )
