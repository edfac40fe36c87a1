"""Removing passages that occur earlier in the corpus, to the byte.

Every string of ``length`` bytes that starts earlier elsewhere is found with a
distributed merge sort of suffixes. Suffixes are sorted from anchors only: in each
window of ``length`` bytes the 32-byte string with the smallest hash is the anchor,
so equal windows have equal anchors at equal places, and one suffix stands for the
35 or so windows around its anchor.

1. Anchors whose 32 bytes occur once in the corpus cannot lie in a repeated
   window and go no further.
2. Every task sorts the suffixes at its remaining anchors and sends them front
   coded: how many bytes are shared with the suffix before, and the rest.
3. Each receiver merges its runs with a loser tree that remembers the prefix known
   to be shared with the last winner, and so never compares it again.
4. The common prefixes of the merged order, with the bytes before the anchors, say
   which windows are equal; all but the earliest are removed.

Equal suffixes of one task travel once, so thousands of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.stages import repeated_keys
from docloom.llm.words import mix, slices, text_bytes

#: Bytes of an anchor; a power of two.
ANCHOR = 32
#: Bytes of text hashed at a time, so that the arrays stay in a core's cache.
SLICE = 1 << 17
#: Stands for a missing doc_id; the smallest, so such rows count as earlier.
NO_ID = -(1 << 63)
_PLACE_BITS = np.uint64(30)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_JOIN = mix(np.arange(300, 300 + ANCHOR, dtype=np.uint64)) | np.uint64(1)


def anchored_windows(data: np.ndarray, first: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor, for texts that start at ``first`` in ``data``, one byte apart.

    ``text``, the window starts ``low`` to ``high``, the anchor's place and its hash.
    """
    none = {k: np.zeros(0, np.int64) for k in ("text", "low", "high", "anchor")} | {"hash": np.zeros(0, np.uint64)}
    windows = len(data) - length + 1
    if windows <= 0:
        return none
    hashes, width = _BYTES[data], 1
    while width < ANCHOR:
        hashes = hashes[:-width] * _JOIN[width] + hashes[width:]
        width *= 2
    hashes = mix(hashes)
    lowest = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - ANCHOR + 1, 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < span:
        lowest = np.minimum(lowest[: width - span], lowest[span - width :])
    anchors = (lowest & np.uint64((1 << 30) - 1)).astype(np.int64)
    # windows that end in their text
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:windows]
    starts = np.flatnonzero(np.arange(windows) + length < first[text + 1])
    if not len(starts):
        return none
    new = np.flatnonzero((np.diff(anchors[starts], prepend=-1) != 0) | (np.diff(text[starts], prepend=-1) != 0))
    ends = np.append(new[1:], len(starts)) - 1
    anchor = anchors[starts[new]]
    return {"text": text[starts[new]], "low": starts[new], "high": starts[ends], "anchor": anchor, "hash": hashes[anchor]}


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    n = min(len(a), len(b)) - known
    differ = int.from_bytes(a[known : known + n], "big") ^ int.from_bytes(b[known : known + n], "big")
    return known + n - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes, int]]]) -> Iterator[tuple[int, int]]:
    """Merges sorted runs of (bytes shared with the one before, rest, item) into (bytes shared with the one before, item).

    A loser tree: each inner node keeps the loser of its match with the prefix it
    shares with the last winner. Whoever shares more with the last winner is
    smaller; only on a tie are bytes compared, from the shared prefix on.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    # a contender: (shared with the last winner, text, item, run); None once a run has ended
    losers: list = [None] * leaves

    def advance(run: int, text: bytes):
        following = next(runs[run], None) if run < len(runs) else None
        return following and (following[0], text[: following[0]] + following[1], following[2], run)

    def play(node: int, a, b):
        """Leaves the loser at the node and returns the winner."""
        if a is None or b is None:
            losers[node] = None
            return a or b
        if a[0] == b[0]:
            known = shared_prefix(a[1], b[1], a[0])
            if a[1][known:] <= b[1][known:]:
                losers[node] = (known, *b[1:])
                return a
            losers[node] = (known, *a[1:])
            return b
        winner, losers[node] = (a, b) if a[0] > b[0] else (b, a)
        return winner

    def build(node: int):
        return advance(node - leaves, b"") if node >= leaves else play(node, build(2 * node), build(2 * node + 1))

    winner = build(1)
    while winner is not None:
        yield winner[0], winner[2]
        run = winner[3]
        winner = advance(run, winner[1])
        node = (run + leaves) // 2
        while node:
            if losers[node] is not None:
                winner = play(node, winner, losers[node])
            node //= 2


def equal_windows(shared: np.ndarray, suffixes: pa.Table, length: int) -> np.ndarray:
    """Spans (doc, start, end) covered by windows that are equal to an earlier one.

    ``suffixes`` are in merged order; ``shared`` is the prefix that each shares with the
    one before. Their column left has the bytes from the first window's start to the anchor.
    """
    column = lambda name: suffixes.column(name).to_numpy()
    order = np.lexsort((column("anchor"), column("doc")))  # earliest first
    docs, anchors, low, high = (column(c)[order] for c in ("doc", "anchor", "low", "high"))
    fresh = np.ones(len(order), bool)  # a repeated input row brings the same place twice
    fresh[1:] = (np.diff(docs) != 0) | (np.diff(anchors) != 0)
    nearest, furthest = anchors - high, np.where(fresh, anchors - low, -1)
    reach = length - ANCHOR + 1
    lefts = suffixes.column("left").to_pylist()
    padded = np.frombuffer(b"".join(x[::-1].ljust(reach, b"\0") for x in lefts), np.uint8).reshape(-1, reach)[order]
    before = np.zeros(len(docs), np.uint64)
    repeated = np.zeros((len(docs), reach + 1), bool)
    for left in range(reach):
        # equal windows: `left` equal bytes before the anchor, the others after it
        alike = np.cumsum(shared < length - left).astype(np.uint64)[order]
        active = np.flatnonzero((nearest <= left) & (left <= furthest))
        key = mix(alike[active] * _JOIN[0] + before[active])
        by_key = np.argsort(key, kind="stable")
        again = np.flatnonzero(key[by_key[1:]] == key[by_key[:-1]]) + 1
        repeated[active[by_key[again]], left] = True
        before = before * _JOIN[1] + _BYTES[padded[:, left]]
    edges = np.diff(repeated.view(np.int8), axis=1, prepend=np.int8(0))
    row, start = np.nonzero(edges == 1)
    _, past = np.nonzero(edges == -1)
    return np.stack([docs[row], anchors[row] - past + 1, anchors[row] - start + length], axis=1)


_SUFFIXES = pa.schema([("known", pa.int32()), ("rest", pa.binary()), ("left", pa.binary()), *((c, pa.int64()) for c in ("doc", "anchor", "low", "high"))])
_SPANS = ["doc_id", "start", "end"]


def _packed(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return out.getvalue().to_pybytes()


def repeated_spans(dealt: DataFrame, length: int, parts: int) -> DataFrame:
    """Spans (doc_id, start, end) of bytes covered by a string of ``length`` bytes that starts earlier elsewhere.

    ``dealt`` has doc_id, text (bytes) and the block that each document is dealt to.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in slices(whole, "text", SLICE)):
            found = anchored_windows(*text_bytes(batch.column("text")), length)
            blocks = batch.column("block").to_numpy()[found["text"]]
            order = np.argsort(found["hash"])
            keys, blocks, text = found["hash"][order], blocks[order], found["text"][order]
            # two rows at most for an anchor that comes again within its document
            keep = np.ones(len(keys), bool)
            keep[2:] = (keys[2:] != keys[:-2]) | (text[2:] != text[:-2])
            yield pa.RecordBatch.from_arrays([pa.array(keys[keep].view(np.int64)), pa.array(blocks[keep])], ["anchor", "block"])

    def sorted_run(key: tuple, docs: pa.Table, wanted: pa.Table) -> pa.Table:
        """One block's suffixes at wanted anchors, sorted and front coded for each part."""
        sought, rows = np.unique(wanted.column("anchor").to_numpy()), []
        for batch in (b for whole in docs.select(["doc_id", "text"]).to_batches() for b in slices(whole, "text", SLICE) if len(sought)):
            data, first = text_bytes(batch.column("text"))
            found = anchored_windows(data, first, length)
            hashes = found["hash"].view(np.int64)
            chosen = np.flatnonzero(sought[np.minimum(np.searchsorted(sought, hashes), len(sought) - 1)] == hashes)
            ids, plain = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False), data.tobytes()
            text = found["text"][chosen]
            places = (found[k][chosen].tolist() for k in ("low", "anchor", "high"))
            part = found["hash"][chosen] % np.uint64(parts)
            for p, doc, start, low, anchor, high in zip(part.tolist(), ids[text].tolist(), first[text].tolist(), *places, strict=True):
                rows.append((p, plain[anchor : high + length], plain[low:anchor], doc, anchor - start, low - start, high - start))
        rows.sort()
        made: dict[int, tuple[list, list]] = {}
        last = (None, b"", b"", 0, 0)
        for p, suffix, left, doc, anchor, low, high in rows:
            sent, done = made.setdefault(p, ([], []))
            if last[:3] == (p, suffix, left):
                if last[3:] != (doc, anchor):  # every window of it starts earlier in this very run
                    done.append((doc, low, high + length))
                continue
            known = shared_prefix(last[1], suffix, 0) if last[0] == p else 0
            sent.append((known, suffix[known:], left, doc, anchor, low, high))
            last = (p, suffix, left, doc, anchor)
        columns = lambda found, schema: pa.table([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)] if found else schema.empty_table().columns, schema=schema)
        spans = pa.schema([(c, pa.int64()) for c in _SPANS])
        return pa.table({
            "part": pa.array(list(made), pa.int64()), "run": pa.array([key[0].as_py()] * len(made), pa.int64()),
            "suffixes": pa.array([_packed(columns(sent, _SUFFIXES)) for sent, _ in made.values()], pa.binary()),
            "done": pa.array([_packed(columns(done, spans)) for _, done in made.values()], pa.binary()),
        })

    def merged(table: pa.Table) -> pa.Table:
        table = table.sort_by("run")
        received = [pa.ipc.open_stream(x).read_all() for x in table.column("suffixes").to_pylist()]
        suffixes = pa.concat_tables(received).combine_chunks()
        starts = np.cumsum([0, *(len(x) for x in received)]).tolist()
        known, rest = suffixes.column("known").to_pylist(), suffixes.column("rest").to_pylist()
        runs = [zip(known[a:b], rest[a:b], range(a, b), strict=True) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        order = np.array(list(merge_runs(runs)), np.int64).reshape(-1, 2)
        found = equal_windows(order[:, 0], suffixes.drop_columns(["known", "rest"]).take(pa.array(order[:, 1])), length)
        done = [pa.ipc.open_stream(x).read_all() for x in table.column("done").to_pylist()]
        return pa.concat_tables([pa.table([pa.array(c) for c in found.T], names=_SPANS), *done])

    found = dealt.select("text", "block").mapInArrow(anchors, "anchor bigint, block bigint").repartition("anchor").sortWithinPartitions("anchor")
    wanted = found.mapInArrow(lambda rows: repeated_keys(rows, "anchor"), "anchor bigint, block bigint")
    runs = dealt.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(sorted_run, "part bigint, run bigint, suffixes binary, done binary")
    return runs.groupBy("part").applyInArrow(merged, "doc_id bigint, start bigint, end bigint")


def remove_repeats(docs: DataFrame, length: int = 100, parts: int | None = None) -> DataFrame:
    """Cuts from every text the bytes that belong to a repeated string of ``length`` bytes.

    ``docs`` has a unique integer doc_id and a text. A byte goes when it lies in a
    string of ``length`` bytes that also starts earlier: in a document with a smaller
    doc_id, or before in the same one. Strings are judged on the input. Returns all
    columns of ``docs`` and the struct ``cut`` of kept (the remaining bytes), n_removed
    and n_spans (separate removed passages). ``parts`` is the number of groups that
    merge suffixes, by default the session's shuffle partitions.

    Null texts count as empty. Rows without doc_id stay whole, but others lose what they
    repeat; repeated rows count as one document. No rows give no rows.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    # every step reads the documents dealt out in this one way, so their texts are shuffled once
    dealt = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"), row.alias("row"),
        F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("block"),
    )
    spans = repeated_spans(dealt, length, parts).where(F.col("doc_id") > NO_ID).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))

    def cut(whole: pa.Table, spans: pa.Table) -> pa.Table:
        spans = spans.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        ids, starts, ends = (spans.column(c).to_numpy() for c in _SPANS)
        starts, ends = starts.tolist(), ends.tolist()
        docs = whole.column("doc_id").to_pylist()
        firsts, pasts = (np.searchsorted(ids, [NO_ID if d is None else d for d in docs], side=side).tolist() for side in ("left", "right"))
        rows = []
        for text, first, past in zip(whole.column("text").to_pylist(), firsts, pasts, strict=True):
            text, kept, at, n = text or b"", [], 0, 0
            for k in range(first, past):
                if starts[k] > at or not n:
                    kept.append(text[at : starts[k]])
                    n += 1
                at = max(at, ends[k])
            kept = b"".join([*kept, text[at:]])
            rows.append({"kept": kept, "n_removed": len(text) - len(kept), "n_spans": n})
        return pa.table({"row": whole.column("row"), "cut": pa.array(rows, cut_type)})

    cut_type = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    schema = f"row {dealt.schema['row'].dataType.simpleString()}, cut struct<kept: binary, n_removed: bigint, n_spans: bigint>"
    return dealt.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(cut, schema).select("row.*", "cut")
