"""Scoring texts with an n-gram language model of the corpus itself.

The model is a weighted backoff automaton. Its states are all runs of up to `ORDER` - 1
tokens seen in training. A state's arcs are the tokens seen after it, and its failure arc
leads to the state without the first token, down to the root, which gives every token a
smoothed unigram probability. Reading a text from left to right carries the longest state
that fits; a token's probability joins what the states along the failure arcs know of it.

No count is dropped, so the model grows with the corpus and is never held in one place.
Documents are dealt into blocks. A block lists its distinct n-grams with their own counts,
sorted by hash and cut into ranges; one task per range adds up the blocks' counts and sends
each block what the others count of its n-grams, in the order of its list. Blocks and ranges are as many
as the texts' bytes need, so no task grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.stages import written
from docloom.llm.words import mix, slices, split_words

#: Tokens that an n-gram has at most.
ORDER = 3
#: By length of a state, the number of readings of it that the shorter state's opinion counts for.
STRENGTH = (1000.0, 5.0)
#: Bytes of text in a block, about.
BLOCK_BYTES = 8 << 20

#: Longer n-grams have keys of this many bits more than the bytes of all texts need, 64 at most: one in 65,000 shares its key.
SPARE_BITS = 16

_END = np.uint64(0x454E44)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of every ``text`` with an end mark after each text, and where each text starts."""
    keys, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in (b for whole in table.select(["text"]).to_batches() for b in slices(whole, "text")):
        words = split_words(batch.column("text"))
        keys.append(np.insert(words.hashes, words.first[1:], _END))
        sizes.append(np.diff(words.first) + 1)
    return np.concatenate(keys), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _read_before(first: np.ndarray) -> np.ndarray:
    """The position read before each token; a text starts after an end mark, for which its own stands."""
    before = np.arange(first[-1]) - 1
    before[first[:-1]] = first[1:] - 1
    return before


@dataclass
class Counted:
    """The distinct n-grams of one length in a block: sorted keys of ``bits`` bits with their counts in training texts.

    ``ends`` are the positions where an n-gram ends, and ``number`` says which one that is.
    """

    length: int
    bits: int
    keys: np.ndarray
    counts: np.ndarray
    ends: np.ndarray
    number: np.ndarray


def _ngrams(table: pa.Table, keys: np.ndarray, first: np.ndarray, bits: int) -> Iterator[Counted]:
    """The n-grams of a block's texts, one length after the other."""
    before, place = _read_before(first), np.arange(len(keys)) - np.repeat(first[:-1], np.diff(first))
    learns = np.repeat(~table.column("held_out").to_numpy(), np.diff(first))
    grams = keys
    for length in range(1, ORDER + 1):
        if length > 1:
            grams = mix(grams[before] * _ODD + keys)
        width = 64 if length == 1 else bits
        ends = np.flatnonzero(place >= length - 2)
        found, number = np.unique(grams[ends] >> np.uint64(64 - width), return_inverse=True)
        yield Counted(length, width, found, np.bincount(number, learns[ends], len(found)).astype(np.int64), ends, number)


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed: all first bytes stand before all second ones, so small numbers take little."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def _listed(table: pa.Table, ranges: int, bits: int) -> pa.Table:
    """A block's distinct n-grams by length and range, as steps between their sorted keys, with their counts."""
    rows = []
    for own in _ngrams(table, *_tokens(table), bits):
        in_range = ((own.keys >> np.uint64(own.bits - 32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(in_range, prepend=-1))
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(own.keys)]):
            rows.append((int(in_range[a]), own.length, _packed(np.diff(own.keys[a:b], prepend=np.uint64(0))), _packed(own.counts[a:b])))
    columns = dict(zip(("range", "length", "keys", "counts"), map(list, zip(*rows))))
    return pa.table({**columns, "block": [table.column("block")[0].as_py()] * len(rows)}).select(["range", "block", "length", "keys", "counts"])


def _added_up(lists: pa.Table) -> pa.Table:
    """For every block's list in one range, what the other blocks count; the range's tokens and distinct tokens stand on its first row."""
    rows = []
    for length in range(1, ORDER + 1):
        own = lists.filter(pc.equal(lists.column("length"), length))
        if not own.num_rows:
            continue
        keys = [np.cumsum(_unpacked(k, np.uint64), dtype=np.uint64) for k in own.column("keys").to_pylist()]
        counts = np.concatenate([_unpacked(c, np.int64) for c in own.column("counts").to_pylist()])
        found, number = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros(len(found), np.int64)
        np.add.at(totals, number, counts)
        others = np.split(totals[number] - counts, np.cumsum([len(k) for k in keys])[:-1])
        first = (np.arange(len(keys)) == 0) & (length == 1)
        rows.append(pa.table({
            "range": own.column("range"), "block": own.column("block"), "length": own.column("length"), "others": [_packed(o) for o in others],
            "tokens": first * totals.sum(), "kinds": first * np.count_nonzero(totals),
        }))
    return pa.concat_tables(rows)


def _scored(table: pa.Table, answers: pa.Table, bits: int, n_tokens: int, n_kinds: int) -> pa.Table:
    keys, first = _tokens(table)
    before, answers = _read_before(first), answers.sort_by([("length", "ascending"), ("range", "ascending")])
    for own in _ngrams(table, keys, first, bits):
        others = answers.filter(pc.equal(answers.column("length"), own.length)).column("others").to_pylist()
        seen = np.zeros(len(keys), np.int64)
        seen[own.ends] = (own.counts + np.concatenate([_unpacked(o, np.int64) for o in others]))[own.number]
        if own.length == 1:
            known = seen > 0
            root = (seen + 0.5) / (n_tokens + 0.5 * (n_kinds + 1))
            likely = root.copy()
        else:
            # an unseen state counts 0, which leaves the failure arc alone, at full weight
            strength = STRENGTH[own.length - 2]
            likely[own.ends] = (seen[own.ends] + strength * likely[own.ends]) / (state[before[own.ends]] + strength)
        state = seen
    total = lambda values: np.add.reduceat(values, first[:-1])
    return pa.table({
        "doc_id": table.column("doc_id"), "held_out": table.column("held_out"), "n_tokens": np.diff(first), "n_known": total(known.astype(np.int64)),
        "train_tokens": np.full(table.num_rows, n_tokens), "base_score": total(np.log10(root)), "score": total(np.log10(likely)),
    })


def score_documents(docs: DataFrame, folds: int = 5, held_out_fold: int = 1, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text) under a model of the others' folds.

    The model learns from documents whose crc32(doc_id) modulo ``folds`` is not
    ``held_out_fold``. Returns doc_id, held_out, n_tokens (words and an end mark), n_known
    (tokens seen in training), train_tokens, base_score (unigrams alone) and score. A task
    works on about ``block_bytes`` of text at a time, or on one longer text.

    Null and blank texts are an end mark alone. Repeated rows count and are scored each;
    a null doc_id counts as an empty one. Other columns are ignored. Without training
    rows every token is unknown.
    """
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), (F.crc32(name) % folds == held_out_fold).alias("held_out"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, bits = size // block_bytes + 1, min(max(size.bit_length(), 16) + SPARE_BITS, 64)
    in_blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    lists = in_blocks.groupBy("block").applyInArrow(lambda table: _listed(table, blocks, bits), "range bigint, block bigint, length bigint, keys binary, counts binary")
    answers = lists.groupBy("range").applyInArrow(_added_up, "range bigint, block bigint, length bigint, others binary, tokens bigint, kinds bigint")
    answers = written(answers, "ngram-totals")
    n_tokens, n_kinds = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    return in_blocks.groupBy("block").cogroup(answers.select("range", "block", "length", "others").groupBy("block")).applyInArrow(
        lambda table, own: _scored(table, own, bits, n_tokens, n_kinds),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
