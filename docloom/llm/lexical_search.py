"""Ranked search for a stated set of items, by one automaton over the raw texts.

No index of the documents is built. All terms of the items go into one Aho-Corasick
automaton; each is guarded by a space on both sides, so it matches whole terms only. Every
task runs its texts through the automaton, counts how often each term occurs, and maps
terms to the items that ask for them. A first pass gathers the counts over all documents
that the weights need, a second one scores.

What is broadcast is one block of items, bounded by BLOCK_BYTES of text; more items make
more blocks, each with its own passes over the documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docloom.llm.stages import written
from docloom.llm.words import slices

#: Bytes of item text per automaton; it takes some fifty times as much memory.
BLOCK_BYTES = 1 << 20
#: Scores of one slice of documents are held for so many pairs of document and item at a time.
SCORE_CELLS = 1 << 21
SCORES = "item bigint, doc_id bigint, score bigint"
#: Letters A-Z lowered, digits and small letters kept, all other ASCII made a space. Bytes of other characters stay.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of letters, digits and characters beyond ASCII."""
    return (text or b"").translate(TERM_BYTES).split()


def term_automaton(terms: list[bytes]):
    """An automaton that gives the number of each of ``terms`` where it stands between spaces."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def term_counts(automaton, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text, then text number, term number and count of every term found."""
    lengths, texts, terms, counts = [], [], [], []
    for k, text in enumerate(column.cast(pa.binary()).to_pylist()):
        plain = (text or b"").translate(TERM_BYTES)
        inside = np.frombuffer(b" " + plain, np.uint8) != 32
        lengths.append(np.count_nonzero(inside[1:] & ~inside[:-1]))
        # one character per byte, so that the automaton sees the bytes
        found = Counter(map(itemgetter(1), automaton.iter(f" {plain.decode('latin-1')} ")))
        texts += [k] * len(found)
        terms += found.keys()
        counts += found.values()
    return tuple(np.array(values, np.int64) for values in (lengths, texts, terms, counts))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` best documents of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    A term's weight is floor(1000 * ln((2N + 2) / (2df + 1))) over N documents with terms,
    df of them with this term. A document adds weight * (10^9 tf div (1000 tf + 12 m)) for
    each term of the item, repeats included, where tf counts the term in the document and m
    grows with its length: 75 + 25 n N div L for n of all L terms.

    Returns item_id, rank (from 1), doc_id, score: only scores above 0, equal ones by
    ascending doc_id. A null text has no terms. Each row is a document or an item of its
    own, repeats included; repeats of an item_id get separate ranks, in no promised order.
    Documents without an id come after others of the same score. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sized = items.select("item_id", F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("item"))
    listed = written(sized, "search-items")
    blocks = (listed.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = []
    for k in range(blocks):
        # bounded: one block of items, of about BLOCK_BYTES of text
        block = listed.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == k).select("item", "text").collect()
        with_terms = [(r.item, terms) for r in block if (terms := terms_of((r.text or "").encode()))]
        if with_terms:
            found.append(_search_block(texts, with_terms, top))
    best = reduce(DataFrame.unionByName, found, spark.createDataFrame([], SCORES))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(listed.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def _search_block(texts: DataFrame, items: list[tuple[int, list[bytes]]], top: int) -> DataFrame:
    """The best documents of every task for each item, which hold the best of all."""
    spark = texts.sparkSession
    vocabulary = sorted({term for _, terms in items for term in terms})
    number = {term: k for k, term in enumerate(vocabulary)}
    # how often each item asks for each term, by term
    asked = sorted((number[term], k, n) for k, (_, terms) in enumerate(items) for term, n in Counter(terms).items())
    shared = spark.sparkContext.broadcast(vocabulary)

    def count_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, holders = term_automaton(shared.value), np.zeros(len(shared.value), np.int64)
        documents = length = 0
        for batch in (b for whole in batches for b in slices(whole, "text")):
            lengths, _, terms, _ = term_counts(automaton, batch.column("text"))
            documents += int(np.count_nonzero(lengths))
            length += int(lengths.sum())
            holders += np.bincount(terms, minlength=len(holders))
        held = np.flatnonzero(holders)
        columns = [np.concatenate([[-2, -1], held]), np.concatenate([[documents, length], holders[held]])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["term", "n"])

    # bounded: a row per term of the block, and two totals
    counted = dict(texts.select("text").mapInArrow(count_part, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect())
    documents, length = counted.get(-2, 0), counted.get(-1, 0)
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * counted.get(k, 0) + 1))) for k in range(len(vocabulary))], np.int64)
    term, item, times = (np.array(c, np.int64) for c in zip(*asked, strict=True))
    plan = spark.sparkContext.broadcast({
        "first": np.searchsorted(term, np.arange(len(vocabulary) + 1)),
        "item": item,
        "worth": times * weights[term],
        "ids": np.array([i for i, _ in items], np.int64),
    })

    def score_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, asked = term_automaton(shared.value), plan.value
        best = None
        for batch in (b for whole in batches for b in slices(whole, "text")):
            found = list(_scores(automaton, asked, batch, documents, length))
            if found:
                best = _keep_best(pa.Table.from_batches([*found, *(best.to_batches() if best else [])]), top)
        if best:
            yield from best.to_batches()

    return texts.mapInArrow(score_part, SCORES)


def _scores(automaton, asked: dict, batch: pa.RecordBatch, documents: int, length: int) -> Iterator[pa.RecordBatch]:
    """item, doc_id and score of all pairs above 0, some documents at a time."""
    lengths, texts, terms, tf = term_counts(automaton, batch.column("text"))
    if not len(texts):
        return
    m = 75 + 25 * lengths * documents // length
    share = 1_000_000_000 * tf // (1000 * tf + 12 * m[texts])
    items = len(asked["ids"])
    step = max(1, SCORE_CELLS // items)
    for start in range(0, batch.num_rows, step):
        low, high = np.searchsorted(texts, [start, start + step])
        # every term found stands for a run of entries, one per item that asks for it
        first = asked["first"][terms[low:high]]
        runs = asked["first"][terms[low:high] + 1] - first
        entry = np.arange(runs.sum()) + np.repeat(first - np.cumsum(runs) + runs, runs)
        cell = np.repeat((texts[low:high] - start) * items, runs) + asked["item"][entry]
        scores = np.zeros(step * items, np.int64)
        np.add.at(scores, cell, asked["worth"][entry] * np.repeat(share[low:high], runs))
        cell = np.flatnonzero(scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(asked["ids"][cell % items]), batch.column("doc_id").take(pa.array(start + cell // items)), pa.array(scores[cell])],
            ["item", "doc_id", "score"],
        )


def _keep_best(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each item: highest score first, then lowest doc_id."""
    order = pc.sort_indices(found, [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    found = found.take(order)
    item = found.column("item").to_numpy()
    starts = np.flatnonzero(np.diff(item, prepend=item[0] - 1))
    place = np.arange(len(item)) - np.repeat(starts, np.diff(np.append(starts, len(item))))
    return found.filter(pa.array(place < top))
