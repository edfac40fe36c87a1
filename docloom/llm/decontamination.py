"""Finding test items inside training documents.

The test items form an inverted index with BM25 weights, scaled so that a passage
holding all words of an item scores 1 on it. Every passage of every document is a
query. Words that few items have are looked up for all passages at once; a passage
whose rare words, with all common words granted, could not reach the threshold on
any item is done, unless it holds one of the words sought for items that common words
alone could make match. The others are searched with block-max WAND, and what it retrieves
is confirmed by the runs of five words of both the item's question and its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.words import Words, slices, split_words

#: Usual BM25 constants: how fast repeated words stop counting, and how much item length matters.
K1, B = 1.2, 0.75
RUN = 5
BLOCK = 64
#: Text of test items in one index; a larger test set is searched index by index.
INDEX_BYTES = 64 << 20


@dataclass
class ItemIndex:
    """Postings by term, items ascending, with the largest weight of every block."""

    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    rare: np.ndarray  # terms to look up for every passage
    sought: np.ndarray  # common terms whose passages are all searched
    common_share: np.ndarray  # what an item's other terms can add
    passage: int  # words of a passage, twice those of the longest item
    ids: list[int]
    question: list[np.ndarray]
    answer: list[np.ndarray]


def build_index(items: list[tuple[int, str]], threshold: float = 0.6) -> ItemIndex:
    """``items`` are (item_id, text); the last sentence or line of a text, of five words at least, is its answer.

    Passages are to score ``threshold``: an item's terms that are neither rare nor sought stay below it.
    """
    texts = [text or "" for _, text in items]
    words = split_words(pc.utf8_lower(pa.array(texts, pa.string())))
    lengths = np.diff(words.first)
    pairs, counts = np.unique(np.stack([words.hashes, words.texts().astype(np.uint64)]), axis=1, return_counts=True)
    terms, first, df = np.unique(pairs[0], return_index=True, return_counts=True)
    of = pairs[1].astype(np.int64)
    idf = np.repeat(np.log(1 + (len(items) - df + 0.5) / (df + 0.5)), df)
    weights = idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[of] / max(lengths.mean(), 1)))
    weights /= np.bincount(of, weights, len(items))[of]
    rare = df <= max(2, len(items) // 20)
    # per item from the most frequent common term on: from where their sum reaches the threshold, terms are sought
    term = np.repeat(np.arange(len(terms)), df)
    posting = np.flatnonzero(~rare[term])
    posting = posting[np.lexsort((term[posting], -df[term[posting]], of[posting]))]
    sums = np.concatenate([[0.0], np.cumsum(weights[posting])])
    reached = sums[1:] - sums[np.searchsorted(of[posting], of[posting])] >= threshold - 1e-6
    sought = np.zeros(len(terms), bool)
    sought[term[posting[reached]]] = True
    common = np.bincount(of, weights * ~(rare | sought)[term], len(items))
    question, answer = [], []
    for k, text in enumerate(texts):
        own = Words(words.hashes[words.first[k] : words.first[k + 1]], np.array([0, lengths[k]]))
        runs = own.windows(RUN).hashes if lengths[k] >= RUN else np.zeros(0, np.uint64)
        sentences = re.split(r"(?<=[.?!])\s+|\n+", text.strip())
        asked = min(max(len(" ".join(sentences[:-1]).split()), 1), lengths[k] - RUN)
        question.append(runs[: max(asked - RUN + 1, 1)])
        answer.append(runs[min(max(asked - RUN + 1, 0), max(len(runs) - 1, 0)) :])
    return ItemIndex(terms, np.append(first, len(of)), of, weights, rare, sought, common, 2 * max(64, int(lengths.max())), [i for i, _ in items], question, answer)


def search(index: ItemIndex, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
    """Items on which a passage with the distinct ``terms`` scores at least ``threshold``: block-max WAND."""
    lists = []
    for term in terms.tolist():
        a, b = int(index.first[term]), int(index.first[term + 1])
        weights = index.weights[a:b]
        tops = np.maximum.reduceat(weights, np.arange(0, b - a, BLOCK)).tolist()
        lists.append([0, index.items[a:b].tolist(), weights.tolist(), tops, max(tops)])
    found = []
    while lists:
        lists.sort(key=lambda x: x[1][x[0]])
        bound, pivot = 0.0, None
        for k, own in enumerate(lists):
            bound += own[4]
            if bound >= threshold:
                pivot = k
                break
        if pivot is None:
            break
        item = lists[pivot][1][lists[pivot][0]]
        while pivot + 1 < len(lists) and lists[pivot + 1][1][lists[pivot + 1][0]] == item:
            pivot += 1
        upto = lists[: pivot + 1]
        places = [bisect_left(own[1], item, own[0]) for own in upto]
        blocks = sum(own[3][at // BLOCK] for own, at in zip(upto, places, strict=True) if at < len(own[1]))
        if blocks >= threshold:
            score = sum(own[2][at] for own, at in zip(upto, places, strict=True) if at < len(own[1]) and own[1][at] == item)
            if score >= threshold:
                found.append((item, score))
            target = item + 1
        else:  # nothing before the end of a block, or the next list's item, can reach the threshold
            ends = [own[1][min((at // BLOCK + 1) * BLOCK, len(own[1])) - 1] + 1 for own, at in zip(upto, places, strict=True) if at < len(own[1])]
            ends += [own[1][own[0]] for own in lists[pivot + 1 : pivot + 2]]
            target = max(min(ends), item + 1)
        for own in upto:
            own[0] = bisect_left(own[1], target, own[0])
        lists = [own for own in lists if own[0] < len(own[1])]
    return found


def _possible(index: ItemIndex, words: Words, threshold: float) -> np.ndarray:
    """(text, passage) pairs on which some item can reach the threshold. Passages overlap by half."""
    if not len(words.hashes):
        return np.zeros((0, 2), np.int64)
    term = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    known = index.terms[term] == words.hashes

    def passages(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = words.texts()[hit]
        half = (hit - words.first[text]) // (index.passage // 2)
        return np.concatenate([text, text]), np.maximum(np.concatenate([half, half - 1]), 0)

    searched = np.unique(np.stack(passages(np.flatnonzero(known & index.sought[term])), axis=1), axis=0)
    hit = np.flatnonzero(known & index.rare[term])
    text, passage = passages(hit)
    term = np.concatenate([term[hit]] * 2)
    times = np.diff(index.first)[term]
    row = np.repeat(np.arange(len(term)), times)
    posting = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + index.first[term][row]
    key = np.stack([text[row], passage[row], index.items[posting]])
    order = np.lexsort(key[::-1])
    key, weight = key[:, order], index.weights[posting][order]
    if not len(order):
        return searched
    new = np.flatnonzero(np.any(np.diff(key, axis=1, prepend=-1) != 0, axis=0))
    reached = np.add.reduceat(weight, new) + index.common_share[key[2][new]] >= threshold - 1e-9
    return np.unique(np.concatenate([searched, key[:2, new[reached]].T]), axis=0)


def leaked_items(docs: DataFrame, items: DataFrame, threshold: float = 0.6, least_shared: float = 0.8) -> DataFrame:
    """Test items that documents contain: rows doc_id, item_id, score, question_share, answer_share.

    ``docs`` has doc_id and text, ``items`` has integer item_id and text. A pair counts when a
    passage scores ``threshold`` or more of what the item scores on itself, and the
    document has ``least_shared`` of the item's runs of five words, and half or more of
    those of the question and of the answer. The score is that of the best passage.

    Null and empty texts, and items of fewer than five words, match nothing. A repeated
    document row is searched again and gives the same rows again; other columns are
    ignored. Without documents or items the result is empty.
    """
    spark = docs.sparkSession
    usable = items.where("text is not null and item_id is not null").select(F.col("item_id").cast("bigint"), "text").distinct()
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    indexes = size // INDEX_BYTES + 1
    schema = "doc_id bigint, item_id bigint, score double, question_share double, answer_share double"
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def searched(shared):
        def search_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(**shared.value)
            for batch in (b for whole in batches for b in slices(whole, "text")):
                words = split_words(pc.utf8_lower(batch.column("text")))  # also accented capitals
                best: dict[tuple[int, int], float] = {}
                for text, passage in _possible(index, words, threshold).tolist():
                    begin = words.first[text] + passage * (index.passage // 2)
                    own = np.unique(words.hashes[begin : min(begin + index.passage, words.first[text + 1])])
                    at = np.minimum(np.searchsorted(index.terms, own), len(index.terms) - 1)
                    for item, score in search(index, at[index.terms[at] == own], threshold):
                        best[text, item] = max(score, best.get((text, item), 0))
                docs, rows, runs = batch.column("doc_id").to_pylist(), [], (-1, None)
                for (text, item), score in sorted(best.items()):
                    if runs[0] != text:
                        a, b = words.first[text], words.first[text + 1]
                        runs = (text, Words(words.hashes[a:b], np.array([0, b - a])).windows(RUN).hashes)
                    shares = [float(np.isin(part[item], runs[1]).mean()) if len(part[item]) else 0.0 for part in (index.question, index.answer)]
                    sizes = len(index.question[item]), len(index.answer[item])
                    if min(shares) >= 0.5 and np.dot(shares, sizes) >= least_shared * sum(sizes):
                        rows.append((docs[text], index.ids[item], score, *shares))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["doc_id", "item_id", "score", "question_share", "answer_share"])

        return search_part

    found = None
    for k in range(indexes):
        # bounded: a block of the test set, of about INDEX_BYTES of text
        block = [tuple(r) for r in usable.where(F.pmod(F.xxhash64("item_id"), F.lit(indexes)) == k).orderBy("item_id", "text").collect()]
        if block:
            # sent as plain values, since executors need no copy of this package
            own = texts.mapInArrow(searched(spark.sparkContext.broadcast(vars(build_index(block, threshold)))), schema)
            found = own if found is None else found.unionByName(own)
    return found if found is not None else spark.createDataFrame([], schema)
