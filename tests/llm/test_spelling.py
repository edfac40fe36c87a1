"""Spelling variants, compared with a plain version that compares every two words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from docloom.llm import queries
from docloom.llm.spelling import count_words, group_spellings

WORDS = "word string, n bigint"


def plain_counts(docs: list[tuple], shortest: int = 7, least: int = 2) -> dict[str, int]:
    counts = Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            if h % 31 == 0:
                at = h % len(word)
                word = word[:at] + word[at + 1 :]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}


def edits(word: str) -> set[str]:
    """``word`` with one letter deleted or marked as replaced: two words share one exactly if they are near."""
    return {word[:k] + word[k + 1 :] for k in range(len(word))} | {f"{word[:k]}?{word[k + 1:]}" for k in range(len(word))}


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_groups(counts: dict[str, int], times: int = 10) -> list[tuple]:
    meeting = {}
    for word in counts:
        for key in edits(word) | {word}:
            meeting.setdefault(key, set()).add(word)
    close = {w: {o for key in edits(w) | {w} for o in meeting[key] if near(w, o)} for w in counts}
    form = {}
    for word, others in close.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best is not None and counts[best] >= times * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root] is not None:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(close[word]), counts.get(form[word])))
    return sorted(rows, key=repr)


def grouped(words) -> list[tuple]:
    return sorted(map(tuple, words.collect()), key=repr)


def test_equals_comparing_all_words(spark):
    rng = random.Random(3)
    letters = "abcé"
    counts = {"".join(rng.choices(letters, k=rng.randint(1, 9))): 10 ** rng.randint(0, 6) for _ in range(1500)}
    long = "".join(rng.choices(letters, k=90))
    counts |= {long: 500, long[1:]: 40, long[:-1]: 4, long[:44] + "x" + long[45:]: 5, long[:44] + "xy" + long[45:]: 1, long + "a": 1}
    assert grouped(group_spellings(spark.createDataFrame(list(counts.items()), WORDS))) == plain_groups(counts)


def test_forms_are_followed_to_the_last(spark):
    counts = {"abcdefgh" + "x" * k: 10**k for k in range(12)}
    found = {r.word: r.root for r in group_spellings(spark.createDataFrame(list(counts.items()), WORDS)).collect()}
    assert set(found.values()) == {"abcdefgh" + "x" * 11}


def test_words_of_documents(spark, documents, texts):
    assert {r.word: r.n for r in count_words(documents).collect()} == plain_counts(texts)


def test_odd_documents(spark):
    docs = [(None, "Wörterbuch wörterbuch WÖRTERBUCH"), (1, "naïveté-naïveté"), (1, "naïveté ×÷×÷×÷×÷ ×÷×÷×÷×÷"), (2, None), (3, "")]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string")
    assert {r.word: r.n for r in count_words(rows).collect()} == plain_counts(docs)
    assert group_spellings(count_words(rows.limit(0))).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_table(spark, data_dir, folder):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = queries.spelling_variants(spark, f"{data_dir}/{folder}")
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert grouped(found) == plain_groups(plain_counts(docs))
