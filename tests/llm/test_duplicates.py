"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from docloom.llm.components import connected_components
from docloom.llm.near_dedup import near_duplicates
from docloom.llm.suffix_dedup import merge_runs, remove_repeats, shared_prefix

from .conftest import split


def groups(texts, n, percent=80):
    sets = {}
    for k, text in texts:
        words = split(text)
        sets[k] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    of = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((of[a], of[b]))
                of = {k: low if v == high else v for k, v in of.items()}
    return {(k, len(sets[k]), of[k], of[k] == k) for k in sets}


@pytest.mark.parametrize("n", [4, 5])
def test_near_duplicates_equal_brute_force(documents, texts, n):
    assert {tuple(r) for r in near_duplicates(documents, n).collect()} == groups(texts, n)


def test_one_link_between_two_large_families(spark):
    # made-up words; of all pairs across the families, only the last two documents are alike enough
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    last = [words("all", 160) + words(name, 19) for name in ("left", "right")]
    rows = [own + words(f"{own[-1]}-{k}-", 3) for own in last for k in range(150)] + last
    texts = [(k, " ".join(row)) for k, row in enumerate(rows)]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string"), shingle_words=1)
    assert {tuple(r) for r in found.collect()} == groups(texts, 1) and found.where("kept").count() == 1


def test_near_duplicates_of_odd_tables(documents, no_documents):
    assert near_duplicates(no_documents).count() == 0
    some = documents.where("doc_id < 5")
    nameless = some.withColumn("doc_id", F.lit(None).cast("bigint")).limit(1)
    found = near_duplicates(some.union(some).union(nameless)).collect()
    assert sorted(str(r.doc_id) for r in found) == ["0", "1", "2", "3", "4", "None"] and all(r.kept for r in found)


def test_components_of_a_long_chain(spark):
    chain = list(range(0, 60))
    random.Random(1).shuffle(chain)
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (100, 101), (101, 102), (5, 5)], "a bigint, b bigint")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100, 102: 100}


def cut(texts, length=100):
    seen, found = set(), {}
    for k, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(data[at : at + length])
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        found[k] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone), runs)
    return found


def test_repeated_passages_equal_brute_force(documents, texts):
    rows = remove_repeats(documents).collect()
    assert {r.doc_id: (bytes(r.cut.kept), r.cut.n_removed, r.cut.n_spans) for r in rows} == cut(texts)
    assert sum(r.cut.n_removed > 0 for r in rows) > 5


def test_periodic_texts_and_few_parts(spark):
    texts = [(1, "ab" * 300), (2, "a" * 500), (3, "a" * 99), (4, "xyz" * 40 + "ab" * 60), (5, ("ab" * 300)[1:]), (6, "é" * 70), (7, "é" * 51)]
    found = remove_repeats(spark.createDataFrame(texts, "doc_id bigint, text string"), parts=2).collect()
    assert {r.doc_id: (bytes(r.cut.kept), r.cut.n_removed, r.cut.n_spans) for r in found} == cut(texts)


def test_repeats_of_odd_tables(documents, no_documents):
    assert remove_repeats(no_documents).count() == 0
    one = documents.where("doc_id = 60")
    assert [r.cut.n_removed for r in remove_repeats(one.union(one)).collect()] == [0, 0]  # one document


def test_merged_runs_are_sorted_and_share_what_they_say():
    rng = random.Random(3)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 30))) for _ in range(7)]
    texts = [t for run in runs for t in run]
    coded, at = [], 0
    for run in runs:
        known = [0, *(shared_prefix(a, b, 0) for a, b in zip(run, run[1:]))]
        coded.append(iter([(k, t[k:], at + i) for i, (k, t) in enumerate(zip(known, run))]))
        at += len(run)
    merged = list(merge_runs(coded))
    order = [texts[item] for _, item in merged]
    assert order == sorted(texts)
    assert [k for k, _ in merged[1:]] == [shared_prefix(a, b, 0) for a, b in zip(order, order[1:])]
