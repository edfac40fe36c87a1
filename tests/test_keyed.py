"""Keyed reductions against plain Python over the whole table."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from docloom.operators.keyed import apply_index_actions, last_write_per_id
from docloom.plans import keyed, purchases, tables


def _rows(sf001, table="purchase_records"):
    return pq.read_table(f"{sf001}/{table}.parquet").to_pylist()


def _docs(spark, sf001):
    return {r.row_seq: r.doc for r in purchases.encode_documents(spark, sf001).collect()}


def test_last_write_per_id(spark, sf001):
    rows, docs = _rows(sf001), _docs(spark, sf001)
    last = {}
    for r in rows:
        if r["record_id"] is not None and (r["record_id"] not in last or r["row_seq"] > last[r["record_id"]]):
            last[r["record_id"]] = r["row_seq"]
    expected = set(last.values()) | {r["row_seq"] for r in rows if r["record_id"] is None}
    got = keyed.last_write_per_id(spark, sf001).collect()
    assert {r.row_seq for r in got} == expected and len(got) == len(expected)
    assert all(r.doc == docs[r.row_seq] for r in got)


def test_reduction_is_idempotent(spark):
    df = spark.createDataFrame([(1, "1", "a"), (2, "1", "b"), (3, None, "c"), (4, None, "c")],
                               "row_seq long, doc_id string, doc string")
    once = last_write_per_id(df, "doc_id", ["row_seq"])
    twice = last_write_per_id(once, "doc_id", ["row_seq"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [
        (2, "1", "b"), (3, None, "c"), (4, None, "c")]


def test_latest_per_account_is_independent_of_partitioning(spark, sf001):
    rows, docs = _rows(sf001), _docs(spark, sf001)
    best, counts = {}, defaultdict(int)
    for r in rows:
        if r["account"] is None:
            continue
        counts[r["account"]] += 1
        best[r["account"]] = max(best.get(r["account"], -1), r["row_seq"])
    got = {r.account: r for r in keyed.latest_per_account(spark, sf001).collect()}
    assert set(got) == set(best)
    for a, r in got.items():
        assert (r.row_seq, r.n_rows, r.doc_id, r.doc) == (best[a], counts[a], str(a), docs[best[a]])


def test_repeated_ids(spark, sf001):
    rows, docs = _rows(sf001), _docs(spark, sf001)
    per_id = defaultdict(list)
    for r in rows:
        if r["record_id"] is not None:
            per_id[r["record_id"]].append(r["row_seq"])
    got = {r.record_id: r for r in keyed.repeated_id_report(spark, sf001).collect()}
    expected = {k: v for k, v in per_id.items() if len(v) > 1}
    assert set(got) == set(expected)
    for k, seqs in expected.items():
        r = got[k]
        n_docs = len({docs[s] for s in seqs})
        assert (r.n_rows, r.n_docs, r.first_seq, r.last_seq, r.conflicting) == (
            len(seqs), n_docs, min(seqs), max(seqs), n_docs > 1)


def test_approx_distinct_within_bounds(spark, sf001):
    rows = _rows(sf001)
    ids, counts = defaultdict(set), defaultdict(int)
    for r in rows:
        if r["account"] is not None and r["record_id"] is not None:
            ids[r["account"]].add(r["record_id"])
            counts[r["account"]] += 1
    for r in keyed.approx_distinct_ids_per_account(spark, sf001).collect():
        exact = len(ids[r.account])
        assert r.n_rows == counts[r.account]
        assert abs(r.approx_ids - exact) <= (1 if exact < 50 else 0.02 * exact)


def test_events_latest_per_user(spark, sf001):
    docs = {}
    for r in tables.events_documents(spark, sf001).collect():
        docs.setdefault(r.user_id, []).append((r.ts, r.event_id, r.doc))
    got = tables.events_latest_per_user(spark, sf001).collect()
    keyed_docs = {r.doc_id: r.doc for r in got if r.doc_id is not None}
    assert keyed_docs == {str(u): max(v)[2] for u, v in docs.items() if u is not None}
    assert sum(r.doc_id is None for r in got) == len(docs.get(None, []))


def test_apply_index_actions(spark):
    existing = spark.createDataFrame([("1", "old1"), ("2", "old2")], "doc_id string, source string")
    incoming = spark.createDataFrame([("1", "new1"), ("3", "new3"), (None, "x")], "doc_id string, source string")
    got = sorted(map(tuple, apply_index_actions(existing, incoming).collect()), key=repr)
    assert got == sorted([("1", "new1", True, True), ("2", "old2", False, False), ("3", "new3", True, False), (None, "x", True, False)], key=repr)


def test_nested_orders_lines(spark, sf001):
    orders = {r["o_orderkey"] for r in _rows(sf001, "orders")}
    lines = defaultdict(int)
    for r in _rows(sf001, "lineitem"):
        if r["l_orderkey"] in orders:
            lines[r["l_orderkey"]] += 1
    got = tables.orders_nested_lines(spark, sf001).collect()
    assert len(got) == len(orders)
    for r in got[:2000]:
        doc = json.loads(r.doc)
        assert len(doc["lines"]) == r.n_lines == lines[int(r.doc_id)]
        nums = [x.get("l_linenumber") for x in doc["lines"]]
        assert nums == sorted(nums)
        assert r.doc_bytes == len(r.doc.encode())


def test_documents_with_labels(spark, sf001):
    labels = {r["doc_id"]: r for r in _rows(sf001, "labels")}
    for r in tables.documents_with_labels(spark, sf001).collect():
        doc = json.loads(r.doc)
        assert ("quality" in doc) == (int(r.doc_id) in labels and labels[int(r.doc_id)]["quality"] is not None)


def test_embeddings_round_trip_as_float32(spark, sf001):
    import numpy as np

    source = {r["vec_id"]: r["embedding"] for r in _rows(sf001, "embeddings")}
    for r in tables.embeddings_documents(spark, sf001).collect():
        emb = json.loads(r.doc).get("embedding")
        want = source[int(r.doc_id)]
        if want is None:
            assert emb is None
            continue
        assert [None if x is None else np.float32(x) for x in emb] == [None if x is None else np.float32(x) for x in want]


def test_customer_documents_have_names(spark, sf001):
    got = tables.customer_search_documents(spark, sf001)
    assert got.count() == spark.read.parquet(f"{sf001}/customer.parquet").count()
    assert got.filter(F.col("doc").contains('"nation":')).count() > 0
