"""Partial updates, version histories, settled field types and numbered copies, beside plain versions of each rule."""

from __future__ import annotations

import copy
import json
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from docloom.operators.partial_updates import json_text, merge_into, read_update
from docloom.operators.settled_types import check_types

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def merged(old, new):
    """The rule of partial updates, plainly."""
    if not (isinstance(old, dict) and isinstance(new, dict)):
        return new
    return {**old, **{k: merged(old[k], v) if k in old else v for k, v in new.items()}}


VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(0, 3) | st.text("=+a", max_size=2),
    lambda inner: st.lists(inner, max_size=2) | st.dictionaries(st.sampled_from(["", "a", "b", "=a"]), inner, max_size=3),
)
OBJECTS = st.dictionaries(st.sampled_from(["", "a", "b", "=a"]), VALUES, max_size=3)


@settings(max_examples=500, deadline=None)
@given(OBJECTS, st.lists(OBJECTS, min_size=1, max_size=5), st.integers(0, 5))
def test_merged_updates_do_what_single_ones_do(stored, updates, cut):
    want = stored
    for update in updates:
        want = merged(want, update)
    got = copy.deepcopy(stored)
    for part in (updates[:cut], updates[cut:]):
        total = {}
        for update in part:
            merge_into(total, copy.deepcopy(update))
        merge_into(got, read_update(json_text(total, marked=True)))
    assert json.loads(json_text(got)) == want


def as_values(rows) -> Counter:
    return Counter((r.doc_id, json.dumps(json.loads(r.source), sort_keys=True), r.n_updates) for r in rows)


def plain_versions(writes: list) -> list:
    """(seq, doc_id, version_no, at, valid_to, doc) of writes (doc_id, seq, at, doc)."""
    records = defaultdict(list)
    for doc_id, seq, at, doc in sorted(writes, key=lambda w: w[1]):
        records[(seq,) if doc_id is None else doc_id].append((doc_id, seq, at, doc))
    out = []
    for rows in records.values():
        starts = [r for k, r in enumerate(rows) if k == 0 or rows[k - 1][3] != r[3]]
        ends = [r[2] for r in starts[1:]] + [None]
        out += [(seq, doc_id, n, at, end, doc) for n, ((doc_id, seq, at, doc), end) in enumerate(zip(starts, ends), 1)]
    return sorted(out, key=lambda v: v[0])


def test_no_documents_settle_nothing(spark):
    assert check_types(spark.createDataFrame([], "seq bigint, doc string")).count() == 0


def counting(spark):
    """A function that returns texts as they are, and the counter of its calls."""
    calls = spark.sparkContext.accumulator(0)

    def passed(text):
        calls.add(1)
        return text

    return F.udf(passed, "string"), calls


def test_type_checks_encode_each_document_once(spark):
    passed, calls = counting(spark)
    docs = spark.createDataFrame([(k, '{"a":%s}' % (k % 3 or '"x"')) for k in range(20)], "seq bigint, doc string")
    got = check_types(docs.select("seq", passed("doc").alias("doc"))).collect()
    assert {r.seq for r in got if r.clashes} == {k for k in range(20) if k % 3} and calls.value == 20
