"""Read-back of stored documents and reconciliation with the input."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq

from docloom.plans import readback

FIELDS = ["record_id", "account", "time", "purchase", "flg", "score", "comment"]


def _parse_time(text):
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z") if isinstance(text, str) else None


def _value(field, v):
    if field in ("time", "purchase"):
        return _parse_time(v)
    if field == "score":
        if isinstance(v, str):
            return float(v) if v in ("NaN", "Infinity", "-Infinity") else None
        return float(v) if isinstance(v, int | float) and not isinstance(v, bool) else None
    if field in ("record_id", "account"):
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if field == "flg":
        return v if isinstance(v, bool) else None
    return v if isinstance(v, str) else None


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_reconciliation_against_python(spark, sf001):
    rows = pq.read_table(f"{sf001}/purchase_records.parquet").to_pylist()
    expected = {}
    for r in rows:
        if r["record_id"] is not None and (r["record_id"] not in expected or r["row_seq"] > expected[r["record_id"]]["row_seq"]):
            expected[r["record_id"]] = r
    stored = {}
    for d in pq.read_table(f"{sf001}/index_docs.parquet").to_pylist():
        if d["index_name"] == readback.LIVE_INDEX:
            src = json.loads(d["source"])
            if "record_id" in src:
                stored[d["doc_id"]] = src
    want = {}
    for rid, r in expected.items():
        key = str(rid)
        if key not in stored:
            want[key] = ("missing", [])
            continue
        diffs = []
        for f in FIELDS:
            a = r[f]
            if isinstance(a, dt.datetime):
                a = a.replace(microsecond=a.microsecond // 1000 * 1000)
            if not _same(a, _value(f, stored[key].get(f))):
                diffs.append(f)
        want[key] = ("changed", sorted(diffs)) if diffs else ("same", [])
    for key in stored:
        want.setdefault(key, ("extra", []))
    got = {r.doc_id: (r.status, list(r.changed_fields)) for r in readback.readback_reconciliation(spark, sf001).collect()}
    assert got == want


def test_typed_rows_shape(spark, sf001):
    out = readback.readback_typed_rows(spark, sf001)
    assert [f.name for f in out.schema.fields][:4] == ["index_name", "doc_id", "record_id", "account"]
    n_docs = spark.read.parquet(f"{sf001}/index_docs.parquet").dropDuplicates(["index_name", "doc_id"]).count()
    assert out.count() == n_docs


def test_typed_reading_rules(spark):
    from docloom.operators.readback import PURCHASE_FIELDS, typed_documents

    docs = spark.createDataFrame(
        [
            ("1", '{"record_id":1,"account":"7","time":"2015-01-28T04:23:49.000+0900","flg":"true","score":"NaN","comment":5}'),
            ("2", '{"record_id":2,"score":"Infinity","comment":"x","flg":false,"unknown":1}'),
            ("3", '{"record_id":3.5,"score":"abc","time":"2015-01-27 19:23:49"}'),
        ],
        "doc_id string, source string",
    )
    rows = {r.doc_id: r for r in typed_documents(docs, "source", PURCHASE_FIELDS, keep=["doc_id"]).collect()}
    one, two, three = rows["1"], rows["2"], rows["3"]
    assert one.record_id == 1 and one.account is None and one.flg is None and one.comment is None
    assert math.isnan(one.score)
    seconds = spark.createDataFrame([(one.time,)], "t timestamp").selectExpr("unix_seconds(t)").first()[0]
    assert seconds == 1422386629
    assert two.score == float("inf") and two.flg is False and two.comment == "x" and two.time is None
    assert three.record_id is None and three.score is None and three.time is None


def test_inner_values_of_the_wrong_type_are_null(spark):
    from docloom.operators.readback import typed_documents

    sources = ['{"tags":["a",null],"ship_to":{"city":"x","postcode":5}}', '{"tags":[1],"ship_to":"x"}', '{"tags":"a","ship_to":{}}', "{}"]
    docs = spark.createDataFrame([(s,) for s in sources], "source string")
    rows = typed_documents(docs, "source", {k: readback.READBACK_FIELDS[k] for k in ("tags", "ship_to")}).collect()
    assert [r.tags for r in rows] == [["a", None], None, None, None]
    assert [r.ship_to and tuple(r.ship_to) for r in rows] == [("x", None), None, (None, None), None]
