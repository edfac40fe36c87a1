"""Document encoding: golden rows, escaping, time zones, null policy, and a whole-table check."""

from __future__ import annotations

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docloom.functions.documents import action_line, document, id_text, to_documents, timestamp_text
from docloom.plans import purchases
from plain_encoder import document as py_document

TYPED = "id bigint, account bigint, time timestamp, purchase timestamp, flg boolean, score double, comment string"


def test_typed_golden_row(spark):
    df = spark.createDataFrame([(1, 32864, 1422386629, 1422316800, True, 123.45, "sample")],
                               "id long, account long, t long, p long, flg boolean, score double, comment string")
    df = df.select("id", "account", F.timestamp_seconds("t").alias("time"), F.timestamp_seconds("p").alias("purchase"),
                   "flg", "score", "comment")
    doc = json.loads(to_documents(df, "id").first().doc)
    assert doc == {"id": 1, "account": 32864, "time": "2015-01-27T19:23:49.000+0000",
                   "purchase": "2015-01-27T00:00:00.000+0000", "flg": True, "score": 123.45, "comment": "sample"}


def test_string_dates_pass_through_and_null_fill(spark):
    schema = "id long, account long, time string, purchase string, flg boolean, score double, comment string"
    df = spark.createDataFrame([(1, 32864, "2015-01-27 19:23:49", "2015-01-27", True, 123.45, "sample"),
                                (2, None, None, "2015-01-27", True, 123.45, "sample")], schema)
    docs = {r.doc_id: r.doc for r in to_documents(df, "id", fill_null=True).collect()}
    assert json.loads(docs["1"])["time"] == "2015-01-27 19:23:49"
    assert docs["2"].startswith('{"id":2,"account":null,"time":null,"purchase":"2015-01-27"')
    plain = {r.doc_id: r.doc for r in to_documents(df, "id").collect()}
    assert "account" not in json.loads(plain["2"]) and "time" not in json.loads(plain["2"])


def test_zone_and_zone_less_times(spark):
    df = spark.createDataFrame([(1422386629,)], "t long").select(F.timestamp_seconds("t").alias("t"))
    assert df.select(timestamp_text(F.col("t"), "Asia/Tokyo")).first()[0] == "2015-01-28T04:23:49.000+0900"
    # a wall time inside the daylight-saving gap of the session zone
    ntz = spark.sql("select timestamp_ntz'2024-03-10 02:30:00' as t")
    assert json.loads(ntz.select(document(ntz).alias("d")).first().d)["t"] == "2024-03-10T02:30:00.000+0000"


def test_escaping_and_sizes(spark):
    text = 'q"b\\s\n\r\t\b\f\x01\x1f é😀 null'  # made-up text with every escaped character
    df = spark.createDataFrame([(text, 1e7, 1e-4, float("nan"), -0.0, 5e-324)],
                               "s string, a double, b double, c double, d double, e double")
    doc = df.select(document(df).alias("d")).first().d
    assert doc == ('{"s":"q\\"b\\\\s\\n\\r\\t\\b\\f\\u0001\\u001F é😀 null","a":1.0E7,"b":1.0E-4,'
                   '"c":"NaN","d":-0.0,"e":4.9E-324}')
    sized = spark.createDataFrame([("é😀",)], "s string").select(F.octet_length("s").alias("n")).first().n
    assert sized == 6


def test_action_lines(spark):
    df = spark.createDataFrame([(1,), (None,)], "id long")
    got = [r.a for r in df.select(action_line(id_text(F.col("id"))).alias("a")).collect()]
    assert got == ['{"index":{"_id":"1"}}', '{"index":{}}']


def test_unknown_id_column_is_refused(spark):
    with pytest.raises(ValueError):
        to_documents(spark.range(1), "missing")


def _same_number_text(a: str, b: str) -> bool:
    try:
        return float(a) == float(b) or (math.isnan(float(a)) and math.isnan(float(b)))
    except ValueError:
        return False


def _equal_docs(spark_doc: str, py_doc: str) -> bool:
    if spark_doc == py_doc:
        return True
    # Java may spell a double with more digits than the shortest form; same value is fine
    a, b = json.loads(spark_doc, parse_float=str), json.loads(py_doc, parse_float=str)
    return a.keys() == b.keys() and all(a[k] == b[k] or _same_number_text(str(a[k]), str(b[k])) for k in a)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("zone,fill", [("UTC", False), ("UTC", True), ("Asia/Tokyo", False)])
def test_whole_table_matches_plain_encoder(spark, data_dir, folder, zone, fill):
    root = f"{data_dir}/{folder}"
    rows = pq.read_table(f"{root}/purchase_records.parquet").to_pylist()
    expected = {r["row_seq"]: py_document(r, purchases.DOCUMENT_COLUMNS, zone, fill) for r in rows}
    table = purchases.purchase_records(spark, root)
    got = table.select("row_seq", document(table, purchases.DOCUMENT_COLUMNS, zone, fill).alias("doc")).collect()
    assert len(got) == len(expected)
    bad = [(r.row_seq, r.doc, expected[r.row_seq]) for r in got if not _equal_docs(r.doc, expected[r.row_seq])]
    assert not bad, bad[:3]


def test_encode_laws(spark, sf001):
    docs = purchases.encode_documents(spark, sf001)
    rows = {r["row_seq"]: r for r in pq.read_table(f"{sf001}/purchase_records.parquet").to_pylist()}
    for r in docs.collect():
        parsed = json.loads(r.doc)
        src = rows[r.row_seq]
        assert r.doc_bytes == len(r.doc.encode("utf-8"))
        assert r.doc_id == (None if src["record_id"] is None else str(src["record_id"]))
        assert set(parsed) == {c for c in purchases.DOCUMENT_COLUMNS if src[c] is not None}


def test_zone_job_texts(spark, sf001):
    out = purchases.encode_documents_zone(spark, sf001).filter(F.col("time_text").isNotNull()).limit(50).collect()
    for r in out:
        assert r.time_text.endswith("+0900") and json.loads(r.doc)["time"] == r.time_text
        parsed = dt.datetime.strptime(r.time_text, "%Y-%m-%dT%H:%M:%S.%f%z")
        assert parsed.utcoffset() == dt.timedelta(hours=9)
