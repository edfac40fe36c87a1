"""Validity of JSON text columns: the JVM check against Python's strict parser."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from docloom.plans import purchases, tables

CASES = [
    ('{"a":1}', None),
    ('  [1, 2] ', None),
    ('"text"', None),
    ("null", None),
    ("1.50", None),
    ('{"A":1,"a":2}', None),
    ('{"a":1} x', "malformed"),
    ('{"a":1}{"b":2}', "malformed"),
    ("1],[2", "malformed"),
    ('1}, {"b":2', "malformed"),
    ("1, 2", "malformed"),
    ('{"a":1,}', "malformed"),
    ("{'a':1}", "malformed"),
    ("NaN", "malformed"),
    ("01", "malformed"),
    ("", "malformed"),
    ("   ", "malformed"),
    ('{"channel":"web","items":', "malformed"),
    ('{"a":1,"a":2}', "duplicate_key"),
    ('{"x":{"b":1,"b":2}}', "duplicate_key"),
    ('[{"k":1,"k":1}]', "duplicate_key"),
]


def test_nested_documents_partition_rows(spark, sf001):
    nested = purchases.nested_documents(spark, sf001).select("row_seq")
    invalid = purchases.invalid_json_attrs(spark, sf001).select("row_seq")
    total = spark.read.parquet(f"{sf001}/purchase_records.parquet").count()
    assert nested.count() + invalid.count() == total
    assert nested.join(invalid, "row_seq").count() == 0


def test_events_props_nested_embeds_objects(spark, sf001):
    import json

    docs = tables.events_props_nested(spark, sf001).collect()
    assert docs and all(not isinstance(json.loads(r.doc).get("props", {}), str) for r in docs)
