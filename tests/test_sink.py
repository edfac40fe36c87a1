"""The bulk writer's contract, driven by a scripted transport that records every request.

No server or port is involved: replies are scripted per request path.
"""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docloom.operators.catalog import name_problem


class ScriptedTransport:
    def __init__(self, replies=None, version="8.11.0", aliases=None, indices=(), snapshots=()):
        self.replies = {k: list(v) for k, v in (replies or {}).items()}
        self.version = version
        self.aliases = aliases or {}
        self.indices = set(indices)
        self.snapshots = list(snapshots)
        self.log = []

    def request(self, method, path, body=None, content_type="application/json"):
        self.log.append((method, path, body))
        key = (method, path)
        if key in self.replies and self.replies[key]:
            status, payload = self.replies[key].pop(0)
            return status, json.dumps(payload).encode() if not isinstance(payload, bytes) else payload
        if key == ("GET", "/"):
            return 200, json.dumps({"version": {"number": self.version}}).encode()
        if method == "POST" and path.endswith("/_bulk"):
            n = body.count(b"\n") // 2
            return 200, json.dumps({"errors": False, "items": [{"index": {"status": 201}}] * n}).encode()
        if method == "GET" and path.startswith("/_alias/"):
            alias = path.split("/")[-1]
            named = {i: {"aliases": {alias: {}}} for i, a in self.aliases.items() if alias in a}
            return (200, json.dumps(named).encode()) if named else (404, b"{}")
        if method == "GET" and path == "/_snapshot/_status":
            return 200, json.dumps({"snapshots": self.snapshots.pop(0) if self.snapshots else []}).encode()
        if method == "GET":
            name = path.strip("/")
            return (200, json.dumps({name: {}}).encode()) if name in self.indices else (404, b"{}")
        if method in ("PUT", "DELETE"):
            return 200, b'{"acknowledged":true}'
        if (method, path) == ("POST", "/_aliases"):
            return 200, b'{"acknowledged":true}'
        return 404, b"{}"


def _batches(n, size=10):
    actions = [json.dumps({"index": {"_id": str(i)}}, separators=(",", ":")) for i in range(n)]
    docs = [json.dumps({"record_id": i, "pad": "x" * (size - 20)}, separators=(",", ":")) for i in range(n)]
    entries = [f"{a}\n{d}\n" for a, d in zip(actions, docs)]
    return [pa.RecordBatch.from_pydict({"entry": entries, "doc_bytes": [len(d) for d in docs]})]


def _bulk_posts(t):
    return [body for method, path, body in t.log if method == "POST" and path.endswith("/_bulk")]


def test_name_rules_agree(spark):
    from docloom.operators.catalog import name_is_valid

    names = ["purchases", "a" * 255, "a" * 256, "a" * 239, "a" * 240, "é" * 127, "é" * 128, "", ".", "..", "...",
             "_x", "-x", "+x", "x_y-z+1", "Abc", "a b", "a,b", "a|b", "a#b", 'a"b', "a*b", "a?b", "a<b", "a>b",
             "a\\b", "a/b", "événements_20250301-101500", "tmp#load"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    for suffix in (0, 16):
        got = {r.n: r.ok for r in df.select("n", name_is_valid(F.col("n"), suffix).alias("ok")).collect()}
        assert got == {n: name_problem(n, suffix) is None for n in names}
