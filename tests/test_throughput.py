"""Throughput by request size against a plain count."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq

from docloom.plans import replies


def test_throughput_by_size(spark, sf001):
    rows = pq.read_table(f"{sf001}/bulk_replies.parquet").to_pylist()
    sizes = {(r["load_id"], r["request_no"]): r["body_bytes"] for r in pq.read_table(f"{sf001}/bulk_requests.parquet").to_pylist()}
    took = defaultdict(dict)
    for r in rows:
        attempts = took[r["load_id"], r["request_no"]]
        attempts[r["attempt"]] = max(r["took_ms"], attempts.get(r["attempt"], 0))
    accepted = defaultdict(int)
    for r in replies.bulk_item_outcomes(spark, sf001).where("outcome = 'accepted'").collect():
        accepted[r.load_id, r.request_no] += 1
    want = defaultdict(lambda: [0, 0, 0])
    for request, attempts in took.items():
        size = sizes.get(request)
        own = want[request[0], 1 << (size.bit_length() - 1) if size else None]
        own[0] += 1
        own[1] += accepted[request]
        own[2] += sum(attempts.values())
    got = replies.load_throughput_by_size(spark, sf001).collect()
    assert {(r.load_id, r.size_from): [r.requests, r.accepted, r.server_ms] for r in got} == want
    assert all(r.items_per_s == r.accepted * 1000 / r.server_ms for r in got if r.server_ms)
