"""Jobs on the content of indices: months, repair, replayed files, field types, copies."""

from __future__ import annotations

import json
import random

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from docloom.operators.readback import PURCHASE_FIELDS, compare, differing


def test_equal_digests_are_not_compared(spark):
    fields = list(PURCHASE_FIELDS)
    rows = spark.range(5000).select(F.col("id").cast("string").alias("doc_id"), *[F.when(F.col("id") % 3 == k % 3, F.col("id")).alias(f) for k, f in enumerate(fields)])
    changed = rows.where("doc_id <> '70'").withColumn("score", F.when(F.col("doc_id") == "7", F.lit(-1)).otherwise(F.col("score")))
    # a value that moves to another field leaves the same values in the row
    moved = F.col("doc_id") == "9"
    changed = changed.withColumn("account", F.when(moved, F.col("record_id")).otherwise(F.col("account"))).withColumn("record_id", F.when(~moved, F.col("record_id")))
    left = differing(rows, changed, "doc_id", fields)
    assert all(0 < side.count() < 200 for side in left)
    assert compare(*left, "doc_id", fields).where("status <> 'same'").exceptAll(compare(rows, changed, "doc_id", fields).where("status <> 'same'")).count() == 0
    assert compare(*left, "doc_id", fields).where("status <> 'same'").count() == 3


JSON = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=4),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text("ab.é", max_size=2), inner, max_size=4),
    max_leaves=20,
)


def plain_types(value, path: str | None = None) -> set:
    if isinstance(value, dict):
        own = {(path, "object")} if path is not None else set()
        return own.union(*(plain_types(v, k if path is None else f"{path}.{k}") for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(plain_types(v, path) for v in value))
    names = {bool: "boolean", int: "number", float: "number", str: "string"}
    return {(path, names[type(value)])} if value is not None else set()


def test_rejected_replies_fail_the_loads(spark, sf001, tmp_path):
    from docloom.plans import replies

    with pytest.raises(replies.RejectedItems) as failure:
        replies.settle_replies(replies.bulk_replies(spark, sf001), str(tmp_path / "rejected"))
    kept = spark.read.parquet(failure.value.path)
    assert kept.count() > 0 and kept.exceptAll(replies.rejected_items_quarantine(spark, sf001)).count() == 0
    accepted = replies.bulk_replies(spark, sf001).where("item_status in (200, 201)")
    assert replies.settle_replies(accepted, str(tmp_path / "none")) is None
