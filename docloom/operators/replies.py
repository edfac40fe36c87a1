"""Outcomes of bulk requests, read from the server's replies.

A bulk request may be attempted several times: refused attempts (429, 5xx, or
a 400 for the whole request) carry one row without item; a processed attempt
(HTTP 200) carries one row per item. The processed attempt of a request is its
greatest attempt with status 200, and only its items count. Replies can be
logged twice; every function here removes such copies first.

Items are grouped by request before any per-load aggregation, so the largest
group is one request (bounded by ``bulk_actions``), and per-load counts are
partial aggregations. Items are joined to their request's summary with a
sort-merge join: both sides grow with the replies, so neither is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST = ["load_id", "request_no"]
RETRY_LIMIT = 7


def distinct_replies(replies: DataFrame) -> DataFrame:
    """Copies of a reply row share (load, request, attempt, item); keep one."""
    return replies.dropDuplicates(["load_id", "request_no", "attempt", "item_pos"])


def request_summary(replies: DataFrame) -> DataFrame:
    """Per request: distinct attempts and the processed attempt (null when none was processed)."""
    attempts = replies.select(*REQUEST, "attempt", "http_status").dropDuplicates([*REQUEST, "attempt"])
    return attempts.groupBy(*REQUEST).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(F.when(F.col("http_status") == 200, F.col("attempt"))).alias("processed_attempt"),
    )


def outcome(item_status) -> F.Column:
    return (
        F.when(item_status.isin(200, 201), F.lit("accepted"))
        .when(item_status == 429, F.lit("retry"))
        .otherwise(F.lit("rejected"))
    )


def item_outcomes(replies: DataFrame) -> DataFrame:
    """One row per item of a processed attempt, with its outcome and the request's attempt count."""
    rows = distinct_replies(replies)
    summary = request_summary(rows)
    items = rows.filter((F.col("http_status") == 200) & F.col("item_pos").isNotNull())
    joined = items.join(summary.hint("merge"), REQUEST).filter(F.col("attempt") == F.col("processed_attempt"))
    return joined.select(
        "load_id",
        "request_no",
        "item_pos",
        "doc_id",
        "item_status",
        outcome(F.col("item_status")).alias("outcome"),
        "attempts",
        "replied_at",
        "error_type",
        "error_reason",
    )


def unprocessed_requests(replies: DataFrame) -> DataFrame:
    """Requests with no processed attempt, with the status and error of their last attempt."""
    rows = distinct_replies(replies)
    summary = request_summary(rows).filter(F.col("processed_attempt").isNull()).select(*REQUEST)
    last = rows.join(summary.hint("merge"), REQUEST).groupBy(*REQUEST).agg(
        F.max_by(F.struct("http_status", "error_type", "error_reason"), "attempt").alias("_a")
    )
    return last.select(*REQUEST, F.col("_a.http_status").alias("status"), "_a.error_type", "_a.error_reason")


def resend_list(replies: DataFrame) -> DataFrame:
    """Items refused for overload, and whole requests whose last attempt was 429 or 5xx."""
    items = item_outcomes(replies).filter(F.col("outcome") == "retry")
    requests = unprocessed_requests(replies).filter((F.col("status") == 429) | (F.col("status") >= 500))
    return items.select(*REQUEST, "item_pos", "doc_id", F.lit("item").alias("scope")).unionByName(
        requests.select(
            *REQUEST,
            F.lit(None).cast("int").alias("item_pos"),
            F.lit(None).cast("string").alias("doc_id"),
            F.lit("request").alias("scope"),
        )
    )


def rejected_list(replies: DataFrame) -> DataFrame:
    """Items rejected for good and requests refused with a 4xx other than 429."""
    items = item_outcomes(replies).filter(F.col("outcome") == "rejected")
    requests = unprocessed_requests(replies).filter(
        (F.col("status") >= 400) & (F.col("status") < 500) & (F.col("status") != 429)
    )
    return items.select(
        *REQUEST,
        "item_pos",
        "doc_id",
        F.col("item_status").alias("status"),
        "error_type",
        "error_reason",
        F.lit("item").alias("scope"),
    ).unionByName(
        requests.select(
            *REQUEST,
            F.lit(None).cast("int").alias("item_pos"),
            F.lit(None).cast("string").alias("doc_id"),
            "status",
            "error_type",
            "error_reason",
            F.lit("request").alias("scope"),
        )
    )


def outcome_counts(items: DataFrame) -> DataFrame:
    """Per load: items and accepted, retry, rejected counts."""
    return items.groupBy("load_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.count(F.when(F.col("outcome") == "accepted", 1)).cast("bigint").alias("accepted"),
        F.count(F.when(F.col("outcome") == "retry", 1)).cast("bigint").alias("retry"),
        F.count(F.when(F.col("outcome") == "rejected", 1)).cast("bigint").alias("rejected"),
    )


def retry_stats(replies: DataFrame, retry_limit: int = RETRY_LIMIT) -> DataFrame:
    """Per load: requests, attempts, retried requests, most attempts, requests past the limit."""
    summary = request_summary(distinct_replies(replies))
    return summary.groupBy("load_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.count(F.when(F.col("attempts") > 1, 1)).cast("bigint").alias("retried"),
        F.max("attempts").cast("int").alias("max_attempts"),
        F.count(F.when(F.col("attempts") > retry_limit + 1, 1)).cast("bigint").alias("over_limit"),
    )


def attempt_latencies(replies: DataFrame) -> DataFrame:
    """One ``took_ms`` per distinct attempt."""
    return replies.select(*REQUEST, "attempt", "took_ms").dropDuplicates([*REQUEST, "attempt"])
