"""Jobs over load telemetry: server replies to bulk requests and task reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.operators import replies as R
from docloom.sources.parquet import read_table
from docloom.workdir import run_folder

log = logging.getLogger("docloom.loads")


def bulk_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bulk_replies")


def bulk_item_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Final outcome of every item of a processed attempt: accepted, retry or rejected."""
    items = R.item_outcomes(bulk_replies(spark, root))
    return items.select("load_id", "request_no", "item_pos", "doc_id", "item_status", "outcome", "attempts")


def resend_items(spark: SparkSession, root: str) -> DataFrame:
    """What a load must send again: overloaded items and requests never processed."""
    return R.resend_list(bulk_replies(spark, root))


class RejectedItems(RuntimeError):
    """A load had items rejected for good; they are in the Parquet table ``path``."""

    def __init__(self, count: int, path: str):
        super().__init__(f"{count} items or requests were rejected for good; see {path}")
        self.path = path


def settle_replies(replies: DataFrame, path: str) -> None:
    """Ends loads by their server replies: what was rejected for good is written to ``path``, and then the loads fail."""
    spark = replies.sparkSession
    R.rejected_list(replies).write.parquet(path)
    if count := spark.read.parquet(path).count():
        raise RejectedItems(count, path)


def rejected_items_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Items and requests the server rejected for good, with its error type and reason, from the quarantine table."""
    path = run_folder(spark, "rejected_items")
    try:
        settle_replies(bulk_replies(spark, root), path)
    except RejectedItems as failure:
        log.error("%s", failure)
    return spark.read.parquet(path)


def task_report_total(spark: SparkSession, root: str) -> DataFrame:
    """Rows sent per load from task reports: the last attempt per task, reports without count skipped."""
    reports = read_table(spark, root, "task_reports").dropDuplicates(["load_id", "task_index", "attempt"])
    last = reports.groupBy("load_id", "task_index").agg(F.max_by("inserted", "attempt").alias("inserted"))
    return last.groupBy("load_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("tasks"),
        F.sum("inserted").cast("bigint").alias("rows_inserted"),
        F.count(F.when(F.col("inserted").isNull(), 1)).cast("bigint").alias("skipped"),
    )


def load_throughput_by_size(spark: SparkSession, root: str) -> DataFrame:
    """Accepted items per second of server time by request size (powers of two), per load."""
    replies = bulk_replies(spark, root)
    request = ["load_id", "request_no"]
    attempts = replies.groupBy(*request, "attempt").agg(F.max("took_ms").alias("took_ms"))
    served = attempts.groupBy(*request).agg(F.sum("took_ms").alias("server_ms"))
    accepted = R.item_outcomes(replies).where("outcome = 'accepted'").groupBy(*request).agg(F.count(F.lit(1)).alias("accepted"))
    sizes = read_table(spark, root, "bulk_requests").groupBy(*request).agg(F.max("body_bytes").alias("body_bytes"))
    # the highest bit of the size, as its binary text is as long as that bit is high
    size_from = F.when(F.col("body_bytes") >= 1, F.expr("shiftleft(1L, length(bin(body_bytes)) - 1)"))
    joined = served.join(accepted, request, "left").join(sizes, request, "left").withColumn("size_from", size_from)
    totals = joined.groupBy("load_id", "size_from").agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("accepted"), F.lit(0)).alias("accepted"), F.sum("server_ms").alias("server_ms")
    )
    return totals.withColumn("items_per_s", F.when(F.col("server_ms") > 0, F.col("accepted") * 1000 / F.col("server_ms")))


def load_acceptance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per load run: sent, accepted and reported counts, and whether it may be published."""
    runs = read_table(spark, root, "load_runs").select("load_id")
    replies = bulk_replies(spark, root)
    summary = R.request_summary(R.distinct_replies(replies)).groupBy("load_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count(F.when(F.col("processed_attempt").isNull(), 1)).cast("bigint").alias("failed_requests"),
    )
    counts = R.outcome_counts(R.item_outcomes(replies))
    reported = task_report_total(spark, root).select("load_id", F.col("rows_inserted").alias("reported_inserted"))
    joined = runs.join(summary, "load_id", "left").join(counts, "load_id", "left").join(reported, "load_id", "left")
    zero = F.lit(0).cast("bigint")
    out = joined.select(
        "load_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["requests", "items", "accepted", "retry", "rejected"]],
        F.coalesce(F.col("failed_requests"), zero).alias("failed_requests"),
        "reported_inserted",
    )
    complete = (F.col("requests") > 0) & (F.col("retry") == 0) & (F.col("rejected") == 0) & (
        F.col("failed_requests") == 0
    )
    return out.withColumn("complete", complete)


def request_retry_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per load: requests, attempts, retried requests, and requests past the 7-retry limit."""
    return R.retry_stats(bulk_replies(spark, root))


def error_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Server errors by target index and error type across loads."""
    replies = R.distinct_replies(bulk_replies(spark, root)).filter(F.col("error_type").isNotNull())
    runs = read_table(spark, root, "load_runs").select("load_id", "index_name")
    joined = replies.join(runs, "load_id", "left")
    return joined.groupBy("index_name", "error_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.countDistinct("load_id").cast("bigint").alias("n_loads")
    )


def accepted_items_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Accepted items per load in one-minute windows of reply time (UTC-aligned)."""
    items = R.item_outcomes(bulk_replies(spark, root)).filter(F.col("outcome") == "accepted")
    return items.groupBy("load_id", F.window("replied_at", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("accepted")
    ).select("load_id", F.col("w.start").alias("window_start"), "accepted")


def request_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and tail server time per load, with the exact maximum."""
    attempts = R.attempt_latencies(bulk_replies(spark, root))
    stats = attempts.groupBy("load_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("took_ms", [0.5, 0.95, 0.99], 10000).alias("_q"),
        F.max("took_ms").cast("bigint").alias("max_ms"),
    )
    return stats.select(
        "load_id",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p95_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
        "max_ms",
    )


# Reference SQL (DuckDB): last attempt per task, summed per load.
TASK_REPORT_TOTAL_SQL = """
WITH r AS (SELECT DISTINCT load_id, task_index, attempt, inserted FROM task_reports),
last AS (SELECT load_id, task_index, inserted FROM r
         QUALIFY row_number() OVER (PARTITION BY load_id, task_index ORDER BY attempt DESC) = 1)
SELECT load_id, CAST(count(*) AS BIGINT) AS tasks, CAST(sum(inserted) AS BIGINT) AS rows_inserted,
       CAST(count(*) FILTER (WHERE inserted IS NULL) AS BIGINT) AS skipped
FROM last GROUP BY load_id
"""

# Reference SQL (DuckDB): attempts per request, then per load.
REQUEST_RETRY_STATS_SQL = """
WITH a AS (SELECT DISTINCT load_id, request_no, attempt FROM bulk_replies),
r AS (SELECT load_id, request_no, count(*) AS n FROM a GROUP BY load_id, request_no)
SELECT load_id, CAST(count(*) AS BIGINT) AS requests, CAST(sum(n) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS retried, CAST(max(n) AS INTEGER) AS max_attempts,
       CAST(count(*) FILTER (WHERE n > 8) AS BIGINT) AS over_limit
FROM r GROUP BY load_id
"""

# Reference SQL (DuckDB): items of the greatest attempt with status 200 per request.
BULK_ITEM_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT ON (load_id, request_no, attempt, item_pos) * FROM bulk_replies),
req AS (SELECT load_id, request_no, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
               max(attempt) FILTER (WHERE http_status = 200) AS processed
        FROM d GROUP BY load_id, request_no)
SELECT d.load_id, d.request_no, d.item_pos, d.doc_id, d.item_status,
       CASE WHEN d.item_status IN (200, 201) THEN 'accepted' WHEN d.item_status = 429 THEN 'retry'
            ELSE 'rejected' END AS outcome,
       req.attempts
FROM d JOIN req ON d.load_id = req.load_id AND d.request_no = req.request_no AND d.attempt = req.processed
WHERE d.http_status = 200 AND d.item_pos IS NOT NULL
"""

# Reference SQL (DuckDB): error rows joined to their load's index.
ERROR_TYPE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (load_id, request_no, attempt, item_pos) * FROM bulk_replies)
SELECT l.index_name, d.error_type, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT d.load_id) AS BIGINT) AS n_loads
FROM d LEFT JOIN load_runs l ON d.load_id = l.load_id
WHERE d.error_type IS NOT NULL
GROUP BY l.index_name, d.error_type
"""

# Reference SQL (DuckDB) shared by the reply checks: copies removed, and per
# request its processed attempt (greatest with status 200) and last attempt.
_REPLY_BASE = """
WITH d AS (SELECT DISTINCT ON (load_id, request_no, attempt, item_pos) * FROM bulk_replies),
req AS (SELECT load_id, request_no, count(DISTINCT attempt) AS attempts,
               max(attempt) FILTER (WHERE http_status = 200) AS processed, max(attempt) AS last_attempt
        FROM d GROUP BY load_id, request_no),
items AS (SELECT d.*, CASE WHEN d.item_status IN (200, 201) THEN 'accepted' WHEN d.item_status = 429 THEN 'retry'
                      ELSE 'rejected' END AS outcome
          FROM d JOIN req ON d.load_id = req.load_id AND d.request_no = req.request_no AND d.attempt = req.processed
          WHERE d.http_status = 200 AND d.item_pos IS NOT NULL),
unprocessed AS (SELECT d.* FROM d JOIN req ON d.load_id = req.load_id AND d.request_no = req.request_no
                                         AND d.attempt = req.last_attempt
                WHERE req.processed IS NULL)
"""

# Reference SQL (DuckDB): overloaded items, and requests whose last attempt was refused with 429 or 5xx.
RESEND_ITEMS_SQL = _REPLY_BASE + """
SELECT load_id, request_no, item_pos, doc_id, 'item' AS scope FROM items WHERE outcome = 'retry'
UNION ALL
SELECT DISTINCT load_id, request_no, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), 'request' FROM unprocessed
WHERE http_status = 429 OR http_status >= 500
"""

# Reference SQL (DuckDB): rejected items, and requests refused for good with a 4xx other than 429.
REJECTED_ITEMS_QUARANTINE_SQL = _REPLY_BASE + """
SELECT load_id, request_no, item_pos, doc_id, item_status AS status, error_type, error_reason, 'item' AS scope
FROM items WHERE outcome = 'rejected'
UNION ALL
SELECT load_id, request_no, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), http_status, error_type, error_reason,
       'request'
FROM unprocessed WHERE http_status >= 400 AND http_status < 500 AND http_status <> 429
"""

# Reference SQL (DuckDB): per load run, requests, outcomes and the task report total.
LOAD_ACCEPTANCE_REPORT_SQL = _REPLY_BASE + """,
r AS (SELECT load_id, count(*) AS requests, count(*) FILTER (WHERE processed IS NULL) AS failed FROM req GROUP BY load_id),
i AS (SELECT load_id, count(*) AS items, count(*) FILTER (WHERE outcome = 'accepted') AS accepted,
             count(*) FILTER (WHERE outcome = 'retry') AS retry, count(*) FILTER (WHERE outcome = 'rejected') AS rejected
      FROM items GROUP BY load_id),
tr AS (SELECT DISTINCT load_id, task_index, attempt, inserted FROM task_reports),
tl AS (SELECT load_id, task_index, inserted FROM tr
       QUALIFY row_number() OVER (PARTITION BY load_id, task_index ORDER BY attempt DESC) = 1),
t AS (SELECT load_id, sum(inserted) AS rows_inserted FROM tl GROUP BY load_id)
SELECT l.load_id,
       CAST(coalesce(r.requests, 0) AS BIGINT) AS requests, CAST(coalesce(i.items, 0) AS BIGINT) AS items,
       CAST(coalesce(i.accepted, 0) AS BIGINT) AS accepted, CAST(coalesce(i.retry, 0) AS BIGINT) AS retry,
       CAST(coalesce(i.rejected, 0) AS BIGINT) AS rejected, CAST(coalesce(r.failed, 0) AS BIGINT) AS failed_requests,
       CAST(t.rows_inserted AS BIGINT) AS reported_inserted,
       coalesce(r.requests, 0) > 0 AND coalesce(i.retry, 0) = 0 AND coalesce(i.rejected, 0) = 0
           AND coalesce(r.failed, 0) = 0 AS complete
FROM load_runs l LEFT JOIN r ON l.load_id = r.load_id LEFT JOIN i ON l.load_id = i.load_id
     LEFT JOIN t ON l.load_id = t.load_id
"""

# Reference SQL (DuckDB): accepted items per load and UTC minute of their reply.
ACCEPTED_ITEMS_PER_MINUTE_SQL = _REPLY_BASE + """
SELECT load_id, date_trunc('minute', replied_at) AS window_start, CAST(count(*) AS BIGINT) AS accepted
FROM items WHERE outcome = 'accepted' GROUP BY load_id, date_trunc('minute', replied_at)
"""
