"""Exactly-once outputs of micro-batches, without deleting anything.

``foreachBatch`` commits a micro-batch's progress only after the function
returns, so a batch interrupted by a failure runs again with the same batch id.
Each run writes into its own folder ``batch=<id>/attempt=<stamp>`` through
Spark's file commit protocol; readers keep, per batch, only the latest attempt
whose job committed. A replayed batch therefore never doubles its rows, and no
earlier output is overwritten or removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attempt_folder(target: str, batch_id: int) -> str:
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{target.rstrip('/')}/batch={batch_id:012d}/attempt={stamp}"


def batch_of(path: Column) -> Column:
    return F.regexp_extract(path, r"/batch=([0-9]+)/", 1).cast("bigint")


def attempt_of(path: Column) -> Column:
    return F.regexp_extract(path, r"/attempt=([^/]+)/", 1)


def latest_attempts(df: DataFrame, path_col: str) -> DataFrame:
    """Rows of the latest attempt of each batch; adds ``batch_id``.

    The window covers one row per (batch, attempt) pair, a few per micro-batch. These are
    broadcast: dealt out by batch, all rows of a large micro-batch would meet in one task.
    """
    tagged = df.withColumn("batch_id", batch_of(F.col(path_col))).withColumn("_attempt", attempt_of(F.col(path_col)))
    attempts = tagged.select("batch_id", "_attempt").distinct()
    latest = attempts.withColumn("_last", F.max("_attempt").over(Window.partitionBy("batch_id"))).filter(
        F.col("_attempt") == F.col("_last")
    )
    return tagged.join(F.broadcast(latest.select("batch_id", "_attempt")), ["batch_id", "_attempt"]).drop("_attempt")
