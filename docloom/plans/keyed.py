"""Keyed reductions of the purchase records: what index actions with ids leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.operators.keyed import last_write_per_id as last_write, latest_per_key, repeated_keys
from docloom.plans.purchases import purchase_documents, purchase_records
from docloom.sources.parquet import read_table


def last_write_per_id(spark: SparkSession, root: str) -> DataFrame:
    """The last document per record id by arrival order, plus every id-less row."""
    docs = purchase_documents(spark, root).select("row_seq", "doc_id", "doc")
    return last_write(docs, "doc_id", ["row_seq"])


def latest_per_account(spark: SparkSession, root: str) -> DataFrame:
    """The latest record of each account, keyed by account.

    ``max_by`` aggregates partially inside every task, so the hot account is
    reduced before the shuffle and no task receives all of its rows.
    """
    keyed = purchase_documents(spark, root, keep=("row_seq", "account")).select("row_seq", "account", "doc")
    latest = latest_per_key(keyed, "account", ["row_seq"], count_as="n_rows")
    return latest.select(
        "account",
        "row_seq",
        F.col("account").cast("string").alias("doc_id"),
        "doc",
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def repeated_id_report(spark: SparkSession, root: str) -> DataFrame:
    """Record ids on several rows, with the number of distinct documents competing for each."""
    docs = purchase_documents(spark, root, keep=("row_seq", "record_id")).select("row_seq", "record_id", "doc")
    return repeated_keys(docs, "record_id", "row_seq", "doc").select(
        "record_id", "n_rows", "n_docs", "first_seq", "last_seq", "conflicting"
    )


def approx_distinct_ids_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Distinct record ids per account after a keyed load, with the account's row count.

    Counted exactly with two aggregations: (account, id) pairs first, hashed on
    both columns so the hot account spreads over every task, then pairs per
    account, partially aggregated before the second shuffle. A HyperLogLog
    sketch was measured to be slower at the accuracy asked for (every account
    within 2%), and still missed it for some accounts.
    """
    rows = purchase_records(spark, root).filter(F.col("account").isNotNull() & F.col("record_id").isNotNull())
    pairs = rows.groupBy("account", "record_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("account").agg(
        F.count(F.lit(1)).cast("double").alias("approx_ids"),
        F.sum("_n").cast("bigint").alias("n_rows"),
    )


def late_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose stored record is older than another of theirs: a late event overwrote a newer one."""
    stored = F.max(F.struct("row_seq", "time")).alias("stored")
    newest = F.max(F.when(F.col("time").isNotNull(), F.struct("time", "row_seq"))).alias("newest")
    rows = read_table(spark, root, "purchase_records").where("record_id is not null")
    return rows.groupBy("record_id").agg(stored, newest).where("stored.time < newest.time").select(
        "record_id",
        F.col("stored.row_seq").alias("stored_seq"),
        F.col("stored.time").alias("stored_time"),
        F.col("newest.row_seq").alias("newest_seq"),
        F.col("newest.time").alias("newest_time"),
    )


# Reference SQL (DuckDB): the stored row against the latest event of its id.
LATE_OVERWRITES_SQL = """
WITH s AS (SELECT record_id, row_seq, time FROM purchase_records WHERE record_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY row_seq DESC) = 1),
n AS (SELECT record_id, row_seq, time FROM purchase_records WHERE record_id IS NOT NULL AND time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY time DESC, row_seq DESC) = 1)
SELECT s.record_id, s.row_seq AS stored_seq, s.time AS stored_time, n.row_seq AS newest_seq, n.time AS newest_time
FROM s JOIN n USING (record_id) WHERE s.time < n.time
"""
