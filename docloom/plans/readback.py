"""Read-back jobs: what the live index holds compared with the purchase records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions import typed_json as tj
from docloom.operators.keyed import latest_per_key
from docloom.operators.readback import PURCHASE_FIELDS, compare, floor_to_millis, status_counts, typed_documents
from docloom.sources.parquet import read_table

LIVE_INDEX = "purchases_20251231-230000"

READBACK_FIELDS = {
    **PURCHASE_FIELDS,
    "attrs": "json",
    "tags": "strings",
    "ship_to": "object:city,postcode",
}


def index_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents, each once: an index holds one document per id."""
    return read_table(spark, root, "index_docs")


def readback_typed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents turned back into typed purchase rows."""
    docs = index_documents(spark, root)
    return typed_documents(docs, "source", READBACK_FIELDS, keep=["index_name", "doc_id"])


def expected_rows(spark: SparkSession, root: str) -> DataFrame:
    """What the index should hold: the last record per id, as typed fields."""
    rows = read_table(spark, root, "purchase_records").select("row_seq", *PURCHASE_FIELDS)
    last = latest_per_key(rows, "record_id", ["row_seq"])
    return last.select(
        F.col("record_id").cast("string").alias("doc_id"),
        "record_id",
        "account",
        floor_to_millis(F.col("time")).alias("time"),
        floor_to_millis(F.col("purchase")).alias("purchase"),
        "flg",
        "score",
        "comment",
    )


def live_documents(spark: SparkSession, root: str, index: str) -> DataFrame:
    """The documents of ``index``; ``_keyed`` tells those loaded with an id."""
    docs = index_documents(spark, root).filter(F.col("index_name") == index)
    v = F.try_parse_json(F.col("source"))
    return docs.withColumn("_keyed", tj.field(v, "record_id").isNotNull())


def readback_reconciliation(spark: SparkSession, root: str, index: str = LIVE_INDEX) -> DataFrame:
    """Every id classified as same, changed (with the fields), missing or extra."""
    loaded = typed_documents(
        live_documents(spark, root, index).filter("_keyed"), "source", PURCHASE_FIELDS, keep=["doc_id"]
    )
    return compare(expected_rows(spark, root), loaded, "doc_id", list(PURCHASE_FIELDS))


def reconciliation_summary(spark: SparkSession, root: str, index: str = LIVE_INDEX) -> DataFrame:
    """Counts per status, plus unkeyed documents and input rows without id."""
    counts = status_counts(readback_reconciliation(spark, root, index))
    unkeyed = (
        live_documents(spark, root, index)
        .filter(~F.col("_keyed"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select(F.lit("unkeyed").alias("status"), "n")
    )
    no_id = (
        read_table(spark, root, "purchase_records")
        .filter(F.col("record_id").isNull())
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select(F.lit("no_id_rows").alias("status"), "n")
    )
    return counts.unionByName(unkeyed).unionByName(no_id).filter(F.col("n") > 0)


def changed_field_counts(spark: SparkSession, root: str, index: str = LIVE_INDEX) -> DataFrame:
    """How often each field differs among changed documents."""
    changed = readback_reconciliation(spark, root, index).filter(F.col("status") == "changed")
    return (
        changed.select(F.explode("changed_fields").alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_docs"))
    )


# Reference SQL (DuckDB): counts of distinct read-back documents per index (copies removed).
INDEX_DOC_COUNTS_SQL = """
SELECT index_name, CAST(count(DISTINCT doc_id) AS BIGINT) AS n FROM index_docs GROUP BY index_name
"""
