"""Jobs over the purchase records to load: encoding, batching and load planning.

``purchase_records`` holds the rows to load in arrival order (``row_seq``);
``record_id`` is the document id column. Every job reads the whole table and
takes a root folder holding ``<table>.parquet`` datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions.documents import action_line, document, id_text, timestamp_text, to_documents
from docloom.functions.json_text import (
    TOO_LARGE,
    embedded_json,
    json_in_array,
    json_problem_rows,
    json_text_is_valid,
    json_text_problem,
)
from docloom.operators.batching import assign_batches, assign_count_batches, bulk_bodies
from docloom.sources.parquet import read_table

# The typed purchase document: its keys, in order.
DOCUMENT_COLUMNS = ["record_id", "account", "time", "purchase", "flg", "score", "comment"]
NESTED_COLUMNS = ["attrs", "tags", "ship_to"]
SHARDS = 16
OVERSIZE_LIMIT = 16384


def purchase_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchase_records")


def purchase_documents(spark: SparkSession, root: str, keep=("row_seq",), **options) -> DataFrame:
    """``keep`` columns, ``doc_id``, ``action``, ``doc``, ``doc_bytes`` of every purchase record."""
    rows = purchase_records(spark, root)
    return to_documents(rows, id_column="record_id", columns=DOCUMENT_COLUMNS, keep=list(keep), **options)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each record as its JSON document, document id and UTF-8 size."""
    return purchase_documents(spark, root).select("row_seq", "doc_id", "doc", "doc_bytes")


def encode_documents_fill_null(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`encode_documents` with null fill on: every key present, nulls written as null."""
    return purchase_documents(spark, root, fill_null=True).select("row_seq", "doc", "doc_bytes")


def encode_documents_zone(spark: SparkSession, root: str, time_zone: str = "Asia/Tokyo") -> DataFrame:
    """Documents with timestamps written as local time of a job time zone, with its offset."""
    rows = purchase_records(spark, root)
    return rows.select(
        "row_seq",
        timestamp_text(F.col("time"), time_zone).alias("time_text"),
        timestamp_text(F.col("purchase"), time_zone).alias("purchase_text"),
        document(rows, DOCUMENT_COLUMNS, time_zone=time_zone).alias("doc"),
    )


def document_actions(spark: SparkSession, root: str) -> DataFrame:
    """The bulk action line of each record, with or without ``_id``."""
    rows = purchase_records(spark, root)
    return rows.select(
        "row_seq",
        action_line(id_text(F.col("record_id"))).alias("action"),
        F.col("record_id").isNotNull().alias("has_id"),
    )


def encode_nested(rows: DataFrame) -> DataFrame:
    """``rows`` with ``doc``: ``attrs`` embedded as JSON, ``tags`` as an array, ``ship_to`` as an object; null if ``attrs`` cannot be embedded."""
    parsed = rows.withColumn("_attrs", json_in_array(F.col("attrs"))).withColumn("_ok", json_text_is_valid(F.col("attrs"), F.col("_attrs")))
    doc = document(parsed, DOCUMENT_COLUMNS + NESTED_COLUMNS, values={"attrs": embedded_json(F.when(F.col("_ok"), F.col("_attrs")))})
    # valid text beyond the limits of the JVM's parser goes in as it is
    large = json_text_problem(F.when(~F.col("_ok"), F.col("attrs"))) == TOO_LARGE
    spliced = F.concat(F.substring(doc, F.lit(1), F.length(doc) - 1), F.when(F.length(doc) > 2, ",").otherwise(""), F.lit('"attrs":'), F.translate("attrs", "\n\r", "  "), F.lit("}"))
    return parsed.withColumn("doc", F.when(F.coalesce("_ok", F.lit(True)), doc).when(large, spliced)).drop("_attrs", "_ok")


def nested_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with ``attrs`` embedded as JSON, ``tags`` as an array, ``ship_to`` as an object.

    Records whose ``attrs`` is not embeddable are left out; :func:`invalid_json_attrs` lists them.
    """
    return encode_nested(purchase_records(spark, root)).where("doc is not null").select("row_seq", "doc")


def invalid_json_attrs(spark: SparkSession, root: str) -> DataFrame:
    """Records whose ``attrs`` text is malformed JSON or repeats an object key."""
    rows = purchase_records(spark, root).select("row_seq", "attrs")
    return json_problem_rows(rows, "attrs").select("row_seq", "attrs", "reason")


def oversized_documents(spark: SparkSession, root: str, limit: int = OVERSIZE_LIMIT) -> DataFrame:
    """Documents over a byte limit, which a load sends whole in a request of their own size."""
    docs = purchase_documents(spark, root)
    return docs.filter(F.col("doc_bytes") > limit).select(
        "row_seq", "doc_id", "doc_bytes", F.length("doc").cast("bigint").alias("doc_chars")
    )


def _shard() -> F.Column:
    return F.pmod(F.col("row_seq"), F.lit(SHARDS))


# Rows per ranking bucket when batching by count, as a power of two: row_seq
# values are distinct, so a bucket holds at most 2**20 rows of a shard.
RANK_BUCKET_BITS = 20


def batch_by_count(spark: SparkSession, root: str, max_docs: int = 1000) -> DataFrame:
    """Batch number of every record: shards of ``row_seq mod 16``, ``max_docs`` per batch.

    ``row_seq`` is unique, so shards are ranked in parallel buckets of ``row_seq``
    rather than one task per shard.
    """
    rows = purchase_records(spark, root).select("row_seq")
    batches = assign_count_batches(rows, _shard(), ["row_seq"], max_docs, bucket_bits=RANK_BUCKET_BITS)
    return batches.select("row_seq", "shard", "batch_no")


def batch_by_bytes(spark: SparkSession, root: str, max_docs: int = 1000, max_bytes: int = 65536) -> DataFrame:
    """Batch number of every record when batches close at ``max_docs`` documents or ``max_bytes``."""
    docs = purchase_documents(spark, root)
    return assign_batches(docs, _shard(), ["row_seq"], ["row_seq"], max_docs, max_bytes)


def batch_by_bytes_default(spark: SparkSession, root: str) -> DataFrame:
    """:func:`batch_by_bytes` with the loader's default byte limit, 5242880."""
    return batch_by_bytes(spark, root, 1000, 5242880)


def purchase_bulk_bodies(spark: SparkSession, root: str, max_docs: int = 1000, max_bytes: int = 65536) -> DataFrame:
    """Every bulk request of the records: counts, sizes and the MD5 of its NDJSON body."""
    docs = purchase_documents(spark, root)
    bodies = bulk_bodies(docs, _shard(), ["row_seq"], max_docs, max_bytes)
    return bodies.select("shard", "batch_no", "n_docs", "doc_bytes", "body_bytes", "body_md5")


def load_report(spark: SparkSession, root: str, max_docs: int = 1000, max_bytes: int = 5242880) -> DataFrame:
    """Rows a load sends per shard and in total (null shard), split by id presence, and its requests."""
    docs = purchase_documents(spark, root).withColumn("has_id", F.col("doc_id").isNotNull())
    rows = assign_batches(docs, _shard(), ["row_seq"], ["has_id"], max_docs, max_bytes, with_size=True)
    per_batch = rows.groupBy("shard", "batch_no").agg(
        F.count(F.lit(1)).alias("rows_sent"),
        F.count(F.when(F.col("has_id"), 1)).alias("with_id"),
        F.sum("doc_bytes").alias("doc_bytes"),
    )
    report = per_batch.rollup("shard").agg(
        F.sum("rows_sent").cast("bigint").alias("rows_sent"),
        F.sum("with_id").cast("bigint").alias("with_id"),
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sum("doc_bytes").cast("bigint").alias("doc_bytes"),
    )
    return report.select(
        "shard",
        "rows_sent",
        "with_id",
        (F.col("rows_sent") - F.col("with_id")).alias("without_id"),
        "requests",
        "doc_bytes",
    )


def document_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Size profile of the documents of a load, to choose the byte limit of requests."""
    docs = purchase_documents(spark, root)
    stats = docs.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum("doc_bytes").cast("bigint").alias("total_bytes"),
        F.percentile_approx("doc_bytes", [0.5, 0.9, 0.99], 10000).alias("_q"),
        F.max("doc_bytes").cast("bigint").alias("max_bytes"),
    )
    return stats.select(
        "n",
        "total_bytes",
        (F.col("total_bytes") / F.col("n")).cast("double").alias("mean_bytes"),
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
        "max_bytes",
    )


# Reference SQL (DuckDB) for the count batches: rank within shard, divided by the limit.
BATCH_BY_COUNT_SQL = """
SELECT row_seq,
       CAST(row_seq % 16 AS INTEGER) AS shard,
       CAST((row_number() OVER (PARTITION BY row_seq % 16 ORDER BY row_seq) - 1) // 1000 AS BIGINT) AS batch_no
FROM purchase_records
"""

# Reference SQL (DuckDB) for the action lines: the index action with the decimal id, or an empty one.
DOCUMENT_ACTIONS_SQL = """
SELECT row_seq,
       CASE WHEN record_id IS NULL THEN '{"index":{}}'
            ELSE '{"index":{"_id":"' || CAST(record_id AS VARCHAR) || '"}}' END AS action,
       record_id IS NOT NULL AS has_id
FROM purchase_records
"""
