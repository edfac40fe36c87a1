"""Loads of general tables: orders, events, documents, pages, customers, vectors.

Each job turns a table into the documents and bulk requests a load would send.
Zone-less timestamps (``timestamp_ntz``) are written as UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions.documents import action_line, document, id_text, to_documents, utc_instant, utf8_length
from docloom.functions.json_text import embedded_json, json_in_array, json_problem_rows, json_text_is_valid
from docloom.operators.batching import bulk_bodies
from docloom.operators.keyed import latest_per_key
from docloom.sources.parquet import read_table

ORDER_COLUMNS = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"]
EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LINE_COLUMNS = ["l_linenumber", "l_partkey", "l_quantity", "l_extendedprice", "l_discount", "l_shipdate"]


def orders_documents(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "orders")
    return to_documents(orders, "o_orderkey", ORDER_COLUMNS, keep=["o_orderkey"])


def orders_bulk_requests(spark: SparkSession, root: str) -> DataFrame:
    """Bulk requests loading orders keyed by order key: 8 shards, 1000 documents each."""
    docs = orders_documents(spark, root)
    bodies = bulk_bodies(docs, F.pmod("o_orderkey", F.lit(8)), ["o_orderkey"], 1000, 5242880)
    return bodies.select("shard", "batch_no", "n_docs", "doc_bytes", "body_md5")


def events_documents(spark: SparkSession, root: str) -> DataFrame:
    events = read_table(spark, root, "events")
    return to_documents(events, None, EVENT_COLUMNS, keep=["event_id", "ts", "user_id"])


def events_byte_batches(spark: SparkSession, root: str) -> DataFrame:
    """Events in 40 shards without ids, batches closed at 25 documents or 3100 bytes."""
    docs = events_documents(spark, root)
    bodies = bulk_bodies(docs, F.pmod("event_id", F.lit(40)), ["event_id", "ts", "doc"], 25, 3100)
    return bodies.select("shard", "batch_no", "n_docs", "doc_bytes", "body_md5")


def events_latest_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Keyed load by user: the latest event per user (by time, id, then text), id-less rows kept."""
    docs = events_documents(spark, root).select("user_id", "ts", "event_id", "doc")
    keyed = latest_per_key(docs, "user_id", ["ts", "event_id", "doc"])
    rows = keyed.unionByName(docs.filter(F.col("user_id").isNull()))
    return rows.select(id_text(F.col("user_id")).alias("doc_id"), "doc")


def events_props_nested(spark: SparkSession, root: str) -> DataFrame:
    """Events with ``props`` embedded as a nested value; rows with invalid JSON are left out."""
    events = read_table(spark, root, "events").withColumn("_props", json_in_array(F.col("props")))
    valid = events.filter(F.coalesce(json_text_is_valid(F.col("props"), F.col("_props")), F.lit(True)))
    nested = {"props": embedded_json(F.col("_props"))}
    return valid.select("event_id", document(valid, EVENT_COLUMNS, values=nested).alias("doc"))


def events_invalid_props(spark: SparkSession, root: str) -> DataFrame:
    """Events whose ``props`` cannot be embedded, with the reason."""
    events = read_table(spark, root, "events").select("event_id", "props")
    return json_problem_rows(events, "props").select("event_id", "props", "reason")


def documents_size_batches(spark: SparkSession, root: str) -> DataFrame:
    """Uneven text documents in 4 shards, batches closed at 1000 documents or 262144 UTF-8 bytes."""
    table = read_table(spark, root, "documents")
    docs = to_documents(table.withColumn("key", F.col("doc_id")), "doc_id", DOCUMENT_COLUMNS, keep=["key"])
    bodies = bulk_bodies(docs, F.pmod("key", F.lit(4)), ["key"], 1000, 262144)
    return bodies.select("shard", "batch_no", "n_docs", "doc_bytes", "max_doc_bytes")


def pages_bulk_requests(spark: SparkSession, root: str) -> DataFrame:
    """Raw web pages keyed by page id in 4 shards; batches close at 1000 pages or 1 MiB."""
    pages = read_table(spark, root, "pages")
    docs = to_documents(pages, "page_id", ["page_id", "url", "html"], keep=["page_id"])
    bodies = bulk_bodies(docs, F.pmod("page_id", F.lit(4)), ["page_id"], 1000, 1048576)
    return bodies.select("shard", "batch_no", "n_docs", "doc_bytes", "max_doc_bytes", "body_md5")


def documents_with_labels(spark: SparkSession, root: str) -> DataFrame:
    """Text documents with their quality labels; unlabeled documents lack the label keys."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", "quality", "toxic")
    # labels grow with the documents: sort-merge, never a broadcast
    joined = docs.join(labels.hint("merge"), "doc_id", "left")
    return joined.select(
        id_text(F.col("doc_id")).alias("doc_id"),
        document(joined, [*DOCUMENT_COLUMNS, "quality", "toxic"]).alias("doc"),
    )


def embeddings_documents(spark: SparkSession, root: str) -> DataFrame:
    """Vector rows as documents whose embedding is a JSON array of numbers."""
    vectors = read_table(spark, root, "embeddings")
    return vectors.select(
        id_text(F.col("vec_id")).alias("doc_id"), document(vectors, ["vec_id", "embedding", "label"]).alias("doc")
    )


def customer_search_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per customer with its nation and region names, keyed by customer key.

    Nation and region are dimension tables of fixed size (25 and 5 rows in the
    benchmark schema), so the planner broadcasts them and the customer side is
    never shuffled.
    """
    customers = read_table(spark, root, "customer")
    nations = read_table(spark, root, "nation").select("n_nationkey", F.col("n_name").alias("nation"), "n_regionkey")
    regions = read_table(spark, root, "region").select("r_regionkey", F.col("r_name").alias("region"))
    named = nations.join(regions, nations.n_regionkey == regions.r_regionkey, "left")
    joined = customers.join(named, customers.c_nationkey == named.n_nationkey, "left")
    cols = ["c_custkey", "c_name", "c_mktsegment", "c_acctbal", "nation", "region"]
    return joined.select(id_text(F.col("c_custkey")).alias("doc_id"), document(joined, cols).alias("doc"))


def orders_nested_lines(spark: SparkSession, root: str) -> DataFrame:
    """One document per order holding its line items as a nested array.

    Line items are encoded as JSON objects first, grouped per order (one
    shuffle of the line items on the order key), sorted by line number and
    text, and joined to the orders on the same key. An order's array grows with
    its own line count only.
    """
    orders = read_table(spark, root, "orders")
    lines = read_table(spark, root, "lineitem")
    line_values = [utc_instant(F.col(c)).alias(c) if c == "l_shipdate" else F.col(c) for c in LINE_COLUMNS]
    encoded = lines.select(
        "l_orderkey",
        F.col("l_linenumber").alias("_n"),
        F.to_json(F.struct(*line_values), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSZ", "timeZone": "UTC"}).alias(
            "_text"
        ),
    )
    per_order = encoded.groupBy("l_orderkey").agg(
        F.array_sort(F.collect_list(F.struct("_n", "_text"))).alias("_lines")
    )
    # both sides grow with the data: sort-merge on the order key, never a broadcast
    joined = orders.join(per_order.hint("merge"), orders.o_orderkey == per_order.l_orderkey, "left")
    line_texts = F.coalesce(F.transform("_lines", lambda x: x["_text"]), F.array().cast("array<string>"))
    order_doc = document(joined, ORDER_COLUMNS)
    # the order document with one more key, lines, holding the already-encoded objects
    doc = F.concat(
        F.expr("substring(_order_doc, 1, length(_order_doc) - 1)"),
        F.when(F.col("_order_doc") == "{}", F.lit("")).otherwise(F.lit(",")),
        F.lit('"lines":['),
        F.array_join(F.col("_line_texts"), ","),
        F.lit("]}"),
    )
    staged = joined.select(
        "o_orderkey", order_doc.alias("_order_doc"), line_texts.alias("_line_texts")
    )
    return staged.select(
        id_text(F.col("o_orderkey")).alias("doc_id"),
        doc.alias("doc"),
        utf8_length(doc).alias("doc_bytes"),
        F.size("_line_texts").cast("int").alias("n_lines"),
    )


def orders_nested_requests(spark: SparkSession, root: str) -> DataFrame:
    """Bulk requests for the orders-with-lines documents: 8 shards, 1000 documents or 5 MiB each."""
    docs = orders_nested_lines(spark, root).select(
        F.col("doc_id").cast("bigint").alias("o_orderkey"),
        action_line(F.col("doc_id")).alias("action"),
        "doc",
        "doc_bytes",
    )
    bodies = bulk_bodies(docs, F.pmod("o_orderkey", F.lit(8)), ["o_orderkey"], 1000, 5242880)
    return bodies.select("shard", "batch_no", "n_docs", "doc_bytes", "max_doc_bytes", "body_md5")
