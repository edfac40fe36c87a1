"""Load jobs: bulk loads, replace loads, file exports and table generations.

Jobs that need a target write below a fresh folder of the shared checkpoint
root (:mod:`docloom.workdir`). Bulk loads here use the file spool transport,
so a run needs no server: every request body lands in a file, and the index
content is what replaying those requests leaves (:func:`replay`). Pointing the
same jobs at a cluster means passing ``transport="http"`` and ``nodes``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.functions.documents import to_documents, utc_instant
from docloom.operators.keyed import last_write_per_id, latest_per_key
from docloom.operators.readback import compare, floor_to_millis, status_counts, typed_documents
from docloom.plans.purchases import DOCUMENT_COLUMNS, purchase_documents, purchase_records
from docloom.plans.tables import ORDER_COLUMNS, orders_documents
from docloom.sources import inbound
from docloom.sources.bulk_files import read_bulk_files, read_spool, replay, write_bulk_files
from docloom.sources.generations import current_generation, ensure_database, generation_properties, keyed_load, publish
from docloom.sources.parquet import read_table
from docloom.sources.search_sink import generation_for, load
from docloom.workdir import run_folder

log = logging.getLogger("docloom.loads")

ALIAS = "purchases"
LIVE_INDEX = "purchases_20251231-230000"
LIVE_PUBLISHED_AT = dt.datetime(2025, 12, 31, 23, 0, tzinfo=dt.timezone.utc)
DEFAULT_AT = dt.datetime(2026, 1, 1, 0, 0, tzinfo=dt.timezone.utc)


def spooled_load(df: DataFrame, index: str, id: str | None, folder: str, **options) -> tuple[DataFrame, dict]:
    """Loads ``df`` through the spool transport; returns the index content and the load report."""
    report = load(df, index=index, id=id, transport="spool", spool_codec="gzip", spool_path=folder, **options)
    content = replay(read_spool(df.sparkSession, folder, index))
    return content, report


def insert_load(spark: SparkSession, root: str) -> DataFrame:
    """Insert-mode load of every purchase record keyed by ``record_id``; the index content after it."""
    rows = purchase_records(spark, root).select(*DOCUMENT_COLUMNS)
    content, report = spooled_load(rows, ALIAS, "record_id", run_folder(spark, "insert_load"))
    log.info("insert_load sent %d rows", report["rows_sent"])
    # a keyed document's id is the decimal text of its record_id
    record_id = F.when(~F.col("generated"), F.col("doc_id").cast("bigint"))
    return content.select("doc_id", record_id.alias("record_id"), "source")


def insert_load_without_id(spark: SparkSession, root: str) -> DataFrame:
    """Insert-mode load without id column: every row becomes its own document."""
    rows = purchase_records(spark, root).select(*DOCUMENT_COLUMNS)
    content, _ = spooled_load(rows, ALIAS, None, run_folder(spark, "insert_load_without_id"))
    return content.select("doc_id", "source")


def replace_plan(catalog: DataFrame, alias: str, generation: str) -> DataFrame:
    """Indices the alias names before the move, with their catalog document counts.

    Raises when a real index carries the alias name or the generation exists.
    """
    clashes = catalog.filter((F.col("index_name") == alias) | (F.col("index_name") == generation)).select(
        "index_name"
    )
    found = [r.index_name for r in clashes.distinct().limit(2).collect()]
    if alias in found:
        raise RuntimeError(f"a real index is named {alias!r}; replace needs it to be an alias")
    if generation in found:
        raise RuntimeError(f"generation {generation!r} already exists; it would replace the live index")
    return (
        catalog.filter(F.col("alias") == alias)
        .groupBy("index_name")
        .agg(F.max("doc_count").alias("doc_count"))
    )


def replace_load(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Full refresh into a new generation behind alias ``purchases``; old generations are deleted.

    The catalog is the server state before the load. Returns one row per index
    the alias named before (``deleted``) or after (``live``).
    """
    generation = generation_for(ALIAS, at)
    catalog = read_table(spark, root, "index_catalog")
    old = replace_plan(catalog, ALIAS, generation)
    rows = purchase_records(spark, root).select(*DOCUMENT_COLUMNS)
    if rows.isEmpty():
        raise RuntimeError("refusing to replace the live index with an empty load")
    content, _ = spooled_load(rows, generation, "record_id", run_folder(spark, "replace_load"))
    live = content.agg(F.count(F.lit(1)).cast("bigint").alias("doc_count")).select(
        F.lit(generation).alias("index_name"), F.lit("live").alias("state"), "doc_count"
    )
    deleted = old.select("index_name", F.lit("deleted").alias("state"), F.col("doc_count").cast("bigint"))
    return live.unionByName(deleted)


def _export_docs(spark: SparkSession, root: str) -> DataFrame:
    return purchase_documents(spark, root, keep=("row_seq",))


def bulk_file_export(spark: SparkSession, root: str) -> DataFrame:
    """Bulk requests of an insert load written as NDJSON files (one per request), read back."""
    folder = run_folder(spark, "bulk_file_export")
    report = write_bulk_files(_export_docs(spark, root), folder, None, ["row_seq"])
    log.info("bulk export: %d rows in %d files", report["rows"], report["files"])
    return read_bulk_files(spark, folder).select("file", "action", "doc")


def lineitem_export_without_ids(spark: SparkSession, root: str) -> DataFrame:
    """Line items as NDJSON bulk files without ids (the table has no unique key), read back.

    Requests are cut within the scan's partitions, so a hot order key moves nothing.
    """
    folder = run_folder(spark, "lineitem_export")
    lines = read_table(spark, root, "lineitem")
    write_bulk_files(to_documents(lines), folder, None, [])
    return read_bulk_files(spark, folder).select("file", "action", "doc")


ORDER_FIELDS = {
    "o_orderkey": "long",
    "o_custkey": "long",
    "o_orderstatus": "string",
    "o_totalprice": "double",
    "o_orderdate": "time",
    "o_orderpriority": "string",
}


def orders_export_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export orders as bulk files, read them back, and reconcile with the table by order key."""
    folder = run_folder(spark, "orders_export")
    write_bulk_files(orders_documents(spark, root), folder, F.pmod("o_orderkey", F.lit(8)), ["o_orderkey"])
    pairs = read_bulk_files(spark, folder)
    back = replay(pairs).filter(~F.col("generated"))
    loaded = typed_documents(back, "source", ORDER_FIELDS, keep=["doc_id"])
    orders = read_table(spark, root, "orders")
    # the zone-less order date is read as UTC wall time, independent of the session zone
    expected = orders.select(
        F.col("o_orderkey").cast("string").alias("doc_id"),
        *[floor_to_millis(utc_instant(F.col(c))).alias(c) if c == "o_orderdate" else F.col(c) for c in ORDER_COLUMNS],
    )
    return status_counts(compare(expected, loaded, "doc_id", list(ORDER_FIELDS)))


def new_database(spark: SparkSession, purpose: str) -> str:
    folder = run_folder(spark, purpose)
    database = "docloom_" + folder.rsplit("/", 1)[-1][:12]
    ensure_database(spark, database, folder)
    return database


def generation_publish(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_AT) -> DataFrame:
    """Publish purchase records as generation ``purchases_yyyyMMdd_HHmmss``; read through ``purchases``."""
    database = new_database(spark, "generation_publish")
    publish(purchase_records(spark, root), ALIAS, at, database)
    return spark.table(f"{database}.{ALIAS}")


def orders_publish_two_generations(spark: SparkSession, root: str) -> DataFrame:
    """Publish finished, then open orders behind ``orders_live``; readers see only the second."""
    database = new_database(spark, "orders_publish")
    orders = read_table(spark, root, "orders")
    first = dt.datetime(2026, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
    second = dt.datetime(2026, 1, 1, 1, 0, tzinfo=dt.timezone.utc)
    publish(orders.filter(F.col("o_orderstatus") == "F"), "orders_live", first, database, generation_prefix="orders")
    publish(
        orders.filter(F.col("o_orderstatus") == "O"),
        "orders_live",
        second,
        database,
        drop_previous=True,
        generation_prefix="orders",
    )
    return spark.table(f"{database}.orders_live")


def live_documents(spark: SparkSession, root: str, index: str = LIVE_INDEX) -> DataFrame:
    """Stored documents of one index (``doc_id``, ``source``)."""
    return read_table(spark, root, "index_docs").filter(F.col("index_name") == index).select("doc_id", "source")


def reduced_documents(rows_docs: DataFrame) -> DataFrame:
    """Index actions a keyed load sends: the last document per id, plus id-less documents."""
    return last_write_per_id(rows_docs, "doc_id", ["row_seq"]).select("doc_id", F.col("doc").alias("source"))


def record_actions(rows: DataFrame) -> DataFrame:
    """Reduced index actions (``doc_id``, ``source``) of purchase records, keyed by ``record_id``."""
    docs = to_documents(rows, "record_id", DOCUMENT_COLUMNS, keep=["row_seq"]).select("row_seq", "doc_id", "doc")
    return reduced_documents(docs)


def arrived_between(rows: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Records with ``since < ingested_at <= until``; consecutive windows never share a row."""
    return rows.filter((F.col("ingested_at") > F.lit(since)) & (F.col("ingested_at") <= F.lit(until)))


def _keyed_table_load(spark: SparkSession, root: str, new_rows: DataFrame, purpose: str) -> DataFrame:
    database = new_database(spark, purpose)
    publish(live_documents(spark, root), ALIAS, LIVE_PUBLISHED_AT, database)
    existing = spark.table(f"{database}.{ALIAS}")
    keyed_load(existing, record_actions(new_rows), ALIAS, DEFAULT_AT, database, drop_previous=False)
    return spark.table(f"{database}.{ALIAS}")


def keyed_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Apply every purchase record to the live documents as keyed index actions; publish the result."""
    return _keyed_table_load(spark, root, purchase_records(spark, root), "keyed_table_load")


# Watermarks of the incremental load: rows with W1 < ingested_at <= W2.
INCREMENT_FROM = dt.datetime(2025, 7, 1, 0, 0, tzinfo=dt.timezone.utc)
INCREMENT_TO = dt.datetime(2025, 12, 31, 23, 0, tzinfo=dt.timezone.utc)
WATERMARK = "docloom.watermark"


def load_increment(spark: SparkSession, rows: DataFrame, first: DataFrame, database: str, since: dt.datetime, until: dt.datetime) -> str:
    """Applies the records that arrived in ``(since, until]`` to what the last run left in ``database``.

    The first run starts from the documents ``first``. A later run takes the stored
    watermark as its start when that is later than ``since``, so no record is applied
    twice. Each generation carries its watermark as a table property and is published
    in one step: the watermark moves exactly when the load succeeds. Returns the
    published name.
    """
    full_name = f"{database}.{ALIAS}"
    if current_generation(spark, ALIAS, database):
        stored = spark.table(full_name)
        mark = generation_properties(spark, ALIAS, database)[WATERMARK]
        since = max(since, dt.datetime.fromisoformat(mark))
    else:
        stored = first.select("doc_id", "source", F.lit(False).alias("from_input"), F.lit(None).cast("bigint").alias("row_seq"))
    if since >= until:
        return full_name
    docs = to_documents(arrived_between(rows, since, until), "record_id", DOCUMENT_COLUMNS, keep=["row_seq"])
    new = docs.select("doc_id", F.col("doc").alias("source"), F.lit(True).alias("from_input"), "row_seq")
    # one reduction over both: stored documents without a row number lose against any record
    result = last_write_per_id(stored.unionByName(new), "doc_id", [F.coalesce("row_seq", F.lit(-1 << 62))])
    publish(result, ALIAS, until, database, allow_empty=True, properties={WATERMARK: until.isoformat()})
    return full_name


def incremental_keyed_load(
    spark: SparkSession, root: str, since: dt.datetime = INCREMENT_FROM, until: dt.datetime = INCREMENT_TO
) -> DataFrame:
    """The live documents after a first keyed load of the records that arrived in ``(since, until]``."""
    database = new_database(spark, "incremental_keyed_load")
    name = load_increment(spark, purchase_records(spark, root), live_documents(spark, root), database, since, until)
    return spark.table(name).select("doc_id", "source", "from_input")


def keyed_requests(docs: DataFrame) -> DataFrame:
    """What a restartable keyed load sends: the last row per id (``row_seq`` order) and id-less rows."""
    reduced = latest_per_key(docs, "record_id", ["row_seq"])
    return reduced.unionByName(docs.filter(F.col("record_id").isNull())).drop("row_seq")


def keyed_reload(docs: DataFrame, index: str, folder: str) -> tuple[DataFrame, dict]:
    """A keyed load that can be rerun after stopping part-way and ends as if it ran once.

    Repeated ids are reduced to their last row before sending, so every
    request carries one final document per id and resending any of them
    changes nothing. Rows without id are sent too, but the server gives them new
    ids each time: the report counts them as ``unsafe_without_id``, since a
    restart may store them twice.
    """
    without_id = docs.filter(F.col("record_id").isNull()).count()
    if without_id:
        log.warning("%d rows without id: a restart may store them twice", without_id)
    content, report = spooled_load(keyed_requests(docs), index, "record_id", folder)
    report["unsafe_without_id"] = without_id
    return content.filter(~F.col("generated")).select("doc_id", "source"), report


def csv_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Inbound CSV files loaded keyed by id; bad lines go to a quarantine table.

    The parsed lines feed the quarantine table, the counts and the load, so
    they are persisted for the job (memory, then disk) and released after it.
    """
    folder = run_folder(spark, "csv_file_load")
    parsed = inbound.parse_csv(read_table(spark, root, "record_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inbound.quarantine(parsed).write.parquet(f"{folder}/quarantine")
        counts = line_counts(parsed)
        rows = inbound.typed_rows(parsed)
        last = last_write_per_id(rows, "id", ["file_name", "line_no"]).select(*inbound.CSV_COLUMNS)
        content, report = spooled_load(last, "purchases_inbound", "id", f"{folder}/index")
    finally:
        parsed.unpersist()
    log.info("csv load: %d lines read, %d rows sent, %d quarantined, %d documents after the last write per id",
             counts["read"], counts["valid"], counts["quarantined"], report["rows_sent"])
    return content.select(F.when(~F.col("generated"), F.col("doc_id")).alias("doc_id"), "source")


def jsonl_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Inbound JSON-lines files loaded keyed by id with null fill on; bad lines quarantined."""
    folder = run_folder(spark, "jsonl_file_load")
    parsed = inbound.parse_jsonl(read_table(spark, root, "record_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inbound.quarantine(parsed).write.parquet(f"{folder}/quarantine")
        counts = line_counts(parsed)
        rows = inbound.typed_rows(parsed)
        last = last_write_per_id(rows, "id", ["file_name", "line_no"]).select(*inbound.CSV_COLUMNS)
        content, report = spooled_load(
            last, "purchases_inbound", "id", f"{folder}/index", fill_null_for_empty_column="true"
        )
    finally:
        parsed.unpersist()
    log.info("json-lines load: %d lines read, %d valid, %d quarantined, %d documents sent",
             counts["read"], counts["valid"], counts["quarantined"], report["rows_sent"])
    return content.select("doc_id", "source")


def line_counts(parsed: DataFrame) -> dict:
    """Lines read, valid and quarantined, in one aggregation."""
    row = parsed.agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("quarantined"),
    ).first()
    return row.asDict()


# Reference SQL (DuckDB): readers of the published name see exactly the input rows.
GENERATION_PUBLISH_SQL = "SELECT * FROM purchase_records"

# Reference SQL (DuckDB): after the second publish readers see only the open orders.
ORDERS_PUBLISH_TWO_GENERATIONS_SQL = "SELECT * FROM orders WHERE o_orderstatus = 'O'"

# Reference SQL (DuckDB): a correct export reads back every order unchanged.
ORDERS_EXPORT_ROUNDTRIP_SQL = "SELECT 'same' AS status, CAST(count(*) AS BIGINT) AS n FROM orders"
