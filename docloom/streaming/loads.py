"""Continuous loads with Structured Streaming.

Every job reads its table as a file stream (any number of micro-batches, with
a checkpoint so a restart resumes where the last committed batch ended):

* :func:`keyed_stream_load` sends every row to a search index, keyed by id; a
  batch counts as done when the index has accepted all of it.
* :func:`bulk_export_stream` writes every row's bulk pair exactly once.
* :func:`ingest_rate_stream` keeps hourly arrival counts in streaming state.
* :func:`item_outcome_stream` keeps, per bulk request, the outcome counts of
  its latest processed attempt in streaming state.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docloom.functions.documents import to_documents
from docloom.operators.replies import outcome
from docloom.sources.bulk_files import pairs_of, whole_files, write_bulk_files
from docloom.sources.search_sink import load_stream
from docloom.streaming.micro_batches import attempt_folder, latest_attempts

log = logging.getLogger("docloom.streaming")


def read_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Parquet files as a stream with their schema; ``path`` is a file, a folder of files, or a pattern of either."""
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def keyed_stream_load(stream: DataFrame, index: str, checkpoint: str, id_column: str, order_column: str, columns: Sequence[str], **options) -> list[int]:
    """Loads the stream to the end of its input; returns the rows sent in each micro-batch of this run.

    Rows go out as they come, with ``order_column`` as their version: the index keeps the
    latest row of an id even if an older one arrives after it. ``options`` say where to
    (:func:`docloom.sources.search_sink.load_stream`).
    """
    query = load_stream(stream.select(order_column, *columns), index, checkpoint, order_column, id_column, **options)
    query.awaitTermination()
    sent = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    log.info("rows sent per micro-batch: %s", sent)
    return sent


def bulk_export_stream(
    stream: DataFrame, target: str, checkpoint: str, id_column: str | None, order_column: str,
    columns: Sequence[str], shards: int = 16,
) -> None:
    """Writes every arriving row's bulk pair once, one folder of request files per micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = to_documents(batch, id_column, columns, keep=[order_column])
        folder = attempt_folder(target, batch_id)
        report = write_bulk_files(docs, folder, F.pmod(F.xxhash64(order_column), F.lit(shards)), [order_column])
        log.info("micro-batch %d: %d pairs written in %d files", batch_id, report["rows"], report["files"])

    _run(stream, handle, checkpoint)


def bulk_export_content(spark: SparkSession, target: str) -> DataFrame:
    # attempts are told apart by whole files, before these are split into pairs
    return pairs_of(latest_attempts(whole_files(spark, target), "file")).select("file", "action", "doc")


def ingest_rate_stream(stream: DataFrame, target: str, checkpoint: str, time_column: str, id_column: str) -> None:
    """Hourly arrival counts kept in streaming state; each batch writes the windows it updated."""
    counts = stream.groupBy(F.window(time_column, "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(id_column).isNull(), 1)).alias("without_id")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows", "without_id")\
            .write.parquet(attempt_folder(target, batch_id))

    _run(counts, handle, checkpoint, "update")


def ingest_rate_content(spark: SparkSession, target: str) -> DataFrame:
    """Latest count per window, with the running total through the window's end.

    The running total orders the hourly windows in one partition; their number
    is bounded by the time span covered (8,760 per year), not by the rows.
    """
    rows = latest_attempts(spark.read.parquet(target).withColumn("_path", F.col("_metadata.file_path")), "_path")
    latest = rows.groupBy("window_start").agg(
        F.max_by(F.struct("rows", "without_id"), "batch_id").alias("c")
    ).select("window_start", F.col("c.rows").cast("bigint").alias("rows"), F.col("c.without_id").cast("bigint").alias("without_id"))
    running = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return latest.withColumn("cumulative", F.sum("rows").over(running).cast("bigint"))


def item_outcome_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Per bulk request: the items of its latest processed attempt, kept in streaming state.

    State per request is bounded by its attempts times its items; copies of a
    reply row collapse in the set.
    """
    items = F.when((F.col("http_status") == 200) & F.col("item_pos").isNotNull(), F.struct("attempt", "item_pos", "item_status"))
    per_request = stream.groupBy("load_id", "request_no").agg(
        F.max(F.when(F.col("http_status") == 200, F.col("attempt"))).alias("processed"),
        F.collect_set(items).alias("items"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = F.filter("items", lambda x: x["attempt"] == F.col("processed"))
        counted = batch.select(
            "load_id",
            "request_no",
            F.size(F.filter(current, lambda x: outcome(x["item_status"]) == "accepted")).alias("accepted"),
            F.size(F.filter(current, lambda x: outcome(x["item_status"]) == "retry")).alias("retry"),
            F.size(F.filter(current, lambda x: outcome(x["item_status"]) == "rejected")).alias("rejected"),
            F.col("processed").isNotNull().alias("processed"),
        )
        counted.write.parquet(attempt_folder(target, batch_id))

    _run(per_request, handle, checkpoint, "update")


def item_outcome_content(spark: SparkSession, target: str) -> DataFrame:
    """Per load with processed items: accepted, retry and rejected counts."""
    rows = latest_attempts(spark.read.parquet(target).withColumn("_path", F.col("_metadata.file_path")), "_path")
    latest = rows.groupBy("load_id", "request_no").agg(
        F.max_by(F.struct("accepted", "retry", "rejected", "processed"), "batch_id").alias("c")
    ).filter("c.processed")
    return latest.groupBy("load_id").agg(
        F.sum("c.accepted").cast("bigint").alias("accepted"),
        F.sum("c.retry").cast("bigint").alias("retry"),
        F.sum("c.rejected").cast("bigint").alias("rejected"),
    )
