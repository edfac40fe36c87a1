"""Streaming jobs: continuous keyed loads, exports, progress counts and reply outcomes.

Each job consumes its table as a stream to the end (``availableNow``), with
its checkpoint and output below a fresh folder of the shared checkpoint root,
and returns the resulting content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docloom.plans.purchases import DOCUMENT_COLUMNS
from docloom.sources.bulk_files import read_spool, replay
from docloom.streaming import loads as S
from docloom.workdir import run_folder


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of ``root`` as a stream: its files are the stream's input."""
    # a stream takes a plain path for a folder; a pattern also matches a table in a single file
    return S.read_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]")


def streaming_keyed_load(spark: SparkSession, root: str) -> DataFrame:
    """Purchase records loaded continuously keyed by record id; the content after the last batch."""
    folder = run_folder(spark, "streaming_keyed_load")
    stream = _stream(spark, root, "purchase_records")
    target = {"transport": "spool", "spool_codec": "gzip", "spool_path": f"{folder}/index"}
    S.keyed_stream_load(stream, "purchases", f"{folder}/checkpoint", "record_id", "row_seq", DOCUMENT_COLUMNS, **target)
    return replay(read_spool(spark, f"{folder}/index", "purchases")).select("doc_id", "source")


def streaming_bulk_export(spark: SparkSession, root: str) -> DataFrame:
    """Arriving purchase records written once each as NDJSON bulk files; the files read back."""
    folder = run_folder(spark, "streaming_bulk_export")
    stream = _stream(spark, root, "purchase_records")
    S.bulk_export_stream(stream, f"{folder}/files", f"{folder}/checkpoint", "record_id", "row_seq", DOCUMENT_COLUMNS)
    return S.bulk_export_content(spark, f"{folder}/files")


def streaming_item_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per-load accepted, retried and rejected item counts, kept up to date from streamed replies."""
    folder = run_folder(spark, "streaming_item_outcomes")
    stream = _stream(spark, root, "bulk_replies")
    S.item_outcome_stream(stream, f"{folder}/requests", f"{folder}/checkpoint")
    return S.item_outcome_content(spark, f"{folder}/requests")


def ingest_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rows to load per hour of arrival, with those without id and a running total."""
    folder = run_folder(spark, "ingest_rate_by_hour")
    stream = _stream(spark, root, "purchase_records")
    S.ingest_rate_stream(stream, f"{folder}/hours", f"{folder}/checkpoint", "ingested_at", "record_id")
    return S.ingest_rate_content(spark, f"{folder}/hours").select("window_start", "rows", "without_id", "cumulative")
