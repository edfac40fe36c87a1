"""Jobs over inbound CSV and JSON-lines files, given as a table of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docloom.sources import inbound
from docloom.sources.parquet import read_table


def record_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "record_lines")


def csv_typed_rows(spark: SparkSession, root: str) -> DataFrame:
    """CSV lines that fit the typed purchase schema, as typed rows."""
    return inbound.typed_rows(inbound.parse_csv(record_lines(spark, root)))


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """CSV data lines that do not fit the typed schema, with the reason."""
    return inbound.quarantine(inbound.parse_csv(record_lines(spark, root)))


def jsonl_typed_rows(spark: SparkSession, root: str) -> DataFrame:
    """JSON lines that are one object of the string-date purchase schema, as rows."""
    return inbound.typed_rows(inbound.parse_jsonl(record_lines(spark, root)))


def jsonl_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty JSON lines that are not one valid object of the schema, with the reason."""
    return inbound.quarantine(inbound.parse_jsonl(record_lines(spark, root)))


def repeated_file_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Files delivered more than once: most copies of a line and distinct line numbers."""
    return inbound.repeated_files(record_lines(spark, root))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines per file and kind of fault, beside the file's data lines."""
    lines = record_lines(spark, root)
    return inbound.fault_counts(inbound.parse_csv(lines)).unionByName(inbound.fault_counts(inbound.parse_jsonl(lines)))


# Reference SQL (DuckDB): files whose (file, line) pairs repeat.
REPEATED_FILE_DELIVERIES_SQL = """
WITH c AS (SELECT file_name, line_no, count(*) AS n FROM record_lines GROUP BY file_name, line_no)
SELECT file_name, CAST(max(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS lines
FROM c GROUP BY file_name HAVING max(n) > 1
"""

