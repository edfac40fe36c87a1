"""Table generations behind a stable name, and keyed loads into them.

A full refresh writes a new table ``<name>_yyyyMMdd_HHmmss`` (publish time in
UTC), then points the stable name, a view, at it in one catalog operation, so
a reader sees either the old or the new generation and never a mix. The view
records the current generation in a table property. Dropping the previous
generation is optional, since a running reader may still use it.

A keyed load (:func:`keyed_load`) applies index actions to the current
generation: the last row per id replaces a stored document whole, rows without
id are added, other documents are kept. Spark does not overwrite a table it is
reading, so the result is written as a new generation and published.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docloom.operators.keyed import apply_index_actions

log = logging.getLogger("docloom.generations")

GENERATION_PROPERTY = "docloom.generation"


class PublishError(RuntimeError):
    pass


def generation_table(name: str, at: dt.datetime) -> str:
    return f"{name}_{at.astimezone(dt.timezone.utc):%Y%m%d_%H%M%S}"


def _qualified(database: str | None, name: str) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def current_generation(spark: SparkSession, name: str, database: str | None = None) -> str | None:
    """The generation the stable name points at, or None when it does not exist."""
    full = f"{database}.{name}" if database else name
    if not spark.catalog.tableExists(full):
        return None
    return generation_properties(spark, name, database).get(GENERATION_PROPERTY)


def generation_properties(spark: SparkSession, name: str, database: str | None = None) -> dict[str, str]:
    """What was stored with the published name, its generation included."""
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {_qualified(database, name)}").collect()}


def publish(
    df: DataFrame,
    name: str,
    at: dt.datetime | None = None,
    database: str | None = None,
    drop_previous: bool = False,
    allow_empty: bool = False,
    generation_prefix: str | None = None,
    properties: dict[str, str] | None = None,
) -> str:
    """Writes ``df`` as a new generation and points ``name`` at it; returns the generation.

    Fails, leaving the current generation visible, when ``name`` is a plain
    table, when the generation already exists, or when ``df`` is empty (unless
    ``allow_empty``). Generations are named after ``generation_prefix``
    (the stable name by default). ``properties`` become visible with the generation.
    """
    spark = df.sparkSession
    at = at or dt.datetime.now(dt.timezone.utc)
    generation = generation_table(generation_prefix or name, at)
    full_name = f"{database}.{name}" if database else name
    if spark.catalog.tableExists(full_name) and spark.catalog.getTable(full_name).tableType != "VIEW":
        raise PublishError(f"{full_name} is a plain table, not a published name")
    full_gen = f"{database}.{generation}" if database else generation
    if spark.catalog.tableExists(full_gen):
        raise PublishError(f"generation {full_gen} already exists")
    if not allow_empty and df.isEmpty():
        raise PublishError("refusing to publish an empty generation")
    previous = current_generation(spark, name, database)
    df.write.mode("errorifexists").saveAsTable(_qualified(database, generation))
    stored = ", ".join(f"'{k}' = '{v}'" for k, v in {GENERATION_PROPERTY: generation, **(properties or {})}.items())
    spark.sql(
        f"CREATE OR REPLACE VIEW {_qualified(database, name)} "
        f"TBLPROPERTIES ({stored}) "
        f"AS SELECT * FROM {_qualified(database, generation)}"
    )
    log.info("%s now reads %s (was %s)", full_name, generation, previous)
    if drop_previous and previous and previous != generation:
        spark.sql(f"DROP TABLE IF EXISTS {_qualified(database, previous)}")
    return generation


def keyed_load(
    existing: DataFrame,
    incoming: DataFrame,
    name: str,
    at: dt.datetime | None = None,
    database: str | None = None,
    drop_previous: bool = False,
) -> tuple[str, dict]:
    """Applies reduced index actions (``doc_id``, ``source``) to stored documents and publishes.

    Returns the new generation and counts of replaced, added and kept documents.
    """
    counts = Observation("docloom_keyed_load")
    result = apply_index_actions(existing, incoming).observe(
        counts,
        F.count_if(~F.col("from_input")).alias("kept"),
        F.count_if(F.col("replaced")).alias("replaced"),
        F.count_if(F.col("from_input") & ~F.col("replaced")).alias("added"),
    )
    generation = publish(result.drop("replaced"), name, at, database, drop_previous, allow_empty=True)
    report = dict(counts.get)
    log.info("keyed load into %s: %s", generation, report)
    return generation, report


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
