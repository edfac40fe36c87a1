"""What keyed index actions leave behind, computed as aggregations.

An ``index`` action with an id replaces the whole stored document for that id;
an action without id always adds a new document. Loading rows in order
therefore leaves, per id, the last row, plus every id-less row.

The reduction is a ``groupBy`` with ``max_by``: Spark aggregates partially on
the map side, so a hot id (or a hot account) is reduced inside each task before
the shuffle and never gathers its rows into one task. Stored and incoming
documents are reduced together in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order_by: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(cols)])


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str | Column], count_as: str | None = None) -> DataFrame:
    """The row with the greatest ``order_by`` per non-null ``key`` (all columns kept).

    ``count_as`` adds the number of rows of the key. Ties in ``order_by`` are
    broken by whatever row ``max_by`` meets first, so pass a unique ordering.
    """
    others = [c for c in df.columns if c != key]
    aggs = [F.max_by(F.struct(*[F.col(c) for c in others]), _order_struct(order_by)).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    reduced = df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    extra = [count_as] if count_as else []
    return reduced.select(key, *[F.col("_row")[c].alias(c) for c in others], *extra).select(*df.columns, *extra)


def last_write_per_id(df: DataFrame, id_col: str, order_by: Sequence[str | Column]) -> DataFrame:
    """Rows keyed index actions leave: the last row per non-null id, plus every id-less row."""
    keyed = latest_per_key(df, id_col, order_by)
    return keyed.unionByName(df.filter(F.col(id_col).isNull()))


def apply_index_actions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Apply reduced index actions to stored documents.

    ``existing`` has ``doc_id``, ``source``; ``incoming`` has ``doc_id`` (null
    for id-less rows), ``source``, already reduced to one row per id. Incoming
    documents replace stored ones with the same id whole; other stored
    documents are kept; id-less incoming rows are appended. Returns
    ``doc_id``, ``source``, ``from_input`` and ``replaced`` (it took the place of
    a stored document). One shuffle brings both sides of an id together.
    """
    both = existing.select("doc_id", "source", F.lit(False).alias("from_input")).unionByName(
        incoming.select("doc_id", "source", F.lit(True).alias("from_input"))
    )
    keyed = both.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max_by("source", "from_input").alias("source"),
        F.max("from_input").alias("from_input"),
        (F.max("from_input") & ~F.min("from_input")).alias("replaced"),
    )
    return keyed.unionByName(both.filter(F.col("doc_id").isNull()).withColumn("replaced", F.lit(False)))


def repeated_keys(df: DataFrame, key: str, seq: str, doc: str) -> DataFrame:
    """Keys on two or more rows: rows, distinct documents, first and last sequence."""
    per_doc = df.filter(F.col(key).isNotNull()).groupBy(key, doc).agg(
        F.count(F.lit(1)).alias("_n"), F.min(seq).alias("_first"), F.max(seq).alias("_last")
    )
    return (
        per_doc.groupBy(key)
        .agg(
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_docs"),
            F.min("_first").alias("first_seq"),
            F.max("_last").alias("last_seq"),
        )
        .filter(F.col("n_rows") >= 2)
        .withColumn("conflicting", F.col("n_docs") > 1)
    )
