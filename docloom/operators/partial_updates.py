"""Partial updates of JSON documents: fields that an update holds change, all others stay."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal
from itertools import groupby
from json.encoder import encode_basestring_ascii

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.operators.json_documents import NoDocument, parse_document

#: Beyond this many updates of one document, stretches of them are merged into one update each, in many tasks.
UPDATES_AT_ONCE = 1 << 20
#: Characters of the documents that a task hands on at a time.
BATCH_CHARS = 1 << 24


class Whole(dict):
    """An object in a merged update that replaces what is stored, since an earlier update put another value there."""


def merge_into(target: dict, update: dict) -> None:
    """Applies ``update`` to ``target``, a document or an earlier update.

    Two objects merge key by key at every depth; any other value replaces the one before.
    """
    todo = [(target, update)]
    while todo:
        old, new = todo.pop()
        for key, value in new.items():
            if not isinstance(value, dict) or isinstance(value, Whole) or key not in old:
                old[key] = value
            elif isinstance(old[key], dict):
                todo.append((old[key], value))
            else:
                old[key] = Whole(value)


def json_text(value, marked: bool = False) -> str:
    """``value`` as compact JSON, numbers as exact as they came. With ``marked``, :func:`read_update` finds its :class:`Whole` objects again."""
    parts, todo = [], [value]
    while todo:
        item = todo.pop()
        if isinstance(item, tuple):
            parts.append(item[0])
        elif isinstance(item, dict | list):
            opening, closing = "{}" if isinstance(item, dict) else "[]"
            pieces = [(opening,)]
            for key, inner in item.items() if isinstance(item, dict) else ((None, v) for v in item):
                comma = "," if len(pieces) > 1 else ""
                mark = ("=" if isinstance(inner, Whole) else "+") if marked else ""
                pieces += [(comma if key is None else f"{comma}{encode_basestring_ascii(mark + key)}:",), inner]
            todo += reversed([*pieces, (closing,)])
        elif isinstance(item, str):
            parts.append(encode_basestring_ascii(item))
        else:
            parts.append(str(item) if isinstance(item, Decimal) else json.dumps(item))
    return "".join(parts)


def read_update(text: str) -> dict:
    """A merged update that :func:`json_text` wrote with marks."""

    def unmarked(pairs: list[tuple]) -> dict:
        return {key[1:]: Whole(value) if key[0] == "=" else value for key, value in pairs}

    return json.loads(text, parse_float=Decimal, parse_int=Decimal, object_pairs_hook=unmarked)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, text_at: int) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text_at]) + 64
        if chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def merge_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted updates (doc_id, stretch, text) to one marked update per id and stretch, with their number."""

    def merged() -> Iterator[tuple]:
        for (doc_id, stretch), group in groupby(_rows(batches), lambda r: r[:2]):
            total, n = {}, 0
            for _, _, text in group:
                merge_into(total, parse_document(text))
                n += 1
            yield doc_id, stretch, json_text(total, marked=True), n

    yield from _batches(merged(), pa.schema([("doc_id", pa.string()), ("seq", pa.int64()), ("text", pa.string()), ("n", pa.int64())]), 2)


def merge_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (doc_id, kind, text, n), the stored document first, to one document per id."""

    def merged() -> Iterator[tuple]:
        for doc_id, group in groupby(_rows(batches), lambda r: r[0]):
            source, document, total, stored = None, None, 0, False
            for _, kind, text, n in group:
                if kind == "stored":
                    source, stored = text, True
                    continue
                if document is None:
                    try:
                        document = parse_document(source or "")
                    except NoDocument:
                        document = {}
                merge_into(document, read_update(text) if kind == "merged" else parse_document(text))
                total += n
            yield doc_id, source or "" if document is None else json_text(document), total, stored

    schema = pa.schema([("doc_id", pa.string()), ("source", pa.string()), ("n_updates", pa.int64()), ("stored", pa.bool_())])
    yield from _batches(merged(), schema, 1)


def apply_updates(stored: DataFrame, updates: DataFrame, at_once: int = UPDATES_AT_ONCE) -> DataFrame:
    """The documents after ``updates`` (doc_id, seq, doc) were merged into ``stored`` (doc_id, source) in the order of ``seq``.

    Returns doc_id, source, n_updates, and stored: whether the document was there before.
    An untouched document keeps its text. An update without a stored document, or to a text
    that is no JSON object or repeats a key, starts from an empty one. Updates without id
    become documents of their own.

    Each text is shuffled once. Updates of a very often updated document are first merged
    stretch by stretch; there are at most (updates / ``at_once``) such documents.
    """
    keyed = updates.where("doc_id is not null")
    hot = F.broadcast(keyed.groupBy("doc_id").count().where(F.col("count") > at_once).select("doc_id"))
    bits = at_once.bit_length() - 1
    stretches = keyed.join(hot, "doc_id", "left_semi").select("doc_id", F.shiftright("seq", bits).alias("stretch"), "seq", "doc")
    ordered = stretches.repartition("doc_id", "stretch").sortWithinPartitions("doc_id", "stretch", "seq").select("doc_id", "stretch", "doc")
    merged = ordered.mapInArrow(merge_stretches, "doc_id string, seq bigint, text string, n bigint")
    one = F.lit(1).cast("bigint")
    parts = (
        stored.select("doc_id", F.lit(None).cast("bigint").alias("seq"), F.lit("stored").alias("kind"), F.col("source").alias("text"), one.alias("n"))
        .unionByName(keyed.join(hot, "doc_id", "left_anti").select("doc_id", "seq", F.lit("update").alias("kind"), F.col("doc").alias("text"), one.alias("n")))
        .unionByName(merged.withColumn("kind", F.lit("merged")))
    )
    # a stored document has no seq, which sorts first
    together = parts.repartition("doc_id").sortWithinPartitions("doc_id", F.asc_nulls_first("seq")).select("doc_id", "kind", "text", "n")
    result = together.mapInArrow(merge_documents, "doc_id string, source string, n_updates bigint, stored boolean")
    alone = updates.where("doc_id is null").select("doc_id", F.col("doc").alias("source"), one.alias("n_updates"), F.lit(False).alias("stored"))
    return result.unionByName(alone)
