"""Which documents an index would refuse, since the first document with a field settles the field's type."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docloom.operators.json_documents import parse_document, value_types
from docloom.workdir import checkpoint_root, run_folder


@lru_cache(10_000)
def shape_text(types: frozenset[tuple[str, str]]) -> str:
    return json.dumps(sorted(types))


def shape_of(text: str) -> str:
    """The sorted (path, type) pairs of a document, as JSON."""
    return shape_text(frozenset(value_types(parse_document(text))))


def refusals(shape: str, settled: dict[str, tuple[str, int]]) -> list[tuple[str, int | None]]:
    """Paths at which documents of ``shape`` clash, each with the document after which they do; None if all do, having several types there."""
    types = defaultdict(set)
    for path, kind in json.loads(shape):
        types[path].add(kind)
    found = []
    for path in sorted(types):
        kind, since = settled.get(path, (None, None))
        if len(types[path]) > 1:
            found.append((path, None))
        elif since is not None and kind not in types[path]:
            found.append((path, since))
    return found


def clashes(refused: list[tuple[str, int | None]], seq: int) -> list[str]:
    """Of :func:`refusals`, the paths at which the document ``seq`` clashes."""
    return [path for path, since in refused if since is None or since < seq]


def with_shapes(docs: DataFrame) -> DataFrame:
    """``docs`` that have a ``doc``, with its ``shape``."""

    def shape_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("doc").is_valid())
            shapes = pa.array(map(shape_of, batch.column("doc").to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, shapes], [*batch.schema.names, "shape"])

    return docs.mapInArrow(shape_part, T.StructType([*docs.schema.fields, T.StructField("shape", T.StringType())]))


def settled_types(shaped: DataFrame) -> dict[str, tuple[str, int]]:
    """Per path the type that documents (seq, shape) settle when they arrive in the order of ``seq``, and which one does.

    Documents of one shape share their fate, so only the first of each can settle anything.
    Each round finds, per path still open, the first shape that fits what is settled. Taken
    in order, these are the next documents to settle a path, until one of them clashes with
    another; then a new round begins. The driver holds a row per path, as the index itself does.
    """
    checkpoint_root(shaped.sparkSession)
    shapes = shaped.groupBy("shape").agg(F.min("seq").alias("seq")).checkpoint()
    settled = {}
    while True:
        known = dict(settled)

        def first_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = {}
            for batch in batches:
                for shape, seq in zip(batch.column("shape").to_pylist(), batch.column("seq").to_pylist()):
                    paths = [path for path, _ in json.loads(shape)]
                    if all(p in known for p in paths) or clashes(refusals(shape, known), seq):
                        continue
                    for path in paths:
                        if path not in known and (path not in first or seq < first[path][0]):
                            first[path] = seq, shape
            columns = [pa.array(first, pa.string()), pa.array([s for s, _ in first.values()], pa.int64()), pa.array([p for _, p in first.values()], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["path", "seq", "shape"])

        firsts = shapes.mapInArrow(first_part, "path string, seq bigint, shape string").groupBy("path").agg(F.min_by("shape", "seq").alias("shape"), F.min("seq").alias("seq"))
        candidates = {r.seq: r.shape for r in firsts.collect()}
        if not candidates:
            return settled
        for seq, shape in sorted(candidates.items()):
            if clashes(refusals(shape, settled), seq):
                break
            for path, kind in json.loads(shape):
                settled.setdefault(path, (kind, seq))


def check_types(docs: DataFrame) -> DataFrame:
    """``docs`` (seq, doc and further columns) with ``clashes``: the paths for which an index would refuse the document.

    The documents arrive in the order of ``seq``, which is unique. One that clashes is set
    aside and settles nothing. Rows whose doc is null are left out. The result does not
    depend on how rows are spread. Each document is parsed once, and kept with its shape.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "document_shapes")
    with_shapes(docs).write.parquet(folder)
    shaped = spark.read.parquet(folder)
    settled, columns = settled_types(shaped), docs.columns

    def check_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = batch.column("shape").dictionary_encode()
            refused = [refusals(shape, settled) for shape in shapes.dictionary.to_pylist()]
            rows = zip(batch.column("seq").to_pylist(), shapes.indices.to_pylist())
            found = pa.array([clashes(refused[k], seq) for seq, k in rows], pa.list_(pa.string()))
            kept = batch.select(columns)
            yield pa.RecordBatch.from_arrays([*kept.columns, found], [*kept.schema.names, "clashes"])

    return shaped.mapInArrow(check_part, T.StructType([*docs.schema.fields, T.StructField("clashes", T.ArrayType(T.StringType()))]))
