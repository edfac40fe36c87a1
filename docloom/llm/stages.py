"""Cutting a job into written stages.

A stage written to the shared checkpoint folder survives lost executors, is
computed once, and fixes the outcome of steps that depend on row order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docloom.workdir import run_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, written as Parquet to the shared checkpoint folder and read again."""
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def repeated_keys(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows that share their integer ``key`` with another row; rows arrive sorted by it.

    Only the last row is held back, until its next neighbour is known.
    """
    held, matched = None, False
    for batch in chain(batches, [None]):
        rows = [b for b in (held, batch) if b is not None and b.num_rows]
        if not rows:
            continue
        joined = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        keys = joined.column(key).to_numpy()
        same = keys[1:] == keys[:-1]
        keep = np.append(same, False) | np.insert(same, 0, matched)
        ready = len(keys) - (batch is not None)
        yield joined.slice(0, ready).filter(pa.array(keep[:ready]))
        matched = bool(same[-1]) if len(same) else matched
        held = joined.slice(ready)
