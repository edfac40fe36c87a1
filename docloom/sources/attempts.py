"""Files that executors write to shared storage and that count only once they are committed.

Spark may run a task again after it has written files, or run it twice at the same time.
Each attempt therefore writes below a folder of its own, ``<folder>/files/<attempt>/``. When
the job commits, it lists the attempts that Spark took the results of in a file below
``<folder>/commits/``; readers take only those. Nothing is renamed or deleted, so any storage
that pyarrow reaches will do.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stamp() -> str:
    """A new name; later ones sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex}"


def write_file(folder: str, name: str, data: bytes) -> None:
    """Writes ``data`` to ``folder/name``, a path or an address like ``hdfs://...``."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path, compression=None) as stream:
        stream.write(data)


class Attempt:
    """The files of one task attempt."""

    def __init__(self, folder: str):
        self.folder, self.name, self.count = folder, None, 0

    def write(self, data: bytes, name: str) -> None:
        """Adds a file; ``name`` is filled in with its number."""
        self.name = self.name or stamp()
        self.count += 1
        write_file(self.folder, f"files/{self.name}/{name % self.count}", data)


def commit(folder: str, attempts: Iterable[str | None]) -> None:
    """Makes the files of ``attempts`` count, in one step. One name per task passes through here."""
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(f"{path}/files", recursive=True)
    write_file(folder, f"commits/{stamp()}.txt", "".join(f"{a}\n" for a in attempts if a).encode())


def committed(spark: SparkSession, files: DataFrame, folder: str, path: Column) -> DataFrame:
    """The rows of ``files`` whose file, given by ``path``, belongs to a committed attempt below ``folder``."""
    # bounded: a row per committed task
    attempts = spark.read.text(f"{folder}/commits").select(F.col("value").alias("_attempt")).distinct()
    named = files.withColumn("_attempt", F.regexp_extract(path, "/files/([^/]+)/", 1))
    return named.join(F.broadcast(attempts), "_attempt").drop("_attempt")
