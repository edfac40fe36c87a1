"""From raw documents to packed training sequences, one written stage at a time.

Every stage takes (spark, docs, sf_dir) and returns what the next one reads. All but the
last return the columns they were given. ``sf_dir`` is the folder of Parquet tables; only
decontamination reads another table from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.llm.decontamination import leaked_items
from docloom.llm.near_dedup import near_duplicates
from docloom.llm.packing import pack_documents
from docloom.llm.quality_rules import judge_quality
from docloom.llm.stages import written
from docloom.llm.suffix_dedup import remove_repeats
from docloom.sources.parquet import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return judge_quality(docs, keep_columns=True).where("kept").select("row.*")


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``docs`` without the doc_ids of ``unwanted``; rows without an id stay."""
    return docs.join(unwanted, docs["doc_id"] == unwanted["doc_id"], "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents only the one with the smallest id stays; rows that repeat its id stay with it."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return without(docs, written(copies, "near-copies"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings of 100 bytes and more that occur earlier; characters cut in half go too. A null text becomes empty."""
    # numbered, as no name then clashes with those of the operator
    numbered = {c: f"column_{k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    cut = remove_repeats(docs.select("doc_id", "text", *(F.col(f"`{c}`").alias(name) for c, name in numbered.items())))
    # halves of characters turn into replacement characters; those that were there before wait as U+FFFF
    held = F.replace(F.col("cut.kept").cast("string"), F.lit("\ufffd"), F.lit("\uffff"))
    text = F.translate(F.make_valid_utf8(held), "\uffff\ufffd", "\ufffd")
    columns = {c: F.col(name) for c, name in numbered.items()} | {"doc_id": F.col("doc_id"), "text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    leaked = leaked_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return without(docs, written(leaked, "leaked-documents"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of all documents into sequences of 1024."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_leaked_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table: a row per packed piece."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
