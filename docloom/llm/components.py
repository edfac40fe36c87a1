"""Connected components of an edge table, in a few shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.stages import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex of ``edges`` (a, b) reaches: rows (vertex, component).

    Each round ties the larger neighbours of every vertex to its smallest one, then
    the smaller ones likewise. Edges never grow in number, and a vertex with very
    many edges is reduced to its minimum before the shuffle. The rounds end when
    every edge leads straight to a component's smallest vertex.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("low"))
    mark = None
    while True:
        both = edges.select(F.col("low").alias("u"), F.col("v").alias("to")).unionByName(edges.select(F.col("v").alias("u"), F.col("low").alias("to")))
        smallest = both.groupBy("u").agg(F.min("to").alias("near")).select("u", F.least("u", "near").alias("near"))
        large = both.where("to > u").join(smallest, "u").select(F.col("to").alias("v"), F.col("near").alias("low")).distinct()
        smallest = large.groupBy("v").agg(F.min("low").alias("near"))
        small = large.join(smallest, "v").select(F.explode(F.array("v", "low")).alias("v"), F.col("near").alias("low")).where("v <> low").distinct()
        edges = written(small, "components")
        mark, before = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "low").cast("decimal(38,0)"))).first(), mark
        if mark == before:
            return edges.groupBy("v").agg(F.min("low").alias("component")).withColumnRenamed("v", "vertex").unionByName(
                edges.select(F.col("low").alias("vertex"), F.col("low").alias("component")).distinct()
            )
