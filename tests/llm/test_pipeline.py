"""The pipeline's stages keep clean documents and their columns, and take out the rest."""

from __future__ import annotations

import corpus_pipeline
from docloom.llm.stages import written


def test_stages_in_turn(spark, tmp_path, documents, texts):
    items = [(1, " ".join(dict(texts)[5].split()[:30]))]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, written(stage(spark, docs, str(tmp_path)), "test-stage")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.schema.simpleString() == before.schema.simpleString()
    clean = {k for k, t in texts if k < 60 and 20 <= len(t.split())}
    assert clean <= kept["quality_rules"] and not kept["quality_rules"] & {70, 71, 72, 73, 78}
    assert 63 not in kept["quality_rules"]  # capitals only
    assert kept["quality_rules"] - kept["near_dedup"] == {61, 62}
    assert kept["suffix_dedup"] == kept["near_dedup"]
    assert kept["suffix_dedup"] - kept["decontamination"] == {5}
    assert kept["packing"] == kept["decontamination"]


def test_odd_columns_and_characters(spark, documents, no_documents):
    """Columns named like those of the stages, or with dots, and replacement characters in the text."""
    docs = documents.selectExpr("doc_id", "text", "source as `a.b`", "doc_id as cut", "lang as others")
    repeated = docs.where("doc_id = 5").selectExpr("concat('\ufffd é ', text)").first()[0] * 2
    odd = docs.unionByName(spark.createDataFrame([(900, repeated, "s", 900, None), (None, "\ufffd", "s", None, None)], docs.schema))
    assert corpus_pipeline.keep_one_of_each_group(spark, odd, "").schema == docs.schema
    rows = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, odd, "").collect()}
    assert (rows[900]["a.b"], rows[900]["cut"], rows[None].text) == ("s", 900, "\ufffd")
    assert rows[900].text.startswith("\ufffd é ") and len(rows[900].text) < 60
    assert corpus_pipeline.cut_repeated_passages(spark, no_documents, "").count() == 0
