"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from docloom.plans import keyed, purchases, tables


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_encoding_reads_only_document_columns(spark, sf001):
    plan = _plan(purchases.encode_documents(spark, sf001))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "comment" in read
    for unused in ("attrs", "tags", "ship_to", "ingested_at"):
        assert unused not in read


def test_hot_account_is_reduced_before_the_shuffle(spark, sf001):
    plan = _plan(keyed.latest_per_account(spark, sf001))
    assert plan.index("partial_max_by") > plan.index("Exchange")  # the partial step sits below the exchange


def test_data_sized_joins_are_never_broadcast(spark, sf001):
    for df in (tables.orders_nested_lines(spark, sf001), tables.documents_with_labels(spark, sf001)):
        plan = _plan(df)
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_fixed_dimensions_are_broadcast(spark, sf001):
    plan = _plan(tables.customer_search_documents(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_count_batches_rank_in_buckets(spark, sf001):
    plan = _plan(purchases.batch_by_count(spark, sf001))
    assert "hashpartitioning(shard" in plan and "_bucket" in plan


def test_large_micro_batches_are_not_dealt_out_by_batch(spark, tmp_path):
    from docloom.streaming.micro_batches import attempt_folder, latest_attempts

    spark.range(10).write.parquet(attempt_folder(str(tmp_path), 0))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = latest_attempts(spark.read.parquet(str(tmp_path)).selectExpr("id", "_metadata.file_path as path"), "path")
        plan = _plan(rows)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert rows.count() == 10
