"""Choosing training documents that read like known good ones: importance resampling.

Two generative models count hashed words and word pairs, one over good documents and
one over all. A document's log importance is the sum over its words of the log
ratio of both, where they differ beyond chance, brought to one length. Adding Gumbel noise and taking the top k draws k documents without
replacement, each with a chance by its importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.llm.stages import written
from docloom.llm.words import slices, split_words

#: Hash buckets of words, and as many of word pairs.
BUCKETS = 1 << 18
#: Standard deviations that good documents must differ from all by, for a bucket to count.
BEYOND_CHANCE = 3.0
#: Words of the length that sums are brought to; sums of chance differences grow with the root of the length.
USUAL_LENGTH = 400


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text of each."""
    words = split_words(column)
    text = words.texts()
    pairs = np.flatnonzero(text[1:] == text[:-1])
    joined = words.hashes[pairs] * np.uint64(3) + words.hashes[pairs + 1]
    buckets = np.concatenate([words.hashes % np.uint64(BUCKETS), joined % np.uint64(BUCKETS) + np.uint64(BUCKETS)])
    return buckets.astype(np.int64), np.concatenate([text, text[pairs]])


def log_ratios(texts: DataFrame, good: np.ndarray) -> np.ndarray:
    """Per bucket the log ratio of the good documents' model and that of all; ``good`` are sorted doc_ids."""
    shared = texts.sparkSession.sparkContext.broadcast(good)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_all, of_good = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
        for batch in (b for whole in batches for b in slices(whole, "text")):
            buckets, text = _features(batch.column("text"))
            is_good = np.isin(batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False), shared.value)
            of_all += np.bincount(buckets, minlength=2 * BUCKETS)
            of_good += np.bincount(buckets[is_good[text]], minlength=2 * BUCKETS)
        used = np.flatnonzero(of_all)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(of_all[used]), pa.array(of_good[used])], ["bucket", "of_all", "of_good"])

    counts = texts.mapInArrow(count, "bucket bigint, of_all double, of_good double").groupBy("bucket").agg(F.sum("of_all"), F.sum("of_good"))
    table = np.zeros((2 * BUCKETS, 2))
    for bucket, *both in counts.toLocalIterator():  # a row per bucket at most
        table[bucket] = both
    of_all, of_good = table.T
    expected = of_all * of_good.sum() / max(of_all.sum(), 1)
    ratios = np.log((of_good + 0.5) / (expected + 0.5))
    return np.where(np.abs(of_good - expected) > BEYOND_CHANCE * np.sqrt(expected + 1), ratios, 0.0)


def top_k_bound(keys: DataFrame, k: int) -> float:
    """The k-th largest value of the column ``key``, by counting in ever finer bins."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    wanted = k  # rank from the top within [low, high]
    while True:
        inside = keys.select("key").where(F.col("key").between(low, high))
        if low == high or inside.count() <= 10_000:
            return sorted((r[0] for r in inside.collect()), reverse=True)[wanted - 1] if low != high else low
        width = (high - low) / 1000
        bins = inside.groupBy(F.least(F.floor((F.col("key") - low) / width), F.lit(999)).alias("bin")).agg(F.count("*").alias("n"), F.min("key"), F.max("key"))
        for _, n, first, last in sorted(bins.collect(), reverse=True):  # 1000 rows at most
            if wanted <= n:
                low, high = first, last
                break
            wanted -= n


def sample_by_importance(docs: DataFrame, labels: DataFrame, fraction: float | None = None, sample: int = 20_000, seed: int = 17) -> DataFrame:
    """Draws documents of ``docs`` (doc_id, text) that resemble those labelled good.

    ``labels`` has doc_id, quality and toxic (1 or 0); good is quality without toxicity. The
    good model learns from ``sample`` good documents at most, chosen by hash. ``fraction``
    of the documents is drawn; by default the share of good ones among the labelled.
    Returns doc_id and log_importance of the drawn documents. The draw depends on
    ``seed`` and the data only.

    A null or empty text has importance 0. Repeated rows are drawn each, with one fate;
    ties at the limit are all drawn. Without labels every document has importance 0 and
    all are drawn; without documents none are.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    is_good = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    good = labels.where(is_good & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint")).distinct()
    ids = [r[0] for r in good.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample).collect()]
    shared = spark.sparkContext.broadcast(log_ratios(texts, np.sort(np.array(ids, np.int64))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in slices(whole, "text")):
            buckets, text = _features(batch.column("text"))
            features = np.bincount(text, minlength=batch.num_rows)
            weight = np.bincount(text, shared.value[buckets], batch.num_rows) * np.sqrt(2 * USUAL_LENGTH / (features + 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weight)], ["doc_id", "log_importance"])

    weighed = texts.mapInArrow(weigh, "doc_id bigint, log_importance double")
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    keyed = written(weighed.withColumn("key", F.col("log_importance") - F.log(-F.log(even))), "importance")
    if fraction is None:
        fraction = labels.agg(F.avg(is_good.cast("double"))).first()[0] or 1.0
    k = round(fraction * keyed.count())
    return keyed.where(F.col("key") >= (top_k_bound(keyed, k) if k else float("inf"))).select("doc_id", "log_importance")
