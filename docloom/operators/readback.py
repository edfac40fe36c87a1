"""Read-back checks: documents read from an index compared with their input.

Both sides are reduced to typed fields and matched by document id with a full
outer join; each id is then ``same``, ``changed`` (with the differing field
names), ``missing`` (expected only) or ``extra`` (loaded only). Comparisons are
by value: numbers numerically (NaN equals NaN), times as instants floored to
the millisecond the documents carry, strings exactly, a missing key as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docloom.functions import typed_json as tj

# Fields of the typed purchase document and how they are read back.
PURCHASE_FIELDS = {
    "record_id": "long",
    "account": "long",
    "time": "time",
    "purchase": "time",
    "flg": "boolean",
    "score": "double",
    "comment": "string",
}


def typed_value(v: Column, name: str, kind: str) -> Column:
    sub = tj.field(v, name)
    if kind == "long":
        return tj.as_long(sub)
    if kind == "time":
        return tj.as_document_time(sub)
    if kind == "boolean":
        return tj.as_boolean(sub)
    if kind == "double":
        return tj.as_double(sub)
    if kind == "string":
        return tj.as_string(sub)
    if kind == "json":
        return F.when(~tj.is_absent_or_null(sub), F.to_json(sub))
    if kind == "strings":
        items = F.try_variant_get(sub, "$", "array<variant>")
        fits = F.forall(items, lambda item: tj.is_absent_or_null(item) | tj.is_string(item))
        return F.when(fits, F.transform(items, tj.as_string))
    if kind.startswith("object:"):  # an object with the named text fields
        inner = [tj.as_string(tj.field(sub, n)).alias(n) for n in kind[7:].split(",")]
        return F.when(F.schema_of_variant(sub).startswith("OBJECT"), F.struct(*inner))
    raise ValueError(f"unknown field kind {kind!r}")


def typed_documents(df: DataFrame, source: str, fields: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Parse a JSON document column and take the given fields out by type."""
    v = F.try_parse_json(F.col(source))
    return df.select(*keep, *[typed_value(v, n, k).alias(n) for n, k in fields.items()])


def floor_to_millis(ts: Column) -> Column:
    return F.timestamp_millis(F.floor(F.unix_micros(ts) / F.lit(1000)).cast("bigint"))


def compare(expected: DataFrame, loaded: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """``key``, ``status`` and sorted ``changed_fields`` per id of either side.

    Both inputs hold ``key`` and the ``fields`` as typed columns, one row per key.
    """
    e = expected.select(F.col(key), F.lit(True).alias("_e"), *[F.col(f).alias("e_" + f) for f in fields])
    lo = loaded.select(F.col(key), F.lit(True).alias("_l"), *[F.col(f).alias("l_" + f) for f in fields])
    joined = e.join(lo, key, "full_outer")
    diffs = F.array(
        *[F.when(~F.col("e_" + f).eqNullSafe(F.col("l_" + f)), F.lit(f)) for f in sorted(fields)]
    )
    changed = F.filter(diffs, lambda x: x.isNotNull())
    status = (
        F.when(F.col("_l").isNull(), F.lit("missing"))
        .when(F.col("_e").isNull(), F.lit("extra"))
        .when(F.size(changed) > 0, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        key,
        status.alias("status"),
        F.when(status == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )


def status_counts(compared: DataFrame) -> DataFrame:
    return compared.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def differing(expected: DataFrame, loaded: DataFrame, key: str, fields: Sequence[str], per_digest: int = 16) -> tuple[DataFrame, DataFrame]:
    """Both sides without the keys that a digest shows to be equal; what is left goes to :func:`compare`.

    Keys are dealt into buckets of about ``per_digest``. Each side sums the hashes of its
    rows per bucket, so only digests are exchanged, and rows of buckets with equal digests
    need not be compared. Worth it when few keys differ.
    """
    n = max(1, max(expected.count(), loaded.count()) // per_digest)

    def dealt(side: DataFrame) -> DataFrame:
        return side.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(n)))

    def digests(side: DataFrame, name: str) -> DataFrame:
        # a hash passes over nulls, so their places are hashed as well
        row = F.xxhash64(key, *fields, *[F.isnull(f) for f in fields])
        return dealt(side).groupBy("_bucket").agg(F.struct(F.bit_xor(row), F.bit_xor(F.xxhash64(row, F.lit(1))), F.count("*")).alias(name))

    both = digests(expected, "_e").join(digests(loaded, "_l"), "_bucket", "full_outer")
    open_buckets = both.where(~F.col("_e").eqNullSafe(F.col("_l"))).select("_bucket")
    return tuple(dealt(side).join(open_buckets, "_bucket", "left_semi").drop("_bucket") for side in (expected, loaded))
