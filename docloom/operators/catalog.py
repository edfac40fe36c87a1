"""Index names, generations and aliases, as checks over a catalog of indices.

A replace load writes a *generation* index named ``<alias>_yyyyMMdd-HHmmss``
(the job's transaction time in UTC), moves the alias to it and deletes what the
alias named before. These functions read a catalog table with one row per
(index, alias) pair (``alias`` null for an index without alias) and answer the
questions a replace load asks before and after it runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters an index or alias name may not contain.
FORBIDDEN_NAME_CHARACTERS = ["\\", "/", "*", "?", '"', "<", ">", "|", ",", "#", " "]
# Characters a name may not start with.
FORBIDDEN_NAME_STARTS = ["_", "-", "+"]
MAX_NAME_BYTES = 255
# Length of the "_yyyyMMdd-HHmmss" suffix a replace load appends.
GENERATION_SUFFIX_LENGTH = 16


def name_problem(name: str | None, suffix_length: int = 0) -> str | None:
    """Why a name is not a valid index or alias name, or None when it is."""
    if name is None or name == "":
        return "empty"
    for ch in FORBIDDEN_NAME_CHARACTERS:
        if ch in name:
            return f"contains {ch!r}"
    if name != name.lower():
        return "upper-case letter"
    if name[0] in FORBIDDEN_NAME_STARTS:
        return f"starts with {name[0]!r}"
    if name in (".", ".."):
        return "is . or .."
    if len(name.encode("utf-8")) + suffix_length > MAX_NAME_BYTES:
        return f"longer than {MAX_NAME_BYTES} bytes"
    return None


def name_is_valid(name: Column, suffix_length: Column | int = 0) -> Column:
    """Column form of :func:`name_problem` (true when the name is valid)."""
    suffix = suffix_length if isinstance(suffix_length, Column) else F.lit(suffix_length)
    no_forbidden = F.lit(True)
    for ch in FORBIDDEN_NAME_CHARACTERS:
        no_forbidden = no_forbidden & ~F.contains(name, F.lit(ch))
    no_bad_start = F.lit(True)
    for ch in FORBIDDEN_NAME_STARTS:
        no_bad_start = no_bad_start & ~F.startswith(name, F.lit(ch))
    return F.coalesce(
        (F.length(name) > 0)
        & no_forbidden
        & (name == F.lower(name))
        & no_bad_start
        & ~name.isin(".", "..")
        & (F.octet_length(name) + suffix <= MAX_NAME_BYTES),
        F.lit(False),
    )


def utc_stamp(ts: Column, separator: str = "-") -> Column:
    """``yyyyMMdd<sep>HHmmss`` of an instant in UTC, independent of the session zone."""
    micros = F.unix_micros(ts)
    seconds = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    days = F.floor(seconds / F.lit(86400)).cast("int")
    second_of_day = seconds - days.cast("bigint") * 86400
    day = F.date_from_unix_date(days)
    return F.format_string(
        f"%04d%02d%02d{separator}%02d%02d%02d",
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (second_of_day / 3600).cast("int"),
        ((second_of_day % 3600) / 60).cast("int"),
        (second_of_day % 60).cast("int"),
    )


def generation_name(alias: Column, at: Column, separator: str = "-") -> Column:
    return F.concat(alias, F.lit("_"), utc_stamp(at, separator))


def alias_targets(catalog: DataFrame) -> DataFrame:
    """Per alias: the sorted distinct indices it names, their number, and a name clash flag."""
    names = catalog.select(F.col("index_name").alias("alias")).distinct().withColumn("name_clash", F.lit(True))
    per_alias = catalog.filter(F.col("alias").isNotNull()).groupBy("alias").agg(
        F.array_sort(F.collect_set("index_name")).alias("indices")
    )
    return (
        per_alias.join(names, "alias", "left")
        .select(
            "alias",
            "indices",
            F.size("indices").cast("int").alias("n_indices"),
            F.coalesce(F.col("name_clash"), F.lit(False)).alias("name_clash"),
        )
    )


def stale_generations(catalog: DataFrame) -> DataFrame:
    """Generation indices of an alias that the alias no longer names."""
    aliases = catalog.filter(F.col("alias").isNotNull()).select(F.col("alias").alias("gen_alias")).distinct()
    indices = catalog.select("index_name", "created_at", "doc_count").dropDuplicates(["index_name"])
    candidates = indices.filter(F.col("index_name").rlike(r"_[0-9]{8}-[0-9]{6}$")).withColumn(
        "gen_alias", F.regexp_extract("index_name", r"^(.*)_[0-9]{8}-[0-9]{6}$", 1)
    )
    generations = candidates.join(aliases, "gen_alias")
    pairs = catalog.filter(F.col("alias").isNotNull()).select("index_name", F.col("alias").alias("gen_alias"))
    return generations.join(pairs, ["index_name", "gen_alias"], "left_anti").select(
        "index_name", F.col("gen_alias").alias("alias"), "created_at", "doc_count"
    )
