"""Inbound CSV and JSON-lines files, parsed from a table of raw lines.

Input: one row per line, ``file_name``, ``line_no`` (1-based) and ``line``. A
file delivered twice holds the same lines twice; each (file, line number) is
parsed once. Every line is classified in the JVM with built-in functions
(regular expressions for CSV fields, the variant parser for JSON), so parsing
is a narrow projection and scales with the number of lines; only the copy
removal shuffles.

Each parser returns every distinct data line with its typed values, a
``valid`` flag and a ``reason``; ``typed_rows`` and ``quarantine`` split that,
so valid and quarantined lines always cover the input exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docloom.functions import typed_json as tj
from docloom.functions.json_text import json_text_is_valid, known_keys

CSV_COLUMNS = ["id", "account", "time", "purchase", "flg", "score", "comment"]
BYTE_ORDER_MARK = "\ufeff"

# One CSV field: quoted (with "" as an escaped quote) or unquoted without quotes or commas.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
# Patterns end in \z: a $ would also match before a line end at the end of the text.
_LINE = "^" + _FIELD + "(?:," + _FIELD + r")*+\z"
# Applied to the line with a comma in front, so that every field has one.
_FIELDS = ",(" + _FIELD + ")"
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DAY = r"^[0-9]{8}\z"


def distinct_lines(lines: DataFrame, suffix: str) -> DataFrame:
    """Lines of files ending in ``suffix``, each (file, line number) once."""
    return lines.filter(F.col("file_name").endswith(suffix)).dropDuplicates(["file_name", "line_no"])


def _strip_cr(line: Column) -> Column:
    """Removes one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(field: Column) -> Column:
    """Field text: a quoted field loses its quotes ('""' is one quote); an empty unquoted field is null."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.startswith('"'), inner).when(field == "", F.lit(None)).otherwise(field)


def _utc_time(text: Column, pattern_regex: str, pattern: str) -> Column:
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(pattern + "Z"))
    return F.when(text.rlike(pattern_regex), parsed)


def parse_csv(lines: DataFrame) -> DataFrame:
    """Every distinct CSV data line with typed values, ``valid`` and ``reason``."""
    raw = distinct_lines(lines, ".csv")
    text = _strip_cr(F.col("line"))
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")).otherwise(text)
    data = raw.withColumn("_text", text).filter((F.col("line_no") > 1) & (F.col("_text") != ""))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(_FIELDS), 1)
    split = data.withColumn("_well_formed", F.col("_text").rlike(_LINE)).withColumn(
        "_fields", F.when(F.col("_well_formed"), fields)
    )
    values = F.transform(F.col("_fields"), _unquote)
    split = split.withColumn("_v", values)
    v = [F.get("_v", i) for i in range(len(CSV_COLUMNS))]
    flg_text = F.lower(v[4])
    typed = split.select(
        "file_name",
        "line_no",
        "line",
        "_well_formed",
        F.size("_v").alias("_n"),
        v[0].alias("_id"),
        v[1].alias("_account"),
        v[2].alias("_time"),
        v[3].alias("_purchase"),
        v[4].alias("_flg"),
        v[5].alias("_score"),
        F.when(v[0].rlike(_INTEGER), v[0].try_cast("bigint")).alias("id"),
        F.when(v[1].rlike(_INTEGER), v[1].try_cast("bigint")).alias("account"),
        _utc_time(v[2], _TIME, "yyyy-MM-dd HH:mm:ss").alias("time"),
        _utc_time(v[3], _DAY, "yyyyMMdd").alias("purchase"),
        F.when(flg_text.isin("true", "1"), F.lit(True)).when(flg_text.isin("false", "0"), F.lit(False)).alias("flg"),
        F.when(v[5].rlike(_DECIMAL), v[5].try_cast("double")).alias("score"),
        v[6].alias("comment"),
    )

    def bad(raw_value: str, parsed: str) -> Column:
        return F.col(raw_value).isNotNull() & F.col(parsed).isNull()

    reason = (
        F.when(~F.col("_well_formed"), F.lit("unbalanced quotes or stray quote"))
        .when(F.col("_n") != len(CSV_COLUMNS), F.format_string("expected 7 fields, found %d", F.col("_n")))
        .when(bad("_id", "id"), F.lit("id is not a 64-bit integer"))
        .when(bad("_account", "account"), F.lit("account is not a 64-bit integer"))
        .when(bad("_time", "time"), F.lit("time is not yyyy-MM-dd HH:mm:ss"))
        .when(bad("_purchase", "purchase"), F.lit("purchase is not yyyyMMdd"))
        .when(bad("_flg", "flg"), F.lit("flg is not true, false, 1 or 0"))
        .when(bad("_score", "score"), F.lit("score is not a decimal number"))
    )
    return typed.select(
        "file_name",
        "line_no",
        "line",
        *CSV_COLUMNS,
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def parse_jsonl(lines: DataFrame) -> DataFrame:
    """Every distinct non-empty JSON line with string-date typed values, ``valid`` and ``reason``."""
    raw = distinct_lines(lines, ".jsonl")
    text = F.regexp_replace(_strip_cr(F.col("line")), r"^[ \t\n\r]+|[ \t\n\r]+\z", "")
    data = raw.withColumn("_text", text).filter(F.col("_text") != "")
    # the parser refuses repeated keys, deep nesting and very long numbers; such lines are written anew with what is read from them
    checked = data.withColumn("_ok", json_text_is_valid(F.col("_text")))
    mended = known_keys(F.when(~F.col("_ok"), F.col("_text")), CSV_COLUMNS)
    checked = checked.withColumn("_text", F.when(F.col("_ok"), F.col("_text")).otherwise(mended))
    parsed = checked.withColumn("_v", F.try_parse_json(F.col("_text"))).withColumn("_ok", F.col("_v").isNotNull())
    pv = F.col("_v")
    subs = {name: tj.field(pv, name) for name in CSV_COLUMNS}

    def wrong(name: str, ok: Column) -> Column:
        s = subs[name]
        return ~tj.is_absent_or_null(s) & ~ok

    purchase_sub = subs["purchase"]
    purchase = F.when(tj.is_string(purchase_sub), tj.as_string(purchase_sub)).when(
        tj.is_number(purchase_sub), F.try_variant_get(purchase_sub, "$", "string")
    )
    reason = (
        F.when(~F.col("_ok"), F.lit("not one valid JSON value"))
        .when(~F.schema_of_variant(pv).startswith("OBJECT"), F.lit("not a JSON object"))
        .when(wrong("id", tj.is_integer(subs["id"])), F.lit("id is not an integer"))
        .when(wrong("account", tj.is_integer(subs["account"])), F.lit("account is not an integer"))
        .when(wrong("time", tj.is_string(subs["time"])), F.lit("time is not a string"))
        .when(
            wrong("purchase", tj.is_string(purchase_sub) | tj.is_number(purchase_sub)),
            F.lit("purchase is not a string or number"),
        )
        .when(wrong("flg", tj.is_boolean(subs["flg"])), F.lit("flg is not a boolean"))
        .when(wrong("score", tj.is_number(subs["score"])), F.lit("score is not a number"))
        .when(wrong("comment", tj.is_string(subs["comment"])), F.lit("comment is not a string"))
    )
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        tj.as_long(subs["id"]).alias("id"),
        tj.as_long(subs["account"]).alias("account"),
        tj.as_string(subs["time"]).alias("time"),
        purchase.alias("purchase"),
        tj.as_boolean(subs["flg"]).alias("flg"),
        tj.as_double(subs["score"], non_finite_strings=False).alias("score"),
        tj.as_string(subs["comment"]).alias("comment"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def typed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("valid").select("file_name", "line_no", *CSV_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("valid")).select("file_name", "line_no", "line", "reason")


def fault_counts(parsed: DataFrame) -> DataFrame:
    """Per file and kind of fault the lines that have it, with all data lines of the file.

    Kinds are quotes, field_count, malformed, not_object, and value for a field that does not convert.
    """
    reason = F.col("reason")
    kind = (
        F.when(reason.startswith("unbalanced"), "quotes")
        .when(reason.startswith("expected"), "field_count")
        .when(reason.startswith("not one"), "malformed")
        .when(reason.startswith("not a"), "not_object")
        .when(reason.isNotNull(), "value")
    )
    counts = parsed.groupBy("file_name", kind.alias("reason")).agg(F.count(F.lit(1)).alias("n_lines"))
    # a row per file and kind is left here, so the window is small
    whole_file = Window.partitionBy("file_name")
    return counts.withColumn("data_lines", F.sum("n_lines").over(whole_file)).where("reason is not null")


def repeated_files(lines: DataFrame) -> DataFrame:
    """Files whose lines occur more than once: most copies of one line, distinct line numbers."""
    per_line = lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_line.groupBy("file_name")
        .agg(F.max("_c").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("lines"))
        .filter(F.col("copies") > 1)
    )
