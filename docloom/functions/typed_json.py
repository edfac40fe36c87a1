"""Typed values out of JSON documents, with exact JSON type checks.

Each text is parsed once into a ``VARIANT``; fields are taken out of it by
JSON type, so a value of the wrong type gives null (or marks the row invalid)
instead of being cast leniently, e.g. the string ``"5"`` is not an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docloom.functions.documents import TIMESTAMP_PATTERN

NON_FINITE = ["NaN", "Infinity", "-Infinity"]


def field(v: Column, name: str) -> Column:
    """The sub-value under a top-level key: SQL null when absent, a VOID variant for JSON null."""
    path = "$." + name if name.isidentifier() else "$['" + name.replace("'", "\\'") + "']"
    return F.try_variant_get(v, path, "variant")


def json_type(sub: Column) -> Column:
    """``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``STRING``, ``BOOLEAN``, ``VOID``, ``OBJECT<..>``, ``ARRAY<..>``."""
    return F.schema_of_variant(sub)


def is_absent_or_null(sub: Column) -> Column:
    return sub.isNull() | (json_type(sub) == "VOID")


def is_integer(sub: Column) -> Column:
    return json_type(sub) == "BIGINT"


def is_number(sub: Column) -> Column:
    t = json_type(sub)
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_string(sub: Column) -> Column:
    return json_type(sub) == "STRING"


def is_boolean(sub: Column) -> Column:
    return json_type(sub) == "BOOLEAN"


def as_long(sub: Column) -> Column:
    return F.when(is_integer(sub), F.try_variant_get(sub, "$", "bigint"))


def as_string(sub: Column) -> Column:
    return F.when(is_string(sub), F.try_variant_get(sub, "$", "string"))


def as_boolean(sub: Column) -> Column:
    return F.when(is_boolean(sub), F.try_variant_get(sub, "$", "boolean"))


def as_double(sub: Column, non_finite_strings: bool = True) -> Column:
    """A JSON number; with ``non_finite_strings`` also the strings NaN, Infinity, -Infinity."""
    number = F.when(is_number(sub), F.try_variant_get(sub, "$", "double"))
    if not non_finite_strings:
        return number
    text = as_string(sub)
    return F.coalesce(number, F.when(text.isin(*NON_FINITE), text.cast("double")))


def as_document_time(sub: Column) -> Column:
    """The instant of a document timestamp ``yyyy-MM-ddTHH:mm:ss.SSS+hhmm``."""
    return F.try_to_timestamp(as_string(sub), F.lit(TIMESTAMP_PATTERN))
