"""Row-to-document encoding: JSON documents, ids, action lines and sizes.

Everything here is a Column expression evaluated in the JVM (``to_json`` over a
struct sits inside whole-stage code generation), so encoding adds no Python
round trip and no shuffle: it is a narrow projection over the scan.

Encoding rules, shared by every load:

* one compact JSON object per row, keys in column order;
* null values leave their key out, unless null fill is on, when they are
  written as JSON ``null``;
* timestamps as ``yyyy-MM-dd'T'HH:mm:ss.SSSZ`` (milliseconds, floored, plus a
  ``+hhmm`` offset) in one job-wide time zone;
* zone-less timestamps are read as UTC wall time, so they print with ``+0000``
  whatever the session zone is;
* doubles in Java's shortest text, NaN and infinities as quoted strings;
* strings unchanged, with only quote, backslash and control characters escaped;
* the document id is the text of one column; the bulk action line is
  ``{"index":{"_id":"..."}}`` or ``{"index":{}}`` when the id is null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamp text of every document: milliseconds and a +hhmm offset.
TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"


def json_options(time_zone: str = "UTC", fill_null: bool = False) -> dict[str, str]:
    """Options of ``to_json`` that give the document form."""
    return {
        "timestampFormat": TIMESTAMP_PATTERN,
        "timeZone": time_zone,
        "ignoreNullFields": "false" if fill_null else "true",
    }


def utc_instant(col: Column) -> Column:
    """Read a zone-less timestamp as UTC wall time and return the instant.

    A plain cast would use the session time zone, which shifts times that fall
    in a daylight-saving gap of that zone; building the instant from its fields
    in UTC does not depend on the session at all.
    """
    seconds = F.date_part(F.lit("SECOND"), col)
    return F.make_timestamp(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col), seconds, F.lit("UTC")
    )


def _document_value(df: DataFrame, name: str, json_columns: Sequence[str]) -> Column:
    field = df.schema[name]
    col = F.col(name)
    if name in json_columns:
        return F.parse_json(col).alias(name)
    if isinstance(field.dataType, T.TimestampNTZType):
        return utc_instant(col).alias(name)
    if isinstance(field.dataType, T.DayTimeIntervalType | T.YearMonthIntervalType | T.CalendarIntervalType):
        raise TypeError(f"column {name!r} is an interval; intervals have no document form")
    return col.alias(name)


def document(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    time_zone: str = "UTC",
    fill_null: bool = False,
    json_columns: Sequence[str] = (),
    values: dict[str, Column] | None = None,
) -> Column:
    """The JSON document of each row: the given columns (all by default), in order.

    ``json_columns`` hold JSON text that is embedded as a nested value rather
    than a quoted string; rows whose text is not valid JSON must be set aside
    first (see :func:`docloom.functions.json_text.json_text_is_valid`), since the
    embedding fails loudly on them. ``values`` gives the value of some keys
    directly, e.g. a variant already parsed.
    """
    names = list(columns) if columns is not None else list(df.columns)
    given = values or {}
    values = [given[n].alias(n) if n in given else _document_value(df, n, json_columns) for n in names]
    return F.to_json(F.struct(*values), json_options(time_zone, fill_null))


def id_text(col: Column) -> Column:
    """Document id: the decimal (or plain) text of the id column, null when null."""
    return col.cast("string")


def action_line(doc_id: Column | None) -> Column:
    """Bulk action line: an index action with ``_id``, or an empty one."""
    if doc_id is None:
        return F.lit('{"index":{}}')
    return F.to_json(F.struct(F.struct(doc_id.alias("_id")).alias("index")))


def utf8_length(col: Column) -> Column:
    """Byte length in UTF-8 (an accented letter counts 2, an emoji 4)."""
    return F.octet_length(col).cast("bigint")


def to_documents(
    df: DataFrame,
    id_column: str | None = None,
    columns: Sequence[str] | None = None,
    time_zone: str = "UTC",
    fill_null: bool = False,
    json_columns: Sequence[str] = (),
    keep: Iterable[str] = (),
) -> DataFrame:
    """Encode every row as it is sent in a bulk request.

    Returns the ``keep`` columns, then ``doc_id`` (null when there is no id
    column or its value is null), ``action``, ``doc`` and ``doc_bytes``.
    The id column is part of the document, as in any index action.
    """
    if id_column is not None and id_column not in df.columns:
        raise ValueError(f"id column {id_column!r} is not a column of the input")
    doc_id = id_text(F.col(id_column)) if id_column is not None else F.lit(None).cast("string")
    encoded = df.select(
        *[F.col(k) for k in keep],
        doc_id.alias("doc_id"),
        document(df, columns, time_zone, fill_null, json_columns).alias("doc"),
    )
    return encoded.select(
        *keep,
        "doc_id",
        action_line(F.col("doc_id") if id_column is not None else None).alias("action"),
        "doc",
        utf8_length(F.col("doc")).alias("doc_bytes"),
    )


def bulk_entry(action: Column, doc: Column) -> Column:
    """One entry of an NDJSON bulk body: action, newline, document, newline."""
    return F.concat(action, F.lit("\n"), doc, F.lit("\n"))


def timestamp_text(col: Column, time_zone: str = "UTC") -> Column:
    """The document text of one timestamp column, e.g. ``2015-01-28T04:23:49.000+0900``."""
    wrapped = F.to_json(F.struct(col.alias("t")), json_options(time_zone))
    # strip the '{"t":"' prefix and '"}' suffix
    return F.when(col.isNotNull(), F.substring(wrapped, F.lit(7), F.length(wrapped) - 8))


def joined_objects(first: Column, second: Column) -> Column:
    """One JSON object with the keys of two, which have no key in common."""
    inner = [F.nullif(F.substring(text, F.lit(2), F.length(text) - 2), F.lit("")) for text in (first, second)]
    return F.concat(F.lit("{"), F.concat_ws(",", *inner), F.lit("}"))
