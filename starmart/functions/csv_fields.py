"""CSV tokenizing and typing as column expressions.

The drop format: comma-separated fields, text and dates double-quoted with
doubled quotes inside, quoted fields may span lines, records end with ``\\n`` or ``\\r\\n``.
A bare empty field is NULL and a quoted empty field is empty text.

Tokenizing uses possessive regular expressions, so it runs inside the JVM
without backtracking and without recursion on long quoted text:

* a record is a run of unquoted characters and quoted strings up to a line end outside quotes;
* a field is a quoted string or a run of characters without comma or quote,
  each one after a comma; the record gets a leading comma first, so that
  every field match is non-empty (an empty match would make the matcher skip
  the next character, losing the field after an empty first field).

A record is well formed exactly when its fields, joined again by commas,
give back the record; stray quotes or text after a closing quote break that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_PATTERN = r'((?:[^"\r\n]++|\r(?!\n)|"(?:[^"]++|"")*+")*+)\r?\n'
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'
BYTE_ORDER_MARK = "\ufeff"

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def strip_bom(content: Column) -> Column:
    return F.regexp_replace(content, "^" + BYTE_ORDER_MARK, "")


def _ended(content: Column) -> Column:
    """``content`` with a line end after its last record."""
    return F.when((content == "") | content.endswith("\n"), content).otherwise(F.concat(content, F.lit("\n")))


def records(content: Column) -> Column:
    """All records of a file's text, as an array of strings; a blank line is a record of one empty field."""
    return F.regexp_extract_all(_ended(content), F.lit(RECORD_PATTERN), 1)


def only_records(content: Column) -> Column:
    """True when the text is nothing but records (no stray quote)."""
    return F.regexp_replace(_ended(content), RECORD_PATTERN, "") == ""


def raw_fields(record: Column) -> Column:
    """The raw fields of one record, quotes still on quoted fields."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def well_formed(record: Column, fields: Column) -> Column:
    return F.array_join(fields, ",") == record


def field_text(raw: Column) -> Column:
    """Value text of a raw field: NULL for a bare empty field, unquoted text otherwise."""
    quoted = raw.startswith('"')
    unquoted = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(raw == "", F.lit(None).cast("string")).when(quoted, unquoted).otherwise(raw)


def typed_value(text: Column, kind: str) -> Column:
    """``text`` converted to a staging kind; NULL when it is not a valid value of that kind."""
    if kind == "string":
        return text
    if kind in ("int", "bigint"):
        target = "int" if kind == "int" else "bigint"
        return F.when(text.rlike(_INTEGER), text.try_cast(target))
    if kind in ("money", "rating"):
        target = "decimal(10,2)" if kind == "money" else "decimal(3,2)"
        return F.when(text.rlike(_DECIMAL), text.try_cast(target))
    if kind == "date":
        day = (F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
               .when(text.rlike(_US_DATE), F.try_to_date(text, "M/d/yyyy")))
        return F.when(F.year(day) >= 1, day)
    raise ValueError(f"unknown column kind {kind!r}")


def field_valid(raw: Column, kind: str) -> Column:
    """A present field is valid when it is bare empty (NULL) or converts to its kind."""
    if kind == "string":
        return raw.isNotNull()
    return raw.isNotNull() & ((raw == "") | typed_value(field_text(raw), kind).isNotNull())
