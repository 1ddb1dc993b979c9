"""Reading paths out of parsed JSON documents (``VARIANT`` columns).

JSON ``null`` is treated as absent throughout: a typed read of it gives
SQL NULL, and :func:`has_value` is false for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with a costly ``value``, such as a parsed document, computed once however often ``use`` names it.

    Spark computes an expression anew wherever it stands within a condition.
    """
    return F.transform(F.array(value), use)[0]


def end_mark(text: Column) -> Column:
    """A number put behind a document to see that the text ends with it; a text can't hold its own hash."""
    return F.xxhash64(text).cast("string")


def parse_document(text: Column) -> Column:
    """Parse JSON text once; invalid text, and documents repeating a key, give NULL.

    The parser stops after the first document, so the text is parsed as the first
    item of a list and must be followed by the second: anything but blanks behind the
    document makes it invalid.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end_mark(text), F.lit("]")))
    return once(listed, lambda both: F.when(
        F.try_variant_get(both, "$[1]", "string") == end_mark(text), F.try_variant_get(both, "$[0]", "variant")))


def parse_large_bundle(text: Column) -> Column:
    """The envelope of a bundle too large for one value, its records parsed one by one.

    A struct of ``resourceType``, ``type`` and ``entry``, a list of variants; NULL where
    :func:`parse_document` would give NULL.  Only repeated keys in parts of the envelope
    other than its records are not noticed.
    """
    whole = F.concat(F.lit('{"doc":'), text, F.lit(',"end":'), end_mark(text), F.lit("}"))
    read = F.from_json(whole, "struct<doc: struct<resourceType: string, type: string, entry: array<string>>, end: string>")
    keys = once(F.json_object_keys(text), lambda k: F.size(k) == F.size(F.array_distinct(k)))
    unique = F.coalesce(keys, F.lit(True))  # a document that is no object has no keys

    def envelope(parsed: Column, records: Column) -> Column:
        valid = (parsed["end"] == end_mark(text)) & unique & F.coalesce(F.forall(records, lambda r: r.isNotNull()), F.lit(True))
        return F.when(valid, F.struct(parsed["doc"]["resourceType"].alias("resourceType"), parsed["doc"]["type"].alias("type"),
                                      records.alias("entry")))

    return once(read, lambda parsed: once(
        F.transform(parsed["doc"]["entry"], lambda e: F.try_parse_json(F.coalesce(e, F.lit("null")))),
        lambda records: envelope(parsed, records)))


def field(doc: Column, path: str, dtype: str = "string") -> Column:
    """Typed value at a JSON path such as ``$.code.coding[0].code``; NULL if absent or not convertible."""
    return F.try_variant_get(doc, path, dtype)


def variant_at(doc: Column, path: str) -> Column:
    """The sub-document at a path, still a variant; SQL NULL only when the key is absent."""
    return F.try_variant_get(doc, path, "variant")


def has_key(doc: Column, path: str) -> Column:
    """True when the key exists, whatever its value (JSON null included)."""
    return variant_at(doc, path).isNotNull()


def has_value(doc: Column, path: str) -> Column:
    """True when the key exists and holds something other than JSON null."""
    sub = variant_at(doc, path)
    return sub.isNotNull() & ~F.is_variant_null(sub)


def json_type(doc: Column, path: str) -> Column:
    """Type name of the value at a path (``STRING``, ``BIGINT``, ``OBJECT<...>`` ...)."""
    return F.schema_of_variant(variant_at(doc, path))


def text_value(doc: Column, path: str) -> Column:
    """The value at a path only when it is a JSON string, else NULL."""
    return F.when(json_type(doc, path) == F.lit("STRING"), field(doc, path, "string"))


NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def as_number(doc: Column, path: str) -> Column:
    """A JSON number, or text that reads as a number with a decimal point, as double.

    Booleans, objects and text such as ``72,5``, ``5d`` or ``NaN`` give NULL.
    """
    sub = variant_at(doc, path)
    kind = F.schema_of_variant(sub)
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    as_text = F.try_variant_get(sub, "$", "string")
    return (
        F.when(numeric, F.try_variant_get(sub, "$", "double"))
        .when((kind == F.lit("STRING")) & as_text.rlike(NUMBER), as_text.try_cast("double"))
    )
