"""JSON typing rules for irregular event payloads, as native variant expressions.

Two parsing modes are used:

* lenient (:func:`parse_lenient`) - the first complete JSON value counts and
  any text after it is ignored; single quotes, truncation and empty text are
  invalid. Statistics classify events this way.
* strict (:func:`parse_document`) - the text must be exactly one JSON object,
  white space aside. Document indexes accept only such values.

Repeated object keys keep their last value (``spark.sql.variant.allowDuplicateKeys``,
set by :func:`streamstats.session.configure`).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reserved closing element for the strict parse: a JSON string of two escaped
# NUL characters around a marker. Real payloads would have to contain this exact
# escaped text, followed by "]", to defeat the trailing-text check.
_END_MARK_JSON = '"\\u0000end-of-value\\u0000"'
_END_MARK_TEXT = "\x00end-of-value\x00"

# Integers too wide for 64 bits come back from the variant parser as DECIMAL(p,0), p >= 19.
_WIDE_INTEGER = r"^DECIMAL\((19|[2-9][0-9]|[0-9]{3,}),0\)$"

# From the end of the last match: whole strings and other text, then a number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_lenient(text: Column) -> Column:
    """Variant of the first JSON value in ``text``; null when it does not parse."""
    return F.try_parse_json(text)


def parse_exact(text: Column, opening: str | None = None) -> Column:
    """Variant of ``text`` when it is exactly one JSON value, white space aside, else null.

    The text is parsed inside ``[text, END]`` with a reserved end element: any
    trailing text either breaks the array or displaces the end element, so the
    check stays a single JVM parse with no Python in the path. ``opening``
    (``{`` or ``[``) further requires an object or an array.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _END_MARK_JSON + "]")))
    exact = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARK_TEXT)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    if opening:
        exact = exact & text.rlike(r"^[ \t\r\n]*" + re.escape(opening))
    return F.when(exact, F.variant_get(wrapped, "$[0]", "variant"))


def parse_document(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON object, white space aside, else null."""
    return parse_exact(text, "{")


def field(doc: Column, path: str) -> Column:
    """The variant at JSON ``path`` (``$.a.b``), null when absent."""
    return F.try_variant_get(doc, path, "variant")


def member(value: Column, name: str) -> Column:
    """The member of an object variant with any ``name``, null when absent."""
    if re.fullmatch(r"\w+", name, re.ASCII):
        return field(value, f"$.{name}")
    return F.try_element_at(value.try_cast("map<string,variant>"), F.lit(name))  # a path cannot spell every name


def kind(value: Column) -> Column:
    """JSON class of a variant value.

    One of ``null`` (JSON null), ``boolean``, ``integer`` (whole-number literal),
    ``number`` (any other number), ``string``, ``object``, ``array``; SQL NULL
    when the value is absent.
    """
    t = F.schema_of_variant(value)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "VOID", "null")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "BIGINT", "integer")
        .when(t == "STRING", "string")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t.rlike(_WIDE_INTEGER), "integer")
        .otherwise("number")
    )


def is_kind(value: Column, name: str) -> Column:
    """True when the variant's JSON class (see :func:`kind`) is ``name``, false
    otherwise (also when absent); a comparison on the type name, cheaper than
    :func:`kind`."""
    return F.coalesce(_is_kind(F.schema_of_variant(value), name), F.lit(False))


def is_object(doc: Column, path: str = "$") -> Column:
    """True when ``doc`` has an object at JSON ``path``, without a look at its members."""
    return F.try_variant_get(doc, path, "struct<>").isNotNull()


def is_array(doc: Column, path: str = "$") -> Column:
    """True when ``doc`` has an array at JSON ``path``, without a copy of its elements."""
    return F.try_variant_get(doc, path, "array<struct<>>").isNotNull()


def _is_kind(t: Column, name: str) -> Column:
    if name == "null":
        return t == "VOID"
    if name == "boolean":
        return t == "BOOLEAN"
    if name == "integer":
        return (t == "BIGINT") | t.rlike(_WIDE_INTEGER)
    if name == "number":
        return (t == "DOUBLE") | (t == "FLOAT") | (t.startswith("DECIMAL") & ~t.rlike(_WIDE_INTEGER))
    if name == "string":
        return t == "STRING"
    if name == "object":
        return t.startswith("OBJECT")
    if name == "array":
        return t.startswith("ARRAY")
    raise ValueError(f"unknown JSON class {name!r}")


def as_text(value: Column) -> Column:
    """Scalar variant as text: strings unquoted, booleans and whole numbers as JSON text.
    Other numbers lose their spelling; :func:`spelled` keeps it."""
    return F.try_variant_get(value, "$", "string")


def spelled(text: Column, value: Column, path: str) -> Column:
    """:func:`as_text` of the ``value`` at ``path`` of the JSON ``text``, numbers as written there.

    The parser keeps ``1.50`` as 1.5. Where a number may be spelled in several ways, the
    text is parsed again with every number outside strings in quotes.
    """
    t = F.schema_of_variant(value)
    fixed = t.isin("STRING", "BOOLEAN", "VOID") | t.startswith("OBJECT") | t.startswith("ARRAY")
    fixed = fixed | ((t == "BIGINT") & (as_text(value) != "0"))
    quoted = F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
    return F.when(fixed, as_text(value)).otherwise(F.try_variant_get(F.try_parse_json(quoted), path, "string"))


def is_int32(value: Column) -> Column:
    """True when the variant is a whole-number literal within 32 bits."""
    return (F.schema_of_variant(value) == "BIGINT") & F.try_variant_get(value, "$", "int").isNotNull()


def bot_label(text: Column) -> Column:
    """Classify a change event by its top-level ``bot`` field.

    ``bot`` when the field is true, a string that trims to exactly ``true``
    (case-sensitive, trimming control characters and spaces) or a non-zero
    integer; ``non-bot`` for false, zero, fractions, other strings, null,
    objects and arrays; ``parse-error`` when the value is invalid JSON, SQL NULL,
    empty, not an object, or lacks the field.
    """
    return bot_label_of(parse_lenient(text))


def bot_label_of(parsed: Column) -> Column:
    """:func:`bot_label` of an already parsed (lenient) variant."""
    bot = field(parsed, "$.bot")
    k = kind(bot)
    is_bot = (
        F.when(k == "boolean", F.try_variant_get(bot, "$", "boolean"))
        .when(k == "string", as_text(bot).rlike(r"^[\x00-\x20]*true[\x00-\x20]*$"))
        .when(k == "integer", as_text(bot) != F.lit("0"))
        .otherwise(F.lit(False))
    )
    return F.when(k.isNull(), "parse-error").when(is_bot, "bot").otherwise("non-bot")


def website(text: Column) -> Column:
    """Site of a change event: its ``server_name`` as text.

    Strings are kept as they are; numbers and booleans become their JSON text;
    JSON null becomes ``null``; objects and arrays become the empty string;
    ``parse-error`` when the value does not parse as an object with the field.
    """
    return website_of(parse_lenient(text), text)


def website_of(parsed: Column, text: Column) -> Column:
    """:func:`website` of an already parsed (lenient) variant of ``text``."""
    name = field(parsed, "$.server_name")
    k = kind(name)
    return (
        F.when(k.isNull(), "parse-error")
        .when(k == "null", "null")
        .when(k.isin("object", "array"), "")
        .otherwise(spelled(text, name, "$.server_name"))
    )


def document_id(doc: Column, text: Column, path: str = "$.meta.id") -> Column:
    """Document id at ``path`` of a document, given parsed and as text.

    A non-empty string, or a number or boolean as its JSON text; null for JSON
    null, absent, empty, object and array ids.
    """
    value = field(doc, path)
    t = F.schema_of_variant(value)
    scalar = (t == "BOOLEAN") | (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")
    return F.when(scalar | ((t == "STRING") & (as_text(value) != "")), spelled(text, value, path))
