"""Typed columns for messages whose fields only their own schemas name.

A message declares its fields, each with a name and a type. :func:`merge` gathers the
declarations of many messages into one list of columns. A name declared with another type
gets a further column, so no column is ever retyped, and a struct gains members the same way.
:func:`read_columns` fills the columns, each message by its own declarations, and
:func:`by_name` brings the columns of one name together again.

Column names are the declared names with other characters than letters, digits and
underscores replaced; names that differ only in case get a number.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamstats.functions import json as J

# Declared scalar types: the JSON classes that hold their values, and the column type.
SCALARS = {
    "string": (("string",), T.StringType()),
    "bytes": (("string",), T.StringType()),
    "boolean": (("boolean",), T.BooleanType()),
    "int8": (("integer",), T.ByteType()),
    "int16": (("integer",), T.ShortType()),
    "int32": (("integer",), T.IntegerType()),
    "int64": (("integer",), T.LongType()),
    "float32": (("integer", "number"), T.FloatType()),
    "float64": (("integer", "number"), T.DoubleType()),
}


@dataclass
class DeclaredColumn:
    """A column for the fields called ``name`` of type ``kind``."""

    name: str
    kind: str
    column: str
    members: list[DeclaredColumn] = field(default_factory=list)

    def data_type(self) -> T.DataType:
        if self.kind == "struct":
            return row_type(self.members)
        if self.kind == "array":
            return T.ArrayType(T.VariantType())
        if self.kind == "map":
            return T.MapType(T.StringType(), T.VariantType())
        return SCALARS[self.kind][1] if self.kind in SCALARS else T.StringType()


def row_type(columns: list[DeclaredColumn]) -> T.StructType:
    return T.StructType([T.StructField(c.column, c.data_type()) for c in columns])


def to_text(columns: list[DeclaredColumn]) -> str:
    """The columns as JSON text."""
    return json.dumps(columns, default=vars)


def from_text(text: str) -> list[DeclaredColumn]:
    def build(items):
        return [DeclaredColumn(i["name"], i["kind"], i["column"], build(i["members"])) for i in items]
    return build(json.loads(text))


def merge(columns: list[DeclaredColumn], declared: Iterable[dict], reserved: Iterable[str] = ()) -> list[DeclaredColumn]:
    """``columns`` with further ones for fields that ``declared`` names or types anew.

    Present columns keep their place, name and type. Declarations without a text as name are
    left out; a type outside the known ones gives a column that stays null."""
    merged = list(columns)
    for item in declared:
        name, kind = item.get("field"), item.get("type")
        if not isinstance(name, str):
            continue
        kind = kind if isinstance(kind, str) else "unknown"
        found = next((i for i, c in enumerate(merged) if (c.name, c.kind) == (name, kind)), None)
        if found is None:
            taken = {c.column.lower() for c in merged} | {r.lower() for r in reserved}
            merged.append(DeclaredColumn(name, kind, _free_name(name, taken)))
            found = len(merged) - 1
        if kind == "struct":
            old = merged[found]
            inner = item.get("fields")
            inner = [f for f in inner if isinstance(f, dict)] if isinstance(inner, list) else []
            merged[found] = DeclaredColumn(name, kind, old.column, merge(old.members, inner))
    return merged


def _free_name(name: str, taken: set[str]) -> str:
    plain = re.sub(r"\W", "_", name, flags=re.ASCII) or "field"
    candidate, number = plain, 2
    while candidate.lower() in taken:
        candidate, number = f"{plain}_{number}", number + 1
    return candidate


def conflicts(columns: list[DeclaredColumn], prefix: str = "") -> list[tuple[str, list[str]]]:
    """Names declared with several types, members as ``struct.member``, with those types."""
    kinds: dict[str, list[str]] = {}
    for c in columns:
        kinds.setdefault(c.name, []).append(c.kind)
    found = [(prefix + name, sorted(several)) for name, several in kinds.items() if len(several) > 1]
    for c in columns:
        found += conflicts(c.members, f"{prefix}{c.name}.")
    return found


def read_columns(messages: DataFrame, columns: list[DeclaredColumn], schema: str, payload: str) -> DataFrame:
    """``messages`` with ``columns`` in place of the variants of each one's ``schema`` and ``payload``.

    A value is null where the message does not declare the field with the column's type,
    the payload lacks it, or it is of another type or too wide. Of a field declared twice
    in one schema the last declaration counts.

    What a message, and each struct in it, declares is listed once and then looked up by every column."""
    kept = [c for c in messages.columns if c not in (schema, payload)]
    level = [("_message", columns, F.col(schema), F.col(payload))]
    while level:
        messages = messages.select("*", *[c for at, _, own, value in level for c in _opened(at, own, value)])
        level = [(f"{at}.{c.column}", c.members, *_struct(at, c)) for at, several, _, _ in level for c in several if c.kind == "struct"]
    return messages.select(*kept, *[_read("_message", c).alias(c.column) for c in columns])


def _opened(at: str, schema: Column, value: Column) -> list[Column]:
    """The fields that ``schema`` declares, names and types of them, and the ``value``."""
    fields = F.try_variant_get(schema, "$.fields", "array<variant>")
    declared = F.transform(fields, lambda f: F.struct(
        F.try_variant_get(f, "$.field", "string").alias("name"), F.try_variant_get(f, "$.type", "string").alias("kind")))
    return [fields.alias(f"{at}.fields"), F.reverse(declared).alias(f"{at}.declared"), value.alias(f"{at}.value")]


def _place(at: str, column: DeclaredColumn) -> Column:
    """Where the message declares the column's name, counted from its last field; null if nowhere."""
    return F.nullif(F.array_position(F.col(f"`{at}.declared`.name"), F.lit(column.name)), F.lit(0)).cast("int")


def _is_declared(at: str, column: DeclaredColumn) -> Column:
    return F.get(F.col(f"`{at}.declared`"), _place(at, column) - 1)["kind"] == column.kind


def _struct(at: str, column: DeclaredColumn) -> tuple[Column, Column]:
    """Schema and value of a struct; the value is null unless it is an object and declared as a struct."""
    value = J.member(F.col(f"`{at}.value`"), column.name)
    return (F.try_element_at(F.col(f"`{at}.fields`"), -_place(at, column)),
            F.when(_is_declared(at, column) & J.is_object(value), value))


def _read(at: str, column: DeclaredColumn) -> Column:
    if column.kind == "struct":
        inner = f"{at}.{column.column}"
        return F.when(F.col(f"`{inner}.value`").isNotNull(), F.struct(*[_read(inner, c).alias(c.column) for c in column.members]))
    value = J.member(F.col(f"`{at}.value`"), column.name)
    if column.kind in ("array", "map"):
        # Null for values of other types.
        return F.when(_is_declared(at, column), value.try_cast(column.data_type()))
    if column.kind in SCALARS:
        classes, data_type = SCALARS[column.kind]
        fits = J.is_kind(value, classes[0])
        for other in classes[1:]:
            fits = fits | J.is_kind(value, other)
        return F.when(_is_declared(at, column) & fits, F.try_variant_get(value, "$", data_type.simpleString()))
    return F.lit(None).cast("string")


def by_name(columns: list[DeclaredColumn], parent: Column | None = None) -> Column:
    """A struct with one field for each declared name, spelled as declared.

    Where a name has columns of several types, the one that holds the message's value
    counts, as a variant."""
    names = dict.fromkeys(c.name for c in columns)
    return F.struct(*[_named([c for c in columns if c.name == name], parent).alias(name) for name in names])


def _named(several: list[DeclaredColumn], parent: Column | None) -> Column:
    values = []
    for c in several:
        value = F.col(c.column) if parent is None else parent.getField(c.column)
        if c.kind == "struct":
            value = F.when(value.isNotNull(), by_name(c.members, value))
        if len(several) > 1:
            nested = c.kind in ("struct", "array", "map")
            value = F.to_variant_object(value) if nested else value.cast("variant")
        values.append(value)
    return F.coalesce(*values) if len(values) > 1 else values[0]
