"""Self-describing JSON envelopes: ``{"schema": S, "payload": P}``.

``S`` describes ``P`` with typed fields (``string``, ``int32``, ``int64``,
``boolean``, ``float64``, ``array``, ``struct``), each ``optional`` or not, and
struct names and versions. Wrapping builds the text from a Spark struct;
unwrapping reads the payload into typed columns and the declared fields into
a table, so a target can evolve by adding columns.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamstats.functions import json as J

_TYPE_NAMES = {
    T.StringType: "string",
    T.IntegerType: "int32",
    T.LongType: "int64",
    T.BooleanType: "boolean",
    T.DoubleType: "float64",
    T.FloatType: "float32",
    T.ShortType: "int16",
    T.ByteType: "int8",
    T.BinaryType: "bytes",
}


def describe(data_type: T.DataType, optional: bool = True, name: str | None = None, version: int | None = None,
             required: set[str] | None = None) -> dict[str, Any]:
    """Envelope schema of a Spark type. ``required`` names struct fields that
    are not optional (all others are); ``name`` and ``version`` label a struct."""
    if isinstance(data_type, T.StructType):
        fields = []
        for f in data_type.fields:
            is_optional = (f.name not in required) if required is not None else f.nullable
            sub = describe(f.dataType, optional=is_optional)
            sub["field"] = f.name
            fields.append(sub)
        out: dict[str, Any] = {"type": "struct", "fields": fields, "optional": optional}
    elif isinstance(data_type, T.ArrayType):
        out = {"type": "array", "items": describe(data_type.elementType, data_type.containsNull), "optional": optional}
    else:
        out = {"type": _TYPE_NAMES[type(data_type)], "optional": optional}
    if name:
        out["name"] = name
    if version is not None:
        out["version"] = version
    return out


def wrap(payload: Column, schema: dict[str, Any]) -> Column:
    """Envelope text of a struct ``payload`` with the given schema; null fields stay as JSON null."""
    body = F.to_json(payload, {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"schema":' + json.dumps(schema, separators=(",", ":")) + ',"payload":'), body, F.lit("}"))


def string_envelope(text: Column) -> Column:
    """A text line as ``{"schema":{"type":"string","optional":false},"payload":"…"}``."""
    return wrap_scalar(text, {"type": "string", "optional": False})


def wrap_scalar(value: Column, schema: dict[str, Any]) -> Column:
    """Envelope text of a scalar column."""
    return F.concat(
        F.lit('{"schema":' + json.dumps(schema, separators=(",", ":")) + ',"payload":'), json_scalar(value), F.lit("}")
    )


def json_scalar(value: Column) -> Column:
    """A scalar as JSON text: strings quoted and escaped, SQL NULL as ``null``."""
    return F.coalesce(F.to_json(value.cast("variant")), F.lit("null"))


def open_envelope(doc: Column, require_schema: bool = True) -> tuple[Column, Column]:
    """``(schema, payload)`` variants of an envelope, given the strictly parsed
    message (:func:`streamstats.functions.json.parse_document`, computed once
    in its own column): both null unless the message has a ``schema`` field
    (when ``require_schema``) and an object ``payload``."""
    schema = J.field(doc, "$.schema")
    payload = J.field(doc, "$.payload")
    ok = J.is_kind(payload, "object")
    if require_schema:
        ok = ok & schema.isNotNull()
    return F.when(ok, schema), F.when(ok, payload)


def typed(value: Column, kind: str, spark_type: str) -> Column:
    """The variant as ``spark_type`` when its JSON class is ``kind``, else null."""
    return F.when(J.is_kind(value, kind), F.try_variant_get(value, "$", spark_type))


def declared_fields(envelopes: DataFrame, schema_col: str = "schema") -> DataFrame:
    """Top-level fields each envelope schema declares: ``field``, ``type``, ``optional``."""
    fields = F.try_variant_get(F.col(schema_col), "$.fields", "array<variant>")
    exploded = envelopes.select("*", F.explode(fields).alias("_f"))
    return exploded.select(
        *[c for c in envelopes.columns if c != schema_col],
        F.try_variant_get("_f", "$.field", "string").alias("field"),
        F.try_variant_get("_f", "$.type", "string").alias("type"),
        F.coalesce(F.try_variant_get("_f", "$.optional", "boolean"), F.lit(False)).alias("optional"),
    )


def decode_json(text: Column) -> Column:
    """A schemaless JSON message as a variant (null when it is not JSON)."""
    return J.parse_lenient(text)
