"""Typed access to JSON text columns.

A value is taken only when the text parses as a JSON object and the key
holds a value of the requested JSON type; a quoted number is not an
integer and ``"true"`` is not a boolean.  Malformed or truncated text gives
nulls instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON type of a field -> (type name reported for the parsed value, Spark type)
KINDS = {
    "string": ("STRING", "string"),
    "boolean": ("BOOLEAN", "boolean"),
    "int": ("BIGINT", "int"),
    "long": ("BIGINT", "bigint"),
}


def parsed(c: Column | str) -> Column:
    """The text parsed to a variant, or null when it is not one JSON value and nothing else.

    The parser ignores what follows a value.  Set between brackets and as a
    field, text with anything after its value breaks one of the two.
    """
    text = F.col(c) if isinstance(c, str) else c
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    nested = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(listed.isNotNull() & nested.isNotNull(), F.try_parse_json(text))


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object (false for null input)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, key: str, kind: str) -> Column:
    """Value of ``key`` when ``v`` is an object and the value has JSON type ``kind``."""
    json_type, spark_type = KINDS[kind]
    path = f"$.{key}"
    typed = F.schema_of_variant(F.variant_get(v, path, "variant")) == F.lit(json_type)
    return F.when(is_object(v) & typed, F.try_variant_get(v, path, spark_type))
