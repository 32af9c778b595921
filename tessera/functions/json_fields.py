"""Typed reads from loosely typed JSON text, using Spark's variant functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string_field(text: Column | str, field: str) -> Column:
    """Value of ``field`` when ``text`` is a JSON object and the field is a JSON string.

    Anything else (unreadable text, a list, a missing field, a number) gives
    null, so a malformed tool argument requests nothing.
    """
    col = F.col(text) if isinstance(text, str) else text
    return variant_string_field(F.try_parse_json(col), field)


def variant_string_field(v: Column, field: str) -> Column:
    """As :func:`json_string_field`, for JSON already parsed with ``try_parse_json``."""
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    field_type = F.schema_of_variant(F.variant_get(v, "$." + field, "variant"))
    value = F.variant_get(v, "$." + field, "string")
    return F.when(is_object & (field_type == F.lit("STRING")), value)


def json_is_object(text: Column) -> Column:
    return F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"),
                      F.lit(False))
