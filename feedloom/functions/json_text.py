"""Strict parsing and lossless serialization of JSON messages."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keep null fields and write timestamps in UTC, regardless of the session config.
WRITE_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}
_SENTINEL_KEY = "_end_of_payload"
# Randomized per process so that a payload cannot forge the sentinel.
_SENTINEL_VALUE = secrets.randbits(63)


def parse_json_object(payload: Column, fields_ddl: str) -> Column:
    """Parse JSON into a struct with the given DDL fields, or null unless it is exactly one complete object.

    A field of the wrong type becomes null without affecting the other fields.

    ``from_json`` alone ignores trailing content and returns partial results for truncated input.
    To detect both, the payload is wrapped in an array and followed by a sentinel element, which
    the parser reaches only if the payload is properly terminated.

    The result is a single-row generator expression and must be used at the top level of a ``select``.
    This stops Catalyst from duplicating the parse in every downstream filter that references a field.
    """
    wrapped = F.concat(
        F.lit('{"items":['),
        payload,
        F.lit(f',{{"{_SENTINEL_KEY}":{_SENTINEL_VALUE}}}]}}'),
    )
    schema = (
        f"items array<struct<{fields_ddl}, {_SENTINEL_KEY} bigint>>, trouble string"
    )

    def extract_valid_object(parsed: Column) -> Column:
        items = parsed["items"]
        is_complete = (F.size(items) == 2) & (
            F.get(items, 1)[_SENTINEL_KEY] == _SENTINEL_VALUE
        )
        is_well_formed = (
            parsed["trouble"].isNull() | F.try_parse_json(payload).isNotNull()
        )
        return F.when(is_complete & is_well_formed, F.get(items, 0))

    return F.explode(
        F.transform(
            F.array(F.from_json(wrapped, schema, _READ_OPTIONS)), extract_valid_object
        )
    )


def has_field(payload: Column, parsed: Column, name: str) -> Column:
    """Check whether a JSON object has a top-level field, even if its value is null.

    ``parsed`` is the struct from :func:`parse_json_object`, which is enough for nearly all messages.
    The payload is rescanned only when the field could be an explicit null.
    """
    is_explicit_null = payload.contains("null") & F.array_contains(
        F.json_object_keys(payload), name
    )
    return parsed.isNotNull() & (parsed[name].isNotNull() | is_explicit_null)


def is_missing(variant: Column) -> Column:
    """Check whether a variant field is absent or JSON null."""
    return variant.isNull() | F.is_variant_null(variant)


def is_integer(variant: Column) -> Column:
    """Check whether a variant is a JSON integer. Integers beyond 64 bits are typed as high-precision decimals."""
    return F.schema_of_variant(variant).rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$")


def is_boolean(variant: Column) -> Column:
    """Check whether a variant is JSON ``true`` or ``false``."""
    return F.schema_of_variant(variant) == "BOOLEAN"


def to_json_message(*fields: Column | str) -> Column:
    """Serialize the given fields as a JSON object."""
    return F.to_json(F.struct(*fields), WRITE_OPTIONS)


def drop_field(payload: Column, name: str) -> Column:
    """Remove a top-level field from a JSON object string, preserving the other fields' values and types."""
    fields = F.from_json(payload, "map<string, variant>")
    return F.to_json(F.map_filter(fields, lambda key, _: key != name))


def prepend_field(payload: Column, name: str, number: Column) -> Column:
    """Prepend a numeric field to a JSON object string. The object must not be empty."""
    rest = F.substr(payload, F.instr(payload, "{") + 1)
    return F.concat(F.lit(f'{{"{name}":'), number.cast("string"), F.lit(","), rest)
