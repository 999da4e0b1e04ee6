"""JSON column functions built on Spark's VARIANT type.

Messages arrive as schemaless JSON text. Each value is parsed once into a
variant; fields are then read by path with an explicit type check, so that a
JSON string "5" is not mistaken for the integer 5 and an absent field can be
told apart from a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _path(field: str) -> str:
    """Variant path of a top-level field; bracket form keeps dotted names whole."""
    return '$["' + field.replace('"', '\\"') + '"]'


def parse_json_object(value: Column) -> Column:
    """The value parsed as a variant when it is a JSON object, else null.

    Invalid, truncated or empty text, the literal ``null``, arrays, numbers and
    strings all give null, and so does an object with anything but white space after
    it. If an object repeats a name, the last value counts.

    Spark's parser stops at the end of the first value and ignores the rest. So the text
    is parsed as the first element of an array whose second is the text's own hash: a
    text that closes the array early cannot put its own hash behind it.
    """
    _keep_last_of_repeated_names()
    mark = F.xxhash64(value)
    parsed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = F.try_variant_get(parsed, "$[1]", "bigint") == mark
    return F.when(value.rlike(r"^\s*\{") & alone, F.variant_get(parsed, "$[0]", "variant"))


def _keep_last_of_repeated_names() -> None:
    """Let the session's JSON parser accept repeated names, which it rejects by default."""
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def object_fields(v: Column) -> Column:
    """All top-level fields of a parsed object as a map from name to variant."""
    return F.variant_get(v, "$", "map<string,variant>")


def field(v: Column, name: str) -> Column:
    """The raw variant of a field: SQL null when absent, a variant null for JSON null."""
    return F.variant_get(v, _path(name), "variant")


def is_present(v: Column, name: str) -> Column:
    """True when the field exists and is not JSON null."""
    x = field(v, name)
    return x.isNotNull() & ~F.is_variant_null(x)


def is_absent(v: Column, name: str) -> Column:
    return field(v, name).isNull()


def json_type(v: Column, name: str) -> Column:
    """Variant type name of a field (``BIGINT``, ``STRING``, ``BOOLEAN``, ``OBJECT<…>``…)."""
    return F.schema_of_variant(field(v, name))


def int_value(x: Column) -> Column:
    """An extracted field variant as BIGINT when it is a JSON integer that fits in 64 bits, else null."""
    return F.when(F.schema_of_variant(x) == "BIGINT", F.variant_get(x, "$", "bigint"))


def string_value(x: Column) -> Column:
    """An extracted field variant when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string"))


def present(x: Column) -> Column:
    """An extracted field variant exists and is not JSON null."""
    return x.isNotNull() & ~F.is_variant_null(x)


def json_int(v: Column, name: str) -> Column:
    """The field as BIGINT when it is a JSON integer that fits in 64 bits, else null."""
    return int_value(field(v, name))


def json_string(v: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return string_value(field(v, name))


def json_text(v: Column, name: str) -> Column:
    """The field as text: strings as they are, other scalars in their JSON spelling."""
    return F.try_variant_get(v, _path(name), "string")


def json_bool(v: Column, name: str) -> Column:
    """The field when it is a JSON boolean, else null."""
    x = field(v, name)
    return F.when(F.schema_of_variant(x) == "BOOLEAN", F.variant_get(x, "$", "boolean"))


def encode_json(*cols: Column | str) -> Column:
    """Serialise columns as one JSON object, keeping null fields as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def set_json_field(value: Column, name: str, new_value: Column) -> Column:
    """Add or overwrite one top-level field of a JSON object text, keeping every other field.

    Other fields, including nested objects and arrays, keep their parsed values.
    A null ``new_value`` is written as JSON null.
    """
    kept = F.map_filter(object_fields(parse_json_object(value)), lambda k, _v: k != F.lit(name))
    wrapped = F.parse_json(F.to_json(F.struct(new_value.alias("v")), {"ignoreNullFields": "false"}))
    replacement = F.variant_get(wrapped, "$.v", "variant")
    return F.to_json(F.map_concat(kept, F.create_map(F.lit(name), replacement)))
