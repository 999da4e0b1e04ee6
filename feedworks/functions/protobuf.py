"""Protobuf's binary wire format as column functions, for flat messages.

Spark reads and writes Protobuf only with an extra package and a compiled message
definition. A flat message needs neither: each field is a tag byte followed by a
number in base 128, or by a length and that many bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

VARINT, BYTES = 0, 2


@dataclass(frozen=True)
class ProtoField:
    """A field of a message: its number (up to 15), its type and the column that fills it."""

    number: int
    kind: str
    name: str


def varint(number: Column) -> Column:
    """A whole number from 0 on as base-128 bytes, lowest first, in the shortest form."""
    last = F.floor((F.length(F.bin(number)) - 1) / 7).cast("int")

    def digit(place: Column) -> Column:
        low = F.call_function("shiftright", number, place * 7).bitwiseAND(F.lit(127))
        return F.lpad(F.hex(low + F.when(place < last, 128).otherwise(0)), 2, "0")

    return F.unhex(F.array_join(F.transform(F.sequence(F.lit(0), last), digit), ""))


def encode_field(field: ProtoField, value: Column) -> Column:
    """One field with its tag; nothing for null, while 0 and empty text are written."""
    if field.kind == "string":
        data = value.cast("binary")
        body, wire = F.concat(varint(F.octet_length(data).cast("bigint")), data), BYTES
    else:
        body, wire = varint(value.cast("bigint")), VARINT
    tag = F.unhex(F.lit(f"{field.number << 3 | wire:02x}"))
    return F.coalesce(F.concat(tag, body), F.unhex(F.lit("")))


def encode_message(fields: list[ProtoField]) -> Column:
    """The columns named by ``fields`` as one message, in field order."""
    ordered = sorted(fields, key=lambda f: f.number)
    return F.concat(*[encode_field(f, F.col(f"`{f.name}`")) for f in ordered])


def message_definition(name: str, fields: list[ProtoField]) -> str:
    """The message as a ``.proto`` file, from which readers in any language generate their code."""
    lines = [f"  optional {f.kind} {f.name} = {f.number};" for f in sorted(fields, key=lambda f: f.number)]
    return "\n".join(['syntax = "proto3";', "", f"message {name} {{", *lines, "}"])
