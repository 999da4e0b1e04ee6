"""Decoding decimals that the capture writes as base64 text.

With the capture's base64 decimal setting, a decimal travels as the base64 of
its unscaled value in big-endian two's-complement bytes, using as few bytes
as the value needs. Decoding stays in built-in expressions: bytes to hex,
sign extension to 128 bits, then a base conversion of each half.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_base64_decimal(encoded: Column, precision: int = 38, scale: int = 2) -> Column:
    """The decimal in ``encoded`` at ``scale``; null for null or empty input, or more than 38 digits."""
    hexed = F.hex(F.unbase64(encoded))
    negative = F.substring(hexed, 1, 1).isin(list("89ABCDEF"))
    widened = F.when(negative, F.lpad(hexed, 32, "F")).otherwise(F.lpad(hexed, 32, "0"))
    high = F.conv(F.substring(widened, 1, 16), 16, -10).cast("decimal(19,0)")
    low = F.conv(F.substring(widened, 17, 16), 16, 10).cast("decimal(20,0)")
    unscaled = F.try_add(F.try_multiply(high, F.lit(Decimal(2**64))), low)
    # the point is set in the digits: arithmetic on them would round long values
    plain = F.replace(unscaled.cast("string"), F.lit("-"), F.lit(""))
    digits = F.lpad(plain, F.greatest(F.length(plain), F.lit(scale + 1)), F.lit("0"))
    whole = F.substring(digits, F.lit(1), F.length(digits) - scale)
    text = F.concat(F.when(unscaled < 0, "-").otherwise(""), whole, F.lit("."), F.substring(digits, F.length(digits) - scale + 1, F.lit(scale)))
    return F.when((F.length(hexed) > 0) & (F.length(hexed) <= 32), text.try_cast(f"decimal({precision},{scale})"))
