"""Wire encodings used by the capture connector's schemaless JSON.

Decimals travel as base64 text of the unscaled value's big-endian two's
complement bytes (``"AkmM"`` is 1499.00 at scale 2); timestamps as ISO-8601
UTC text. Both directions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changelens.functions.columns import col

_BASE64 = r"^[A-Za-z0-9+/]+={0,2}$"


def decode_base64_decimal(text: str | Column, precision: int, scale: int = 2) -> Column:
    """Base64 two's-complement unscaled integer -> decimal(precision, scale); null if unreadable.

    The bytes are read as hex, sign-extended to 64 bits and converted as a
    signed number, which covers every unscaled value of up to eight bytes.
    """
    t = col(text)
    valid = t.rlike(_BASE64) & (F.length(t) % 4 == 0)
    raw = F.when(valid, F.try_to_binary(t, F.lit("base64")))
    h = F.hex(raw)
    negative = F.substring(h, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F")
    padded = F.when(negative, F.lpad(h, 16, "F")).otherwise(F.lpad(h, 16, "0"))
    unscaled = F.conv(padded, 16, -10).try_cast("decimal(38,0)")
    value = unscaled / F.lit(10**scale)
    ok = (F.length(h) > 0) & (F.length(h) <= 16)
    return F.when(ok, value.try_cast(f"decimal({precision},{scale})"))


def decode_number_decimal(text: str | Column, precision: int, scale: int = 2) -> Column:
    """Decimal sent as a JSON number or numeric text."""
    return col(text).try_cast(f"decimal({precision},{scale})")


def encode_base64_decimal(value: str | Column, scale: int = 2) -> Column:
    """decimal -> base64 of the shortest big-endian two's-complement bytes of its unscaled value."""
    unscaled = (col(value) * F.lit(10**scale)).cast("long")
    h = F.hex(unscaled)
    even = F.when(F.length(h) % 2 == 1, F.concat(F.lit("0"), h)).otherwise(h)
    positive = F.when(F.substring(even, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F"), F.concat(F.lit("00"), even)).otherwise(even)
    # hex() of a negative long is its 16-digit two's complement; drop redundant leading FF bytes
    negative = F.regexp_replace(h, r"^(FF)+(?=[89A-F])", "")
    shortest = F.when(unscaled < 0, negative).otherwise(positive)
    return F.when(col(value).isNotNull(), F.base64(F.unhex(shortest)))


def decode_iso_timestamp(text: str | Column) -> Column:
    """ISO-8601 text with a zone designator (such as a trailing Z) -> timestamp; null if unreadable."""
    return col(text).try_cast("timestamp")
