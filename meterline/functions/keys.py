"""The trip key: an MD5 over the text of seven trip columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.config import KEY_NULL_MARKER
from meterline.functions.temporal import second_text

# Columns hashed into a trip key, in order: vendor, both times, both zones, fare
# and total. The total keeps a charge and its reversal apart.
TRIP_KEY_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "fare_amount",
    "total_amount",
)


def double_text(c: Column) -> Column:
    """A double as its shortest decimal text with a decimal point (``4.0``,
    ``-17.5``, ``0.0001``). Spark prints very small and very large magnitudes in
    E notation; those are re-spelled in plain notation through an exact decimal."""
    s = c.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(s.try_cast(T.DecimalType(38, 18)).cast("string"), "0+$", ""), r"\.$", ".0"
    )
    return F.when(s.contains("E") & plain.isNotNull(), plain).otherwise(s)


def key_text(c: Column, dtype: T.DataType) -> Column:
    """Text of one key part as hashed: timestamps ``yyyy-MM-dd HH:mm:ss``, doubles
    in shortest form, integers in decimal."""
    if isinstance(dtype, T.TimestampNTZType):
        return second_text(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c)
    return c.cast("string")


def surrogate_key(parts: list[tuple[Column, T.DataType]]) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``-``; a NULL part is written
    as a fixed marker so NULLs still separate keys."""
    texts = [F.coalesce(key_text(c, t), F.lit(KEY_NULL_MARKER)) for c, t in parts]
    return F.md5(F.concat_ws("-", *texts))


def trip_key(schema: T.StructType) -> Column:
    """The trip key over a raw-layout frame with schema ``schema``."""
    types = {f.name: f.dataType for f in schema.fields}
    return surrogate_key([(F.col(n), types[n]) for n in TRIP_KEY_COLUMNS])


def packed_text(c: Column) -> Column:
    """Text as bytes for grouping: different texts have different bytes, and 32
    lower-case hex digits, as in a trip key, take half the room."""
    text = c.cast("string")
    digits = F.unhex(text)
    is_key = (F.length(text) == 32) & (F.lower(F.hex(digits)) == text)
    return F.when(is_key, F.concat(F.lit(bytearray(b"\0")), digits)).otherwise(F.concat(F.lit(bytearray(b"\1")), text.cast("binary")))


def unpacked_text(packed: Column) -> Column:
    """The text that ``packed_text`` was given."""
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.lit(bytearray(b"\0")), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
