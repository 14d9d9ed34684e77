"""Canonical text of typed values and row fingerprints.

Two tables hold "the same" row when their typed values agree, even if the
columns come in another order or a decimal has another scale.  We therefore
compare and hash a canonical text of each value:

- strings as stored (case, blanks and Unicode form count);
- dates ``YYYY-MM-DD``, timestamps ``YYYY-MM-DD HH:MM:SS.ffffff``;
- integers in decimal;
- decimals in plain notation without trailing fractional zeros or trailing point
  (``1200.50`` gives ``1200.5``, ``7.00`` gives ``7``);
- booleans ``true``/``false``, binary as hex, nested values as JSON;
- NULL stays NULL (the fingerprint gives it its own marker).

The fingerprint writes each value as ``<length>:<text>`` (NULL as ``-1:``), so a
separator inside a value can never shift fields, and takes the first 15 hex
digits of the MD5 of that text: a non-negative 60-bit number that any engine
with MD5 can reproduce.  Everything stays a built-in JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def value_text(col: Column, dtype: T.DataType) -> Column:
    """Canonical text of one typed column; NULL stays NULL."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.DecimalType):
        plain = col.cast("string")
        if dtype.scale == 0:
            return plain
        trimmed = F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", "")
        return F.when(plain.contains("."), trimmed).otherwise(plain)
    if isinstance(dtype, _INTEGRAL):
        return col.cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(col))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return col.cast("string")
    if isinstance(dtype, T.MapType):
        return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(col))))
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        return F.to_json(col)
    return col.cast("string")


def number_text(col: Column, dtype: T.DataType) -> Column:
    """Text of a float or double as a decimal of the same value writes it.

    ``12.5`` gives ``12.5`` and ``1e3`` gives ``1000``.  Values that a decimal
    cannot hold exactly (NaN, infinity, extreme exponents) keep their own text.
    """
    value = col.cast("string").cast("double") if isinstance(dtype, T.FloatType) else col
    forms = []
    for exact in (T.DecimalType(38, 18), T.DecimalType(38, 0)):
        number = value.try_cast(exact)
        forms.append(F.when(number.cast("double") == value, value_text(number, exact)))
    return F.coalesce(*forms, col.cast("string"))


def lower_name_order(df: DataFrame, columns: list[str] | None = None) -> list[str]:
    """Column names in ascending order of their lower-cased form."""
    names = columns if columns is not None else df.columns
    return sorted(names, key=lambda c: (c.lower(), c))


def encoded_row(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Length-prefixed canonical text of a row over the given columns.

    Columns are taken in ascending order of their lower-cased name, so the
    encoding does not depend on the table's column order.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in lower_name_order(df, columns):
        text = value_text(F.col(f"`{name}`"), types[name])
        parts.append(F.when(text.isNull(), F.lit("-1:"))
                     .otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    if not parts:
        return F.lit("")
    return F.concat(*parts)


def md5_60(text: Column) -> Column:
    """First 15 hex digits of MD5 of the UTF-8 text, as a non-negative bigint."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def row_fingerprint_col(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Portable 60-bit row fingerprint (MD5 based) over the canonical encoding."""
    return md5_60(encoded_row(df, columns))


def row_digest(df: DataFrame, columns: list[str] | None = None) -> list[Column]:
    """Two independently seeded 64-bit hashes of a row's typed values (a 128-bit digest).

    Every value is followed by its NULL flag, so NULLs in different columns
    never hash alike.  Grouping by the digest instead of by all columns keeps a
    shuffle at 16 bytes per row however wide the row is; two distinct rows
    share a digest with probability about 2**-128.
    """
    names = columns if columns is not None else df.columns
    parts = []
    for c in names:
        col = F.col(f"`{c}`")
        parts += [col, col.isNull()]
    return [F.xxhash64(*parts).alias("_d1"), F.xxhash64(F.lit("second seed"), *parts).alias("_d2")]
