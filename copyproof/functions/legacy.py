"""Legacy SQL dialect helpers as built-in Spark column expressions.

Each helper gives the source dialect's result on Spark columns, so rewritten
jobs keep their meaning: NULL helpers, string positions and padding, regex
tests, month arithmetic, boundary-counting date differences, masked
formatting, tax-id normalisation, address keys and code recoding.  None is a
UDF; all stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ----------------------------------------------------------------- NULL helpers


def zero_if_null(c: Column, dtype: str) -> Column:
    """``ZEROIFNULL(x)`` keeping the column's declared type."""
    return F.coalesce(c, F.lit(0).cast(dtype))


def null_if_zero(c: Column) -> Column:
    """``NULLIFZERO(x)``: NULL when the value equals 0."""
    return F.nullif(c, F.lit(0))


def nvl(c: Column, default: Column) -> Column:
    """``NVL(a, b)``: ``a`` unless NULL."""
    return F.nvl(c, default)


# ------------------------------------------------------------- string helpers


def position(needle: str, haystack: Column) -> Column:
    """``POSITION(a IN b)``: 1-based position of the first ``a``, 0 if none."""
    return F.locate(needle, haystack)


def oreplace(c: Column, search: str, replacement: str | None) -> Column:
    """``OREPLACE(s, a, b)``; a NULL replacement deletes the matches."""
    return F.replace(c, F.lit(search), F.lit(replacement if replacement is not None else ""))


def lpad_cut(c: Column, width: int, fill: str) -> Column:
    """``LPAD``: pad on the left to ``width``, cutting longer values to ``width``."""
    return F.lpad(c, width, fill)


def blanks_removed(c: Column) -> Column:
    """Every blank deleted."""
    return F.replace(c, F.lit(" "), F.lit(""))


# -------------------------------------------------------------- regex helpers


def regexp_similar(c: Column, pattern: str) -> Column:
    """``REGEXP_SIMILAR``: 1 when the whole value matches, else 0 (NULL stays NULL)."""
    return F.when(c.isNull(), F.lit(None).cast("int")).when(
        c.rlike(f"(?s)^(?:{pattern})$"), F.lit(1)).otherwise(F.lit(0))


def position_after(c: Column, literal: str) -> Column:
    """Position just after the first occurrence of ``literal``; 0 when absent."""
    pos = F.instr(c, literal)
    return F.when(pos > 0, pos + F.lit(len(literal))).otherwise(F.lit(0))


# --------------------------------------------------------------- date helpers


def add_months_clamped(d: Column, months: int) -> Column:
    """``ADD_MONTHS``: a day past the target month's end becomes its last day."""
    return F.add_months(d, months)


def minus_seconds(ts: Column, seconds: int) -> Column:
    """Timestamp minus a whole number of seconds, without zone."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def quarter_start(ts: Column) -> Column:
    """First day of the value's calendar quarter."""
    return F.to_date(F.date_trunc("quarter", ts))


def months_crossed(start: Column, end: Column) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end`` (31 Jan to 1 Feb is 1)."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def years_crossed(start: Column, end: Column) -> Column:
    """Calendar year boundaries crossed from ``start`` to ``end``."""
    return F.year(end) - F.year(start)


# Legacy format masks and their Spark datetime patterns, longest tokens first.
MASK_TOKENS = [("YYYY", "yyyy"), ("HH24", "HH"), ("MI", "mm"), ("SS", "ss"), ("MM", "MM"),
               ("DD", "dd"), ("YY", "yy")]


def mask_to_pattern(mask: str) -> str:
    """Translate a legacy mask such as ``YYYY-MM-DD HH24:MI:SS`` to a Spark pattern."""
    out, i = [], 0
    while i < len(mask):
        for tok, rep in MASK_TOKENS:
            if mask.startswith(tok, i):
                out.append(rep)
                i += len(tok)
                break
        else:
            ch = mask[i]
            out.append(ch if not ch.isalpha() else f"'{ch}'")
            i += 1
    return "".join(out)


def to_char(c: Column, mask: str) -> Column:
    """``TO_CHAR(value, mask)``."""
    return F.date_format(c, mask_to_pattern(mask))


def to_timestamp_masked(c: Column, mask: str) -> Column:
    """``TO_TIMESTAMP(text, mask)`` without zone; a bad value gives NULL, never an error."""
    return F.try_to_timestamp(c, F.lit(mask_to_pattern(mask))).cast("timestamp_ntz")


def digits_as_int(c: Column, start: int, length: int) -> Column:
    """Characters ``start``..``start+length-1`` as an integer when all ASCII digits, else NULL."""
    part = F.substring(c, start, length)
    return F.when(part.rlike(f"^[0-9]{{{length}}}$"), part.cast("int"))


# ------------------------------------------------------------ identifier rules

# Noise removed from raw tax ids, in this order.
TAX_ID_NOISE = [" ", ".", "'", "-", "#", '"', ",", ":", "RSIN", "N°", "°"]


def strip_noise(c: Column, noise: list[str] = TAX_ID_NOISE) -> Column:
    """Remove every occurrence of each noise text, one after the other."""
    out = c
    for n in noise:
        out = F.replace(out, F.lit(n), F.lit(""))
    return out


def _before_marker(c: Column, marker: str) -> tuple[Column, Column]:
    pos = F.instr(c, marker)
    return pos, F.substring(c, pos - 9, 9)


def normalize_identifier(raw: Column, country: Column) -> Column:
    """Nine-character identifier from a raw tax id by ordered rules, else NULL.

    The rules, first match wins (``c`` is the id without noise, ``L`` its length):
    ``NL`` inside (L>=11) gives the 9 characters after it; a ``B`` after
    position 9 (L>=12), a ``V`` or ``L0`` after position 9 (L>=10) give the 9
    characters before it; ``00`` + 9 characters (L=11) drops the zeros; 9
    characters starting ``8`` or ``00`` stay; 8 starting ``0`` or any 7 are
    left-padded with zeros; Austrian ids ending ``.0`` keep their first 9
    characters (length 11) or get ``00`` before their first 7 (length 9); an
    opening bracket after position 9 (L>=10) gives the 9 characters before it.
    """
    c = strip_noise(raw)
    n = F.length(c)
    nl = F.instr(c, "NL")
    b_pos, b_val = _before_marker(c, "B")
    v_pos, v_val = _before_marker(c, "V")
    l0_pos, l0_val = _before_marker(c, "L0")
    br_pos, br_val = _before_marker(c, "(")
    raw_len = F.length(raw)
    return (F.when((n >= 11) & (nl > 0), F.substring(c, nl + 2, 9))
            .when((n >= 12) & (b_pos > 9), b_val)
            .when((n >= 10) & (v_pos > 9), v_val)
            .when((n >= 10) & (l0_pos > 9), l0_val)
            .when((n == 11) & c.startswith("00"), F.substring(c, 3, 9))
            .when((n == 9) & (c.startswith("8") | c.startswith("00")), c)
            .when(((n == 8) & c.startswith("0")) | (n == 7), F.lpad(c, 9, "0"))
            .when((country == "AT") & (raw_len == 11) & raw.endswith(".0"), F.substring(raw, 1, 9))
            .when((country == "AT") & (raw_len == 9) & raw.endswith(".0"),
                  F.concat(F.lit("00"), F.substring(raw, 1, 7)))
            .when((n >= 10) & (br_pos > 9), br_val))


# ------------------------------------------------------------ keys and codes


def composite_key(required: Column, *optional: Column, sep: str = "&") -> Column:
    """Trimmed parts joined by ``sep`` with every blank removed; NULL without the required part."""
    req = F.trim(required)
    parts = [req] + [F.coalesce(F.trim(o), F.lit("")) for o in optional]
    joined = F.concat_ws(sep, *parts)
    return F.when(req.isNotNull() & (req != ""), blanks_removed(joined))


def land_code(location: Column, *address_parts: Column, foreign_from: int = 5000,
              home: int = 6030) -> Column:
    """Country code: foreign codes as they are, the home country for municipalities.

    A missing or zero code still gives the home country when any address part is present.
    """
    has_addr = F.lit(False)
    for p in address_parts:
        has_addr = has_addr | p.isNotNull()
    return (F.when(location >= foreign_from, location)
            .when((location < foreign_from) & (location != 0), F.lit(home))
            .when((location.isNull() | (location == 0)) & has_addr, F.lit(home))
            .otherwise(F.lit(0)))


def municipality_code(location: Column, foreign_from: int = 5000) -> Column:
    """Municipality code: the code when below the foreign band and not 0, else 0."""
    return F.when((location < foreign_from) & (location != 0), location).otherwise(F.lit(0))
