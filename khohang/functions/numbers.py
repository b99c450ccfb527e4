"""Native numeric parsing of text columns.

Landed numbers are text such as ``' 2'``, ``'1.0'``, ``'2.5'``, ``'1,5'`` or
junk (``'N/A'``, ``'-'``, ``'abc'``). ANSI casts would raise on junk, so every
parse goes through ``try_cast`` and returns NULL on failure; callers choose
the default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from khohang.functions.text import _col, strip

MONEY = "decimal(18,2)"
_WIDE = "decimal(38,6)"


def parse_decimal(c) -> Column:
    """Text to ``decimal(38,6)``, NULL when it is not a number."""
    # A failed cast is far slower than looking for a digit first.
    return F.when(_col(c).cast("string").rlike(r"\p{Nd}"), strip(c).try_cast(_WIDE))


def _digits(c) -> Column:
    """The integer that a text of one to nine digits holds, else NULL: most landed
    counts, read without the wide decimal that other numbers need."""
    s = _col(c).cast("string")
    return F.when(s.rlike(r"\A[0-9]{1,9}\z"), s.try_cast("int"))


def parse_money(c, default=0, clamp_negative: bool = True) -> Column:
    """Money as ``decimal(18,2)``; unparseable gives ``default``; negatives
    give ``default`` too unless ``clamp_negative`` is off."""
    s = _col(c).cast("string")
    # Plain amounts need no rounding and fit as they are.
    plain = F.when(s.rlike(r"\A[0-9]{1,15}(?:\.[0-9]{1,2})?\z"), s.try_cast(MONEY))
    v = parse_decimal(c)
    if clamp_negative:
        v = F.when(v < 0, F.lit(None)).otherwise(v)
    v = F.coalesce(plain, v.try_cast(MONEY))
    if default is None:
        return v
    return F.coalesce(v, F.lit(default).cast(MONEY))


def parse_int_trunc(c) -> Column:
    """Text to an integer truncated toward zero, NULL when unparseable."""
    return F.coalesce(_digits(c), parse_decimal(c).try_cast("int"))


def parse_quantity(c, default=0, min_value=None, below_min=None) -> Column:
    """Integer quantity (truncated); unparseable or negative gives ``default``.

    With ``min_value`` set, values below it become ``below_min``.
    """
    v = parse_int_trunc(c)
    if min_value is not None:
        v = F.when(v < min_value, F.lit(below_min)).otherwise(v)
    else:
        v = F.when(v < 0, F.lit(None)).otherwise(v)
    return F.coalesce(v, F.lit(default)).cast("int") if default is not None else v.cast("int")


def is_nonzero_number(c) -> Column:
    """True when the text parses as a number other than zero."""
    return F.coalesce(_digits(c) != 0, parse_decimal(c) != 0, F.lit(False))


def ratio(num, den, scale: int, out_type: str) -> Column:
    """``num / den`` rounded half-up to ``scale`` places, 0 unless ``den > 0``."""
    num, den = _col(num), _col(den)
    q = F.round(F.try_divide(num.cast("decimal(28,2)"), den.cast("decimal(18,2)")), scale)
    return F.when(den > 0, q).otherwise(F.lit(0)).cast(out_type)


def pct(num, den, scale: int, out_type: str) -> Column:
    """``num / den * 100`` rounded half-up to ``scale`` places, 0 unless ``den > 0``."""
    num, den = _col(num), _col(den)
    q = F.round(F.try_divide(num.cast("decimal(28,2)"), den.cast("decimal(18,2)")) * 100, scale)
    return F.when(den > 0, q).otherwise(F.lit(0)).cast(out_type)
