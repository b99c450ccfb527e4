"""Native date parsing and calendar arithmetic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from khohang.functions.text import _col, clean_text

# Per-value date formats, tried in this order; the first that parses the
# whole value with a year inside the allowed range wins. Day-first always
# precedes month-first.
VALUE_FORMATS = [
    "d/M/yyyy",
    "d-M-yyyy",
    "d.M.yyyy",
    "yyyy-M-d",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy H:m:s",
    "d-M-yyyy H:m:s",
    "yyyy-M-d H:m:s",
    "d/M/yyyy H:m",
    "yyyyMMdd",
]

# Shape of a value each format can parse: day, month, hour, minute and
# second take one or two digits, the year exactly four. Testing the shape
# first avoids a failing parse attempt, which is costly, for every format.
_D = r"\d{1,2}"
FORMAT_SHAPES = {
    "d/M/yyyy": rf"^{_D}/{_D}/\d{{4}}$",
    "d-M-yyyy": rf"^{_D}-{_D}-\d{{4}}$",
    "d.M.yyyy": rf"^{_D}\.{_D}\.\d{{4}}$",
    "yyyy-M-d": rf"^\d{{4}}-{_D}-{_D}$",
    "yyyy/M/d": rf"^\d{{4}}/{_D}/{_D}$",
    "M/d/yyyy": rf"^{_D}/{_D}/\d{{4}}$",
    "d/M/yyyy H:m:s": rf"^{_D}/{_D}/\d{{4}} {_D}:{_D}:{_D}$",
    "d-M-yyyy H:m:s": rf"^{_D}-{_D}-\d{{4}} {_D}:{_D}:{_D}$",
    "yyyy-M-d H:m:s": rf"^\d{{4}}-{_D}-{_D} {_D}:{_D}:{_D}$",
    "d/M/yyyy H:m": rf"^{_D}/{_D}/\d{{4}} {_D}:{_D}$",
    "yyyyMMdd": r"^\d{8}$",
}


def _year_last(sep: str, day: int, month: int) -> Callable[[Column], Column]:
    """Rewrites a date whose year comes last; ``day`` and ``month`` are 1 or 2, their places."""
    def iso(s: Column) -> Column:
        parts = {1: F.substring_index(s, sep, 1), 2: F.substring_index(F.substring_index(s, sep, 2), sep, -1)}
        return F.concat(F.substring(s, -4, 4), F.lit("-"), parts[month], F.lit("-"), parts[day])
    return iso


# Texts of these shapes become year-month-day texts, which Spark casts to a date several
# times faster than it parses a pattern.
ISO_TEXTS = {
    "d/M/yyyy": _year_last("/", 1, 2),
    "d-M-yyyy": _year_last("-", 1, 2),
    "d.M.yyyy": _year_last(".", 1, 2),
    "M/d/yyyy": _year_last("/", 2, 1),
    "yyyy-M-d": lambda s: s,
    "yyyy/M/d": lambda s: F.translate(s, "/", "-"),
}

# Whole-column formats tested per landed file, in this order.
COLUMN_FORMATS = [
    "d/M/yyyy",
    "d-M-yyyy",
    "yyyy-M-d",
    "M/d/yyyy",
    "yyyyMMdd",
    "d/M/yyyy H:m:s",
]


def parse_with_format(s: Column, fmt: str) -> Column:
    """Date of ``s`` under one pattern, NULL when it does not parse."""
    day = fmt.removesuffix(" H:m:s")
    if fmt in ISO_TEXTS:
        parsed = ISO_TEXTS[fmt](s).try_cast("date")
    elif day in ISO_TEXTS:
        time = F.substring_index(s, " ", -1)
        parsed = F.concat_ws(" ", ISO_TEXTS[day](F.substring_index(s, " ", 1)), time).try_cast("timestamp_ntz").cast("date")
    else:
        parsed = F.to_date(F.try_to_timestamp(s, F.lit(fmt)))
    shape = FORMAT_SHAPES.get(fmt)
    return parsed if shape is None else F.when(s.rlike(shape), parsed)


def parse_date(c, min_year: int = 1990, max_year: int = 2030, cleaned: bool = False) -> Column:
    """First format of ``VALUE_FORMATS`` giving a year in range, else NULL.

    ``cleaned`` says the input already went through ``clean_text``."""
    s = _col(c) if cleaned else clean_text(c)
    # In every format the year is the first run of four digits, so its range is checked once.
    year = F.regexp_extract(s, r"\d{4}", 0).try_cast("int")
    return F.when(year.between(min_year, max_year), F.coalesce(*[parse_with_format(s, fmt) for fmt in VALUE_FORMATS]))


def date_key(c) -> Column:
    """Date to integer ``yyyyMMdd``."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def completed_years(birth, as_of, max_age: int = 120) -> Column:
    """Completed years from ``birth`` to ``as_of``; 0 if unknown or outside 0..max_age."""
    b, a = _col(birth), _col(as_of)
    years = F.year(a) - F.year(b) - F.when(
        (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b))), 1
    ).otherwise(0)
    return F.when(b.isNull(), 0).when((years < 0) | (years > max_age), 0).otherwise(years).cast("int")


def after_or_null(c, as_of) -> Column:
    """The date, or NULL when it lies after ``as_of``."""
    d = _col(c)
    return F.when(d > _col(as_of), F.lit(None).cast("date")).otherwise(d)
