"""Excel workbooks (.xlsx), read on the executors from a table that holds each file's bytes."""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khohang.sources.arrow import in_batches, single_rows

#: Sheets to look for, by the folder of a file; the first that exists is read.
SHEETS = {
    "sales": ["DanhSachHoaDon", "Sheet1", "Sales", "DoanhThu"],
    "inventory": ["QuanLyKho", "Sheet1", "Inventory", "TonKho"],
    "purchases": ["PhieuNhapKho", "Purchase", "NhapKho", "Sheet1"],
    "customers": ["DanhSachKhachHang", "KhachHang", "Customer", "Sheet1"],
    "employees": ["DanhSachNhanVien", "NhanVien", "Employee", "Sheet1"],
    "stores": ["DanhSachCuaHang", "CuaHang", "Store", "Shop", "Sheet1"],
}
#: Number formats of the file format itself that show a date.
DATE_FORMATS = {14, 15, 16, 17, 22}
#: Quoted text, escaped characters and bracketed conditions of a number format.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: No number of a workbook has more digits before or after its point.
_LONGEST_NUMBER = 400


def serial_date(serial: float, since_1904: bool = False) -> str:
    """A day number as ISO text, to the second; the 1900 system counts a 29 February 1900."""
    start = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30 if serial >= 60 else 31)
    moment = start + dt.timedelta(seconds=round(serial * 86400))
    return moment.isoformat(" ") if moment.time() != dt.time() else moment.date().isoformat()


def plain_number(text: str) -> str:
    """A number without exponent and trailing zeros."""
    number = Decimal(text)
    if not number.is_finite() or abs(number.adjusted()) > _LONGEST_NUMBER:
        raise ValueError(f"no number: {text}")
    return format(number.normalize(), "f") if number else "0"


def _texts(node: ElementTree.Element) -> str:
    """The text of a string, which may be formatted in pieces, without reading aids."""
    return "".join(t.text or "" for part in node.iterfind("{*}r") for t in part.iterfind("{*}t")) or node.findtext("{*}t", "")


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    dates = set(DATE_FORMATS)
    for own in root.iterfind("{*}numFmts/{*}numFmt"):
        if re.search("[dy]", _FORMAT_TEXT.sub("", own.get("formatCode", "")).lower()):
            dates.add(int(own.get("numFmtId")))
    return {n for n, style in enumerate(root.iterfind("{*}cellXfs/{*}xf")) if int(style.get("numFmtId", 0)) in dates}


def _value(cell: ElementTree.Element, shared: list[str], dates: set[int], since_1904: bool) -> str | None:
    """The value of a cell as text; None for empty cells and errors."""
    kind, text = cell.get("t", "n"), cell.findtext("{*}v")
    if kind == "inlineStr":
        inline = cell.find("{*}is")
        return None if inline is None else _texts(inline) or None
    if not text or kind == "e":
        return None
    if kind == "s":
        return shared[int(text)] or None
    if kind == "n":
        return serial_date(float(text), since_1904) if int(cell.get("s", 0)) in dates else plain_number(text)
    return text


def _place(reference: str | None, following: int) -> int:
    """Column number of a cell such as AB12, from 0; a cell without one follows the last."""
    if not reference:
        return following
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _elements(book: zipfile.ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """The elements with a tag, each emptied after use, so that a large part is never held whole."""
    with book.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def sheet_values(content: bytes, wanted: list[str]) -> tuple[str, Iterator[tuple[int, dict[int, str]]]]:
    """The first wanted sheet, or else the first: its name, and its rows by number with the filled cells by place."""
    book = zipfile.ZipFile(io.BytesIO(content))
    targets = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    root = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheets = {s.get("name"): targets[s.get(_RELATION)] for s in root.iterfind("{*}sheets/{*}sheet")}
    about = root.find("{*}workbookPr")
    since_1904 = about is not None and about.get("date1904") in ("1", "true")
    name = next((w for w in wanted if w in sheets), None) or next(iter(sheets))
    shared = [_texts(s) for s in _elements(book, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in book.namelist() else []
    dates = _date_styles(book)

    def rows() -> Iterator[tuple[int, dict[int, str]]]:
        number = 0
        for row in _elements(book, posixpath.join("/xl", sheets[name])[1:], "row"):
            number = int(row.get("r", number + 1))
            cells, place = {}, -1
            for cell in row.iterfind("{*}c"):
                place = _place(cell.get("r"), place + 1)
                value = _value(cell, shared, dates, since_1904)
                if value is not None:
                    cells[place] = value
            if cells:
                yield number, cells

    return name, rows()


def damage(content: bytes | None, wanted: list[str]) -> str | None:
    """What is wrong with a workbook, or None if all of the wanted sheet can be read.

    A damaged file can fail anywhere in unpacking, parsing and decoding, and must
    not stop the others, so every kind of error counts. Reading a sheet once to
    test it, and again for its rows, keeps a large one out of memory.
    """
    try:
        for _ in sheet_values(content or b"", wanted)[1]:
            pass
    except Exception as error:
        return f"damaged workbook: {type(error).__name__}: {error}"
    return None


def titled(header: dict[int, str]) -> dict[int, str]:
    """Titles by place, trimmed; one used before gets its column number."""
    titles: dict[int, str] = {}
    for place, title in header.items():
        title = title.strip()
        titles[place] = title if title and title not in titles.values() else f"{title}#{place + 1}"
    return titles


def _rows(content: bytes, wanted: list[str]) -> Iterator[dict]:
    name, rows = sheet_values(content, wanted)
    titles: dict[int, str] = {}
    for number, cells in rows:
        if number == 1:
            titles = titled(cells)
        else:
            yield {"sheet_name": name, "row_number": number, "cells": [(titles.get(p, f"#{p + 1}"), v) for p, v in cells.items()]}


def read_workbooks(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """Read a table of workbooks (tenant_id, source_file, content).

    Of each workbook, the sheet named ``sheet`` is read, else the first known one
    for its folder, else its first. Returns one row per filled row below the
    header, by its number in the sheet: ``cells`` maps headers to values as text,
    with dates in ISO form and truth values as 1 or 0; empty cells and errors are
    absent. Columns without a header, or with one used before, are named by
    header and column number (``#3``). A null or damaged workbook gives no rows
    but one, numbered 0, whose ``problem`` says what is wrong.
    """
    text = pa.string()
    schema = pa.schema([("source_file", text), ("tenant_id", text), ("sheet_name", text), ("row_number", pa.int32()), ("cells", pa.map_(text, text)), ("problem", text)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in single_rows(batches):
            about = {c: file[c] for c in ("source_file", "tenant_id")}
            wanted = [sheet] * bool(sheet) + SHEETS.get(file["folder"], [])
            problem = damage(file["content"], wanted)
            found = [{"row_number": 0, "problem": problem}] if problem else _rows(file["content"], wanted)
            yield from in_batches((about | row for row in found), schema)

    folder = F.regexp_extract("source_file", "^/landing/[^/]+/([^/]+)/", 1)
    given = files.select("tenant_id", folder.alias("folder"), "source_file", "content")
    return given.mapInArrow(read, "source_file string, tenant_id string, sheet_name string, row_number int, cells map<string,string>, problem string")
