"""Delimited files in every encoding and delimiter; all content is made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest

from khohang.sources.delimited import DELIMITERS, file_rows, read_delimited

HEADER = [" Mã SP ", "TENSP", "Category", "STT"]
ROWS = [["SP1", 'Café, "to"; a|b\tc', "Đồ uống", "1"], ["SP2", "two\nlines", "", "2"]]


def _file(rows, delimiter=",", end="\r\n"):
    out = io.StringIO(newline="")
    csv.writer(out, delimiter=delimiter, lineterminator=end).writerows(rows)
    return out.getvalue()


@pytest.mark.parametrize("delimiter", DELIMITERS)
@pytest.mark.parametrize("encoding", ["utf-8-sig", "utf-8", "iso-8859-1"])
def test_values_come_back_whole(delimiter, encoding):
    header, rows = HEADER, ROWS
    if encoding == "iso-8859-1":
        header, rows = ["MaSP", *HEADER[1:]], [["SP1", ROWS[0][1] + "\x81", "é", "1"], ROWS[1]]
    found = list(file_rows("product_feed", _file([header, *rows], delimiter).encode(encoding)))
    assert [[r["product_code"], r["product_name"], r["category"]] for r in found] == [[v or None for v in r[:3]] for r in rows]
    assert {r["unit_cost"] for r in found} == {"0"}


def test_bad_rows_are_kept_aside(spark):
    at = dt.datetime(2024, 1, 2)
    good = b"\nSupplier Code;SupplierName\nN1; One \n\n  \nN2\nN3;Three;more\nN4;Four\n"
    files = [
        ("/landing/shared/suppliers/a.csv", at, good),
        ("/landing/shared/products/b.csv", at, b"MaSP,TenSP\nSP1,Tea\n"),
        ("/landing/shared/products/c.csv", at, None),
        ("/landing/shared/other/d.csv", at, b"a,b\n1,2\n"),
    ]
    table = spark.createDataFrame(files, "source_file string, loaded_at timestamp_ntz, content binary")
    rows = read_delimited(table).orderBy("source_file", "source_row").collect()
    assert [(r.source_file[-5], r.source_row, r.supplier_code, r.supplier_name, r.problem, r.raw) for r in rows] == [
        ("d", 0, None, None, "unknown kind of file", None),
        ("b", 0, None, None, "missing column: category", None),
        ("c", 0, None, None, "no header", None),
        ("a", 1, "N1", "One", None, None),
        ("a", 2, "N2", None, None, None),
        ("a", 3, None, None, "3 values for 2 columns", "N3;Three;more"),
        ("a", 4, "N4", "Four", None, None),
    ]
    assert {r.loaded_at for r in rows} == {at}
    assert rows[3].country == "Việt Nam"
    assert read_delimited(table.limit(0)).count() == 0
