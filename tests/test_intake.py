"""Taking in landed files; all content is made up for the tests."""

from __future__ import annotations

import datetime as dt
from khohang.sources.headers import named_columns
from test_workbooks import _book

AT = dt.datetime(2024, 1, 2)


def _sheet(*rows):
    cells = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in row) + "</row>" for row in rows)
    return _book({"Sheet1": f"<worksheet><sheetData>{cells}</sheetData></worksheet>"})


def test_headers_count_accents_and_inner_spaces_only():
    titles = {0: "STORE CODE ", 1: "Mã  CH", 2: "Ma CH", 4: "storecode", 5: "Ngày Bán"}
    assert named_columns("sales_feed", titles) == {"store_code": 0, "sale_date": 5}
    # A title that once meant a person's code is the name in the customers' files.
    assert named_columns("customer_feed", {0: "KhachHang", 1: "Customer"}) == {"full_name": 0, "customer_code": 1}
