"""Workbooks built by the tests, with made-up content."""

from __future__ import annotations

import io
import zipfile

from khohang.sources.workbooks import damage, plain_number, read_workbooks, serial_date, sheet_values

RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SHEET = """<worksheet><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Day</t></is></c><c r="D1" t="inlineStr"><is><t>Code</t></is></c></row>
<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" s="1"><v>45441</v></c><c r="C2" t="b"><v>1</v></c></row>
<row r="5"><c r="B5" s="1"><v>45441.5</v></c><c r="D5" s="2"><v>7000</v></c><c r="AA5" t="e"><v>#N/A</v></c></row>
</sheetData></worksheet>"""


def _book(sheets, properties=""):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        tags = "".join(f'<sheet name="{n}" r:id="r{i}"/>' for i, n in enumerate(sheets))
        book.writestr("xl/workbook.xml", f'<workbook xmlns:r="{RELATIONS}">{properties}<sheets>{tags}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Target="worksheets/{i}.xml"/>' for i in range(len(sheets)))
        book.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{links}</Relationships>")
        book.writestr("xl/sharedStrings.xml", "<sst><si><t>Name</t></si><si><r><t>Green </t></r><r><t>tea</t></r></si></sst>")
        book.writestr(
            "xl/styles.xml",
            '<styleSheet><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode="0&quot; VND&quot;"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        )
        for i, content in enumerate(sheets.values()):
            book.writestr(f"xl/worksheets/{i}.xml", content)
    return out.getvalue()


def test_rows_of_workbooks(spark):
    empty = "<worksheet><sheetData/></worksheet>"
    files = [
        ("T1", "/landing/T1/stores/a.xlsx", _book({"Notes": empty, "Shop": SHEET})),
        ("T1", "/landing/T1/sales/b.xlsx", _book({"Any": SHEET, "Other": empty})),
        ("T1", "/landing/T1/sales/c.xlsx", b"no workbook"),
        ("T1", "/landing/T1/sales/d.xlsx", None),
    ]
    table = spark.createDataFrame(files, "tenant_id string, source_file string, content binary")
    rows = read_workbooks(table).orderBy("source_file", "row_number").collect()
    assert [(r.source_file[-6], r.sheet_name, r.row_number) for r in rows] == [
        ("b", "Any", 2), ("b", "Any", 5), ("c", None, 0), ("d", None, 0), ("a", "Shop", 2), ("a", "Shop", 5),
    ]
    assert rows[0].cells == {"Name": "Green tea", "Day": "2024-05-29", "#3": "1"}
    assert rows[1].cells == {"Day": "2024-05-29 12:00:00", "Code": "7000"}
    assert rows[2].problem.startswith("damaged workbook")
    assert {r.sheet_name for r in read_workbooks(table, sheet="Other").where("row_number > 0").collect()} == {"Shop"}


def test_sheets_are_looked_for_in_order(spark):
    book = _book({"Sales": SHEET, "Sheet1": SHEET, "Purchase": SHEET})
    files = [("T1", f"/landing/T1/{folder}/a.xlsx", book) for folder in ("sales", "purchases", "employees", "other")]
    rows = read_workbooks(spark.createDataFrame(files, "tenant_id string, source_file string, content binary")).collect()
    assert {(r.source_file.split("/")[3], r.sheet_name) for r in rows} == {
        ("sales", "Sheet1"), ("purchases", "Purchase"), ("employees", "Sheet1"), ("other", "Sales"),
    }


def test_no_changed_byte_stops_the_reader():
    """Deliberately corrupted copies of a workbook: each is read or reported."""
    book = _book({"Any": SHEET})
    found = []
    for place in range(len(book)):
        for flip in (1, 0x80):
            found.append(damage(book[:place] + bytes([book[place] ^ flip]) + book[place + 1 :], []))
    assert any(found) and not all(found)


def test_both_date_systems():
    assert [serial_date(n) for n in (1, 59, 61)] == ["1900-01-01", "1900-02-28", "1900-03-01"]
    assert serial_date(43979, since_1904=True) == "2024-05-29"
    _, rows = sheet_values(_book({"Any": SHEET}, '<workbookPr date1904="1"/>'), [])
    assert dict(rows)[2][1] == "2028-05-30"


def test_numbers_are_plain_decimals():
    assert [plain_number(n) for n in ("1E+5", "12.50", "0.0", "-3", "1.5e-3")] == ["100000", "12.5", "0", "-3", "0.0015"]
