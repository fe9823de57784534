"""Workbook decoding and sheet splitting on small hand-written workbooks."""

from __future__ import annotations

import io
import zipfile

import pytest

from rinkflow.sources import workbooks as wb

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
WS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"


def make_book(sheets: list[tuple[str, str]], shared: list[str], date1904: bool = False) -> bytes:
    """A minimal workbook written by hand from the part layout of ECMA-376."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        sheet_list = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}>{pr}<sheets>{sheet_list}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{WS}" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships {PNS}>{rels}</Relationships>")
        sst = "".join(shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        z.writestr("xl/styles.xml", f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/>'
                                    f'</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>'
                                    f'<xf numFmtId="4"/></cellXfs></styleSheet>')
        for i, (_, body) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


SHARED = ['<si><t>Player</t></si>', '<si><t>Born</t></si>', '<si><r><t>Rich </t></r><r><t>Text</t></r></si>',
          '<si><t>Cap</t></si>']

ROSTER = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>3</v></c>'
    '<c r="D1" t="inlineStr"><is><t>Ok</t></is></c><c r="F1" t="s"><v>0</v></c></row>'
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2" s="1"><v>33794</v></c><c r="C2" s="3"><v>8940000</v></c>'
    '<c r="D2" t="b"><v>1</v></c><c r="E2" t="e"><f>1/0</f><v>#DIV/0!</v></c></row>'
    '<row r="4"><c r="A4" t="str"><f>A2</f><v>calc</v></c><c r="B4" s="2"><v>45000.5</v></c><c r="C4"><v>1.5</v></c>'
    '<c r="D4" t="e"><v>#N/A</v></c></row>'
    '<row r="5"></row><row r="6"><c r="A6" t="s"/></row>'
)
NO_REFS = '<row><c t="inlineStr"><is><t>a</t></is></c><c t="inlineStr"><is><t>b</t></is></c></row><row><c><v>1</v></c><c><v>x</v></c></row>'


def decode(content: bytes):
    return list(wb.decode_workbook(content))


def test_cell_kinds():
    cells = decode(make_book([("Q 1", ROSTER), ("Blank", "")], SHARED))
    by_pos = {(c[0], c[2], c[3]): (c[4], c[5]) for c in cells}
    assert by_pos[(0, 2, 1)] == ("string", "Rich Text")
    assert by_pos[(0, 2, 2)] == ("date", "1992-07-09T00:00:00")
    assert by_pos[(0, 2, 3)] == ("number", "8940000")
    assert by_pos[(0, 2, 4)] == ("boolean", "true")
    assert by_pos[(0, 2, 5)] == ("error", None)
    assert by_pos[(0, 4, 1)] == ("string", "calc")
    assert by_pos[(0, 4, 2)] == ("date", "2023-03-15T12:00:00")
    assert by_pos[(0, 4, 3)] == ("number", "1.5")
    assert by_pos[(0, 1, 4)] == ("string", "Ok")
    assert (1, "Blank", None, None, None, None) in cells


def test_1904_epoch_and_cells_without_references():
    cells = decode(make_book([("S", '<row r="1"><c r="A1" s="1"><v>0</v></c></row>' + NO_REFS.replace("<row>", '<row r="2">', 1).replace("<row>", '<row r="3">', 1))], [], date1904=True))
    assert cells[0][4:] == ("date", "1904-01-01T00:00:00")
    assert [(c[2], c[3], c[5]) for c in cells[1:]] == [(2, 1, "a"), (2, 2, "b"), (3, 1, "1"), (3, 2, "x")]


@pytest.mark.parametrize("content", [b"", b"\xd0\xcf\x11\xe0legacy", make_book([("S", ROSTER)], SHARED)[:200]])
def test_unreadable(content):
    with pytest.raises(wb.UnreadableWorkbook):
        decode(content)


def test_sheet_split(spark):
    book = make_book([("Q 1", ROSTER), ("Blank", ""), ("Head", '<row r="1"><c r="A1" t="s"><v>0</v></c></row>')], SHARED)
    files = spark.createDataFrame([(7, book), (8, b"not a zip")], "file_id bigint, content binary")
    cells = wb.read_workbook_cells(files)
    assert cells.where("file_id = 8").collect()[0].cell_type == "error_file"
    grid = {r.sheet_name: r for r in wb.sheet_grid(cells).collect()}
    assert grid["Q 1"].last_row == 4 and grid["Q 1"].width == 6 and grid["Q 1"].n_rows == 3
    assert grid["Q 1"].names == ["Player", "Born", "Cap", "Ok", "Unnamed: 4", "Player.1"]
    assert grid["Blank"].n_rows == 0 and grid["Head"].n_rows == 0
    types = {(r.sheet_index, r.col_index): r.column_type for r in wb.sheet_column_types(cells).collect()}
    assert types[(0, 1)] == "timestamp" and types[(0, 2)] == "double" and types[(0, 3)] == "boolean"
    assert types[(0, 0)] == "string"


def test_dates_written_as_text_or_out_of_range():
    body = ('<row r="1"><c r="A1" t="d"><v>2024-01-31</v></c><c r="B1" t="d"><v>2024-01-31T23:30:00-02:00</v></c>'
            '<c r="C1" t="d"><v>soon</v></c><c r="D1" s="1"><v>99999999</v></c><c r="E1"><v>5</v></c></row>')
    assert [c[4:] for c in decode(make_book([("S", body)], []))] == [
        ("date", "2024-01-31T00:00:00"), ("date", "2024-02-01T01:30:00"), ("error", None), ("error", None),
        ("number", "5")]


def rewritten(book: bytes, changes: dict[str, str]) -> bytes:
    """The same archive with texts replaced in every part."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            text = old.read(name).decode()
            for before, after in changes.items():
                text = text.replace(before, after)
            new.writestr(name, text)
    return out.getvalue()


def test_strict_workbooks_read_like_transitional_ones():
    book = make_book([("Q 1", ROSTER), ("Blank", "")], SHARED)
    strict = rewritten(book, {
        "http://schemas.openxmlformats.org/spreadsheetml/2006/main": "http://purl.oclc.org/ooxml/spreadsheetml/main",
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships":
            "http://purl.oclc.org/ooxml/officeDocument/relationships"})
    assert strict != book and decode(strict) == decode(book)


def test_chart_sheets_are_no_worksheets():
    book = make_book([("Chart", ""), ("Data", ROSTER)], SHARED)
    charted = rewritten(book, {f'Id="rId1" Type="{WS}"': f'Id="rId1" Type="{WS.replace("worksheet", "chartsheet")}"'})
    assert {c[:2] for c in decode(charted)} == {(0, "Data")}


def test_workbooks_larger_than_a_batch(monkeypatch):
    book = make_book([("Q 1", ROSTER), ("Blank", "")], SHARED)
    late_error = make_book([("Q 1", ROSTER), ("Bad", '<row r="1"><c r="A1" t="s"><v>99</v></c></row>')], SHARED)
    whole = [(1, *cell) for cell in decode(book)]
    for size in (1, 3, len(whole), 1000):
        monkeypatch.setattr(wb, "BATCH_CELLS", size)
        assert [row for rows in wb._cell_batches(1, book) for row in rows] == whole
        assert [row[5] for rows in wb._cell_batches(2, late_error) for row in rows] == ["error_file"]
