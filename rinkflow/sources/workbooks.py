"""Office Open XML workbooks decoded on executors into one row per cell.

``workbook_files`` holds each workbook's bytes in one row. Decoding runs in
``mapInPandas`` so that every task decodes its own workbooks and emits cells
in bounded batches; only the cell rows leave the task. The decoder follows
ECMA-376 directly with ``zipfile`` and ``xml.etree``: sheet order and names
from the workbook part, targets from its relationships, shared strings
(plain and rich text), inline strings, numbers, booleans, errors, cached
formula results, and date styles in both the 1900 and 1904 epochs. Strict
and transitional workbooks name their elements in different namespaces, so
elements are matched in any ("{*}name").

Splitting sheets into datasets (header row, padding, typing) is done with
DataFrame operations on the cell rows.
"""

from __future__ import annotations

import io
import re
import zipfile
from datetime import datetime, timedelta, timezone
from itertools import islice
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.values import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, python_float_text
from rinkflow.sources.csv_records import normalize_header

CELL_SCHEMA = ("file_id bigint, sheet_index int, sheet_name string, row_no bigint, "
               "col_no int, cell_type string, value string")

NUMBER, TEXT, BOOL, DATE, ERROR, ERROR_FILE = "number", "string", "boolean", "date", "error", "error_file"


# Built-in number formats that display dates or times (ECMA-376 18.8.30),
# including the East Asian date formats.
BUILTIN_DATE_FORMATS = frozenset(list(range(14, 23)) + list(range(27, 37)) + list(range(45, 48))
                                 + list(range(50, 59)))

BATCH_CELLS = 50_000


class UnreadableWorkbook(Exception):
    pass


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _is_date_code(code: str) -> bool:
    """A custom number format shows a date when it has date or time tokens
    outside quoted text, brackets and escapes."""
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.', "", code)
    return bool(re.search(r"[dmyhsDMYHS]", stripped)) and "General" not in code


def _text_of(el) -> str:
    """Text of a string item: its plain text or its rich-text runs, in order.

    Phonetic runs (rPh) are annotations, not content, and are left out.
    """
    parts = []
    for child in el:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for t in child.findall("{*}t"):
                parts.append(t.text or "")
    return "".join(parts)


def _col_number(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n


def _number_text(v: float) -> str:
    if v == v and v not in (float("inf"), float("-inf")) and v == int(v) and abs(v) < 2 ** 63:
        return str(int(v))
    return repr(v)


def _iso_text(moment: datetime) -> str:
    return moment.replace(microsecond=0, tzinfo=None).isoformat()


def _date_cell(text: str) -> tuple[str, str | None]:
    """A cell that stores its date as ISO 8601 text; one with an offset is given in UTC."""
    try:
        moment = datetime.fromisoformat(text.strip())
        return DATE, _iso_text(moment.astimezone(timezone.utc) if moment.tzinfo else moment)
    except (ValueError, OverflowError):
        return ERROR, None


def _serial_to_iso(serial: float, date1904: bool) -> str | None:
    """The moment a date serial stands for; None beyond the years 1 to 9999."""
    if date1904:
        base = datetime(1904, 1, 1)
    elif serial < 60:
        base = datetime(1899, 12, 31)
    else:
        base = datetime(1899, 12, 30)
    try:
        return _iso_text(base + timedelta(seconds=round(serial * 86400)))
    except (ValueError, OverflowError):
        return None


def _resolve(target: str) -> str:
    target = target.lstrip("/")
    return target if target.startswith("xl/") else "xl/" + target


def decode_workbook(content: bytes):
    """Yield (sheet_index, sheet_name, row_no, col_no, cell_type, value) per cell.

    A sheet without any value yields one row with null position and type.
    Raises UnreadableWorkbook for anything that is not a readable workbook.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        names = set(z.namelist())
        wb = ET.fromstring(z.read("xl/workbook.xml"))
    except Exception as exc:
        raise UnreadableWorkbook(str(exc)) from exc
    try:
        pr = wb.find("{*}workbookPr")
        date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("{*}Relationship"):
                rels[rel.get("Id")] = (_resolve(rel.get("Target", "")), rel.get("Type", "").rsplit("/", 1)[-1])
        shared = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("{*}si"):
                shared.append(_text_of(si))
        date_styles = set()
        if "xl/styles.xml" in names:
            st = ET.fromstring(z.read("xl/styles.xml"))
            custom = {}
            fmts = st.find("{*}numFmts")
            if fmts is not None:
                for nf in fmts.findall("{*}numFmt"):
                    custom[int(nf.get("numFmtId"))] = nf.get("formatCode", "")
            xfs = st.find("{*}cellXfs")
            if xfs is not None:
                for i, xf in enumerate(xfs.findall("{*}xf")):
                    fid = int(xf.get("numFmtId", "0"))
                    if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_code(custom[fid])):
                        date_styles.add(i)
        sheets = []
        sheets_el = wb.find("{*}sheets")
        for sh in (sheets_el.findall("{*}sheet") if sheets_el is not None else []):
            rid = next((v for k, v in sh.attrib.items() if k.endswith("}id")), None)
            part, part_type = rels.get(rid, (None, None))
            # chart, dialog and macro sheets hold no cells and are no worksheets
            if part_type in (None, "", "worksheet"):
                sheets.append((sh.get("name"), part))
    except Exception as exc:
        raise UnreadableWorkbook(str(exc)) from exc

    for index, (name, part) in enumerate(sheets):
        if part is None or part not in names:
            raise UnreadableWorkbook(f"missing sheet part for {name!r}")
        emitted = False
        row_no, last_col = 0, 0
        try:
            for event, el in ET.iterparse(z.open(part), events=("start", "end")):
                tag = _local(el.tag)
                if event == "start":
                    if tag == "row":
                        r = el.get("r")
                        row_no = int(r) if r else row_no + 1
                        last_col = 0
                    continue
                if tag == "row":
                    el.clear()
                    continue
                if tag != "c":
                    continue
                ref = el.get("r")
                if ref:
                    col_no = _col_number(ref)
                    digits = re.sub(r"^[A-Za-z]+", "", ref)
                    if digits:
                        row_no = int(digits)
                else:
                    col_no = last_col + 1
                last_col = col_no
                kind = el.get("t", "n")
                v = el.find("{*}v")
                vtext = v.text if v is not None else None
                cell = None
                if kind == "s":
                    if vtext is not None:
                        cell = (TEXT, shared[int(vtext)])
                elif kind == "inlineStr":
                    isel = el.find("{*}is")
                    if isel is not None:
                        cell = (TEXT, _text_of(isel))
                elif kind == "str":
                    if vtext is not None:
                        cell = (TEXT, vtext)
                elif kind == "b":
                    if vtext is not None:
                        cell = (BOOL, "true" if vtext.strip() in ("1", "true") else "false")
                elif kind == "e":
                    cell = (ERROR, None)
                elif kind == "d":
                    if vtext is not None:
                        cell = _date_cell(vtext)
                else:
                    if vtext is not None and vtext.strip() != "":
                        try:
                            num = float(vtext)
                        except ValueError:
                            # a cached result that is not a number: an error
                            # code ('#DIV/0!') or text written without a type
                            cell = (ERROR, None) if vtext.startswith("#") else (TEXT, vtext)
                        else:
                            style = int(el.get("s", "0"))
                            if style in date_styles:
                                moment = _serial_to_iso(num, date1904)
                                cell = (ERROR, None) if moment is None else (DATE, moment)
                            else:
                                cell = (NUMBER, _number_text(num))
                el.clear()
                if cell is not None:
                    emitted = True
                    yield index, name, row_no, col_no, cell[0], cell[1]
        except UnreadableWorkbook:
            raise
        except Exception as exc:
            raise UnreadableWorkbook(str(exc)) from exc
        if not emitted:
            yield index, name, None, None, None, None


def _cell_batches(file_id: int, content: bytes):
    """Lists of at most BATCH_CELLS cell rows; one error row for an unreadable workbook.

    An error can show up at the last cell, so a workbook of more than one batch is
    decoded to its end before its first cell is given out, then decoded again.
    """
    try:
        cells = decode_workbook(content)
        first = list(islice(cells, BATCH_CELLS))
        if len(first) == BATCH_CELLS:
            for _ in cells:
                pass
    except UnreadableWorkbook:
        yield [(file_id, None, None, None, None, ERROR_FILE, None)]
        return
    if len(first) < BATCH_CELLS:
        yield [(file_id, *cell) for cell in first]
        return
    cells = decode_workbook(content)
    while batch := list(islice(cells, BATCH_CELLS)):
        yield [(file_id, *cell) for cell in batch]


def _decode_partition(batches):
    import pandas as pd
    cols = ["file_id", "sheet_index", "sheet_name", "row_no", "col_no", "cell_type", "value"]

    def frame(rows):
        return pd.DataFrame(rows, columns=cols).astype({"sheet_index": "Int32", "row_no": "Int64", "col_no": "Int32"})

    pending = []
    for pdf in batches:
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            for rows in _cell_batches(int(file_id), bytes(content)):
                pending.extend(rows)
                if len(pending) >= BATCH_CELLS:
                    yield frame(pending)
                    pending = []
    if pending:
        yield frame(pending)


def read_workbook_cells(workbooks: DataFrame) -> DataFrame:
    """Decode every workbook row (file_id, content) into cell rows.

    Legacy binary and broken archives give one 'error_file' row. Workbooks are
    spread over tasks first, since one Parquet row group can hold very many.
    """
    tasks = 4 * workbooks.sparkSession.sparkContext.defaultParallelism
    return workbooks.select("file_id", "content").repartition(tasks, "file_id") \
        .mapInPandas(_decode_partition, CELL_SCHEMA)


def sheet_grid(cells: DataFrame) -> DataFrame:
    """Per sheet of a readable workbook: last row, width, header names, data rows.

    Error cells count as cells of the grid but hold no value.
    """
    ok = cells.where(F.col("cell_type") != ERROR_FILE)
    sheets = cells.where(F.col("sheet_index").isNotNull()).groupBy("file_id", "sheet_index").agg(
        F.first("sheet_name").alias("sheet_name"),
        F.max("row_no").alias("last_row"), F.max("col_no").alias("width"))
    header = ok.where(F.col("row_no") == 1).groupBy("file_id", "sheet_index").agg(
        F.map_from_entries(F.collect_list(F.struct("col_no", "value"))).alias("head"))
    g = sheets.join(header, ["file_id", "sheet_index"], "left")
    width = F.coalesce(F.col("width"), F.lit(0))
    raw = F.transform(F.sequence(F.lit(1), F.greatest(width, F.lit(1))),
                      lambda c: F.coalesce(F.col("head")[c], F.lit("")))
    raw = F.when(width > 0, raw).otherwise(F.array().cast("array<string>"))
    return g.select("file_id", "sheet_index", "sheet_name",
                    F.coalesce(F.col("last_row"), F.lit(0)).alias("last_row"),
                    width.cast("int").alias("width"),
                    normalize_header(raw).alias("names"),
                    F.greatest(F.coalesce(F.col("last_row"), F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("n_rows"))


def sheet_column_types(cells: DataFrame) -> DataFrame:
    """Per sheet and column: bigint if every non-null cell is a whole number,
    double if every one is a number, boolean, timestamp for dates, else string."""
    data = cells.where((F.col("row_no") > 1) & F.col("value").isNotNull())
    is_whole = (F.col("cell_type") == NUMBER) & F.col("value").rlike(r"^-?[0-9]+$")
    votes = data.groupBy("file_id", "sheet_index", "col_no").agg(
        F.bool_and(is_whole).alias("whole"),
        F.bool_and(F.col("cell_type") == NUMBER).alias("number"),
        F.bool_and(F.col("cell_type") == BOOL).alias("boolean"),
        F.bool_and(F.col("cell_type") == DATE).alias("date"))
    return votes.select("file_id", "sheet_index", (F.col("col_no") - 1).alias("col_index"),
                        F.when(F.col("whole"), F.lit(BIGINT))
                        .when(F.col("number"), F.lit(DOUBLE))
                        .when(F.col("boolean"), F.lit(BOOLEAN))
                        .when(F.col("date"), F.lit(TIMESTAMP))
                        .otherwise(F.lit(STRING)).alias("column_type"))


def sheet_typed_text(value, cell_type, column_type):
    """A sheet cell's value written as its column's type."""
    v, ct, t = (F.col(c) if isinstance(c, str) else c for c in (value, cell_type, column_type))
    return (F.when(v.isNull() | (ct == ERROR), F.lit(None).cast("string"))
            .when(t == BIGINT, v)
            .when(t == DOUBLE, python_float_text(F.when(t == DOUBLE, v.try_cast("double"))))
            .when(t == TIMESTAMP, F.replace(v, F.lit("T"), F.lit(" ")))
            .otherwise(v))
