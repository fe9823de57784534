"""Queries without expected SQL against plain-Python versions over the same tables."""

from __future__ import annotations

import csv
import io
import math
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from rinkflow import folder_jobs, jobs
from rinkflow.functions.values import NULL_TOKENS
from tests.compare import as_bag

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(inf|infinity|nan)", re.I)


def py_type(values: list[str]) -> str:
    if not values:
        return "double"
    if all(v.lower() in ("true", "false") for v in values):
        return "boolean"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -2 ** 63 <= int(v) < 2 ** 63 for v in values):
        return "bigint"
    if all(DECIMAL.fullmatch(v) for v in values):
        return "double"
    return "string"


def py_header(raw: list[str]) -> list[str]:
    out, low = [], []
    for i, n in enumerate(raw):
        n = n or f"Unnamed: {i}"
        final = n
        if n.lower() in low:
            k = 1
            while f"{n}.{k}".lower() in low:
                k += 1
            final = f"{n}.{k}"
        out.append(final)
        low.append(final.lower())
    return out


@pytest.fixture(scope="module")
def raw(sf001):
    listing = pq.read_table(f"{sf001}/landing_files.parquet").to_pandas()
    lines = pq.read_table(f"{sf001}/file_lines.parquet").to_pandas().sort_values(["file_id", "line_no"])
    texts = {}
    for fid, g in lines.groupby("file_id"):
        data = b"\n".join(g.line)
        texts[fid] = (data, list(g.line))
    return listing, texts


def current_folder(listing):
    rows = listing[listing.path.str.match(r"^/data/raw/[^/]+$")].copy()
    rows["file_name"] = rows.path.str.slice(len("/data/raw/"))
    rows = rows.sort_values(["listed_at", "file_id"]).groupby("path").tail(1)
    rows["suffix"] = rows.file_name.str.extract(r"^.+(\.[^.]*)$", expand=False).fillna("")
    return rows[rows.suffix.isin([".csv", ".xlsx", ".xls", ".xlsm"])]


def whole_records(data: bytes) -> list[list[str]]:
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    text = data.replace(b"\r\n", b"\n").decode("utf-8")
    if text.endswith("\r"):
        text = text[:-1]
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def test_parquet_round_trip(spark, sf001):
    out = jobs.write_parquet_job(spark, sf001)
    goalies = spark.read.parquet(f"{sf001}/goalies.parquet")
    assert out.schema == goalies.schema
    assert as_bag(out.collect()) == as_bag(goalies.collect())
    files = out.inputFiles()
    assert files and all(pq.ParquetFile(f.replace("file:", "")).metadata.row_group(0).column(0).compression == "SNAPPY"
                         for f in files if f.endswith(".parquet"))
    skaters = jobs.read_parquet_job(spark, sf001)
    expected = spark.read.parquet(f"{sf001}/skaters.parquet").select("player_id", "game_id", "situation", "toi")
    assert as_bag(skaters.collect()) == as_bag(expected.collect())


def test_dataset_and_table_names(spark, sf001, raw):
    listing, _ = raw
    folder = current_folder(listing)
    got = {(r.file_id, r.sheet_name): (r.dataset, r.table_name)
           for r in folder_jobs.safe_table_name_job(spark, sf001).collect()}
    sheets = {(r.file_id, r.sheet_name) for r in folder_jobs.read_workbook_cells_job(spark, sf001).collect()
              if r.sheet_name is not None}
    for _, f in folder.iterrows():
        stem = f.file_name[: len(f.file_name) - len(f.suffix)]
        keys = [(f.file_id, None)] if f.suffix == ".csv" else [k for k in sheets if k[0] == f.file_id]
        for key in keys:
            sheet = key[1]
            dataset = stem if sheet is None else stem + "_" + "".join(
                c for c in sheet if unicodedata.category(c)[0] in "LN" or c in "-_").lower()
            table = re.sub(r"[^a-z0-9_]", "_", dataset.lower())
            assert got.pop(key) == (dataset, table)
    assert not got


def test_multiline_records(spark, sf001, raw):
    _, texts = raw
    got = {r.file_id: (r.multiline_records, r.max_lines)
           for r in folder_jobs.multiline_csv_files_job(spark, sf001).collect()}
    valid = {r.file_id for r in folder_jobs.csv_record_counts_job(spark, sf001).collect()}
    for fid, (_, lines) in texts.items():
        if fid not in valid:
            continue
        text = [ln.decode("utf-8") for ln in lines]
        text = [t[:-1] if t.endswith("\r") else t for t in text]
        reader = csv.reader(iter(text))
        spans, last = [], 0
        for row in reader:
            if row:
                spans.append(reader.line_num - last)
            last = reader.line_num
        multi = [s for s in spans if s > 1]
        assert got.get(fid) == ((len(multi), max(multi)) if multi else None), fid


def test_header_drift(spark, sf001, raw):
    listing, texts = raw
    d = listing[listing.path.str.endswith(".csv") & listing.file_id.isin(list(texts))].sort_values(["listed_at", "file_id"])
    expected = []
    for path, g in d.groupby("path"):
        prev = None
        for _, r in g.iterrows():
            data = texts[r.file_id][0]
            head = py_header(whole_records(data.decode("utf-8", "replace").encode())[0])
            if prev is not None:
                expected.append((r.file_id, path, prev[0], head == prev[1],
                                 sorted(set(head) - set(prev[1])), sorted(set(prev[1]) - set(head))))
            prev = (r.file_id, head)
    got = [(r.file_id, r.path, r.previous_file_id, r.same_header, list(r.added), list(r.removed))
           for r in folder_jobs.header_drift_job(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)


def test_type_conflicts_and_concat(spark, sf001, raw):
    _, texts = raw
    out = {r.file_id: r for r in folder_jobs.ingest_raw_folder_job(spark, sf001).collect()}
    loaded = [fid for fid, r in out.items() if r.status == "loaded" and r.sheet_name is None]
    per_col: dict[str, dict[int, str]] = {}
    tables = {}
    for fid in loaded:
        recs = whole_records(texts[fid][0])
        names = py_header(recs[0])
        rows = [[(r[i] if i < len(r) else None) for i in range(len(names))] for r in recs[1:]]
        rows = [[None if v is None or v in NULL_TOKENS else v for v in row] for row in rows]
        tables[fid] = (names, rows)
        for i, n in enumerate(names):
            per_col.setdefault(n, {})[fid] = py_type([row[i] for row in rows if row[i] is not None])
    expected = {n: (sorted(set(t.values())), len(t)) for n, t in per_col.items() if len(set(t.values())) > 1}
    got = {r.column_name: (list(r.types), r.n_files) for r in folder_jobs.column_type_conflicts_job(spark, sf001).collect()}
    assert got == expected

    parts = [fid for fid in loaded if out[fid].file_name.startswith("goalie_log_")]
    union = sorted({n for fid in parts for n in tables[fid][0]})
    values = {c: [] for c in union}
    for fid in parts:
        names, rows = tables[fid]
        for row in rows:
            m = dict(zip(names, row))
            for c in union:
                values[c].append(m.get(c))
    types = {c: py_type([v for v in vs if v is not None]) for c, vs in values.items()}
    cells = folder_jobs.concat_parts_job(spark, sf001).collect()
    assert len(cells) == sum(len(tables[f][1]) for f in parts) * len(union)
    assert {r.column_name: r.column_type for r in cells} == types
    nulls = {c: sum(v is None for v in vs) for c, vs in values.items()}
    got_nulls = {}
    for r in cells:
        got_nulls[r.column_name] = got_nulls.get(r.column_name, 0) + (r.value is None)
    assert got_nulls == nulls


def py_typed(v, t):
    if v is None:
        return None
    if t == "bigint":
        return str(int(v))
    if t == "double":
        return repr(float(v))
    if t == "boolean":
        return v.lower()
    return v


def test_read_csv_nulls_types_and_profiles(spark, sf001, raw):
    _, texts = raw
    out = [r for r in folder_jobs.ingest_raw_folder_job(spark, sf001).collect()
           if r.status == "loaded" and r.sheet_name is None]
    ok_ids = {r.file_id for r in out}
    exp_cells, exp_types, exp_nulls, exp_profiles = {}, {}, {}, {}
    for r in out:
        recs = whole_records(texts[r.file_id][0])
        names = py_header(recs[0])
        raw_rows = [[(x[i] if i < len(x) else None) for i in range(len(names))] for x in recs[1:]]
        rows = [[None if v is None or v in NULL_TOKENS else v for v in row] for row in raw_rows]
        types = [py_type([row[i] for row in rows if row[i] is not None]) for i in range(len(names))]
        for i, n in enumerate(names):
            exp_types[(r.file_id, i)] = (n, types[i], sum(row[i] is not None for row in rows))
            exp_nulls[(r.file_id, i)] = (sum(row[i] is None for row in rows),
                                         sum(x[i] is not None and x[i] in NULL_TOKENS for x in raw_rows),
                                         sum(x[i] is None for x in raw_rows))
        for k, row in enumerate(rows, start=1):
            for i, v in enumerate(row):
                exp_cells[(r.file_id, k, i)] = (names[i], types[i], py_typed(v, types[i]))

        def canon(v, t):
            if v is None:
                return None
            if t == "double":
                f = float(v)
                return None if math.isnan(f) else f + 0.0
            return int(v) if t == "bigint" else v.lower() if t == "boolean" else v
        typed = [tuple(canon(v, t) for v, t in zip(row, types)) for row in rows]
        exp_profiles[r.dataset] = (len(rows), len(names), sum(v is None for row in typed for v in row),
                                   len(typed) - len(set(typed)))

    got_cells = {(c.file_id, c.record_no, c.col_index): (c.column_name, c.column_type, c.value)
                 for c in folder_jobs.read_csv_job(spark, sf001).collect()}
    assert got_cells == exp_cells
    got_types = {(t.file_id, t.col_index): (t.column_name, t.column_type, t.non_null)
                 for t in folder_jobs.infer_column_types_job(spark, sf001).collect()}
    assert got_types == exp_types
    got_nulls = {(n.file_id, n.col_index): (n.null_cells, n.token_cells, n.padded_cells)
                 for n in folder_jobs.normalize_nulls_job(spark, sf001).collect()}
    assert got_nulls == exp_nulls
    got_profiles = {p.dataset: (p.n_rows, p.n_cols, p.null_cells, p.duplicate_rows)
                    for p in folder_jobs.profile_datasets_job(spark, sf001).collect()}
    assert {k: v for k, v in got_profiles.items() if k in exp_profiles} == exp_profiles
    assert ok_ids


def test_split_sheets(spark, sf001):
    from rinkflow.sources import workbooks as wb

    books = pq.read_table(f"{sf001}/workbook_files.parquet").to_pandas()
    listing = current_folder(pq.read_table(f"{sf001}/landing_files.parquet").to_pandas())
    excel = set(listing[listing.suffix != ".csv"].file_id)
    expected = {}
    for fid, content in zip(books.file_id, books.content):
        if fid not in excel:
            continue
        try:
            cells = list(wb.decode_workbook(bytes(content)))
        except wb.UnreadableWorkbook:
            continue
        sheets = {}
        for idx, name, row, col, kind, value in cells:
            sheets.setdefault((idx, name), []).append((row, col, kind, value))
        for (idx, name), cs in sheets.items():
            cs = [c for c in cs if c[0] is not None]
            if not cs:
                continue
            last, width = max(c[0] for c in cs), max(c[1] for c in cs)
            if last < 2:
                continue
            grid = {(c[0], c[1]): (c[2], c[3]) for c in cs}
            names = py_header([grid.get((1, j), (None, None))[1] or "" for j in range(1, width + 1)])
            types = []
            for j in range(1, width + 1):
                vals = [grid[(i, j)] for i in range(2, last + 1) if (i, j) in grid and grid[(i, j)][1] is not None]
                kinds = {k for k, _ in vals}
                if not vals:
                    types.append("double")
                elif kinds == {"number"} and all(re.fullmatch(r"-?[0-9]+", v) for _, v in vals):
                    types.append("bigint")
                elif kinds == {"number"}:
                    types.append("double")
                elif kinds == {"boolean"}:
                    types.append("boolean")
                elif kinds == {"date"}:
                    types.append("timestamp")
                else:
                    types.append("string")
            for i in range(2, last + 1):
                for j in range(1, width + 1):
                    kind, v = grid.get((i, j), (None, None))
                    t = types[j - 1]
                    if v is not None and t == "double":
                        v = repr(float(v))
                    elif v is not None and t == "timestamp":
                        v = v.replace("T", " ")
                    expected[(fid, name, i - 1, j - 1)] = (names[j - 1], t, v)
    got = {(r.file_id, r.sheet_name, r.record_no, r.col_index): (r.column_name, r.column_type, r.value)
           for r in folder_jobs.split_sheets_job(spark, sf001).collect()}
    assert got == expected and expected
