"""CSV records split from lines match a whole-file reader; headers and types follow the rules."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from rinkflow.functions.values import decided_type, python_float_text, type_votes
from rinkflow.operators import csv_audit
from rinkflow.session import stored
from rinkflow.sources.csv_records import normalize_header, parse_lines
from tests.compare import as_bag

# Made-up files for the test: each is a list of physical lines (bytes).
FILES = {
    1: [b"\xef\xbb\xbfa,b,c", b"1,2,3", b"", b"4,5", b"6,7,8,,9"],
    2: [b"id,note\r", b'1,"x ""y"", z"\r', b'2,"l1', b"", b'l2"\r', b"3,plain\r"],
    3: [b"a,a,,B,b", b"1,2,3,4,5"],
    4: [b"i,f,b,d,t,s", b"007,inf,True,2024-01-02,18:30,1d", b"8,1.5,false,2024-01-03,09:15,2f"],
    5: [b"a,b", b"NA,none", b"null,None"],
    6: [b"name,v", b"Dub\xe9,1"],
    7: [b"k,v", b'1,"a', b"b", b"c", b'd"', b"2,x"],
    8: [b"n,m", b"1,NA", b"2,3", b"-4"],
    9: [b",p,q", b",a,1", b",,", b"b,,", b'"",x,""'],
    10: [b"stick,n", b'60" stick,1', b'a "b" c,2', b'"x ""y', b'60" z",3', b'5" and 6",4', b'"q"r"s,5'],
    11: [b"\xef\xbb\xbf", b"a,b", b"1,2", b"\xef\xbb\xbf", b"3,4"],
    12: [b'\xef\xbb\xbf"a', b'b",c', b'"', b'5",6'],
}


def whole_file_records(lines: list[bytes]) -> list[list[str]]:
    data = b"\n".join(lines)
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    data = data.replace(b"\r\n", b"\n")
    if data.endswith(b"\r"):
        data = data[:-1]
    text = data.decode("utf-8", "replace")
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


@pytest.fixture(scope="module")
def lines_df(spark):
    rows = [(fid, 10 * (i + 1), line) for fid, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line binary")


@pytest.mark.parametrize("bucket", [1, 2, 1 << 16])
def test_records_match_whole_file_reader(lines_df, bucket):
    recs = parse_lines(lines_df, lines_per_bucket=bucket).collect()
    got: dict[int, dict[int, list[str]]] = {}
    for r in recs:
        got.setdefault(r.file_id, {})[r.record_no] = list(r.fields)
    for fid, lines in FILES.items():
        expected = whole_file_records(lines)
        mine = [got[fid][k] for k in sorted(got[fid])]
        assert sorted(got[fid]) == list(range(len(mine)))
        assert mine == expected, fid


def test_record_positions_and_validity(lines_df):
    recs = {(r.file_id, r.record_no): r for r in parse_lines(lines_df, 2).collect()}
    assert recs[(2, 2)].first_line_no == 30 and recs[(2, 2)].n_lines == 3
    assert recs[(7, 1)].n_lines == 4
    assert not recs[(6, 1)].valid_utf8 and recs[(6, 0)].valid_utf8


def test_stored_line_states_give_the_same_records(lines_df):
    names = []

    def keep(df, name):
        names.append(name)
        return stored(df, name)

    columns = ["file_id", "record_no", "first_line_no", "n_lines", "closed", "valid_utf8", "fields"]
    kept, direct = (csv_audit.CsvParse(lines_df, k).records.select(*columns).collect() for k in (keep, None))
    assert names == ["line-states", "bucket-states"]
    assert as_bag(kept) == as_bag(direct)


def test_header_names(spark):
    df = spark.createDataFrame([(["a", "a", "", "B", "b"],), (["x", "X", "x.1", "x"],)], "raw array<string>")
    got = [r.n for r in df.select(normalize_header(F.col("raw")).alias("n")).collect()]
    assert got[0] == ["a", "a.1", "Unnamed: 2", "B", "b.1"]
    assert got[1] == ["x", "X.1", "x.1.1", "x.2"]


def test_types_and_values(spark, lines_df):
    parse = csv_audit.CsvParse(lines_df.where(F.col("file_id").isin(4, 5, 1, 8)))
    heads = parse.headers()
    cells = csv_audit.cells(parse.records, heads)
    types = {(r.file_id, r.column_name): r.column_type for r in csv_audit.column_types(cells, heads).collect()}
    assert [types[(4, c)] for c in "ifbdts"] == ["bigint", "double", "boolean", "string", "string", "string"]
    assert types[(5, "a")] == "double" and types[(5, "b")] == "string"
    assert types[(8, "n")] == "bigint" and types[(8, "m")] == "bigint"  # missing cells do not vote
    typed = {(r.file_id, r.record_no, r.column_name): r.value
             for r in csv_audit.typed_cells(cells, csv_audit.column_types(cells, heads)).collect()}
    assert typed[(4, 1, "i")] == "7" and typed[(4, 1, "f")] == "inf" and typed[(4, 2, "f")] == "1.5"
    assert typed[(4, 1, "b")] == "true" and typed[(5, 1, "b")] == "none" and typed[(5, 2, "b")] is None
    assert typed[(1, 2, "c")] is None  # short record padded
    nulls = {(r.file_id, r.column_name): (r.null_cells, r.token_cells, r.padded_cells)
             for r in csv_audit.null_counts(cells).collect()}
    assert nulls[(5, "a")] == (2, 2, 0) and nulls[(1, "c")] == (1, 0, 1)


def test_malformed_records(lines_df):
    parse = csv_audit.CsvParse(lines_df)
    bad = {(r.file_id, r.record_no, r.reason): r.n_fields for r in parse.bad_records().collect()}
    assert bad == {(1, 3, "too_many_fields"): 5, (6, 1, "invalid_utf8"): None}


@pytest.mark.parametrize("bucket", [1, 2, 1 << 16])
def test_a_quote_left_open_keeps_only_its_first_line(spark, bucket):
    lines = [b"a,b", b"1,2", b'3,"x', b"", b"4,\xff", b"5,6"]
    df = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)], "file_id long, line_no long, line binary")
    last = max(parse_lines(df, bucket).collect(), key=lambda r: r.record_no)
    assert (last.record_no, last.text, last.n_lines, last.closed, last.valid_utf8) == (2, '3,"x', 4, False, False)
    bad = {(r.record_no, r.first_line_no, r.reason) for r in csv_audit.CsvParse(df).bad_records().collect()}
    assert bad == {(2, 2, "unclosed_quote"), (2, 2, "invalid_utf8")}


def test_float_text_matches_repr(spark):
    values = [0.0, 1.0, 7.0, 1e16, 1.5e-5, 11396634.24, 0.0005, 123456789.0, 0.30000000000000004,
              1e22, -2.5e-7, 12.15, float("inf"), float("-inf"), 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.t for r in df.select(python_float_text("d").alias("t")).collect()]
    assert got == [repr(v) for v in values]


def test_record_counts_match_line_reader(spark, sf001):
    """Lines, records and skipped blank lines per file, from a line-fed reader."""
    import pyarrow.parquet as pq

    from rinkflow import folder_jobs

    got = {r.file_id: (r.n_lines, r.n_records, r.blank_lines)
           for r in folder_jobs.csv_record_counts_job(spark, sf001).collect()}
    table = pq.read_table(f"{sf001}/file_lines.parquet").to_pandas().sort_values(["file_id", "line_no"])
    assert got
    for fid, (n_lines, n_records, blank) in got.items():
        lines = list(table[table.file_id == fid].line)
        text = [ln.decode("utf-8") for ln in lines]
        if text and text[0].startswith("﻿"):
            text[0] = text[0][1:]
        text = [t[:-1] if t.endswith("\r") else t for t in text]
        rows = list(csv.reader(iter(text)))
        assert n_lines == len(lines)
        assert blank == sum(1 for r in rows if r == [])
        assert n_records == max(sum(1 for r in rows if r != []) - 1, 0)


@pytest.mark.parametrize("bucket", [1, 2, 3, 1 << 16])
def test_header_only_equals_full_parse(lines_df, bucket):
    full = {r.file_id: (list(r.raw_names), list(r.names)) for r in csv_audit.CsvParse(lines_df).headers().collect()}
    quick = {r.file_id: (list(r.raw_names), list(r.names))
             for r in csv_audit.header_only(lines_df, lines_per_bucket=bucket).collect()}
    assert quick == full


def test_short_decimals_are_written_as_python_does(spark):
    from rinkflow.functions.values import short_decimal_text, typed_text

    cells = ["0", "-0", "1", "-12", "1.0", "1.50", "100", "100.00", "0.1", "0.10", "0.0001", "0.00012", "0.00001", "0.0000", "007", "+1",
             ".5", "5.", "1e5", "123456789012345", "1234567890123456", "12345678901234567890", "0.123456789012345678", "NaN", "-inf", "1.005"]
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select("c", typed_text("c", F.lit("double")), short_decimal_text("c"))
    for cell, text, short in rows.collect():
        assert text == repr(float(cell)) and short in (None, text), cell


@pytest.mark.parametrize("cells, expected", [
    (["1", None, "-20"], "bigint"), (["1", "99999999999999999999"], "double"), (["1", "2.5", "NAN"], "double"),
    (["true", "FALSE"], "boolean"), (["true", "1"], "string"), (["1", " 2"], "string"), (["x"], "string"), ([None], "double")])
def test_each_cell_votes_once_for_its_columns_type(spark, cells, expected):
    votes = spark.createDataFrame([(c,) for c in cells], "value string").agg(*type_votes("value"))
    assert votes.columns == ["non_null", "narrowest", "widest"]
    assert votes.select(decided_type()).first()[0] == expected
