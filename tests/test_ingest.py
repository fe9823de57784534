"""Folder ingest: outcomes, profiles, loads, restarts and streaming agree."""

from __future__ import annotations

import io
import re
from datetime import datetime
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rinkflow import folder_jobs
from rinkflow.plans import ingest
from rinkflow.sources import files
from tests.compare import as_bag


@pytest.fixture(scope="module")
def outcomes(spark, sf001):
    return folder_jobs.ingest_raw_folder_job(spark, sf001).collect()


@pytest.fixture(scope="module")
def profiles(spark, sf001):
    return {r.dataset: r for r in folder_jobs.profile_datasets_job(spark, sf001).collect()}


def test_every_folder_file_has_an_outcome(spark, sf001, outcomes):
    folder = folder_jobs.discover_files_job(spark, sf001).select("file_id").collect()
    assert {r.file_id for r in folder} == {r.file_id for r in outcomes}
    for r in outcomes:
        assert r.status in ("loaded", "failed", "skipped")
        assert (r.n_rows is not None) == (r.status == "loaded")


def test_loaded_table_names_unique(outcomes):
    names = [r.table_name for r in outcomes if r.status == "loaded"]
    assert len(names) == len(set(names))


def _file_bytes(data_dir: str, file_id: int) -> bytes:
    t = pq.read_table(f"{data_dir}/file_lines.parquet", filters=[("file_id", "=", file_id)]).to_pandas()
    return b"\n".join(t.sort_values("line_no").line)


def test_csv_profiles_match_whole_file_reader(sf001, outcomes, profiles):
    """Rows and missing cells of each loaded CSV dataset, read whole by pandas."""
    checked = 0
    for r in outcomes:
        if r.status != "loaded" or r.sheet_name is not None:
            continue
        frame = pd.read_csv(io.BytesIO(_file_bytes(sf001, r.file_id)), dtype=str, keep_default_na=True)
        p = profiles[r.dataset]
        assert p.n_rows == len(frame) == r.n_rows
        assert p.n_cols == frame.shape[1]
        numeric = frame.apply(lambda c: pd.to_numeric(c, errors="coerce"))
        nan_text = frame.isin(["NAN", "-NAN", "+NAN", "Nan"]) & numeric.isna()
        assert p.null_cells >= int(frame.isna().sum().sum())
        assert p.null_cells - int(frame.isna().sum().sum()) <= int(nan_text.sum().sum())
        checked += 1
    assert checked > 5


def test_written_counts_match_profiles(spark, sf001):
    rows = folder_jobs.verify_loaded_counts_job(spark, sf001).collect()
    assert rows and all(r.matches for r in rows)


def test_rerun_and_restart_give_the_same_outcomes(spark, sf001, outcomes):
    again = folder_jobs.ingest_raw_folder_job(spark, sf001).collect()
    resumed = folder_jobs.resume_ingest_after_stop_job(spark, sf001).collect()
    assert as_bag(again) == as_bag(outcomes) == as_bag(resumed)


def test_stream_matches_batch(spark, sf001, outcomes, profiles):
    streamed = folder_jobs.stream_landing_ingest_job(spark, sf001).collect()
    current = [tuple(r)[:-1] for r in streamed if not r.superseded]
    assert as_bag(current) == as_bag(outcomes)
    stream_profiles = {r.dataset: tuple(r) for r in folder_jobs.stream_dataset_profiles_job(spark, sf001).collect()}
    assert stream_profiles == {k: tuple(v) for k, v in profiles.items()}


@pytest.fixture(scope="module")
def in_folders(spark, sf001, tmp_path_factory):
    """The raw folder's tables, each stored as a folder of files."""
    target = tmp_path_factory.mktemp("in-folders")
    for table in ("landing_files", "file_lines", "workbook_files"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(2).write.parquet(f"{target}/{table}.parquet")
    return str(target)


def test_stream_ingests_deliveries_stored_as_a_folder(spark, in_folders, outcomes):
    streamed = folder_jobs.stream_landing_ingest_job(spark, in_folders).collect()
    assert as_bag([tuple(r)[:-1] for r in streamed if not r.superseded]) == as_bag(outcomes)


def test_stream_profiles_deliveries_stored_as_a_folder(spark, in_folders, profiles):
    streamed = folder_jobs.stream_dataset_profiles_job(spark, in_folders).collect()
    assert {r.dataset: tuple(r) for r in streamed} == {k: tuple(v) for k, v in profiles.items()}


def test_summary_counts(spark, sf001, outcomes):
    report = folder_jobs.ingest_run_report_job(spark, sf001).first()
    loaded = sum(r.status == "loaded" for r in outcomes)
    failed = sum(r.status == "failed" for r in outcomes)
    assert (report.successful, report.failed, report.bronze_tables) == (loaded, failed, loaded)
    assert report.total_files == report.csv_files + report.excel_files


def test_decisions_cover_odd_tables(spark, odd):
    out = folder_jobs.ingest_raw_folder_job(spark, odd)
    assert out.where(F.col("status") == ingest.LOADED).count() > 0


def test_quarantine_keeps_bytes_unchanged(spark, sf001):
    import pyarrow.parquet as pq

    from rinkflow.session import new_work_dir

    out = new_work_dir(spark, "quarantine-test")
    listed = ingest.quarantine_failed_files(ingest.FolderScan(folder_jobs.raw_folder(spark, sf001)), out).collect()
    copies = {int(p.name.split("_")[0]): p for p in Path(out.removeprefix("file:")).iterdir()}
    assert copies.keys() <= {r.file_id for r in listed}
    assert all(copies[r.file_id].name == f"{r.file_id}_{r.path.split('/')[-1]}" for r in listed if r.file_id in copies)
    lines = pq.read_table(f"{sf001}/file_lines.parquet").to_pandas().sort_values(["file_id", "line_no"])
    books = {fid: bytes(c) for fid, c in pq.read_table(f"{sf001}/workbook_files.parquet").to_pandas()
             .itertuples(index=False)}
    stored = set(books) | set(lines.file_id)
    assert copies.keys() == {r.file_id for r in listed} & stored
    for fid, copy in copies.items():
        expected = books.get(fid)
        if expected is None:
            expected = b"\n".join(lines[lines.file_id == fid].line)
        assert copy.read_bytes() == expected, fid


def test_cutoff_run_matches_full_run(spark, sf001, outcomes):
    import pyarrow.parquet as pq

    listing = pq.read_table(f"{sf001}/landing_files.parquet").to_pandas()
    after = set(listing[listing.listed_at > folder_jobs.DEFAULT_CUTOFF].file_id)
    got = folder_jobs.ingest_since_cutoff_job(spark, sf001).collect()
    assert {r.file_id for r in got} <= after
    assert as_bag(got) == as_bag([r for r in outcomes if r.file_id in after])


def test_workbook_cell_type_counts(spark, sf001):
    import pyarrow.parquet as pq

    from rinkflow.sources import workbooks as wb

    folder = {r.file_id for r in folder_jobs.discover_files_job(spark, sf001).collect() if r.kind == "excel"}
    expected = {}
    for fid, content in pq.read_table(f"{sf001}/workbook_files.parquet").to_pandas().itertuples(index=False):
        if fid not in folder:
            continue
        try:
            kinds = [c[4] for c in wb.decode_workbook(bytes(content)) if c[4] is not None]
        except wb.UnreadableWorkbook:
            kinds = ["error_file"]
        for k in kinds:
            expected[(fid, k)] = expected.get((fid, k), 0) + 1
    got = {(r.file_id, r.cell_type): r.n_cells for r in folder_jobs.workbook_cell_type_counts_job(spark, sf001).collect()}
    assert got == expected


def test_anomaly_scores(spark, sf001):
    from rinkflow import jobs

    scores = jobs.bronze_row_anomalies_job(spark, sf001)
    n = spark.read.parquet(f"{sf001}/skaters.parquet").count() + spark.read.parquet(f"{sf001}/goalies.parquet").count()
    rows = scores.collect()
    assert len(rows) == n
    assert all(r.score >= len(r.reasons) for r in rows)
    assert all("missing_player_id" in r.reasons for r in rows if r.player_id is None)


def test_summary_counts_outcomes(spark, sf001, outcomes):
    s = folder_jobs.ingest_summary_job(spark, sf001).first()
    assert s.successful == sum(r.status == "loaded" for r in outcomes)
    assert s.failed == sum(r.status == "failed" for r in outcomes)
    assert s.total_files == len({r.file_id for r in outcomes}) == folder_jobs.file_kind_counts_job(spark, sf001).first().total_files


def _folder(spark, files: dict[str, list[bytes]]) -> ingest.RawFolder:
    """A raw folder made up for the test, from file names and lines."""
    seen = datetime(2025, 1, 1)
    listing = [(i, f"/data/raw/{name}", sum(map(len, lines)), seen, seen) for i, (name, lines) in enumerate(files.items())]
    rows = [(i, n, line) for i, lines in enumerate(files.values()) for n, line in enumerate(lines)]
    return ingest.RawFolder(
        spark.createDataFrame(listing, "file_id long, path string, size_bytes long, modified_at timestamp_ntz, "
                                       "listed_at timestamp_ntz"),
        spark.createDataFrame(rows, "file_id long, line_no long, line binary"),
        spark.createDataFrame([], "file_id long, content binary"))


@pytest.mark.parametrize("files, expected", [
    ({}, {}),
    ({"bad.csv": [b"a,b", b"1,2,3"]}, {"bad.csv": ("failed", None)}),
    ({"007.csv": [b"a,b", b",+nan", b"x,1.5"], "7.csv": [b"c", b"1"]}, {"007.csv": ("loaded", 2), "7.csv": ("loaded", 1)}),
])
def test_one_file_never_stops_a_run(spark, tmp_path, files, expected):
    got = ingest.ingest_raw_folder(spark, _folder(spark, files), str(tmp_path), schema="small_runs").collect()
    assert {row.file_name: (row.status, row.n_rows) for row in got} == expected


def test_converted_datasets_lie_under_their_names(spark, tmp_path):
    for value in (b"1", b"2.5"):
        ingest.convert_raw_files(spark, _folder(spark, {"Shot log [a].csv": [b"x,y", value + b",z"]}), str(tmp_path))
        path = files.exact_path(f"{tmp_path}/Shot log [a].parquet")
        assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(float(value), "z")]
    loaded = ingest.load_parquet_directory(spark, str(tmp_path), f"{tmp_path}/tables", "named_runs").collect()
    assert [tuple(r) for r in loaded] == [("Shot log [a]", "shot_log__a_", "loaded", None, 1, 2)]
    assert spark.table("named_runs.shot_log__a_").first().x == 2.5


def test_rows_of_one_layout_are_staged_together(spark, tmp_path):
    rows = spark.createDataFrame([("a", "1"), ("b", "2"), ("b", "3"), ("c", "x")], "table_name string, value string")
    meta = spark.createDataFrame([("a", ["id"], ["bigint"]), ("b", ["id"], ["bigint"]), ("c", ["id"], ["string"])],
                                 "table_name string, names array<string>, types array<string>")
    staged = ingest.stage_rows(rows, meta, f"{tmp_path}/staged")
    assert len(list((tmp_path / "staged").glob("layout=*"))) == 2
    by_layout = staged.groupBy("layout").agg(F.sort_array(F.collect_list("value")).alias("v")).collect()
    assert sorted(r.v for r in by_layout) == [["1", "2", "3"], ["x"]]


def test_records_are_not_shuffled_to_meet_a_few_files(spark, capsys):
    numbers = [b"%d,%d" % (n, n * n) for n in range(30000)]
    scan = ingest.FolderScan(_folder(spark, {"a.csv": [b"x,y", *numbers], "b.csv": [b"x", b"1"]}))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        ingest.dataset_rows(scan, scan.plan())[0].explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "fields#" in plan
    assert not [columns for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan) if "fields#" in columns]


def test_profiles_of_all_runs_are_kept(spark, tmp_path):
    first = _folder(spark, {"a.csv": [b"x,y", b"1,", b"1,"], "b.csv": [b"x", b"1"]})
    second = _folder(spark, {"a.csv": [b"x,y", b"1,2"], "b.csv": [b"x", b"1,2"]})
    for run, folder in (("one", first), ("two", second)):
        ingest.ingest_raw_folder(spark, folder, str(tmp_path), "kept_runs", run=run)
    got = ingest.compare_runs(ingest.saved_profiles(spark, str(tmp_path), "kept_runs"), "one", "two").collect()
    assert sorted(map(tuple, got)) == [("a", 2, 1, 2, 0, 1, 0), ("b", 1, None, 0, None, 0, None)]


def test_real_folder(spark, tmp_path):
    folder = tmp_path / "raw [1]"
    (folder / "archive").mkdir(parents=True)
    contents = {"a+b %41.csv": b"x,y\r\n1,2\r\n\r\n3,4", "\u00e9t\u00e9.csv": b"x\n" + b"7\n" * 5000, "none.csv": b"",
                "_hidden.csv": b"x\n1\n", "bad.xlsx": b"no workbook", "notes.txt": b"x", "archive/c.csv": b"x\n1\n"}
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        _, lines, _ = files.read_folder(spark, str(folder))
        texts = {}
        for row in sorted(lines.collect()):
            texts.setdefault(row.file_id, []).append(bytes(row.line))
        assert sorted(b"\n".join(t) for t in texts.values()) == sorted(
            contents[n].removesuffix(b"\n") for n in ("a+b %41.csv", "\u00e9t\u00e9.csv"))
        got = ingest.ingest_directory(spark, str(folder), f"{tmp_path}/tables", "real_runs").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.file_name: (r.status, r.reason, r.n_rows) for r in got} == {
        "a+b %41.csv": ("loaded", None, 2), "\u00e9t\u00e9.csv": ("loaded", None, 5000), "none.csv": ("failed", "empty", None),
        "_hidden.csv": ("failed", "hidden_name", None), "bad.xlsx": ("failed", "unreadable", None)}
    assert ingest.ingest_directory(spark, f"{tmp_path}/missing", f"{tmp_path}/tables", "real_runs").collect() == []


def test_parquet_datasets_of_one_layout_load_together(spark, tmp_path, monkeypatch):
    frame = spark.range(3).selectExpr("id", "'x' as `a.b c`", "id as dataset_key")
    for name, rows in (("one+1", frame), ("two 2", frame.union(frame)), ("none", frame.limit(0)), ("other", spark.range(2))):
        rows.write.parquet(f"{tmp_path}/in [x]/{name}.parquet")
    (tmp_path / "in [x]" / "broken.parquet").mkdir()
    (tmp_path / "in [x]" / "broken.parquet" / "part-0.parquet").write_bytes(b"made up for the test")
    alone = []
    monkeypatch.setattr(ingest.catalog, "replace_table", lambda *args, do=ingest.catalog.replace_table: (alone.append(args[3]), do(*args))[1])
    for _ in range(2):
        alone.clear()
        loaded = ingest.load_parquet_directory(spark, f"{tmp_path}/in [x]", f"{tmp_path}/tables", "by_layout").collect()
        assert {(r.dataset, r.status, r.n_rows, r.n_cols) for r in loaded} == {
            ("one+1", "loaded", 3, 3), ("two 2", "loaded", 6, 3), ("none", "loaded", 0, 3), ("other", "loaded", 2, 1), ("broken", "failed", None, None)}
        assert set(alone) == {"none", "other"}
        assert as_bag(spark.table("by_layout.two_2").collect()) == as_bag(frame.union(frame).collect())
        assert spark.table("by_layout.one_1").columns == frame.columns
