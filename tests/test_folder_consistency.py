"""Folder queries agree with each other and with the ingest outcomes."""

from __future__ import annotations

import pytest

from rinkflow import folder_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    out = folder_jobs.ingest_raw_folder_job(spark, data_dir).collect()
    return data_dir, out


def test_skip_empty_matches_outcomes(spark, folder):
    data_dir, out = folder
    empty = {(r.file_id, r.sheet_name): r.reason for r in folder_jobs.skip_empty_job(spark, data_dir).collect()}
    by_key = {(r.file_id, r.sheet_name): r for r in out}
    for key, reason in empty.items():
        r = by_key[key]
        if reason == "empty_sheet":
            assert (r.status, r.reason) == ("skipped", "empty_sheet")
        else:
            assert (r.status, r.reason) == ("failed", "empty")
    assert {k for k, r in by_key.items() if r.reason in ("empty", "empty_sheet")} == set(empty)


def test_collisions_match_outcomes(spark, folder):
    data_dir, out = folder
    by_key = {(r.file_id, r.sheet_name): r for r in out}
    rows = folder_jobs.dataset_name_collisions_job(spark, data_dir).collect()
    for r in rows:
        o = by_key[(r.file_id, r.sheet_name)]
        assert o.table_name == r.table_name
        assert (o.status == "loaded") == r.winner
        assert r.winner or o.reason == "name_collision"
    per_name = {}
    for r in rows:
        per_name.setdefault(r.table_name, []).append(r.winner)
    assert all(sum(w) == 1 and len(w) >= 2 for w in per_name.values())


def test_sheet_inventory_matches_outcomes(spark, folder):
    data_dir, out = folder
    by_key = {(r.file_id, r.sheet_name): r for r in out}
    for s in folder_jobs.sheet_inventory_job(spark, data_dir).collect():
        o = by_key.get((s.file_id, s.sheet_name)) or by_key[(s.file_id, None)]
        assert (s.status, s.reason) == (o.status, o.reason)
        if o.status == "loaded":
            assert s.n_rows == o.n_rows


def test_quarantine_and_malformed(spark, folder):
    data_dir, out = folder
    failed = {r.file_id: r.reason for r in out if r.status == "failed" and r.sheet_name is None
              and r.reason in ("malformed", "unreadable", "hidden_name")}
    q = {r.file_id: r for r in folder_jobs.quarantine_failed_files_job(spark, data_dir).collect()}
    assert {k: r.reason for k, r in q.items()} == failed
    bad = {}
    for r in folder_jobs.malformed_rows_job(spark, data_dir).collect():
        bad[r.file_id] = bad.get(r.file_id, 0) + 1
    for fid, r in q.items():
        assert r.n_bad_records == (bad.get(fid, 0) if r.reason == "malformed" else 0)
    malformed_out = {r.file_id for r in out if r.reason == "malformed"}
    assert malformed_out <= set(bad)


def test_layouts_cover_valid_files(spark, folder):
    data_dir, _ = folder
    layouts = folder_jobs.header_layouts_job(spark, data_dir).collect()
    for row in layouts:
        assert row.n_cols >= 1 and row.n_files >= 1
        assert row.layout.count(",") >= row.n_cols - 1
    counts = folder_jobs.csv_record_counts_job(spark, data_dir).collect()
    assert sum(r.n_files for r in layouts) >= len([c for c in counts if c.n_lines > 0])


def test_read_csv_cells_cover_loaded_records(spark, folder):
    data_dir, out = folder
    cells = folder_jobs.read_csv_job(spark, data_dir)
    per_file = {r.file_id: r.n for r in cells.groupBy("file_id").agg({"record_no": "max"})
                .withColumnRenamed("max(record_no)", "n").collect()}
    for r in out:
        if r.status == "loaded" and r.sheet_name is None:
            assert per_file[r.file_id] == r.n_rows
