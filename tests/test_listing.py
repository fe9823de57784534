"""Listing and encoding queries against expected-result SQL."""

from __future__ import annotations

import pytest

from rinkflow import folder_jobs
from rinkflow.operators import csv_audit
from rinkflow.sources import landing
from tests.compare import assert_same

CASES = [
    (folder_jobs.discover_files_job, landing.DISCOVER_FILES_SQL, ["landing_files"]),
    (folder_jobs.file_kind_counts_job, landing.FILE_KIND_COUNTS_SQL, ["landing_files"]),
    (folder_jobs.large_csv_files_job, landing.LARGE_CSV_FILES_SQL, ["landing_files"]),
    (folder_jobs.redelivered_paths_job, landing.REDELIVERED_PATHS_SQL, ["landing_files"]),
    (folder_jobs.late_arrivals_job, landing.LATE_ARRIVALS_SQL, ["landing_files"]),
    (folder_jobs.file_encoding_audit_job, csv_audit.FILE_ENCODING_AUDIT_SQL, ["file_lines"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, job, sql, tables):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql, tables)


def test_stream_monitors_match_expected_sql(spark, sf001):
    from rinkflow.streaming import monitors
    assert_same(folder_jobs.stream_arrivals_per_day_job(spark, sf001), sf001,
                monitors.ARRIVALS_PER_DAY_SQL, ["landing_files"])
    assert_same(folder_jobs.stream_line_totals_job(spark, sf001), sf001,
                monitors.LINE_TOTALS_SQL, ["file_lines"])


def test_monitor_restart_counts_nothing_twice(spark, sf001):
    from rinkflow.session import new_work_dir
    from rinkflow.streaming import monitors

    work = new_work_dir(spark, "monitor-restart")
    schema = spark.read.parquet(f"{sf001}/landing_files.parquet").schema
    args = (spark, sf001, schema, f"{work}/checkpoint", f"{work}/out")
    first = sorted(monitors.stream_arrivals_per_day(*args, file_glob="landing_files.parquet").collect())
    second = sorted(monitors.stream_arrivals_per_day(*args, file_glob="landing_files.parquet").collect())
    assert first == second
    assert sum(r.n_deliveries for r in second) == spark.read.parquet(f"{sf001}/landing_files.parquet").count()


@pytest.mark.parametrize("job,table", [(folder_jobs.stream_arrivals_per_day_job, "landing_files"),
                                       (folder_jobs.stream_line_totals_job, "file_lines")])
def test_monitors_read_a_table_stored_as_a_folder(spark, sf001, tmp_path, job, table):
    spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert sorted(job(spark, str(tmp_path)).collect()) == sorted(job(spark, sf001).collect())
