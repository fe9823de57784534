"""Empty inputs give rows of zeros, not missing rows or nulls."""

from __future__ import annotations

from rinkflow.operators import profile
from rinkflow.plans import ingest
from rinkflow.sources import landing


def test_empty_folder_and_tables(spark):
    listing = spark.createDataFrame([], "file_id bigint, path string, size_bytes bigint, "
                                        "modified_at timestamp_ntz, listed_at timestamp_ntz")
    folder = landing.discover_files(listing)
    assert folder.count() == 0
    assert tuple(landing.file_kind_counts(folder).first()) == (0, 0, 0)
    empty = spark.createDataFrame([], "a bigint, b double, c string")
    assert tuple(profile.profile_table(empty, "t").first()) == ("t", 0, 3, 0, 0)
    assert profile.duplicate_row_count(empty).first().duplicate_rows == 0
    assert profile.null_cell_count(empty).first().null_cells == 0
    assert tuple(profile.table_shape(empty).first()) == (0, 3)
    outcomes = spark.createDataFrame([], "file_id bigint, file_name string, sheet_name string, dataset string, "
                                         "table_name string, status string, reason string, n_rows bigint")
    assert tuple(ingest.ingest_summary(outcomes).first()) == (0, 0, 0)
