"""Re-delivered files, schema drift, real folders and concurrent runs, over small made-up files."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from rinkflow import folder_jobs
from rinkflow.functions.values import NULL_TOKENS
from rinkflow.operators import csv_audit
from rinkflow.plans import catalog, ingest

START = datetime(2025, 1, 1)


def write_tables(spark, folder: str, deliveries: list[tuple[str, str]]) -> None:
    """A landing zone in which file i holds the i-th text, listed in that order."""
    listing = [(i, f"/data/raw/{name}", len(text), START, START + timedelta(days=i)) for i, (name, text) in enumerate(deliveries)]
    lines = [(i, n, bytearray(line.encode())) for i, (_, text) in enumerate(deliveries) if text
             for n, line in enumerate(text.split("\n"))]
    spark.createDataFrame(listing, "file_id long, path string, size_bytes long, modified_at timestamp_ntz, listed_at timestamp_ntz") \
        .coalesce(1).write.parquet(f"{folder}/landing_files.parquet")
    spark.createDataFrame(lines, "file_id long, line_no long, line binary").write.parquet(f"{folder}/file_lines.parquet")
    spark.createDataFrame([], "file_id long, content binary").write.parquet(f"{folder}/workbook_files.parquet")


DELIVERIES = [
    ("a.csv", "x,y\n9,9"), ("a.csv", "x,y,z\n1,NA,k\n1,NA,k\n2,b,\n3,c,q"), ("a.csv", "w,z,x\n0,k,1\n0,k,1\n0,k,1\n5,,2\n5,q,4"),
    ("same.csv", "x\n1\n2"), ("same.csv", "x\n2\n1"), ("once.csv", "x\n1"), ("apart.csv", "x\n1"), ("apart.csv", "X\n1"),
    ("_hidden.csv", "x\n1"), ("_hidden.csv", "x\n2"), ("bad.csv", "x\n1,2"), ("bad.csv", "x\n1"), ("gone.csv", "x\n1"),
    ("gone.csv", ""), ("types.csv", "x,y\n1,2"), ("types.csv", "x,y\n1.0,2"),
]


def plain_changes() -> dict:
    """The signed difference of the last two deliveries of each path, with `Counter`."""
    by_name: dict[str, list[int]] = {}
    for i, (name, _) in enumerate(DELIVERIES):
        by_name.setdefault(name, []).append(i)
    out = {}
    for name, ids in by_name.items():
        if len(ids) < 2 or name in ("_hidden.csv", "bad.csv", "gone.csv"):
            continue
        old, new = (list(csv.reader(io.StringIO(DELIVERIES[i][1]))) for i in ids[-2:])
        shared = [c for c in new[0] if c in old[0]]
        counts = [Counter(tuple(None if row[file[0].index(c)] in NULL_TOKENS else row[file[0].index(c)] for c in shared)
                          for row in file[1:]) for file in (old, new)]
        for values in (set(counts[0]) | set(counts[1])) if shared else ():
            if counts[0][values] != counts[1][values]:
                out[ids[-1], values] = ids[-2], tuple(shared), counts[0][values], counts[1][values]
    return out


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    write_tables(spark, folder, DELIVERIES)
    return folder


def test_record_changes_equal_a_counter_difference(spark, landed):
    got = folder_jobs.redelivery_row_changes_job(spark, landed).collect()
    want = plain_changes()
    assert len(got) == len(want) and any(r.n_before == 2 and r.n_after == 3 for r in got)
    assert {(r.file_id, tuple(r["values"])): (r.previous_file_id, tuple(r.column_names), r.n_before, r.n_after) for r in got} == want


def test_schema_drift_between_first_and_current_deliveries(spark, landed):
    got = {(r.table_name, r.column_name): (r.change, r.old_type, r.new_type)
           for r in folder_jobs.bronze_schema_drift_job(spark, landed).collect()}
    assert got == {("a", "y"): ("removed", "bigint", None), ("a", "w"): ("added", None, "bigint"), ("a", "z"): ("added", None, "string"),
                   ("apart", "x"): ("removed", "bigint", None), ("apart", "X"): ("added", None, "bigint"),
                   ("types", "x"): ("retyped", "bigint", "double")}


def test_two_runs_over_one_folder_parse_it_once(spark, landed, monkeypatch):
    parsed = []

    class Counted(csv_audit.CsvParse):
        def __init__(self, *args):
            parsed.append(args)
            super().__init__(*args)

    monkeypatch.setattr(csv_audit, "CsvParse", Counted)
    assert folder_jobs.ingest_quality_history_job(spark, landed).count() > 0
    assert len(parsed) == 1


def test_real_folder_beside_one_that_looks_like_a_partition(spark, tmp_path):
    raw = tmp_path / "raw"
    (raw / "season=2020").mkdir(parents=True)
    (raw / "season=2020" / "inner.csv").write_text("x\n1\n")
    (raw / "a.csv").write_text("x,dataset_key\n1,2\n3,4\n")
    (raw / "b.csv").write_text("Dataset_Key,dataset_key_\n1,2\n")
    got = ingest.ingest_directory(spark, str(raw), str(tmp_path / "out"), "partition_like").collect()
    assert {(r.file_name, r.status, r.n_rows) for r in got} == {("a.csv", "loaded", 2), ("b.csv", "loaded", 1)}
    assert spark.table("partition_like.a").columns == ["x", "dataset_key"]
    assert [tuple(r) for r in spark.table("partition_like.b").collect()] == [(1, 2)]


def test_two_ingests_into_one_schema_at_once(spark, tmp_path):
    catalog.replace_table(spark, spark.range(2), "shared", "goals__staging_2024", str(tmp_path / "earlier"))
    for run in "ab":
        (tmp_path / run).mkdir()
        for i in range(4):
            (tmp_path / run / f"{run}{i}.csv").write_text(f"x{i}\n1\n")

    def load(run: str):
        return ingest.ingest_directory(spark, str(tmp_path / run), str(tmp_path / f"out-{run}"), "shared").collect()

    with ThreadPoolExecutor(2) as pool:
        assert all(r.status == "loaded" for rows in pool.map(load, "ab") for r in rows)
    names = {t.name for t in spark.catalog.listTables("shared") if not t.isTemporary}
    assert names == {f"{run}{i}" for run in "ab" for i in range(4)} | {"goals__staging_2024"}


def test_undoing_a_run_puts_its_tables_back(spark, tmp_path):
    raw, root = tmp_path / "raw", str(tmp_path / "out")
    raw.mkdir()
    catalog.replace_table(spark, spark.range(3), "undone", "foreign", str(tmp_path / "elsewhere"))
    runs = [{"a": "x\n1\n1", "b": "x\n1"}, {"a": "y,z\n5,6", "c": "x\n1"}, {"c": "x\n3", "b": "x\n7\n8"}]
    for i, files in enumerate(runs):
        folder = raw / str(i)
        folder.mkdir()
        for name, text in files.items():
            (folder / f"{name}.csv").write_text(text)
        own = ingest.RawFolder.from_path(spark, str(folder))
        ingest.ingest_raw_folder(spark, own, root, "undone", run=f"run {i}")
    for _ in range(2):
        got = {tuple(r) for r in ingest.restore_run(spark, root, "run 0", "undone").collect()}
        assert got == {("a", "restored", 2), ("b", "restored", 1), ("c", "removed", None)}
        assert {t.name for t in spark.catalog.listTables("undone") if not t.isTemporary} == {"a", "b", "foreign"}
        assert [tuple(r) for r in spark.table("undone.a").collect()] == [(1,), (1,)]
    with pytest.raises(ValueError):
        ingest.restore_run(spark, root, "unknown", "undone")


def test_shared_ice_time_equals_counting_seconds(spark, tmp_path):
    dice = random.Random(5)
    rows = [(dice.choice(["1", "2", "02"]), str(dice.randint(1, 9)), dice.choice("12"),
             f"{dice.randint(0, 4)}:{dice.randint(0, 59):02}", f"{dice.randint(0, 3)}:{dice.randint(0, 59):02}") for _ in range(150)]
    odd = [("1", "x", "1", "0:00", "1:00"), ("1.0", "3", "1", "0:00", "1:00"), ("1", "3", "NA", "0:00", "1:00"), ("1", "3", "1", "0:60", "1:00"),
           ("1", "3", "1", "0:00", ""), ("1", "3", "1", "0:00", "0:00"), rows[0], ("9", "1", "1", "70:00", "60:00"), ("9", "2", "1", "100:10", "0:05")]
    text = "\n".join(",".join(r) for r in [("gameId", "playerId", "period", "startTime", "duration"), *rows])
    more = "\n".join(",".join((r[4], *r[:4])) for r in [("gameId", "playerId", "period", "startTime", "duration"), *odd])
    write_tables(spark, str(tmp_path), [("shifts_1.csv", text), ("shifts_2.csv", more), ("other.csv", "gameId\n1")])
    on = {}
    for game, player, period, start, length in rows + odd[5:]:
        at, n = (int(t.split(":")[0]) * 60 + int(t.split(":")[1]) for t in (start, length))
        on.setdefault(int(player), set()).update((int(game), period, second) for second in range(at, at + n))
    want = {(a, b): (len({g for g, _, _ in on[a] & on[b]}), len(on[a] & on[b])) for a in on for b in on if a < b and on[a] & on[b]}
    got = folder_jobs.shared_ice_time_job(spark, str(tmp_path)).collect()
    assert {(r.player_a, r.player_b): (r.games, r.shared_seconds) for r in got} == want and len(got) == len(want)
