"""Starter models, materializations, checks and catalog inventory."""

from __future__ import annotations

import duckdb
import pytest

from rinkflow import folder_jobs, jobs
from rinkflow.plans import catalog


@pytest.fixture(scope="module")
def teams_facts(sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW teams AS SELECT * FROM read_parquet('{sf001}/teams.parquet')")
    n = con.execute("SELECT count(*) FROM teams").fetchone()[0]
    v = con.execute("SELECT min(team_season_id) FROM teams").fetchone()[0]
    n_v = con.execute(f"SELECT count(*) FROM teams WHERE team_season_id = {v}").fetchone()[0]
    dup = con.execute("SELECT count(*) FROM (SELECT team_season_id FROM teams WHERE team_season_id IS NOT NULL "
                      "GROUP BY 1 HAVING count(*) > 1)").fetchone()[0]
    season = con.execute("SELECT count(*) FROM teams WHERE season = '2019-20'").fetchone()[0]
    return {"n": n, "n_v": n_v, "dup": dup, "season": season}


def test_starter_models(spark, sf001, teams_facts):
    got = {r.model: (r.materialized, r.n_rows) for r in jobs.build_starter_models_job(spark, sf001).collect()}
    assert got == {"my_first_dbt_model": ("table", teams_facts["n"] + 1),
                   "my_second_dbt_model": ("view", teams_facts["n_v"])}
    kinds = {t.name: t.tableType for t in spark.catalog.listTables() if t.name.startswith("my_")}
    assert kinds["my_first_dbt_model"] != "VIEW" and kinds["my_second_dbt_model"] == "VIEW"


def test_starter_checks(spark, sf001, teams_facts):
    got = {(r.table_name, r.check_name): (r.failures, r.passed)
           for r in jobs.run_starter_checks_job(spark, sf001).collect()}
    assert got[("my_first_dbt_model", "not_null")] == (1, False)
    assert got[("my_first_dbt_model", "unique")][0] == teams_facts["dup"]
    assert got[("my_second_dbt_model", "not_null")] == (0, True)
    assert got[("my_second_dbt_model", "unique")][0] == (1 if teams_facts["n_v"] > 1 else 0)


def test_read_model(spark, sf001, teams_facts):
    rows = jobs.read_model_job(spark, sf001).collect()
    assert len(rows) == teams_facts["n"] + 1 and sum(r.id is None for r in rows) == 1


def test_table_stays_fixed_and_view_follows(spark, sf001, teams_facts):
    stored = jobs.materialize_table_job(spark, sf001)
    assert stored.count() == teams_facts["season"]
    view = jobs.materialize_view_job(spark, sf001)
    assert view.columns[-1] == "note" and view.count() == teams_facts["season"]


def test_refresh_is_idempotent(spark, sf001, teams_facts):
    assert jobs.refresh_bronze_table_job(spark, sf001).count() == teams_facts["n"]
    assert jobs.verify_row_count_job(spark, sf001).first().n_rows == teams_facts["n"]


def test_inventory_keeps_earlier_tables(spark, sf001):
    got = {r.table_name: r.n_rows for r in folder_jobs.table_inventory_job(spark, sf001).collect()}
    assert {"skaters", "goalies", "teams"} <= set(got)
    assert all(not n.endswith("_staging") and "__staging_" not in n for n in got)


def test_replace_changes_schema_and_failed_write_keeps_old_table(spark, sf001):
    from pyspark.sql import functions as F

    from rinkflow.session import new_work_dir

    root = new_work_dir(spark, "replace-test")
    catalog.replace_table(spark, spark.range(3).withColumnRenamed("id", "other"), "scratch", "teams", root)
    teams = spark.read.parquet(f"{sf001}/teams.parquet")
    catalog.replace_table(spark, teams, "scratch", "teams", root)
    assert spark.table("scratch.teams").columns == teams.columns
    assert spark.table("scratch.teams").count() == teams.count()
    broken = teams.withColumn("team_name", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        catalog.replace_table(spark, broken, "scratch", "teams", root)
    assert spark.table("scratch.teams").count() == teams.count()
    assert not [t for t in spark.catalog.listTables("scratch") if "__staging_" in t.name]


def test_view_replaces_table_and_view(spark, sf001):
    from rinkflow.session import new_work_dir

    root = new_work_dir(spark, "view-test")
    teams = spark.read.parquet(f"{sf001}/teams.parquet")
    catalog.replace_table(spark, teams, "scratch_views", "teams", root)
    catalog.replace_table(spark, spark.range(2), "scratch_views", "latest", root)
    assert catalog.object_kind(spark, "scratch_views", "latest") == "table"
    catalog.materialize_view(spark, "SELECT * FROM scratch_views.teams WHERE season = '2019-20'", "latest", "scratch_views")
    assert catalog.object_kind(spark, "scratch_views", "latest") == "view"
    catalog.materialize_view(spark, "SELECT team_season_id FROM scratch_views.teams", "latest", "scratch_views")
    assert spark.table("scratch_views.latest").count() == teams.count()


def test_a_swap_stopped_half_way_is_undone(spark, tmp_path, monkeypatch):
    catalog.replace_table(spark, spark.range(3), "swaps", "t", str(tmp_path))
    rename = catalog.rename_object

    def stop_at_second(session, schema, old, new):
        if new == "t":
            raise InterruptedError
        rename(session, schema, old, new)

    monkeypatch.setattr(catalog, "rename_object", stop_at_second)
    with pytest.raises(InterruptedError):
        catalog.replace_table(spark, spark.range(5).selectExpr("id", "id as other"), "swaps", "t", str(tmp_path))
    monkeypatch.undo()
    catalog.finish_swaps(spark, "swaps")  # may still be running
    assert not spark.catalog.tableExists("swaps.t")
    catalog.finish_swaps(spark, "swaps", older_than=0)
    assert [t.name for t in spark.catalog.listTables("swaps") if not t.isTemporary] == ["t"]
    assert spark.table("swaps.t").columns == ["id"] and spark.table("swaps.t").count() == 3


def test_finishing_swaps_leaves_tables_of_similar_names_alone(spark, tmp_path):
    for name in ("goals__staging_2024", "goals__replaced_by_us"):
        catalog.replace_table(spark, spark.range(3), "similar", name, str(tmp_path))
        catalog.replace_table(spark, spark.range(3).selectExpr("id as other"), "similar", name, str(tmp_path))
    catalog.finish_swaps(spark, "similar", older_than=0)
    assert {t.name for t in spark.catalog.listTables("similar") if not t.isTemporary} == {
        "goals__staging_2024", "goals__replaced_by_us"}


def test_inventory_counts_tables_of_any_kind(spark, tmp_path):
    root = str(tmp_path / "a folder+more")
    for n in range(4):
        catalog.replace_table(spark, spark.range(n), "kinds", f"t{n}", root)
    catalog.replace_table(spark, spark.range(9), "kinds", "t1", root)
    catalog.materialize_view(spark, "SELECT * FROM kinds.t3 WHERE id > 0", "v", "kinds")
    spark.range(6).selectExpr("id", "id % 2 as part").write.partitionBy("part").mode("overwrite").option(
        "path", str(tmp_path / "parts")).saveAsTable("kinds.partitioned")
    got = {r.table_name: r.n_rows for r in catalog.table_inventory(spark, "kinds").collect()}
    assert got == {"t0": 0, "t1": 9, "t2": 2, "t3": 3, "v": 2, "partitioned": 6}
