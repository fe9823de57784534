"""Runnable jobs: each takes a session and a folder of Parquet tables.

The folder holds one ``<name>.parquet`` per table: the raw-folder tables
``landing_files``, ``file_lines`` and ``workbook_files`` and the bronze exports
``skaters``, ``goalies`` and ``teams``. Every job reads what it needs from that
folder, writes whatever it stores under a fresh folder below the session's
checkpoint folder, and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.operators import approx, checks, cleaning, hockey, impact, profile, ratings
from rinkflow.plans import catalog, models
from rinkflow.session import new_work_dir, stored
from rinkflow.sources import parquet_io

BRONZE = "bronze"
BRONZE_SOURCES = ("skaters", "goalies", "teams")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _bronze(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in BRONZE_SOURCES}


def register_bronze_sources(spark: SparkSession, data_dir: str, root: str,
                            names=BRONZE_SOURCES) -> None:
    """Load the bronze exports as tables ``bronze.<name>`` (full refresh)."""
    for n in names:
        catalog.replace_table(spark, read_table(spark, data_dir, n), BRONZE, n, root)


# ---------------------------------------------------------------- profiles

def table_shape_job(spark, data_dir):
    return profile.table_shape(read_table(spark, data_dir, "skaters"))


def null_cell_count_job(spark, data_dir):
    return profile.null_cell_count(read_table(spark, data_dir, "goalies"))


def duplicate_row_count_job(spark, data_dir):
    return profile.duplicate_row_count(read_table(spark, data_dir, "skaters"))


def duplicate_row_groups_job(spark, data_dir):
    return profile.duplicate_row_groups(read_table(spark, data_dir, "goalies"))


def column_null_profile_job(spark, data_dir):
    from functools import reduce
    parts = [profile.column_null_profile(df, n) for n, df in _bronze(spark, data_dir).items()]
    return reduce(DataFrame.unionByName, parts)


def profile_bronze_tables_job(spark, data_dir):
    return profile.profile_tables(_bronze(spark, data_dir))


# ---------------------------------------------------------------- checks

BRONZE_CHECKS = [
    checks.Check("skaters", "player_id", checks.NOT_NULL),
    checks.Check("skaters", "team", checks.NOT_NULL),
    checks.Check("goalies", "player_id", checks.NOT_NULL),
    checks.Check("teams", "abbrev", checks.NOT_NULL),
    checks.Check("teams", "team_season_id", checks.NOT_NULL),
    checks.Check("teams", "team_season_id", checks.UNIQUE),
    checks.Check("goalies", "game_id", checks.UNIQUE),
]


def check_unique_job(spark, data_dir):
    return checks.check_unique(read_table(spark, data_dir, "teams"), "team_season_id")


def check_not_null_job(spark, data_dir):
    return checks.check_not_null(read_table(spark, data_dir, "skaters"), "player_id",
                                 ["game_id", "season", "team", "player_name", "situation"])


def run_bronze_checks_job(spark, data_dir):
    return checks.run_checks(_bronze(spark, data_dir), BRONZE_CHECKS)


# ---------------------------------------------------------------- relational basics

def filter_equals_job(spark, data_dir):
    goalies = read_table(spark, data_dir, "goalies")
    return goalies.where(F.col("decision") == "W")


def filter_not_null_job(spark, data_dir):
    skaters = read_table(spark, data_dir, "skaters")
    return skaters.where(F.col("player_id").isNotNull()).select("player_id", "game_id", "situation", "shots")


def select_all_job(spark, data_dir):
    root = new_work_dir(spark, "warehouse")
    register_bronze_sources(spark, data_dir, root, ["goalies"])
    return spark.sql(f"SELECT * FROM {BRONZE}.goalies")


def select_literals_job(spark, data_dir):
    teams = read_table(spark, data_dir, "teams")
    return teams.select("team_season_id", F.lit(1).cast("int").alias("id"),
                        F.lit(None).cast("int").alias("missing"))


WITH_CTE_QUERY = """
WITH relief AS (
    SELECT game_id, team, count(*) AS n FROM {goalies} GROUP BY game_id, team
)
SELECT game_id, team, n FROM relief WHERE n > 1
"""

UNION_ALL_QUERY = """
SELECT player_id, game_id, season, 'skater' AS role FROM {skaters}
UNION ALL
SELECT player_id, game_id, season, 'goalie' AS role FROM {goalies}
"""

WITH_CTE_SQL = WITH_CTE_QUERY.format(goalies="goalies")
UNION_ALL_SQL = UNION_ALL_QUERY.format(skaters="skaters", goalies="goalies")


def with_cte_job(spark, data_dir):
    return spark.sql(WITH_CTE_QUERY, goalies=read_table(spark, data_dir, "goalies"))


def union_all_job(spark, data_dir):
    return spark.sql(UNION_ALL_QUERY, skaters=read_table(spark, data_dir, "skaters"),
                     goalies=read_table(spark, data_dir, "goalies"))


# ---------------------------------------------------------------- parquet and catalog

def write_parquet_job(spark, data_dir):
    path = new_work_dir(spark, "parquet") + "/goalies"
    parquet_io.write_parquet(read_table(spark, data_dir, "goalies"), path)
    return parquet_io.read_parquet(spark, path)


def read_parquet_job(spark, data_dir):
    path = new_work_dir(spark, "parquet") + "/skaters"
    parquet_io.write_parquet(read_table(spark, data_dir, "skaters"), path)
    return parquet_io.read_parquet(spark, path).select("player_id", "game_id", "situation", "toi")


def refresh_bronze_table_job(spark, data_dir):
    root = new_work_dir(spark, "warehouse")
    teams = read_table(spark, data_dir, "teams")
    catalog.replace_table(spark, teams, BRONZE, "teams", root)
    return catalog.replace_table(spark, teams, BRONZE, "teams", root)


def verify_row_count_job(spark, data_dir):
    root = new_work_dir(spark, "warehouse")
    table = catalog.replace_table(spark, read_table(spark, data_dir, "teams"), BRONZE, "teams", root)
    return table.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.lit("teams").alias("table_name"), "n_rows")


def read_source_job(spark, data_dir):
    root = new_work_dir(spark, "warehouse")
    register_bronze_sources(spark, data_dir, root, ["teams"])
    return spark.table(f"{BRONZE}.teams")


STORED_SEASON_SQL = f"SELECT * FROM {BRONZE}.teams WHERE season = '2019-20'"


def materialize_table_job(spark, data_dir):
    root = new_work_dir(spark, "warehouse")
    teams = read_table(spark, data_dir, "teams")
    catalog.replace_table(spark, teams, BRONZE, "teams", root)
    catalog.materialize_table(spark, STORED_SEASON_SQL, "team_seasons_stored", root)
    first_ten = spark.table(f"{BRONZE}.teams").orderBy("team_season_id").limit(10)
    catalog.replace_table(spark, first_ten, BRONZE, "teams", root)
    return catalog.read_model(spark, "team_seasons_stored")


def materialize_view_job(spark, data_dir):
    root = new_work_dir(spark, "warehouse")
    teams = read_table(spark, data_dir, "teams")
    catalog.replace_table(spark, teams, BRONZE, "teams", root)
    catalog.materialize_view(spark, STORED_SEASON_SQL, "team_seasons_view")
    widened = teams.where(F.col("season").isin("2019-20", "2020-21")) \
        .withColumn("note", F.lit(None).cast("string"))
    catalog.replace_table(spark, widened, BRONZE, "teams", root)
    return catalog.read_model(spark, "team_seasons_view")


def _starter_models(spark, data_dir):
    root = new_work_dir(spark, "warehouse")
    register_bronze_sources(spark, data_dir, root, ["teams"])
    return models.build_models(spark, models.starter_project(BRONZE), root)


def build_starter_models_job(spark, data_dir):
    report = _starter_models(spark, data_dir)
    return report


def run_starter_checks_job(spark, data_dir):
    _starter_models(spark, data_dir).collect()
    return models.run_model_checks(spark, models.starter_checks())


def read_model_job(spark, data_dir):
    _starter_models(spark, data_dir).collect()
    return catalog.read_model(spark, "my_first_dbt_model")


# ---------------------------------------------------------------- hockey analytics

def skater_season_totals_job(spark, data_dir):
    return hockey.skater_season_totals(read_table(spark, data_dir, "skaters"))


def top_scorers_per_season_job(spark, data_dir):
    return hockey.top_scorers_per_season(read_table(spark, data_dir, "skaters"))


def goalie_season_save_pct_job(spark, data_dir):
    return hockey.goalie_season_save_pct(read_table(spark, data_dir, "goalies"))


def points_consistency_check_job(spark, data_dir):
    return hockey.points_consistency_check(read_table(spark, data_dir, "skaters"))


def team_record_consistency_job(spark, data_dir):
    return hockey.team_record_consistency(read_table(spark, data_dir, "teams"))


def season_standings_job(spark, data_dir):
    return hockey.season_standings(read_table(spark, data_dir, "teams"))


def franchise_lineage_job(spark, data_dir):
    return hockey.franchise_lineage(read_table(spark, data_dir, "teams"))


def team_code_orphans_job(spark, data_dir):
    b = _bronze(spark, data_dir)
    return hockey.team_code_orphans(b["skaters"], b["goalies"], b["teams"])


def skater_key_conflicts_job(spark, data_dir):
    return hockey.skater_key_conflicts(read_table(spark, data_dir, "skaters"))


def game_date_formats_job(spark, data_dir):
    b = _bronze(spark, data_dir)
    return hockey.game_date_formats({"skaters": b["skaters"], "goalies": b["goalies"]})


def player_name_variants_job(spark, data_dir):
    b = _bronze(spark, data_dir)
    return hockey.player_name_variants(b["skaters"], b["goalies"])


SANITIZE_NAME_SQL = r"""
SELECT name, lower(regexp_replace(name, '[^\p{L}\p{N}_-]', '', 'g')) AS sanitized
FROM (SELECT DISTINCT team_name AS name FROM teams WHERE team_name IS NOT NULL)
"""


def sanitize_name_job(spark, data_dir):
    from rinkflow.functions.names import sanitize_name
    teams = read_table(spark, data_dir, "teams")
    names = teams.where(F.col("team_name").isNotNull()).select(F.col("team_name").alias("name")).distinct()
    return names.select("name", sanitize_name("name").alias("sanitized"))


def skater_situation_splits_job(spark, data_dir):
    return hockey.skater_situation_splits(read_table(spark, data_dir, "skaters"))


def team_goal_differential_job(spark, data_dir):
    return hockey.team_goal_differential(read_table(spark, data_dir, "teams"))


def pulled_goalie_games_job(spark, data_dir):
    return hockey.pulled_goalie_games(read_table(spark, data_dir, "goalies"))


def dashboard_totals_job(spark, data_dir):
    return hockey.dashboard_totals(read_table(spark, data_dir, "skaters"))


def team_strength_ratings_job(spark, data_dir):
    return ratings.team_strength_ratings(read_table(spark, data_dir, "goalies"))


def skater_impact_ratings_job(spark, data_dir):
    return impact.skater_impact_ratings(read_table(spark, data_dir, "skaters"), read_table(spark, data_dir, "goalies"))


CLEAN = "clean"


def clean_skater_games_job(spark, data_dir):
    """Load ``clean.skater_games`` with the good rows and ``clean.skater_games_rejected`` with the others."""
    root = new_work_dir(spark, "warehouse")
    judged = stored(cleaning.judge_skater_rows(read_table(spark, data_dir, "skaters")), "judged-skater-rows")
    catalog.replace_table(spark, judged.where("reason is not null"), CLEAN, "skater_games_rejected", root)
    return catalog.replace_table(spark, judged.where("reason is null").drop("reason"), CLEAN, "skater_games", root)


def bronze_row_anomalies_job(spark, data_dir):
    b = _bronze(spark, data_dir)
    return hockey.bronze_row_anomalies(b["skaters"], b["goalies"])


# ---------------------------------------------------------------- approximate profiles

SKATER_NUMERIC = ["goals", "assists", "points", "shots", "toi", "plus_minus", "pim", "hits",
                  "blocks", "faceoff_win_pct"]
SKATER_TEXT = ["season", "team", "opponent", "home_road", "player_name", "position", "situation"]


def approx_distinct_profile_job(spark, data_dir):
    return approx.approx_distinct_profile(_bronze(spark, data_dir))


def approx_column_quantiles_job(spark, data_dir):
    return approx.approx_column_quantiles(read_table(spark, data_dir, "skaters"), SKATER_NUMERIC)


def approx_top_values_job(spark, data_dir):
    return approx.approx_top_values(read_table(spark, data_dir, "skaters"), SKATER_TEXT)


def approx_duplicate_rate_job(spark, data_dir):
    return approx.approx_duplicate_rate(read_table(spark, data_dir, "skaters"))


# Expected-result SQL (DuckDB dialect, tables as views by name) for the jobs
# above; the test suite compares the two.
BRONZE_COLUMNS = {
    "skaters": ["player_id", "season", "game_id", "game_date", "team", "opponent", "home_road", "player_name",
                "position", "situation", "goals", "assists", "points", "shots", "toi", "plus_minus", "pim",
                "hits", "blocks", "faceoff_win_pct", "is_rookie"],
    "goalies": ["player_id", "season", "game_id", "game_date", "team", "opponent", "player_name", "decision",
                "shots_against", "saves", "goals_against", "toi", "shutout"],
    "teams": ["team_season_id", "abbrev", "team_name", "season", "conference", "division", "games_played",
              "wins", "losses", "ot_losses", "points", "goals_for", "goals_against", "successor_abbrev",
              "arena_capacity"],
}
DOUBLE_COLUMNS = {"toi", "faceoff_win_pct"}


def _missing_sql(col: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if col in DOUBLE_COLUMNS else f"{col} IS NULL"


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count_if({_missing_sql(c)})::BIGINT AS null_cells, "
    f"count(*)::BIGINT AS n_rows FROM {t}"
    for t, cols in BRONZE_COLUMNS.items() for c in cols)

PROFILE_BRONZE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows, {len(cols)}::BIGINT AS n_cols, "
    f"({' + '.join(f'count_if({_missing_sql(c)})' for c in cols)})::BIGINT AS null_cells, "
    f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS duplicate_rows FROM {t}"
    for t, cols in BRONZE_COLUMNS.items())

FILTER_EQUALS_SQL = "SELECT * FROM goalies WHERE decision = 'W'"
FILTER_NOT_NULL_SQL = "SELECT player_id, game_id, situation, shots FROM skaters WHERE player_id IS NOT NULL"
SELECT_ALL_SQL = "SELECT * FROM goalies"
SELECT_LITERALS_SQL = "SELECT team_season_id, 1::INTEGER AS id, NULL::INTEGER AS missing FROM teams"
READ_SOURCE_SQL = "SELECT * FROM teams"
WRITE_PARQUET_SQL = "SELECT * FROM goalies"
READ_PARQUET_SQL = "SELECT player_id, game_id, situation, toi FROM skaters"
REFRESH_BRONZE_TABLE_SQL = "SELECT * FROM teams"
VERIFY_ROW_COUNT_SQL = "SELECT 'teams' AS table_name, count(*)::BIGINT AS n_rows FROM teams"
MATERIALIZE_TABLE_SQL = "SELECT * FROM teams WHERE season = '2019-20'"
MATERIALIZE_VIEW_SQL = "SELECT *, NULL::VARCHAR AS note FROM teams WHERE season = '2019-20'"
READ_MODEL_SQL = "SELECT team_season_id AS id FROM teams UNION ALL SELECT NULL::BIGINT AS id"

BUILD_STARTER_MODELS_SQL = """
SELECT 'my_first_dbt_model' AS model, 'table' AS materialized, (count(*) + 1)::BIGINT AS n_rows FROM teams
UNION ALL
SELECT 'my_second_dbt_model', 'view', count(*)::BIGINT FROM teams
WHERE team_season_id = (SELECT min(team_season_id) FROM teams)
"""

RUN_STARTER_CHECKS_SQL = """
WITH first_model AS (SELECT team_season_id AS id FROM teams UNION ALL SELECT NULL::BIGINT),
second_model AS (SELECT * FROM first_model WHERE id = (SELECT min(team_season_id) FROM teams)),
results AS (
  SELECT 'my_first_dbt_model' AS table_name, 'id' AS column_name, 'unique' AS check_name,
         (SELECT count(*) FROM (SELECT id FROM first_model WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT
           AS failures
  UNION ALL SELECT 'my_first_dbt_model', 'id', 'not_null', (SELECT count_if(id IS NULL) FROM first_model)::BIGINT
  UNION ALL SELECT 'my_second_dbt_model', 'id', 'unique',
         (SELECT count(*) FROM (SELECT id FROM second_model WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))::BIGINT
  UNION ALL SELECT 'my_second_dbt_model', 'id', 'not_null', (SELECT count_if(id IS NULL) FROM second_model)::BIGINT)
SELECT *, failures = 0 AS passed FROM results
"""
