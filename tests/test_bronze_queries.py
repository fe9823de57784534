"""Bronze-table jobs against expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from rinkflow import jobs
from rinkflow.operators import checks, hockey, profile
from tests.compare import assert_same

CASES = [
    (jobs.table_shape_job, profile.SKATERS_TABLE_SHAPE_SQL, ["skaters"]),
    (jobs.null_cell_count_job, profile.GOALIES_NULL_CELL_COUNT_SQL, ["goalies"]),
    (jobs.duplicate_row_count_job, profile.SKATERS_DUPLICATE_ROW_COUNT_SQL, ["skaters"]),
    (jobs.duplicate_row_groups_job, profile.GOALIES_DUPLICATE_ROW_GROUPS_SQL, ["goalies"]),
    (jobs.check_unique_job, checks.TEAMS_ID_UNIQUE_SQL, ["teams"]),
    (jobs.check_not_null_job, checks.SKATERS_PLAYER_ID_NOT_NULL_SQL, ["skaters"]),
    (jobs.run_bronze_checks_job, checks.BRONZE_CHECKS_SQL, ["skaters", "goalies", "teams"]),
    (jobs.skater_season_totals_job, hockey.SKATER_SEASON_TOTALS_SQL, ["skaters"]),
    (jobs.top_scorers_per_season_job, hockey.TOP_SCORERS_PER_SEASON_SQL, ["skaters"]),
    (jobs.goalie_season_save_pct_job, hockey.GOALIE_SEASON_SAVE_PCT_SQL, ["goalies"]),
    (jobs.points_consistency_check_job, hockey.POINTS_CONSISTENCY_CHECK_SQL, ["skaters"]),
    (jobs.team_record_consistency_job, hockey.TEAM_RECORD_CONSISTENCY_SQL, ["teams"]),
    (jobs.team_code_orphans_job, hockey.TEAM_CODE_ORPHANS_SQL, ["skaters", "goalies", "teams"]),
    (jobs.skater_key_conflicts_job, hockey.SKATER_KEY_CONFLICTS_SQL, ["skaters"]),
    (jobs.game_date_formats_job, hockey.GAME_DATE_FORMATS_SQL, ["skaters", "goalies"]),
    (jobs.player_name_variants_job, hockey.PLAYER_NAME_VARIANTS_SQL, ["skaters", "goalies"]),
    (jobs.dashboard_totals_job, hockey.DASHBOARD_TOTALS_SQL, ["skaters"]),
    (jobs.with_cte_job, jobs.WITH_CTE_SQL, ["goalies"]),
    (jobs.column_null_profile_job, jobs.COLUMN_NULL_PROFILE_SQL, ["skaters", "goalies", "teams"]),
    (jobs.profile_bronze_tables_job, jobs.PROFILE_BRONZE_TABLES_SQL, ["skaters", "goalies", "teams"]),
    (jobs.filter_equals_job, jobs.FILTER_EQUALS_SQL, ["skaters", "goalies", "teams"]),
    (jobs.filter_not_null_job, jobs.FILTER_NOT_NULL_SQL, ["skaters", "goalies", "teams"]),
    (jobs.select_all_job, jobs.SELECT_ALL_SQL, ["skaters", "goalies", "teams"]),
    (jobs.select_literals_job, jobs.SELECT_LITERALS_SQL, ["skaters", "goalies", "teams"]),
    (jobs.read_source_job, jobs.READ_SOURCE_SQL, ["skaters", "goalies", "teams"]),
    (jobs.write_parquet_job, jobs.WRITE_PARQUET_SQL, ["skaters", "goalies", "teams"]),
    (jobs.read_parquet_job, jobs.READ_PARQUET_SQL, ["skaters", "goalies", "teams"]),
    (jobs.refresh_bronze_table_job, jobs.REFRESH_BRONZE_TABLE_SQL, ["skaters", "goalies", "teams"]),
    (jobs.verify_row_count_job, jobs.VERIFY_ROW_COUNT_SQL, ["skaters", "goalies", "teams"]),
    (jobs.materialize_table_job, jobs.MATERIALIZE_TABLE_SQL, ["skaters", "goalies", "teams"]),
    (jobs.materialize_view_job, jobs.MATERIALIZE_VIEW_SQL, ["skaters", "goalies", "teams"]),
    (jobs.read_model_job, jobs.READ_MODEL_SQL, ["skaters", "goalies", "teams"]),
    (jobs.build_starter_models_job, jobs.BUILD_STARTER_MODELS_SQL, ["skaters", "goalies", "teams"]),
    (jobs.run_starter_checks_job, jobs.RUN_STARTER_CHECKS_SQL, ["skaters", "goalies", "teams"]),
    (jobs.season_standings_job, hockey.SEASON_STANDINGS_SQL, ["teams"]),
    (jobs.sanitize_name_job, jobs.SANITIZE_NAME_SQL, ["teams"]),
    (jobs.skater_situation_splits_job, hockey.SKATER_SITUATION_SPLITS_SQL, ["skaters"]),
    (jobs.team_goal_differential_job, hockey.TEAM_GOAL_DIFFERENTIAL_SQL, ["teams"]),
    (jobs.pulled_goalie_games_job, hockey.PULLED_GOALIE_GAMES_SQL, ["goalies"]),
    (jobs.union_all_job, jobs.UNION_ALL_SQL, ["skaters", "goalies"]),
]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, job, sql, tables):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql, tables)
