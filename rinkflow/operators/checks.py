"""Declarative data checks: uniqueness and not-null, reported as rows.

A check passes when nothing violates it. ``unique`` fails once per non-null
value held by more than one row; ``not_null`` fails once per null row. Text is
compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIQUE, NOT_NULL = "unique", "not_null"


@dataclass(frozen=True)
class Check:
    table_name: str
    column_name: str
    check_name: str


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` held by two or more rows, with their row counts."""
    c = F.col(f"`{column}`")
    return (df.where(c.isNotNull()).groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"))
            .where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """Rows whose ``column`` is null, repeated rows kept."""
    rows = df.where(F.col(f"`{column}`").isNull())
    return rows.select(*[F.col(f"`{k}`") for k in keep]) if keep else rows


def _failures(df: DataFrame, check: Check) -> DataFrame:
    if check.check_name == UNIQUE:
        failures = check_unique(df, check.column_name).agg(F.count(F.lit(1)).alias("failures"))
    elif check.check_name == NOT_NULL:
        failures = df.agg(F.count_if(F.col(f"`{check.column_name}`").isNull()).alias("failures"))
    else:
        raise ValueError(f"unknown check {check.check_name!r}")
    return failures.select(
        F.lit(check.table_name).alias("table_name"),
        F.lit(check.column_name).alias("column_name"),
        F.lit(check.check_name).alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"))


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Every declared check over its whole table, one row each, as one plan."""
    return reduce(DataFrame.unionByName, [_failures(tables[c.table_name], c) for c in checks])


# Expected-result SQL (DuckDB dialect) for the checks declared on the bronze exports.
TEAMS_ID_UNIQUE_SQL = """
SELECT team_season_id AS value, count(*)::BIGINT AS n_records FROM teams
WHERE team_season_id IS NOT NULL GROUP BY team_season_id HAVING count(*) > 1
"""

SKATERS_PLAYER_ID_NOT_NULL_SQL = """
SELECT game_id, season, team, player_name, situation FROM skaters WHERE player_id IS NULL
"""

BRONZE_CHECKS_SQL = """
SELECT *, failures = 0 AS passed FROM (
SELECT 'skaters' AS table_name, 'player_id' AS column_name, 'not_null' AS check_name,
       count_if(player_id IS NULL)::BIGINT AS failures FROM skaters
UNION ALL SELECT 'skaters', 'team', 'not_null', count_if(team IS NULL)::BIGINT FROM skaters
UNION ALL SELECT 'goalies', 'player_id', 'not_null', count_if(player_id IS NULL)::BIGINT FROM goalies
UNION ALL SELECT 'teams', 'abbrev', 'not_null', count_if(abbrev IS NULL)::BIGINT FROM teams
UNION ALL SELECT 'teams', 'team_season_id', 'not_null', count_if(team_season_id IS NULL)::BIGINT FROM teams
UNION ALL SELECT 'teams', 'team_season_id', 'unique', (SELECT count(*) FROM (
    SELECT team_season_id FROM teams WHERE team_season_id IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'goalies', 'game_id', 'unique', (SELECT count(*) FROM (
    SELECT game_id FROM goalies WHERE game_id IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1))::BIGINT)
"""
