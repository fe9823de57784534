"""Cleaning of exported skater rows: one row per key, and everything else set aside with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.names import single_spaced, team_code

SKATER_KEY = ("player_id", "game_id", "situation")
NO_PLAYER, CONFLICT = "no_player", "conflict"


def game_day(text: Column) -> Column:
    """The date of YYYY-MM-DD or MM/DD/YYYY; null for other text and days that do not exist."""
    iso = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return F.when(iso.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date"))


def clean_skater_rows(skaters: DataFrame) -> DataFrame:
    """Distinct rows with real dates, even spelling, summed points and no NaN."""
    fixed = {"game_date": game_day(F.col("game_date")), "team": team_code("team"), "opponent": team_code("opponent"),
             "player_name": single_spaced("player_name"), "points": F.col("goals") + F.col("assists")}
    fixed |= {name: F.when(~F.isnan(name), F.col(name)) for name, kind in skaters.dtypes if kind in ("double", "float")}
    return skaters.withColumns(fixed).distinct()


def judge_skater_rows(skaters: DataFrame) -> DataFrame:
    """Cleaned rows with a `reason` for setting them aside, null for good ones.

    A row without player_id is of no use. Of several different rows for one player, game and situation nothing
    tells which is right, so all are set aside.
    """
    rows = clean_skater_rows(skaters)
    known = rows.where("player_id is not null")
    versions = known.groupBy(*SKATER_KEY).agg(F.count("*").alias("versions"))
    judged = known.join(versions, list(SKATER_KEY)).withColumn(
        "reason", F.when(F.col("versions") > 1, F.lit(CONFLICT)))
    return (judged.select(*skaters.columns, "reason")
            .unionByName(rows.where("player_id is null").withColumn("reason", F.lit(NO_PLAYER))))


# Expected-result SQL (DuckDB dialect) for the good rows over table skaters.
CLEAN_SKATER_GAMES_SQL = r"""
WITH fixed AS (
  SELECT DISTINCT * REPLACE (
    try_cast(CASE WHEN regexp_full_match(game_date, '\d{2}/\d{2}/\d{4}')
                  THEN game_date[7:10] || '-' || game_date[1:2] || '-' || game_date[4:5]
                  WHEN regexp_full_match(game_date, '\d{4}-\d{2}-\d{2}') THEN game_date END AS DATE) AS game_date,
    upper(trim(team)) AS team, upper(trim(opponent)) AS opponent,
    trim(regexp_replace(player_name, ' +', ' ', 'g')) AS player_name, goals + assists AS points,
    CASE WHEN NOT isnan(toi) THEN toi END AS toi,
    CASE WHEN NOT isnan(faceoff_win_pct) THEN faceoff_win_pct END AS faceoff_win_pct)
  FROM skaters WHERE player_id IS NOT NULL)
SELECT * FROM fixed QUALIFY count(*) OVER (PARTITION BY player_id, game_id, situation) = 1
"""
