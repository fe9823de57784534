"""Players of roster sheets linked to the player ids of the bronze tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.names import folded_name


def known_players(*tables: DataFrame) -> DataFrame:
    """Folded names and teams with how many players carry them: name_key, team_key, n_players, any_player."""
    rows = reduce(DataFrame.union, (t.select("player_id", "player_name", "team") for t in tables))
    spellings = rows.dropna().distinct()
    return (spellings.select("player_id", folded_name("player_name").alias("name_key"), folded_name("team").alias("team_key"))
            .groupBy("name_key", "team_key").agg(F.count_distinct("player_id").alias("n_players"),
                                                 F.min("player_id").alias("any_player")))


def roster_records(rows: DataFrame, meta: DataFrame, player: str = "Player", team: str = "Team") -> DataFrame:
    """Records of the sheets that have both columns: dataset, record_no, player, team; those without player are left out."""
    places = meta.where(F.array_contains("names", player) & F.array_contains("names", team)).select(
        "table_name", F.array_position("names", player).cast("int").alias("_player"),
        F.array_position("names", team).cast("int").alias("_team"))
    return (rows.where("sheet_index is not null").join(places, "table_name")
            .select("dataset", F.col("record_no").cast("bigint"), F.element_at("values", F.col("_player")).alias("player"),
                    F.element_at("values", F.col("_team")).alias("team")).where("player is not null"))


def link_players(records: DataFrame, players: DataFrame) -> DataFrame:
    """Every record with its number of matches, and the player_id if there is exactly one.

    Names and teams match if they are the same apart from case, accents and spaces. Each distinct name is folded once.
    """
    keys = records.select("player", "team").distinct().select(
        "player", "team", folded_name("player").alias("name_key"), folded_name("team").alias("team_key"))
    found = keys.join(players, ["name_key", "team_key"]).select(
        F.col("player").alias("_player"), F.col("team").alias("_team"), "n_players", "any_player")
    linked = records.join(found, (F.col("player") == F.col("_player")) & (F.col("team") == F.col("_team")), "left")
    return linked.select("dataset", "record_no", "player", "team",
                         F.coalesce("n_players", F.lit(0)).cast("bigint").alias("n_matches"),
                         F.when(F.col("n_players") == 1, F.col("any_player")).alias("player_id"))
