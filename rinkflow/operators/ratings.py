"""Team ratings from goal margins, adjusted for the strength of opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.names import team_code

RATING_SCHEMA = "season string, team string, games bigint, avg_margin double, rating double"


def game_margins(goalies: DataFrame) -> DataFrame:
    """Both sides of every game: season, game_id, team, opponent, margin.

    A team concedes what its goalies let in, over distinct rows. Games without exactly two team codes are left out.
    """
    conceded = (goalies.distinct().groupBy("season", "game_id", team_code("team").alias("team"))
                .agg(F.coalesce(F.sum("goals_against"), F.lit(0)).alias("conceded")).where("team is not null"))
    side = F.struct("team", "conceded")
    games = (conceded.groupBy("season", "game_id").agg(F.count("*").alias("teams"), F.min(side).alias("a"), F.max(side).alias("b"))
             .where("teams = 2"))
    sides = F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")),
                    F.struct(F.col("b").alias("own"), F.col("a").alias("other")))
    return games.select("season", "game_id", F.explode(sides).alias("side")).select(
        "season", "game_id", F.col("side.own.team").alias("team"), F.col("side.other.team").alias("opponent"),
        (F.col("side.other.conceded") - F.col("side.own.conceded")).alias("margin"))


def team_strength_ratings(goalies: DataFrame) -> DataFrame:
    """Per season and team: games, avg_margin and rating.

    A rating is the mean over a team's games of margin plus the opponent's rating. Teams that games link, directly or
    through others, form a group, whose ratings average 0. Games are summed per pair of opponents first, so
    one season's equations, which are solved together, grow with its teams and not with its games.
    """
    pairs = game_margins(goalies).groupBy("season", "team", "opponent").agg(
        F.count("*").alias("games"), F.sum("margin").alias("margin"))
    return pairs.groupBy("season").applyInPandas(_season_ratings, RATING_SCHEMA)


def _season_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    teams = pairs.groupby("team", sort=True)[["games", "margin"]].sum()
    own, other = teams.index.get_indexer(pairs["team"]), teams.index.get_indexer(pairs["opponent"])
    games, margins = teams["games"].to_numpy(float), teams["margin"].to_numpy(float)
    rating = solve_ratings(own, other, pairs["games"].to_numpy(float), margins)
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team": teams.index, "games": teams["games"].to_numpy(),
                         "avg_margin": margins / games, "rating": rating})


def solve_ratings(own: np.ndarray, other: np.ndarray, games: np.ndarray, margins: np.ndarray,
                  precision: float = 1e-10) -> np.ndarray:
    """Ratings r with games played * r[i] - sum of opponents' r = margins[i], by conjugate gradients.

    `own`, `other` and `games` list how often each two teams met, once for each side. Adding a number to
    all ratings of a group changes no equation. Steps from zero never move a group's mean, so it stays 0.
    """
    played = np.bincount(own, games, len(margins))
    rating, left = np.zeros(len(margins)), margins.copy()
    step, size = left.copy(), left @ left
    enough = precision ** 2 * max(1.0, size)
    for _ in range(10 * len(margins)):
        if size <= enough:
            break
        turned = played * step - np.bincount(own, games * step[other], len(margins))
        length = size / (step @ turned)
        rating += length * step
        left -= length * turned
        size, before = left @ left, size
        step = left + size / before * step
    return rating
