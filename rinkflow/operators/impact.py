"""Skaters rated by the goal margins of their games, adjusted for who played with and against them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.names import team_code
from rinkflow.operators.ratings import game_margins

GAMES_PER_TASK = 2_000
#: No rating is further from the solution than this.
PRECISION = 1e-10


def skater_minutes(skaters: DataFrame) -> DataFrame:
    """Minutes of ice time per season, game_id, team and player_id; of several figures the greatest counts."""
    played = skaters.where("situation = 'all' and player_id is not null and toi > 0 and toi < double('infinity')")
    return played.groupBy("season", "game_id", team_code("team").alias("team"), "player_id").agg(
        (F.max("toi") / 60).alias("minutes"))


def skater_impact_ratings(skaters: DataFrame, goalies: DataFrame) -> DataFrame:
    """Per season and player_id: games, and goals of margin per minute on the ice.

    Within a season, a game's predicted margin is the sum of minutes times rating over one team's skaters, less that of the
    other's. Ratings minimise squared errors over games plus squared ratings. A season's games are dealt into tasks of about
    GAMES_PER_TASK, each of which packs its games into arrays. A season is then solved as a whole, from 16 bytes
    per skater and game. No table of skaters by skaters is made, so memory grows with the games played however many skaters there are.
    """
    sign = F.when(F.col("team") < F.col("opponent"), 1.0).otherwise(-1.0)
    margins = game_margins(goalies)
    tasks = margins.groupBy("season").agg(F.ceil(F.count("*") / (2 * GAMES_PER_TASK)).alias("tasks"))
    played = margins.join(skater_minutes(skaters), ["season", "game_id", "team"]).join(tasks, "season").select(
        "season", "game_id", "player_id", (sign * F.col("minutes")).alias("minutes"), (sign * F.col("margin")).alias("margin"),
        F.pmod(F.xxhash64("game_id"), "tasks").alias("task"))
    packed = played.groupBy("season", "task").applyInArrow(
        _packed, "season string, players binary, games binary, skater binary, game binary, minutes binary, margins binary")
    return packed.groupBy("season").applyInArrow(_solved, "season string, player_id long, games long, rating double")


def _packed(played: pa.Table) -> pa.Table:
    """Some games: who played, in how many, and by number of skater and game the minutes; the games' margins."""
    players, skater = np.unique(np.asarray(played["player_id"]), return_inverse=True)
    _, firsts, game = np.unique(np.asarray(played["game_id"]), return_index=True, return_inverse=True)
    # who is listed for both teams played one game
    games = np.bincount(np.unique(skater * len(firsts) + game) // len(firsts), minlength=len(players))
    values = {"players": players, "games": games, "skater": skater.astype("i4"), "game": game.astype("i4"),
              "minutes": np.asarray(played["minutes"]), "margins": np.asarray(played["margin"])[firsts]}
    return pa.table({"season": played["season"].slice(0, 1)} | {
        name: pa.array([own.tobytes()], pa.binary()) for name, own in values.items()})


def _solved(packed: pa.Table) -> pa.Table:
    def each(name: str, kind: str) -> list[np.ndarray]:
        return [np.frombuffer(value.as_buffer(), kind) for value in packed[name]]

    parts, margins = each("players", "i8"), each("margins", "f8")
    players = np.unique(np.concatenate(parts))
    places = [np.searchsorted(players, own) for own in parts]
    games = np.bincount(np.concatenate(places), np.concatenate(each("games", "i8")), len(players)).astype("i8")
    skater = np.concatenate([at[own] for at, own in zip(places, each("skater", "i4"), strict=True)])
    before = np.cumsum([0, *map(len, margins[:-1])])
    game = np.concatenate([own + n for own, n in zip(each("game", "i4"), before, strict=True)])
    rating = solve_impact(skater, game, np.concatenate(each("minutes", "f8")), np.concatenate(margins), len(players))
    return pa.table({"season": pa.array([packed["season"][0].as_py()] * len(players), pa.string()), "player_id": players,
                     "games": games, "rating": rating})


def solve_impact(skater: np.ndarray, game: np.ndarray, minutes: np.ndarray, margins: np.ndarray, n_skaters: int) -> np.ndarray:
    """The ratings r that minimise |M r - margins|^2 + |r|^2, by conjugate gradients; M holds minutes by game and skater.

    They solve (M'M + 1) r = M' margins. That matrix shrinks no vector, so ratings are as close to the solution as both sides are.
    """
    def per_skater(of_games: np.ndarray) -> np.ndarray:
        return np.bincount(skater, minutes * of_games[game], n_skaters)

    scale = 1 + np.bincount(skater, minutes ** 2, n_skaters)
    rating, left = np.zeros(n_skaters), per_skater(margins)
    step = left / scale
    size = left @ step
    for _ in range(100 * n_skaters):
        if left @ left <= PRECISION ** 2:
            break
        turned = step + per_skater(np.bincount(game, minutes * step[skater], len(margins)))
        length = size / (step @ turned)
        rating += length * step
        left -= length * turned
        size, before = left @ (left / scale), size
        step = left / scale + size / before * step
    return rating
