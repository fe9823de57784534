"""Shift charts: how long players were on the ice together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.functions.values import is_integer_text

SHIFT_COLUMNS = ["gameId", "playerId", "period", "startTime", "duration"]
SLICE_SECONDS = 64


def seconds(clock: Column) -> Column:
    """Seconds of 'minutes:seconds'; null for other text."""
    parts = F.split(clock, ":")
    return F.when(clock.rlike(r"^[0-9]+:[0-5][0-9]\z"), parts[0].try_cast("bigint") * 60 + parts[1].try_cast("bigint"))


def time_on_ice(shifts: DataFrame) -> DataFrame:
    """Disjoint stretches (game_id, period, player_id, start, end) from shifts as text; records that are no shift are left out.

    Repeated and overlapping shifts of a player merge.
    """
    whole = [F.when(is_integer_text(c), F.col(c).try_cast("bigint")).alias(name)
             for c, name in (("gameId", "game_id"), ("period", "period"), ("playerId", "player_id"))]
    start = seconds(F.col("startTime"))
    rows = shifts.select(*whole, start.alias("start"), (start + seconds(F.col("duration"))).alias("end")).dropna() \
        .where(F.col("end") > F.col("start")).distinct()
    order = Window.partitionBy("game_id", "period", "player_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    return (rows.withColumn("fresh", fresh).withColumn("stretch", F.sum("fresh").over(order))
            .groupBy("game_id", "period", "player_id", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("stretch"))


def shared_ice_time(stretches: DataFrame) -> DataFrame:
    """Per two players who shared the ice: player_a (the smaller id), player_b, games and shared_seconds.

    Time is cut into slices, and only players who are on in the same slice meet, so a game costs what its line changes cost.
    """
    first, last = F.expr(f"start div {SLICE_SECONDS}"), F.expr(f"(end - 1) div {SLICE_SECONDS}")
    cut = stretches.withColumn("slice", F.explode(F.sequence(first, last))).select(
        "game_id", "period", "slice", "player_id", F.greatest("start", F.col("slice") * SLICE_SECONDS).alias("start"),
        F.least("end", (F.col("slice") + 1) * SLICE_SECONDS).alias("end"))
    a = cut.withColumnsRenamed({"player_id": "player_a", "start": "start_a", "end": "end_a"})
    b = cut.withColumnsRenamed({"player_id": "player_b", "start": "start_b", "end": "end_b"})
    both = (a.join(b, ["game_id", "period", "slice"]).where("player_a < player_b")
            .withColumn("together", F.least("end_a", "end_b") - F.greatest("start_a", "start_b")).where("together > 0"))
    games = both.groupBy("game_id", "player_a", "player_b").agg(F.sum("together").alias("together"))
    return games.groupBy("player_a", "player_b").agg(
        F.count("*").alias("games"), F.sum("together").alias("shared_seconds"))
