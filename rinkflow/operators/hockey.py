"""Season statistics and consistency audits over the bronze hockey tables.

Exported rows repeat exactly, and some keys are sent twice with corrected
values. Totals therefore run over distinct rows: a corrected row is a second
distinct row and counts, an exact repeat does not. Each total is a distinct
(a shuffle whose map side already drops repeats) followed by a grouping whose
partial aggregation collapses a hot player or team before the second shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.session import stored


def _code(c: Column) -> Column:
    """Team codes compare trimmed and upper-cased."""
    return F.upper(F.trim(c))


def skater_season_totals(skaters: DataFrame) -> DataFrame:
    """Per skater and season, from all-situations rows counted once each."""
    rows = skaters.where((F.col("situation") == "all") & F.col("player_id").isNotNull()).distinct()
    return rows.groupBy("player_id", "season").agg(
        F.count_distinct("game_id").cast("bigint").alias("games"),
        F.sum("goals").cast("bigint").alias("goals"),
        F.sum("assists").cast("bigint").alias("assists"),
        F.sum("shots").cast("bigint").alias("shots"),
        F.sum("pim").cast("bigint").alias("pim"),
        F.sum("toi").cast("double").alias("toi"))


def top_scorers_per_season(skaters: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest point scorers of each season, ties at the cut kept.

    Rank is 1 + the number of skaters of the season with more points. The
    window runs over per-season totals, so its input is one row per player.
    """
    totals = skater_season_totals(skaters).select(
        "season", "player_id", (F.col("goals") + F.col("assists")).cast("bigint").alias("points"))
    ranked = totals.withColumn(
        "rank", F.rank().over(Window.partitionBy("season").orderBy(F.col("points").desc())))
    return ranked.where(F.col("rank") <= top).select(
        "season", "player_id", "points", F.col("rank").cast("int"))


def dashboard_totals(skaters: DataFrame) -> DataFrame:
    """Totals for every choice of season, team and position, each one value or all together.

    ``by_season``, ``by_team`` and ``by_position`` are true where a row is for one value, which tells a missing team from all
    teams. Situations stay apart, since 'all' contains the others. Rows count once however often they were exported.
    Skaters, games and sums are found apart, each from rows reduced to what it needs, since one aggregate of all three would
    hold every row two dozen times.
    """
    rows = skaters.distinct().select("situation", "season", _code(F.col("team")).alias("team"), "position", "player_id", "game_id",
                                     "goals", "assists", "shots", F.when(~F.isnan("toi"), F.col("toi")).alias("toi"))
    choices = ["season", "team", "position"]
    sets = [["situation"] + [c for i, c in enumerate(choices) if kept >> i & 1] for kept in range(1 << len(choices))]
    keys = ["situation", *(f"by_{c}" for c in choices), *choices]

    def totals(own: DataFrame, *figures: Column) -> DataFrame:
        return own.groupingSets(sets, "situation", *choices).agg(*((F.grouping(c) == 0).alias(f"by_{c}") for c in choices), *figures)

    parts = [totals(rows.select("situation", *choices, c).distinct(), F.count_distinct(c).alias(name))
             for c, name in (("player_id", "skaters"), ("game_id", "games"))]
    parts.append(totals(rows, *(F.sum(c).alias(c) for c in ("goals", "assists", "shots")), F.coalesce(F.sum("toi"), F.lit(0.0)).alias("toi")))
    figures = ["skaters", "games", "goals", "assists", "shots", "toi"]
    # each part has one row per key, so a sum is that row's figure
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in figures))


def goalie_season_save_pct(goalies: DataFrame) -> DataFrame:
    """Save percentage per goalie and season over distinct appearance rows."""
    rows = goalies.where(F.col("player_id").isNotNull()).distinct()
    agg = rows.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).cast("bigint").alias("appearances"),
        F.sum("shots_against").cast("bigint").alias("shots_against"),
        F.sum("saves").cast("bigint").alias("saves"),
        F.sum("goals_against").cast("bigint").alias("goals_against"))
    return agg.withColumn(
        "save_pct", F.when(F.col("shots_against") != 0,
                           F.col("saves").cast("double") / F.col("shots_against").cast("double")))


def points_consistency_check(skaters: DataFrame) -> DataFrame:
    """Distinct skater rows whose points differ from goals plus assists."""
    bad = skaters.where(F.col("points") != F.col("goals") + F.col("assists"))
    groups = bad.groupBy(*[F.col(c) for c in skaters.columns]).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_copies"))
    return groups.select("player_id", "game_id", "situation", "goals", "assists", "points", "n_copies")


def team_record_consistency(teams: DataFrame) -> DataFrame:
    """Team seasons whose points or games played do not add up.

    Checked only where overtime losses are known: points against
    2 * wins + ot_losses, games against wins + losses + ot_losses.
    """
    rows = teams.where(F.col("ot_losses").isNotNull()).select(
        "team_season_id", "abbrev", "season", "games_played", "wins", "losses",
        "ot_losses", "points").distinct()
    issues = F.array_compact(F.array(
        F.when(F.col("points") != 2 * F.col("wins") + F.col("ot_losses"), F.lit("points")),
        F.when(F.col("games_played") != F.col("wins") + F.col("losses") + F.col("ot_losses"),
               F.lit("games"))))
    return (rows.select("team_season_id", "abbrev", "season", F.explode(issues).alias("issue"))
            .dropDuplicates(["team_season_id", "issue"]))


def team_code_orphans(skaters: DataFrame, goalies: DataFrame, teams: DataFrame) -> DataFrame:
    """Team codes used by skaters or goalies with no team row for that season."""
    used = (skaters.select(F.lit("skaters").alias("source"), _code(F.col("team")).alias("code"), "season")
            .unionByName(goalies.select(F.lit("goalies").alias("source"),
                                        _code(F.col("team")).alias("code"), "season"))
            .where(F.col("code").isNotNull())
            .groupBy("source", "code", "season").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))
    known = teams.select(_code(F.col("abbrev")).alias("code"), "season") \
        .where(F.col("code").isNotNull()).distinct()
    return used.join(known, ["code", "season"], "left_anti").select("source", "code", "season", "n_rows")


def skater_key_conflicts(skaters: DataFrame) -> DataFrame:
    """(player, game, situation) keys sent with two or more distinct rows."""
    versions = skaters.where(F.col("player_id").isNotNull()) \
        .groupBy(*skaters.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("player_id", "game_id", "situation").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.min("shots").cast("bigint").alias("min_shots"),
        F.max("shots").cast("bigint").alias("max_shots"))
        .where(F.col("n_versions") >= 2))


def _date_format(c: Column) -> Column:
    return (F.when(c.isNull(), F.lit("null"))
            .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit("iso"))
            .when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.lit("us"))
            .otherwise(F.lit("other")))


def game_date_formats(tables: dict[str, DataFrame]) -> DataFrame:
    """Shapes of game_date text per table: iso, us, null or other."""
    parts = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"), _date_format(F.col("game_date")).alias("format"))
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("table_name", "format").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def clean_person_name(c: Column) -> Column:
    """Trimmed, inner runs of spaces collapsed, lower-cased."""
    return F.lower(F.regexp_replace(F.trim(c), " +", " "))


def player_name_variants(skaters: DataFrame, goalies: DataFrame) -> DataFrame:
    """Players whose name is stored in more than one way."""
    names = (skaters.select("player_id", "player_name")
             .unionByName(goalies.select("player_id", "player_name"))
             .where(F.col("player_id").isNotNull()).distinct())
    return (names.groupBy("player_id").agg(
        F.count_distinct("player_name").cast("bigint").alias("raw_variants"),
        F.count_distinct(clean_person_name(F.col("player_name"))).cast("bigint").alias("clean_variants"))
        .where(F.col("raw_variants") > 1))


def season_standings(teams: DataFrame) -> DataFrame:
    """Teams ranked within their season and division by points, wins and goal difference.

    Repeated rows count once. Teams equal in all three share a rank.
    """
    order = Window.partitionBy("season", "division").orderBy(
        F.desc("points"), F.desc("wins"), F.desc("goal_difference"))
    return (teams.distinct().withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
            .select("team_season_id", "season", "division", "abbrev", "points", "wins", "goal_difference",
                    F.rank().over(order).alias("division_rank")))


def franchise_lineage(teams: DataFrame) -> DataFrame:
    """The code each team code's franchise ends under, following relocations.

    Codes are trimmed and upper-cased. An edge runs from a row's code to its
    successor. Chains are resolved by pointer doubling: each round joins the
    unresolved pointers with themselves, so a chain of length n needs about
    log2(n) rounds. A code with two successors, on a cycle, or leading into
    one of those has no final code.
    """
    codes_rows = teams.select(_code(F.col("abbrev")).alias("code"),
                              _code(F.col("successor_abbrev")).alias("succ"))
    nodes = (codes_rows.select(F.col("code"))
             .unionByName(codes_rows.select(F.col("succ").alias("code")))
             .where(F.col("code").isNotNull()).distinct())
    edges = (codes_rows.where(F.col("code").isNotNull() & F.col("succ").isNotNull())
             .groupBy("code").agg(F.count_distinct("succ").alias("n_succ"), F.min("succ").alias("succ")))
    n_nodes = nodes.count()
    # state: code, ptr (node reached after `hops` edges), done, bad
    state = (nodes.join(edges, "code", "left").select(
        "code",
        F.when(F.col("n_succ") == 1, F.col("succ")).alias("ptr"),
        F.when(F.col("n_succ").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("hops"),
        F.col("n_succ").isNull().alias("done"),
        (F.col("n_succ") > 1).alias("bad")))
    state = state.select("code", F.when(F.col("done"), F.col("code")).otherwise(F.col("ptr")).alias("ptr"),
                         "hops", "done", F.coalesce(F.col("bad"), F.lit(False)).alias("bad"))
    state = stored(state, "relocations")
    while not state.where(~F.col("done") & ~F.col("bad")).isEmpty():
        t = state.select(F.col("code").alias("t_code"), F.col("ptr").alias("t_ptr"),
                         F.col("hops").alias("t_hops"), F.col("done").alias("t_done"),
                         F.col("bad").alias("t_bad"))
        moved = state.join(t, state["ptr"] == t["t_code"], "left")
        active = ~F.col("done") & ~F.col("bad")
        new_hops = F.col("hops") + F.col("t_hops")
        state = moved.select(
            "code",
            F.when(active, F.col("t_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(active, new_hops).otherwise(F.col("hops")).alias("hops"),
            F.when(active, F.col("t_done") & ~F.col("t_bad")).otherwise(F.col("done")).alias("done"),
            F.when(active, F.col("t_bad") | (new_hops > n_nodes)).otherwise(F.col("bad")).alias("bad"))
        state = stored(state, "relocations")
    return state.select(
        "code",
        F.when(F.col("done") & ~F.col("bad"), F.col("ptr")).alias("final_code"),
        F.when(F.col("done") & ~F.col("bad"), F.col("hops")).cast("int").alias("hops"))


def bronze_row_anomalies(skaters: DataFrame, goalies: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score every skater and goalie row by how unusual it is.

    The score is the largest absolute z-score of the row's numeric fields
    against its table's mean and standard deviation, plus one point per
    broken bookkeeping rule (points not goals + assists, saves above shots
    against minus goals against, NaN time on ice, missing player id). Rows at
    or above ``threshold`` are flagged for review; every row is returned.
    """
    def scored(df: DataFrame, table: str, numeric: list[str], rules: list[tuple[str, Column]]) -> DataFrame:
        stats = df.agg(*[F.mean(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))).alias(f"m_{c}")
                         for c in numeric],
                       *[F.stddev(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))).alias(f"s_{c}")
                         for c in numeric])
        # A fixed number of scalars (two per numeric column), read as literals.
        row = stats.first()
        zs = [F.when((F.lit(row[f"s_{c}"]) > 0) & ~F.isnan(F.col(c).cast("double")),
                     F.abs((F.col(c).cast("double") - F.lit(row[f"m_{c}"])) / F.lit(row[f"s_{c}"])))
              for c in numeric if row[f"s_{c}"] is not None]
        joined = df
        max_z = (F.coalesce(F.greatest(*zs), F.lit(0.0)) if len(zs) > 1
                 else F.coalesce(zs[0], F.lit(0.0)) if zs else F.lit(0.0))
        flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
        out = joined.select(
            F.lit(table).alias("table_name"), "player_id", "game_id", "season",
            max_z.alias("max_z"), flags.alias("reasons"))
        score = F.col("max_z") + F.size("reasons")
        return out.select("table_name", "player_id", "game_id", "season",
                          score.alias("score"), "reasons", (score >= threshold).alias("flagged"))

    sk = scored(skaters, "skaters",
                ["goals", "assists", "points", "shots", "toi", "plus_minus", "pim", "hits", "blocks"],
                [("points_mismatch", F.col("points") != F.col("goals") + F.col("assists")),
                 ("toi_nan", F.isnan("toi")),
                 ("missing_player_id", F.col("player_id").isNull())])
    gl = scored(goalies, "goalies", ["shots_against", "saves", "goals_against", "toi"],
                [("saves_exceed", F.col("saves") > F.col("shots_against") - F.col("goals_against")),
                 ("toi_nan", F.isnan("toi")),
                 ("missing_player_id", F.col("player_id").isNull())])
    return sk.unionByName(gl)



def skater_situation_splits(skaters: DataFrame) -> DataFrame:
    """Per skater, season and situation: games, goals, assists, points, shots, ice time.

    Over distinct rows with a known player; points are goals + assists.
    """
    rows = skaters.where(F.col("player_id").isNotNull()).distinct()
    return rows.groupBy("player_id", "season", "situation").agg(
        F.count_distinct("game_id").cast("bigint").alias("games"),
        F.sum("goals").cast("bigint").alias("goals"),
        F.sum("assists").cast("bigint").alias("assists"),
        (F.sum("goals") + F.sum("assists")).cast("bigint").alias("points"),
        F.sum("shots").cast("bigint").alias("shots"),
        F.sum("toi").cast("double").alias("toi"))


def team_goal_differential(teams: DataFrame) -> DataFrame:
    """Per team code and season: goals for and against, difference, points share.

    Over distinct rows with a known code; points share is points over the
    2 points available per game played, null without games.
    """
    rows = teams.where(F.col("abbrev").isNotNull()).distinct()
    return rows.select(
        _code(F.col("abbrev")).alias("code"), "season", "goals_for", "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        F.when(F.col("games_played") > 0,
               F.col("points").cast("double") / (2.0 * F.col("games_played"))).alias("points_share"))


def pulled_goalie_games(goalies: DataFrame) -> DataFrame:
    """Games in which a team used two or more different goalies."""
    rows = goalies.where(F.col("player_id").isNotNull()).select(
        "game_id", _code(F.col("team")).alias("team"), "player_id").distinct()
    return (rows.groupBy("game_id", "team").agg(F.count(F.lit(1)).cast("bigint").alias("goalies"))
            .where(F.col("goalies") >= 2))


# Expected-result SQL (DuckDB dialect, tables as views by name) stating what the
# queries above return; the test suite compares the two.
SKATER_SEASON_TOTALS_SQL = """
SELECT player_id, season, count(DISTINCT game_id)::BIGINT AS games,
       sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists,
       sum(shots)::BIGINT AS shots, sum(pim)::BIGINT AS pim, sum(toi)::DOUBLE AS toi
FROM (SELECT DISTINCT * FROM skaters WHERE situation = 'all' AND player_id IS NOT NULL)
GROUP BY player_id, season
"""

TOP_SCORERS_PER_SEASON_SQL = """
WITH totals AS (
  SELECT player_id, season, (sum(goals) + sum(assists))::BIGINT AS points
  FROM (SELECT DISTINCT * FROM skaters WHERE situation = 'all' AND player_id IS NOT NULL)
  GROUP BY player_id, season),
ranked AS (
  SELECT season, player_id, points,
         rank() OVER (PARTITION BY season ORDER BY points DESC)::INTEGER AS rank
  FROM totals)
SELECT season, player_id, points, rank FROM ranked WHERE rank <= 10
"""

GOALIE_SEASON_SAVE_PCT_SQL = """
SELECT player_id, season, count(*)::BIGINT AS appearances,
       sum(shots_against)::BIGINT AS shots_against, sum(saves)::BIGINT AS saves,
       sum(goals_against)::BIGINT AS goals_against,
       CASE WHEN sum(shots_against) = 0 THEN NULL
            ELSE sum(saves)::DOUBLE / sum(shots_against)::DOUBLE END AS save_pct
FROM (SELECT DISTINCT * FROM goalies WHERE player_id IS NOT NULL)
GROUP BY player_id, season
"""

POINTS_CONSISTENCY_CHECK_SQL = """
SELECT player_id, game_id, situation, goals, assists, points, n_copies FROM (
  SELECT *, count(*)::BIGINT AS n_copies FROM skaters
  WHERE points <> goals + assists
  GROUP BY ALL)
"""

TEAM_RECORD_CONSISTENCY_SQL = """
WITH t AS (SELECT DISTINCT * FROM teams WHERE ot_losses IS NOT NULL)
SELECT team_season_id, abbrev, season, 'points' AS issue FROM t
WHERE points <> 2 * wins + ot_losses
UNION ALL
SELECT team_season_id, abbrev, season, 'games' AS issue FROM t
WHERE games_played <> wins + losses + ot_losses
"""

TEAM_CODE_ORPHANS_SQL = """
WITH used AS (
  SELECT 'skaters' AS source, upper(trim(team)) AS code, season FROM skaters
  UNION ALL
  SELECT 'goalies' AS source, upper(trim(team)) AS code, season FROM goalies),
known AS (SELECT DISTINCT upper(trim(abbrev)) AS code, season FROM teams WHERE abbrev IS NOT NULL)
SELECT source, code, season, count(*)::BIGINT AS n_rows FROM used
WHERE code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.code = used.code AND k.season = used.season)
GROUP BY source, code, season
"""

SKATER_KEY_CONFLICTS_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM skaters WHERE player_id IS NOT NULL GROUP BY ALL)
SELECT player_id, game_id, situation, count(*)::BIGINT AS n_versions,
       sum(copies)::BIGINT AS n_rows, min(shots)::BIGINT AS min_shots, max(shots)::BIGINT AS max_shots
FROM v GROUP BY player_id, game_id, situation HAVING count(*) >= 2
"""

GAME_DATE_FORMATS_SQL = """
WITH d AS (
  SELECT 'skaters' AS table_name, game_date FROM skaters
  UNION ALL SELECT 'goalies', game_date FROM goalies)
SELECT table_name,
       CASE WHEN game_date IS NULL THEN 'null'
            WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'iso'
            WHEN regexp_full_match(game_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'us'
            ELSE 'other' END AS format,
       count(*)::BIGINT AS n_rows
FROM d GROUP BY ALL
"""

PLAYER_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT player_id, player_name FROM skaters WHERE player_id IS NOT NULL
  UNION ALL SELECT player_id, player_name FROM goalies WHERE player_id IS NOT NULL)
SELECT player_id, count(DISTINCT player_name)::BIGINT AS raw_variants,
       count(DISTINCT lower(regexp_replace(trim(player_name, ' '), ' +', ' ', 'g')))::BIGINT
         AS clean_variants
FROM n GROUP BY player_id HAVING count(DISTINCT player_name) > 1
"""

SKATER_SITUATION_SPLITS_SQL = """
SELECT player_id, season, situation, count(DISTINCT game_id)::BIGINT AS games,
       sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists,
       (sum(goals) + sum(assists))::BIGINT AS points, sum(shots)::BIGINT AS shots, sum(toi)::DOUBLE AS toi
FROM (SELECT DISTINCT * FROM skaters WHERE player_id IS NOT NULL)
GROUP BY player_id, season, situation
"""

TEAM_GOAL_DIFFERENTIAL_SQL = """
SELECT upper(trim(abbrev)) AS code, season, goals_for, goals_against, goals_for - goals_against AS goal_diff,
       CASE WHEN games_played > 0 THEN points::DOUBLE / (2.0 * games_played) END AS points_share
FROM (SELECT DISTINCT * FROM teams WHERE abbrev IS NOT NULL)
"""

SEASON_STANDINGS_SQL = """
WITH t AS (SELECT DISTINCT *, goals_for - goals_against AS goal_difference FROM teams)
SELECT team_season_id, season, division, abbrev, points, wins, goal_difference,
       (1 + (SELECT count(*) FROM t o WHERE o.season = t.season AND o.division IS NOT DISTINCT FROM t.division
             AND (o.points, o.wins, o.goal_difference) > (t.points, t.wins, t.goal_difference)))::INT AS division_rank
FROM t
"""

PULLED_GOALIE_GAMES_SQL = """
SELECT game_id, team, count(*)::BIGINT AS goalies
FROM (SELECT DISTINCT game_id, upper(trim(team)) AS team, player_id FROM goalies WHERE player_id IS NOT NULL)
GROUP BY game_id, team HAVING count(*) >= 2
"""

DASHBOARD_TOTALS_SQL = """
WITH rows_once AS (SELECT DISTINCT * FROM skaters), r AS (SELECT * REPLACE (upper(trim(team)) AS team) FROM rows_once)
SELECT situation, grouping(season) = 0 AS by_season, grouping(team) = 0 AS by_team, grouping(position) = 0 AS by_position,
       season, team, position, count(DISTINCT player_id)::BIGINT AS skaters, count(DISTINCT game_id)::BIGINT AS games,
       sum(goals)::BIGINT AS goals, sum(assists)::BIGINT AS assists, sum(shots)::BIGINT AS shots,
       coalesce(sum(toi) FILTER (NOT isnan(toi)), 0)::DOUBLE AS toi
FROM r GROUP BY situation, CUBE (season, team, position)
"""
