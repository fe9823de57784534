"""Clean skater rows, team ratings and roster links against SQL and plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from rinkflow import jobs
from rinkflow.functions.names import folded_name
from rinkflow.operators import cleaning, ratings, rosters
from tests.compare import assert_same


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_clean_rows_equal_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(jobs.clean_skater_games_job(spark, folder), folder, cleaning.CLEAN_SKATER_GAMES_SQL, ["skaters"])
    # both tables together hold every distinct cleaned row once
    rejected = spark.table("clean.skater_games_rejected")
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"no_player", "conflict"}
    both = spark.table("clean.skater_games").union(rejected.drop("reason"))
    rows = cleaning.clean_skater_rows(spark.read.parquet(f"{folder}/skaters.parquet"))
    assert both.count() == rows.count() and both.exceptAll(rows).count() == 0


def test_rows_are_set_aside_with_a_reason(spark):
    columns = ("player_id long, game_id long, situation string, game_date string, team string, opponent string, "
               "player_name string, goals long, assists long, points long, toi double")
    rows = [(1, 1, "all", "2024-02-29", " abc ", "x", "  Ann   Lee ", 1, 1, 9, float("nan")),
            (1, 1, "all", "02/29/2024", "ABC", "X ", "Ann Lee", 1, 1, 2, None),
            (2, 1, "all", "2023-02-29", None, None, None, 0, 0, 0, 1.0), (2, 1, "5on5", "13/01/2024", "a", "b", "n", 0, 0, 0, 1.0),
            (3, 1, "all", "2024-01-01", "a", "b", "n", 0, 0, 0, 1.0), (3, 1, "all", "2024-01-01", "a", "b", "n", 1, 0, 0, 1.0),
            (None, 1, "all", "x", "a", "b", "n", 0, 0, 0, 1.0), (None, 1, "all", "y", "a", "b", "n", 0, 0, 0, 1.0)]
    skaters = spark.createDataFrame(rows, columns)
    got = cleaning.judge_skater_rows(skaters).collect()
    assert Counter((r.player_id, r.situation, r.reason) for r in got) == {
        (1, "all", None): 1, (2, "all", None): 1, (2, "5on5", None): 1, (3, "all", "conflict"): 2, (None, "all", "no_player"): 1}
    one = next(r for r in got if r.player_id == 1)
    assert (one.game_date, one.team, one.player_name, one.points, one.toi) == (date(2024, 2, 29), "ABC", "Ann Lee", 2, None)
    assert all(r.game_date is None for r in got if r.player_id == 2)
    assert cleaning.judge_skater_rows(skaters.limit(0)).count() == 0


def plain_ratings(rows) -> dict:
    """Games, mean margin and rating per season and team; the equations of a season are solved densely."""
    conceded = defaultdict(lambda: defaultdict(int))
    for season, game, team, goals in {tuple(r) for r in rows}:
        conceded[season, game][team.strip().upper()] += goals
    margins = defaultdict(lambda: defaultdict(list))
    for (season, _), teams in conceded.items():
        if len(teams) == 2:
            (a, x), (b, y) = teams.items()
            margins[season][a].append((b, y - x))
            margins[season][b].append((a, x - y))
    out = {}
    for season, own in margins.items():
        names = sorted(own)
        matrix = np.zeros((len(names), len(names)))
        for i, team in enumerate(names):
            for opponent, _ in own[team]:
                matrix[i, i] += 1
                matrix[i, names.index(opponent)] -= 1
        # of all solutions, the shortest has mean 0 in every group
        solved = np.linalg.lstsq(matrix, [sum(m for _, m in own[t]) for t in names], rcond=None)[0]
        for team, rating in zip(names, solved, strict=True):
            played = [m for _, m in own[team]]
            out[season, team] = len(played), sum(played) / len(played), rating
    return out


def assert_ratings(got, want):
    assert {(r.season, r.team) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        games, margin, rating = want[r.season, r.team]
        assert r.games == games and r.avg_margin == pytest.approx(margin) and r.rating == pytest.approx(rating, abs=1e-6)


def test_ratings_equal_a_dense_solver(spark, sf001):
    goalies = spark.read.parquet(f"{sf001}/goalies.parquet")
    plain = [(r.season, r.game_id, r.team, r.goals_against) for r in goalies.distinct().collect()]
    # rows that differ only in other columns count each, so they are told apart by their place
    conceded = Counter()
    for season, game, team, goals in plain:
        conceded[season, game, team.strip().upper()] += goals
    assert_ratings(ratings.team_strength_ratings(goalies).collect(), plain_ratings((*k, v) for k, v in conceded.items()))


def test_ratings_of_separate_groups_and_odd_games(spark):
    rows = [("s", 1, "a", 1), ("s", 1, "b", 3), ("s", 2, "B ", 0), ("s", 2, "c", 4), ("s", 3, "x", 2), ("s", 3, "y", 5),
            ("s", 4, "a", 1), ("s", 5, "a", 1), ("s", 5, "b", 1), ("s", 5, "c", 1), ("t", 1, "a", 0), ("t", 1, "b", 0),
            ("s", 1, "a", 1)]
    goalies = spark.createDataFrame(rows, "season string, game_id long, team string, goals_against long")
    got = ratings.team_strength_ratings(goalies).collect()
    assert_ratings(got, plain_ratings(rows))
    rating = {(r.season, r.team): r.rating for r in got}
    assert rating["s", "X"] == pytest.approx(1.5) and rating["s", "A"] + rating["s", "B"] + rating["s", "C"] == pytest.approx(0)
    assert ratings.team_strength_ratings(goalies.limit(0)).count() == 0


def test_names_fold_accents_but_keep_letters(spark):
    names = ["É", "é", " Jean-Luc   ÅKERSTRÖM ", "øre", "ore", "", None, "Łuk", "ﬁn"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(folded_name("n")).collect()]
    assert got == ["e", "e", "jean-luc akerstrom", "øre", "ore", "", None, "łuk", "ﬁn"]


def test_roster_links_count_ambiguous_names(spark):
    players = "player_id long, player_name string, team string, shots long"
    skaters = spark.createDataFrame([(1, "Émile Roy", "ABC", 0), (1, "EMILE  ROY", "abc ", 0), (2, "Ann Lee", "ABC", 0),
                                     (3, "ann lee", "ABC", 0), (4, "Bo Ø", "X", 0), (None, "No Id", "X", 0), (5, None, "X", 0)], players)
    goalies = spark.createDataFrame([(6, "Émile Roy", "XYZ", 0)], players)
    rows = [("t", "d", 1, 0, n, list(v)) for n, v in enumerate([
        ("abc", "x", "emile roy"), ("ABC", "x", "Ann Lee"), ("X", "x", "Bo O"), (None, "x", "Ann Lee"), ("X", "x", None),
        ("X", "x", "No Id"), ("abc", "x", "emile roy"), ("xyz", "x", "Emile Roy")], 1)]
    rows += [("other", "o", 1, 1, 1, ["Ann Lee"]), ("csv", "c", 2, None, 1, ["ABC", "x", "Ann Lee"])]
    rows = spark.createDataFrame(rows, "table_name string, dataset string, file_id long, sheet_index int, record_no long, "
                                       "values array<string>")
    meta = spark.createDataFrame([("t", ["Team", "No", "Player"]), ("other", ["Player"]), ("csv", ["Team", "No", "Player"])],
                                 "table_name string, names array<string>")
    got = rosters.link_players(rosters.roster_records(rows, meta), rosters.known_players(skaters, goalies)).collect()
    assert {r.record_no: (r.n_matches, r.player_id) for r in got} == {
        1: (1, 1), 2: (2, None), 3: (0, None), 4: (0, None), 6: (0, None), 7: (1, 1), 8: (1, 6)} and len(got) == 7
