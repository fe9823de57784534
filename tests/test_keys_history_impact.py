"""Key columns, the history of skater records and impact ratings against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from rinkflow import folder_jobs
from rinkflow.operators import history, impact, keys
from tests.test_deliveries import write_tables

START = datetime(2025, 1, 1)


def plain_keys(rows: set[tuple]) -> set[tuple[int, ...]]:
    found: list[tuple[int, ...]] = []
    width = len(next(iter(rows)))
    for size in (1, 2, 3):
        for places in combinations(range(width), size):
            own = [tuple(row[i] for i in places) for row in rows]
            if not any(set(k) <= set(places) for k in found) and len(set(own)) == len(own) and all(None not in x for x in own):
                found.append(places)
    return set(found)


def test_key_sample_is_picked_before_records_are_shuffled(spark, monkeypatch):
    plans, store = {}, keys.stored

    def watched(df, purpose):
        plans[purpose] = df._jdf.queryExecution().optimizedPlan().toString()
        return store(df, purpose)

    monkeypatch.setattr(keys, "stored", watched)
    monkeypatch.setattr(keys, "SAMPLE_RECORDS", 50)
    records = spark.range(2000).selectExpr("'d' AS dataset", "array(string(id), string(id % 7)) AS vals")
    found = keys.key_candidates(records, spark.createDataFrame([("d", ["a", "b"])], "dataset string, names array<string>")).collect()
    assert [tuple(row) for row in found] == [("d", ["a"], 2000)]
    assert "pmod(xxhash64(vals" in plans["possible-keys"].partition("Window [")[2]


def test_key_columns_equal_trying_every_set(spark, monkeypatch):
    monkeypatch.setattr(keys, "SAMPLE_RECORDS", 5)
    dice = random.Random(2)
    tables = {f"d{n}": [tuple(str(dice.randint(0, most)) if dice.random() > hole else None
                              for most, hole in ((3, 0), (5, 0), (8, 0), (40, 0), (40, 0.02))) for _ in range(n)] for n in (1, 6, 20, 60)}
    tables["repeated"] = [("1", "2", "3", "4", "5")] * 4
    tables["no-key"] = [(None,) * 5, ("1",) * 5]
    records = spark.createDataFrame([(name, list(row)) for name, rows in tables.items() for row in rows], "dataset string, vals array<string>")
    names = spark.createDataFrame([(name, list("abcde")) for name in tables], "dataset string, names array<string>")
    got = keys.key_candidates(records, names).collect()
    want = {(name, tuple("abcde"[i] for i in places), len(set(rows))) for name, rows in tables.items() for places in plain_keys(set(rows))}
    assert {(r.dataset, tuple(r.key_columns), r.n_records) for r in got} == want and len(got) == len(want)
    assert keys.key_candidates(records.limit(0), names).count() == 0


def test_keys_of_loaded_datasets_compare_typed_values(spark, tmp_path):
    write_tables(spark, str(tmp_path), [("a.csv", "x,y\n07,A\n7,a\n8,a"), ("b.csv", "x,y\n1,1.0\n1,1.0\n2,1"), ("c.csv", "x\n1,2")])
    got = folder_jobs.dataset_key_candidates_job(spark, str(tmp_path)).collect()
    assert {(r.dataset, tuple(r.key_columns), r.n_records) for r in got} == {("a", ("x", "y"), 3), ("b", ("x",), 2)}


HEADER = "playerId,gameId,situation,goals,assists,shots,toi"
DELIVERIES = [
    ("s.csv", f"{HEADER}\n1,1,all,0,0,1,60.5\n2,1,all,1,0,1,NA\n2,1,all,1,1,1,9\nx,1,all,1,1,1,1\n3,1,NA,1,1,1,1"),
    ("s.csv", f"{HEADER}\n1,1,all,0,0,1,60.5\n2,1,all,1,1,1,9.0"),
    ("t.csv", "situation,gameId,playerId,goals\nall,1,1,many\nall,2,1,3"),
    ("s.csv", f"{HEADER}\n1,1,all,0,0,1,60.5"), ("bad.csv", f"{HEADER}\n1,1,all,0,0,1,60.5,7"), ("_s.csv", f"{HEADER}\n9,9,all,0,0,1,1"),
    ("other.csv", "playerid,gameId,situation\n1,1,all"),
]


def plain_history(numbers: list[int]) -> set[tuple]:
    """Versions from the deliveries with these numbers."""
    said = defaultdict(dict)
    for i in numbers:
        name, text = DELIVERIES[i]
        head, *rows = (line.split(",") for line in text.split("\n"))
        if name in ("bad.csv", "_s.csv", "other.csv"):
            continue
        for row in rows:
            cell = dict(zip(head, row, strict=True))
            if cell["playerId"].isdigit() and cell["situation"] != "NA":
                figures = [int(v) if (v := cell.get(c, "")).isdigit() else None for c in ("goals", "assists", "shots")]
                toi = cell.get("toi", "NA")
                said[int(cell["playerId"]), int(cell["gameId"]), cell["situation"]][i] = (*figures, None if toi == "NA" else float(toi))
    out = set()
    for key, reports in said.items():
        order = sorted(reports)
        starts = [i for n, i in enumerate(order) if n == 0 or reports[i] != reports[order[n - 1]]]
        for i, after in zip(starts, [*starts[1:], None], strict=True):
            out.add((*key, START + timedelta(days=i), None if after is None else START + timedelta(days=after), i, *reports[i]))
    return out


def test_history_grows_with_deliveries_in_any_order(spark, tmp_path):
    write_tables(spark, str(tmp_path / "tables"), DELIVERIES)
    folder, root = folder_jobs.raw_folder(spark, str(tmp_path / "tables")), str(tmp_path / "root")
    order = ["player_id", "game_id", "situation", "valid_from", "valid_to", "file_id", "goals", "assists", "shots", "toi"]
    listing = folder.landing
    # the second delivery arrives after the ones listed later, and between two reports that agree
    for there in ([0, 3], [0, 2, 3, 4, 5, 6], [0, 1, 2, 3, 4, 5, 6]):
        folder.landing = listing.where(f"file_id in ({','.join(map(str, there))})")
        table = history.update_skater_history(spark, folder, root, "history_of_tests")
        got = table.select(*order).collect()
        assert {tuple(r) for r in got} == plain_history(there) and len(got) == len(plain_history(there))
    files = table.inputFiles()
    assert history.update_skater_history(spark, folder, root, "history_of_tests").inputFiles() == files
    assert max(r.valid_to is None for r in got)


def test_impact_ratings_equal_a_dense_solver(spark, monkeypatch):
    monkeypatch.setattr(impact, "GAMES_PER_TASK", 5)
    dice = random.Random(4)
    teams, goals, ice = "ABCD", [], []
    for season in ("s", "t"):
        for game in range(12 if season == "s" else 1):
            a, b = dice.sample(teams, 2)
            goals += [(season, game, a, dice.randint(0, 6)), (season, game, b, dice.randint(0, 6))]
            ice += [(season, game, f" {t.lower()}", teams.index(t) * 10 + p, "all", float(dice.randint(60, 1500)))
                    for t in (a, b) for p in dice.sample(range(8), 5)]
    ice += [ice[0], (*ice[1][:5], 1.0), (*ice[2][:4], "5on5", 9e9), (*ice[3][:5], float("nan")), ("s", 99, "A", 1, "all", 60.0),
            ("s", 0, "Z", 77, "all", 60.0), ("s", 0, "A", None, "all", 60.0), ("s", 1, "A", 78, "all", 0.0)]
    weight, conceded = {}, {(s, g, t): n for s, g, t, n in goals}
    for season, game, team, player, situation, toi in ice:
        key = season, game, team.strip().upper(), player
        if situation == "all" and player is not None and toi > 0 and key[:3] in conceded:
            weight[key] = max(weight.get(key, 0), toi / 60)
    want = {}
    for season in ("s", "t"):
        games = sorted({g for s, g, *_ in goals if s == season})
        players = sorted({k[3] for k in weight if k[0] == season})
        x, margins = np.zeros((len(games), len(players))), []
        for i, game in enumerate(games):
            a, b = (t for s, g, t, _ in goals if (s, g) == (season, game))
            margins.append(conceded[season, game, b] - conceded[season, game, a])
            for (s, g, team, player), minutes in weight.items():
                if (s, g) == (season, game):
                    x[i, players.index(player)] += minutes if team == a else -minutes
        solved = np.linalg.solve(x.T @ x + np.eye(len(players)), x.T @ margins)
        want |= {(season, p): (int((x[:, j] != 0).sum()), r) for j, (p, r) in enumerate(zip(players, solved, strict=True))}
    skaters = spark.createDataFrame(ice, "season string, game_id long, team string, player_id long, situation string, toi double")
    goalies = spark.createDataFrame(goals, "season string, game_id long, team string, goals_against long")
    got = impact.skater_impact_ratings(skaters, goalies).collect()
    assert {(r.season, r.player_id): r.games for r in got} == {k: n for k, (n, _) in want.items()} and len(got) == len(want)
    assert max(abs(r.rating - want[r.season, r.player_id][1]) for r in got) < 1e-9
    assert max(abs(r) for _, r in want.values()) > 0.01
    assert impact.skater_impact_ratings(skaters.limit(0), goalies).count() == 0
    assert impact.skater_impact_ratings(skaters, goalies.withColumn("goals_against", goalies["goals_against"] * 0)).where("rating <> 0").count() == 0


def test_many_skaters_are_rated_without_a_table_of_skaters_by_skaters():
    n = 100_000  # of which a full table would take 80 GB
    skater, game = np.arange(2 * n) % n, np.arange(2 * n) // 2
    rating = impact.solve_impact(skater, game, np.ones(2 * n), np.ones(n), n)
    assert np.allclose(rating, 0.4, atol=1e-6)
