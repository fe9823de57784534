"""Relocation chains on made-up teams, and sketch estimates against exact answers."""

from __future__ import annotations

import duckdb
import pytest

from rinkflow import jobs
from rinkflow.operators import hockey


def test_franchise_lineage_chains_cycles_and_forks(spark):
    # made-up team rows: code, successor
    rows = [("aaa ", "BBB"), ("BBB", "ccc"), ("CCC", None), ("DDD", None), ("EEE", "FFF"), ("FFF", "EEE"),
            ("GGG", "HHH"), ("GGG", "III"), ("JJJ", "GGG"), (None, "KKK"), ("LLL", "LLL")]
    teams = spark.createDataFrame(rows, "abbrev string, successor_abbrev string")
    got = {r.code: (r.final_code, r.hops) for r in hockey.franchise_lineage(teams).collect()}
    assert got["AAA"] == ("CCC", 2) and got["BBB"] == ("CCC", 1) and got["CCC"] == ("CCC", 0)
    assert got["DDD"] == ("DDD", 0) and got["KKK"] == ("KKK", 0) and got["HHH"] == ("HHH", 0)
    for code in ("EEE", "FFF", "GGG", "JJJ", "LLL"):
        assert got[code] == (None, None), code
    assert None not in got


@pytest.fixture(scope="module")
def exact(sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW skaters AS SELECT * FROM read_parquet('{sf001}/skaters.parquet')")
    return con


def test_distinct_estimates_within_five_percent(spark, sf001):
    con = duckdb.connect()
    for r in jobs.approx_distinct_profile_job(spark, sf001).collect():
        con.execute(f"CREATE OR REPLACE VIEW t AS SELECT * FROM read_parquet('{sf001}/{r.table_name}.parquet')")
        true = con.execute(f'SELECT count(DISTINCT "{r.column_name}") FROM t').fetchone()[0]
        assert abs(r.approx_distinct - true) <= 0.05 * true, (r.table_name, r.column_name, r.approx_distinct, true)


def test_quantiles_are_values_with_close_ranks(spark, sf001, exact):
    for r in jobs.approx_column_quantiles_job(spark, sf001).collect():
        vals = [v[0] for v in exact.execute(
            f"SELECT {r.column_name}::DOUBLE FROM skaters WHERE {r.column_name} IS NOT NULL "
            f"AND NOT isnan({r.column_name}::DOUBLE) ORDER BY 1").fetchall()]
        assert r.n_values == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r.column_name, q)
            target = q * len(vals)
            assert min(abs(k - target) for k in range(ranks[0], ranks[-1] + 1)) <= 0.01 * len(vals)


def test_top_values_cover_frequent_ones(spark, sf001, exact):
    got = {(r.column_name, r.value): r.approx_count for r in jobs.approx_top_values_job(spark, sf001).collect()}
    n_rows = exact.execute("SELECT count(*) FROM skaters").fetchone()[0]
    for col in jobs.SKATER_TEXT:
        counts = exact.execute(f"SELECT {col}, count(*) FROM skaters WHERE {col} IS NOT NULL GROUP BY 1").fetchall()
        total = sum(c for _, c in counts)
        for value, c in counts:
            share = c / total
            if share >= 0.05:
                assert abs(got[(col, value)] - c) <= 0.01 * n_rows
            if share < 0.04:
                assert (col, value) not in got


def test_duplicate_estimate_close(spark, sf001, exact):
    r = jobs.approx_duplicate_rate_job(spark, sf001).first()
    true = exact.execute("SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM skaters)) FROM skaters").fetchone()[0]
    assert abs(r.approx_duplicate_rows - true) <= max(10, 0.01 * true)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_franchise_lineage_matches_walk(spark, data_root, folder):
    import pyarrow.parquet as pq

    t = pq.read_table(f"{data_root}/{folder}/teams.parquet", columns=["abbrev", "successor_abbrev"]).to_pandas()

    def code(v):
        return None if v is None or v != v else v.strip().upper()

    succ: dict[str, set] = {}
    nodes = set()
    for a, s in zip(t.abbrev, t.successor_abbrev):
        a, s = code(a), code(s)
        nodes |= {x for x in (a, s) if x is not None}
        if a is not None and s is not None:
            succ.setdefault(a, set()).add(s)
    expected = {}
    for c in nodes:
        cur, hops, seen = c, 0, {c}
        while True:
            nxt = succ.get(cur)
            if not nxt:
                expected[c] = (cur, hops)
                break
            if len(nxt) > 1:
                expected[c] = (None, None)
                break
            cur = next(iter(nxt))
            hops += 1
            if cur in seen:
                expected[c] = (None, None)
                break
            seen.add(cur)
    got = {r.code: (r.final_code, r.hops) for r in jobs.franchise_lineage_job(spark, f"{data_root}/{folder}").collect()}
    assert got == expected


def test_dashboard_totals_count_skaters_and_games_apart(spark, sf001):
    plan = jobs.dashboard_totals_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # by the column 'gid' Spark tells copies of a row apart that it makes for several distinct counts at once
    assert "Expand" in plan and "gid" not in plan
