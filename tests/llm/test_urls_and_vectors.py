"""URL rules against a plain version, and nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rinkflow.llm import jobs, url_filter, vector_search


def test_url_verdicts(spark):
    cases = {
        "https://A.net/x": ("a.net", "/x", "net/", "block"),
        "http://www.example.net/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "http://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/EN/de/": ("example.com", "/EN/de/", None, "allow"),
        "x://a.org/fr/#y": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.com/free/net/": ("a.com", "/free/net/", None, "allow"),
        "http://cheap-pills.example.com/": ("cheap-pills.example.com", "/", None, "block"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "clash", "clash") for i, url in enumerate([*cases, *cases])]
    pages = spark.createDataFrame(rows, "page_id long, url string, site string, token string")
    got = url_filter.judge_urls(pages, jobs.ADDRESS_RULES + url_filter.SPAM_RULES).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.host, row.path, row.rule, row.verdict) == cases[rows[row.page_id][1]]
    assert url_filter.judge_urls(pages.limit(0), jobs.ADDRESS_RULES).count() == 0


def test_looked_up_rules_equal_trying_every_rule(spark):
    rules = jobs.ADDRESS_RULES + url_filter.SPAM_RULES + url_filter.words_rules("win", "big", "now")
    spellings = ["cheappills", "cheap-pills", "Cheap._Pills", "cheap/pills", "xcheappills", "cheappillsx", "onlinecasino",
                 "ONLINECASINO", "free-casino", "winbignow", "win-bignow", "winbig-now", "win-big-now", "win-now",
                 "\u212apoker", "news"]
    urls = [url for own in spellings for url in (
        f"http://{own}.com/", f"http://www.{own}.example.net/en/1", f"http://a.org/fr/{own}", f"http://a.org/x-{own}.html")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    site = F.concat(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url")))
    table = spark.createDataFrame([(r.name, r.allow, r.pattern, r.rank) for r in rules],
                                  "name string, allow boolean, pattern string, rank int")
    fits = pages.crossJoin(table).where(F.rlike(site, F.col("pattern")))
    best = {r.page_id: r.best for r in fits.groupBy("page_id").agg(
        F.max(F.struct("rank", "name", "allow")).alias("best")).collect()}
    got = {urls[r.page_id]: (r.rule or r.pattern_rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {url: (best[i].name, "allow" if best[i].allow else "block") if i in best else (None, "allow")
                   for i, url in enumerate(urls)}
    assert got["http://cheappills.com/"] == ("cheap-pills", "block")
    assert got["http://onlinecasino.com/"] == ("online-casino", "block")


def test_nearest_vectors(spark):
    dice = np.random.default_rng(4)
    points = dice.normal(size=(3000, 48)).astype(np.float32)
    points[100:140] = points[99]
    rows = [(i, [float(x) for x in p], "clash") for i, p in enumerate(points)]
    rows += [(5000, None, ""), (5001, [0.0] * 48, ""), (5002, [float("nan")] * 48, ""), (5003, [None] * 48, ""),
             (5004, [float("inf")] + [1.0] * 47, ""), (5005, [1.0], ""), (None, [1.0] * 48, "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, list string")
    asked = vectors.where("vec_id % 50 = 0 or vec_id >= 5000")
    got = vector_search.nearest_vectors(vectors, asked).collect()
    found: dict[int, list] = {}
    for row in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert sorted(found) == list(range(0, 3000, 50)) and all(len(own) == 10 for own in found.values())
    hits, wide = 0, points.astype(float)
    for query, own in found.items():
        apart = np.sqrt(((wide - wide[query]) ** 2).sum(1))
        assert all(np.isclose(score, apart[i]) for i, score in own)
        apart[query] = np.inf
        hits += len({i for i, _ in own} & set(np.lexsort((np.arange(3000), apart))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert [i for i, _ in found[100]] == [99, *range(101, 110)]


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [3.0, 0.0])], "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(few, few.where("vec_id = 1")).collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == [(1, 3), (2, 2)]
    twice = few.union(few.where("vec_id = 1"))
    got = vector_search.nearest_vectors(twice, twice.where("vec_id = 1")).collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == [(1, 3), (2, 2)]
    assert vector_search.nearest_vectors(few.limit(0), few.limit(0)).count() == 0
