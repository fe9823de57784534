"""URL filtering by many pattern rules, few of which are tried on any one URL.

Each rule is filed under the literal token of it that is rarest among the URLs. A URL's own
tokens fetch the rules filed under them, and only those run their regular
expressions. All of it is DataFrame operations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """`pattern` is searched in host and path, joined. `tokens` are whole runs of letters and digits, in lower
    case, that every match contains. Of the rules that fit, the highest `rank` wins."""

    name: str
    allow: bool
    pattern: str
    tokens: tuple[str, ...]
    rank: int
    address: bool


def address_rule(address: str, allow: bool) -> Rule:
    """A rule such as `example.net/en/`: the host with its subdomains, and paths that start so.

    Longer addresses win over shorter ones and over all patterns.
    """
    host, slash, path = address.partition("/")
    host = host.lower()
    pattern = r"^(?:[^/]*\.)?\Q" + host + r"\E(?=/|$)" + (r"\Q/" + path + r"\E" if slash else "")
    # a token at the end of the path may go on in the URL, so it can't be looked up
    tokens = re.findall(r"[a-z0-9]+", host) + re.findall(r"[a-z0-9]+(?=[^a-z0-9])", path.lower())
    return Rule(address, allow, pattern, tuple(tokens), 1_000_000 + len(address), True)


def words_rules(*words: str) -> tuple[Rule, ...]:
    """Block hosts and paths that hold these words one after the other, with only punctuation or nothing between them.

    Words without a mark between them are one token, so each way to join neighbours is a rule of its own.
    """
    spellings = [words[:1]]
    for word in words[1:]:
        spellings = [s for own in spellings for s in ((*own, word), (*own[:-1], own[-1] + word))]
    return tuple(Rule("-".join(words), False, r"(?i)(?<![a-z0-9])" + r"[^a-z0-9/]+".join(own) + r"(?![a-z0-9])",
                      own, len(words), False) for own in spellings)


# Words by which addresses advertise drugs, gambling, adult content, loans and counterfeits.
SPAM_RULES = tuple(rule for name in (
    "cheap pills", "cheap meds", "buy viagra", "online casino", "free casino", "casino", "poker", "viagra", "cialis",
    "porn", "xxx", "sex", "escorts", "payday loans", "fast loans", "replica watches", "free followers", "warez")
    for rule in words_rules(*name.split()))


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A to Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    rows = [F.struct(F.lit(i).alias("id"), F.lit(r.name).alias("name"), F.lit(r.allow).alias("allow"),
                     F.lit(r.pattern).alias("pattern"), F.array(*map(F.lit, dict.fromkeys(r.tokens))).alias("tokens"),
                     F.lit(r.rank).alias("rank"), F.lit(r.address).alias("address")) for i, r in enumerate(rules)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Each page's host, path, rule and verdict: page_id, host, path, rule, verdict, pattern_rule.

    rule names the longest address rule that fits, and verdict is its `allow` or `block`. Where none fits,
    rule is null and the patterns decide: `block` if one fits (pattern_rule
    names it), else `allow`. A null URL, or one without `://`, has an empty host and path and is
    allowed. One row comes back for each row; columns other than page_id and url are ignored.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    sites = pages.where("host <> '' or path <> ''").select(F.concat("host", "path").alias("site")).distinct()
    words = F.split(F.translate("site", UPPER, LOWER), "[^a-z0-9]+")
    tokens = sites.select("site", F.explode(F.array_distinct(words)).alias("token"))
    table = _table(pages.sparkSession, rules)
    literals = table.select("id", F.explode("tokens").alias("token"))
    seen = tokens.join(literals.select("token").distinct(), "token").groupBy("token").count()
    # a token that no URL has is rarer than all others
    index = (literals.join(seen, "token", "left").groupBy("id")
             .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
             .join(table.drop("tokens"), "id"))
    fits = tokens.join(index, "token").where(F.rlike("site", F.col("pattern")))
    best = fits.groupBy("site").agg(F.max_by(F.struct("name", "allow", "address"), F.struct("rank", "name")).alias("best"))
    verdict = F.when(F.col("best.allow") | F.col("best").isNull(), "allow").otherwise("block")
    return (pages.withColumn("site", F.concat("host", "path")).join(best, "site", "left")
            .select("page_id", "host", "path", F.when(F.col("best.address"), F.col("best.name")).alias("rule"),
                    verdict.alias("verdict"), F.when(~F.col("best.address"), F.col("best.name")).alias("pattern_rule")))
