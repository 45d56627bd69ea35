"""Judge URLs by host rules, and the rest by what accepted and rejected URLs look like.

Two character models, one for each kind, learn from the URLs that the rules decide.
An URL's score is the mean log-ratio of its characters' chances under the two; the
cutoff is set on decided URLs that the models haven't seen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from scorelake.llm.common import read_table

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
         "net/fr/": "block"}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters are reduced to 39 signs, so there are at most 39**3 = 59,319 grams:
# letters, 0 for digits, these, ~ for the rest and ^ before the start.
SIGNS = "./-_?=&%#:"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits (host, path), or NULL."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        found.append(F.when(((F.col("host") == host) | F.col("host").endswith("." + host))
                            & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def undecided_part(rules: dict[str, str]) -> Column:
    """What is left of (host, path) without the parts that rules go by: the last label of the
    host with those before it that rules name, and as many folders as rules have.  Else the
    models would learn the rules instead of what URLs look like."""
    named = {label for rule in rules for label in rule.partition("/")[0].split(".")}
    folders = max([0, *(rule.count("/") - 1 for rule in rules)])
    host = F.regexp_replace("host", r"(^|\.)[^.]*$", "")
    host = F.regexp_replace(host, rf"((^|\.)({'|'.join(sorted(map(re.escape, named)))}))+$", "") if named else host
    return F.concat(host, F.regexp_replace("path", rf"^(/[^/]*(?=/)){{0,{folders}}}", ""))


# What the shares of blocked URLs, among those to block and those to allow, must differ by at
# the best cutoff.  Models that can't tell the kinds apart block nothing.
TOLD_APART = 0.2


def _grams(text: Column) -> Column:
    """Each character with the two before it."""
    signs = F.regexp_replace(F.regexp_replace(F.translate(text, UPPER, LOWER), "[0-9]", "0"), f"[^a-z0{SIGNS}]", "~")
    return F.transform(F.sequence(F.lit(1), F.length(signs)), lambda k: F.substring(F.concat(F.lit("^^"), signs), k, F.lit(3)))


def character_ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio) from (gram, allow, block): how often each occurred in either kind.

    The chance of a character is a mixture over contexts of two, one and no
    characters: each passes to the shorter one a share that grows with the number of
    different characters seen after it (Witten-Bell)."""
    table = counts.withColumns({"c2": F.substring("gram", 1, 2), "g2": F.substring("gram", 2, 2),
                                "c1": F.substring("gram", 2, 1), "g1": F.substring("gram", 3, 1)})
    for kind in ("allow", "block"):
        chance: Column = F.lit(1 / 39)
        for context, gram in (([], "g1"), (["c1"], "g2"), (["c2"], "gram")):
            whole, own = Window.partitionBy(*context), Window.partitionBy(gram)
            first = F.row_number().over(own.orderBy("gram"))
            table = table.withColumns({"_own": F.sum(kind).over(own), "_first": first})
            table = table.withColumns({"_all": F.sum(kind).over(whole), "_kinds": F.sum(
                F.when((F.col("_first") == 1) & (F.col("_own") > 0), 1).otherwise(0)).over(whole)})
            table = table.withColumn(f"{kind}_p", F.when(
                F.col("_all") > 0, (F.col("_own") + F.col("_kinds") * chance) / (F.col("_all") + F.col("_kinds")))
                .otherwise(chance))
            chance = F.col(f"{kind}_p")
    return table.select("gram", (F.ln("allow_p") - F.ln("block_p")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Judge pages (page_id, url): host, path, rule (the longest that fits, or NULL),
    verdict (allow or block) and score.

    The models learn from four fifths of the URLs that rules decide, chosen by hash, without
    the parts that rules go by; the cutoff makes the fewest errors on the last fifth, each
    kind weighing the same.  Without examples of both kinds, or if the models can't tell
    them apart, URLs that no rule fits are allowed.  A NULL or
    empty url has no characters: score 0, judged like any other.  ``page_id`` must be
    unique.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", matching_rule(rules)).withColumn("ruled", F.coalesce(
        *(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items())))
    spelt = parts.withColumn("held", F.pmod(F.xxhash64("url"), F.lit(5)) == 0)
    each = spelt.select("page_id", "ruled", "held", F.explode(_grams(undecided_part(rules))).alias("gram"))
    learn = lambda kind: F.count_if(F.coalesce((F.col("ruled") == kind) & ~F.col("held"), F.lit(False))).alias(kind)
    ratios = character_ratios(each.groupBy("gram").agg(learn("allow"), learn("block")))
    scores = each.join(F.broadcast(ratios), "gram").groupBy("page_id").agg(F.round(F.avg("ratio"), 3).alias("score"))
    scored = parts.join(scores, "page_id", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))

    # The score has three decimals and is bounded, so this table is too.
    tried = (scored.where("ruled is not null and pmod(xxhash64(url), 5) = 0").groupBy("score")
             .agg(F.count_if(F.col("ruled") == "allow").alias("allow"), F.count_if(F.col("ruled") == "block").alias("block")))
    below, whole = Window.orderBy("score"), Window.partitionBy()
    share = lambda kind: F.try_divide(F.sum(kind).over(below), F.sum(kind).over(whole))
    best = (tried.withColumn("error", share("allow") - share("block")).where("error is not null")
            .orderBy("error", "score").first())
    blocked = F.col("score") <= best["score"] if best and best["error"] <= -TOLD_APART else F.lit(False)
    return scored.select("page_id", "host", "path", "rule", F.coalesce(
        "ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(read_table(spark, folder, "pages"))
