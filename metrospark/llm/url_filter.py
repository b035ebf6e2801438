"""Allow or block URLs by rules and, where no rule fits, by how they are spelled.

Two character models are learned from the URLs that rules allow and block.  Each
predicts a character from the two before it and falls back smoothly on shorter
contexts (Witten-Bell smoothing).  A URL's score is the average, over its characters,
of the difference between both log-likelihoods.  The limit comes from cross-validation:
every ruled URL is scored by models that didn't see its fold, and the limit lies where
it would turn away as large a share of the allowed URLs as it lets through of the blocked.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Decides for a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)
#: Error shares among which the limit looks for the one that both sides have in common.
ERRORS = [k / 100 for k in range(1, 51)]
#: Parts of the ruled URLs; each is scored by models of the others.
FOLDS = 5


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty if the URL is missing or has no ``://``."""
    host = ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def apply_rules(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add ``rule`` and ``ruled``: the longest rule that fits, and its verdict."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        own = F.col("host") == rule.host
        fits = (own | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return pages.withColumns({"rule": name, "ruled": verdict})


def trigrams(url: Column) -> Column:
    """All three-character pieces of the URL behind its scheme, framed by ``^``.

    Characters other than a-z, 0-9 and ``./_-`` count as ``~``, so there are fewer
    than 75,000 different pieces.
    """
    bare = F.regexp_replace(ascii_lower(F.regexp_replace(url, "^[^:/?#]*://", "")), "[^a-z0-9./_-]", "~")
    framed = F.concat(F.lit("^^"), bare, F.lit("^"))
    return F.transform(F.sequence(F.lit(1), F.length(framed) - 2), lambda i: F.substr(framed, i, F.lit(3)))


def likelihood_ratios(counted: DataFrame) -> DataFrame:
    """For each piece, log P(last character | the two before it) among allowed URLs
    less the same among blocked ones.  ``counted``: fold, piece, allow, block; each fold
    has models of its own."""
    parts = counted.withColumns({"c2": F.substr("piece", F.lit(2)), "c1": F.substr("piece", F.lit(3))})
    context = {"two": F.substr("piece", F.lit(1), F.lit(2)), "one": F.substr("piece", F.lit(2), F.lit(1))}
    parts = parts.withColumns(context)
    total = lambda name, *by: F.sum(name).over(Window.partitionBy("fold", *by))
    for side in ("allow", "block"):
        # Each shorter piece counts once as a kind of continuation.
        first = F.row_number().over(Window.partitionBy("fold", "c2").orderBy(F.desc(side), "piece")) == 1
        parts = parts.withColumns(
            {
                f"{side}_kinds2": F.sum((F.col(side) > 0).cast("long")).over(Window.partitionBy("fold", "two")),
                f"{side}_first": (first & (F.col(side) > 0)).cast("long"),
                f"{side}_n2": total(side, "two"),
                f"{side}_n1": total(side, "one"),
                f"{side}_c2": total(side, "c2"),
                f"{side}_c1": total(side, "c1"),
            }
        )
        parts = parts.withColumn(f"{side}_kinds1", total(f"{side}_first", "one"))
    every = counted.groupBy("fold").agg(F.sum("allow").alias("allow_all"), F.sum("block").alias("block_all"))
    parts = parts.join(F.broadcast(every), "fold")

    def log_chance(side: str) -> Column:
        get = lambda name: F.col(f"{side}_{name}")
        one = (get("c1") + 1) / (get("all") + 42)
        two = (get("c2") + (get("kinds1") + 1) * one) / (get("n1") + get("kinds1") + 1)
        return F.log((F.col(side) + (get("kinds2") + 1) * two) / (get("n2") + get("kinds2") + 1))

    return parts.select("fold", "piece", (log_chance("allow") - log_chance("block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``pages`` needs ``page_id`` and ``url``; other columns are left out.  The verdict
    is that of the longest fitting rule, else ``block`` if the URL's score is below the
    limit.  Missing URLs have no score and are allowed, as are all unruled URLs when
    the rules allow or block none to learn from.  Repeated rows each get a row.
    """
    host, path = host_and_path(F.col("url"))
    ruled = apply_rules(pages.select("page_id", "url", host.alias("host"), path.alias("path")), rules)
    urls = ruled.where(F.col("url").isNotNull()).groupBy("url").agg(F.first("ruled").alias("ruled"))
    # URLs are short but fall into many pieces, so they are spread over all tasks first.
    urls = urls.repartition(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "url")
    # URLs without a rule are in no fold; their models learn from all others.
    fold = F.when(F.col("ruled").isNull(), FOLDS).otherwise(F.pmod(F.xxhash64("url"), F.lit(FOLDS)).cast("int"))
    pieces = urls.select("url", "ruled", fold.alias("fold"), F.explode(trigrams(F.col("url"))).alias("piece"))
    others = lambda verdict, k: F.count_if((F.col("ruled") == verdict) & (F.col("fold") != k)).alias(verdict)
    models = [F.struct(F.lit(k).alias("fold"), others("allow", k), others("block", k)) for k in range(FOLDS + 1)]
    counted = pieces.groupBy("piece").agg(F.array(*models).alias("models")).select("piece", F.inline("models"))
    # At most one row for each fold and each of 42 ** 3 pieces.
    scored = (
        pieces.join(F.broadcast(likelihood_ratios(counted)), ["fold", "piece"])
        .groupBy("url")
        .agg(F.avg("ratio").alias("score"), F.first("ruled").alias("known"))
    )
    edges = lambda verdict, at: F.percentile_approx(F.when(F.col("known") == verdict, F.col("score")), at, 10000)
    between = F.zip_with(
        edges("allow", ERRORS),
        edges("block", [1 - e for e in ERRORS]),
        lambda low, high: F.struct(F.abs(low - high), ((low + high) / 2).alias("limit")),
    )
    limit = scored.where("known is not null").agg(F.array_min(between)["limit"].alias("limit"))
    judged = ruled.join(scored.select("url", "score"), "url", "left").crossJoin(F.broadcast(limit))
    blocked = F.coalesce(F.col("score") < F.col("limit"), F.lit(False))
    verdict = F.coalesce("ruled", F.when(blocked, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
