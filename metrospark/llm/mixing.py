"""Sample documents so that their tokens meet target shares of source, language and topic.

1. Tokens are counted for each cell, that is, each source with each language and topic.
2. Iterative proportional fitting rakes a keeping probability for each cell until the
   expected tokens meet the target of every source, language and topic.
3. Each document is kept with the probability of its cell, by a hash of its id.

Targets flatten the corpus: a category's share is raised to the power ``flatten``, so
that large sources give way to small ones.  No probability exceeds 1; a category that
can't reach its target is kept whole and the others share the rest.

Every category has a target of its own, however small it is.  The driver rakes up to
``DRIVER_CELLS`` cells, which takes no Spark jobs; more of them stay a table that Spark
rakes in the same way.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import stored

DIMENSIONS = ("source", "lang", "topic")
DRIVER_CELLS = 100_000
#: Share of the tokens to keep, and the exponent of the targets.
KEEP, FLATTEN = 0.9, 0.7

#: What a text is mostly made of, by the first expression it matches.
TOPICS = {
    "legal": r"(?i)\b(licen[sc]e|copyright|all rights reserved|terms of (use|service)|warranty)\b",
    "table": r"(\|[^|\n]{1,40}){6}",
    "contact": r"\w@[\w-]+\.[a-z]{2,}|\+?\d[\d ()-]{8,}\d",
    "configuration": r"(?im)(password|secret|token|api_?key)\s*[:=]",
}


def topic(text: Column, topics: dict[str, str] | None = None) -> Column:
    """The first matching topic, else ``prose``; ``empty`` without any word."""
    out = F.lit("prose")
    for name, pattern in reversed((topics or TOPICS).items()):
        out = F.when(text.rlike(pattern), name).otherwise(out)
    return F.when(F.length(F.trim(text)) == 0, "empty").otherwise(out)


#: Everything but the characters of scripts that put no spaces between words.
SPACED = r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+"


def n_tokens(text: Column) -> Column:
    """Words, counted as single spaces and line ends plus one; 0 for an empty text.  Each
    character of a script without spaces between words counts as one more."""
    gaps = F.length(text) - F.length(F.translate(text, " \n", ""))
    unspaced = F.length(F.regexp_replace(text, SPACED, ""))
    # ASCII texts, with a byte for each character, hold none of them.
    more = F.when(F.octet_length(text) > F.length(text), unspaced).otherwise(0)
    return F.when(F.length(text) == 0, 0).otherwise(gaps + 1 + more).cast("long")


def attainable(tokens: np.ndarray, wanted: np.ndarray, total: float) -> np.ndarray:
    """Split ``total`` in proportion to ``wanted``, with no part above its ``tokens``."""
    out, free = np.zeros(len(tokens)), np.ones(len(tokens), bool)
    while wanted[free].sum() > 0:
        part = wanted * (total - tokens[~free].sum()) / wanted[free].sum()
        full = free & (part >= tokens)
        if not full.any():
            out[free] = part[free]
            break
        out[full], free = tokens[full], free & ~full
    return out


def rake(cells: np.ndarray, tokens: np.ndarray, keep: float, flatten: float, rounds: int = 200) -> np.ndarray:
    """A keeping probability for each cell.  ``cells``: one row of category numbers for
    each cell, which holds ``tokens``."""
    chance = np.full(len(tokens), keep)
    targets = []
    for own in cells.T:
        have = np.bincount(own, tokens)
        targets.append(attainable(have, have**flatten, keep * tokens.sum()))
    for _ in range(rounds):
        before = chance
        for own, target in zip(cells.T, targets, strict=True):
            now = np.bincount(own, chance * tokens, len(target))
            chance = np.minimum(1, chance * np.divide(target, now, out=np.ones(len(now)), where=now > 0)[own])
        if np.abs(chance - before).max(initial=0) < 1e-9:
            break
    return chance


def _targets(cells: DataFrame, name: str, total: float, flatten: float) -> DataFrame:
    """What ``attainable`` gives, as a table: each category of ``name`` with its ``target``."""
    have = cells.groupBy(name).agg(F.sum("tokens").cast("double").alias("have"))
    have = stored(have.withColumn("wanted", F.pow("have", F.lit(flatten))), "targets")
    level, full = 0.0, -1
    while True:
        is_full = F.col("wanted") * level >= F.col("have")
        row = have.agg(
            F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full, F.col("have")).otherwise(0.0)).alias("tokens"),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("wanted"))).alias("wanted"),
        ).first()
        if row.full == full or not row.wanted:
            return have.select(name, F.least("have", F.col("wanted") * level).alias("target"))
        level, full = (total - row.tokens) / row.wanted, row.full


def rake_table(cells: DataFrame, keep: float, flatten: float, rounds: int = 200) -> DataFrame:
    """``rake`` for a table of cells: the columns of categories, and ``tokens``.  Adds
    ``mix_chance``."""
    names = [c for c in cells.columns if c != "tokens"]
    total = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    targets = [_targets(cells, n, total, flatten) for n in names]
    raked = cells.withColumn("mix_chance", F.lit(float(keep)))
    for _ in range(rounds):
        after = raked.withColumn("before", F.col("mix_chance"))
        for name, target in zip(names, targets, strict=True):
            now = after.groupBy(name).agg(F.sum(F.col("mix_chance") * F.col("tokens")).alias("now"))
            factor = F.when(F.col("now") > 0, F.col("target") / F.col("now")).otherwise(1.0)
            factors = now.join(target, name).select(name, factor.alias("factor"))
            chance = F.least(F.lit(1.0), F.col("mix_chance") * F.col("factor"))
            after = after.join(factors, name).withColumn("mix_chance", chance).drop("factor")
        after = stored(after, "chances")
        raked = after.drop("before")
        if after.where(F.abs(F.col("mix_chance") - F.col("before")) >= 1e-9).isEmpty():
            break
    return raked


def _chances(cells: DataFrame, keep: float, flatten: float) -> DataFrame:
    """The cells with ``mix_chance``, raked where they fit."""
    if cells.count() > DRIVER_CELLS:
        return rake_table(cells, keep, flatten).drop("tokens")
    names = [c for c in cells.columns if c != "tokens"]
    rows = cells.orderBy(*names).collect()
    numbers = [{v: k for k, v in enumerate(sorted({r[n] for r in rows}))} for n in names]
    table = np.array([[m[r[n]] for m, n in zip(numbers, names, strict=True)] for r in rows], np.int64)
    chance = rake(table.reshape(-1, len(names)), np.array([r.tokens for r in rows], float), keep, flatten)
    schema = ", ".join(f"{n} string" for n in names) + ", mix_chance double"
    found = [(*(r[n] for n in names), float(c)) for r, c in zip(rows, chance, strict=True)]
    return F.broadcast(cells.sparkSession.createDataFrame(found, schema))


def describe(docs: DataFrame) -> DataFrame:
    """``docs`` with ``mix_source``, ``mix_lang``, ``mix_topic`` and ``mix_tokens``.

    ``docs`` needs ``text``, ``source`` and ``lang``.  A missing source or language is a
    category of its own, a missing text is empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns(
        {
            "mix_source": F.coalesce(F.col("source").cast("string"), F.lit("(none)")),
            "mix_lang": F.coalesce(F.col("lang").cast("string"), F.lit("(none)")),
            "mix_topic": topic(text),
            "mix_tokens": n_tokens(text),
        }
    )


def sample(described: DataFrame, keep: float = KEEP, flatten: float = FLATTEN) -> DataFrame:
    """What ``describe`` gives, with ``mix_chance`` and ``mix_kept``; needs ``doc_id``.

    Rows with the same id are kept or left out together.  Documents without tokens have no
    say in the shares and are kept like the others of their cell.
    """
    names = [f"mix_{d}" for d in DIMENSIONS]
    # Stored, so that each text is looked at once for the cells and the choice.
    named = stored(described, "described")
    cells = stored(named.groupBy(*names).agg(F.sum("mix_tokens").alias("tokens")), "cells")
    # A uniform number for each id, the same in every run.
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("mix")), F.lit(2**40)) / 2.0**40
    joined = named.join(_chances(cells, keep, flatten), names, "left")
    return joined.withColumn("mix_kept", draw < F.col("mix_chance"))


def mixture(docs: DataFrame) -> DataFrame:
    """One row per document: ``source``, ``lang``, ``topic``, ``n_tokens``, the keeping
    probability ``chance`` and ``kept``."""
    return sample(describe(docs.select("doc_id", "text", "source", "lang")).drop("text")).select(
        "doc_id",
        "source",
        "lang",
        F.col("mix_topic").alias("topic"),
        F.col("mix_tokens").alias("n_tokens"),
        F.col("mix_chance").alias("chance"),
        F.col("mix_kept").alias("kept"),
    )
