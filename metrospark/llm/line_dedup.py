"""Remove passages of whole lines that an earlier document already has.

1. Each line is hashed.  A *gram* is a line with the lines after it that begin
   within ``GRAM`` words.
2. Winnowing keeps, of the grams that begin within ``WINDOW`` words of each line, the
   one with the smallest hash.  So two documents that share lines of ``GRAM`` +
   ``WINDOW`` words or more always keep a gram in common.
3. Each kept gram is joined to its first place in the corpus, and from there the
   match is extended line by line both ways.
4. The first place may hold only part of a passage that other documents share.  So
   grams whose matches end at the same point, before the same next line, are joined to
   the first place among themselves, until no match grows.
5. The later copy is deleted.  The first place of every passage stays.

Documents come in order of ``doc_id``.  A gram meets only first places, never all
others, so the work grows with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import stored

GRAM, WINDOW = 25, 25
#: A structure around the id, so that missing ids equal each other, and a hash of the text.
_KEY = ("doc", "copy")


def hashed_lines(text: Column) -> Column:
    """Each line's hash and its words, counted as single spaces plus one; a blank line
    has none."""
    spaces = lambda line: F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            F.xxhash64(F.trim(line)).alias("hash"),
            F.when(F.trim(line) == "", 0).otherwise(spaces(line) + 1).cast("long").alias("words"),
        ),
    )


def kept_grams(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """The winnowed grams: key, ``line`` (from 1) and ``gram``, the hash of its lines but
    for blank ones."""
    lines = docs.select(*_KEY, F.posexplode("lines").alias("at", "own")).select(
        *_KEY, (F.col("at") + 1).alias("line"), "own.hash", "own.words"
    ).where("words > 0")
    order = Window.partitionBy(*_KEY).orderBy("line")
    placed = lines.withColumn("start", F.sum("words").over(order) - F.col("words"))
    ahead = lambda words: Window.partitionBy(*_KEY).orderBy("start").rangeBetween(0, words - 1)
    grams = placed.select(
        *_KEY,
        "line",
        "start",
        F.when(
            F.sum("words").over(ahead(gram)) >= gram,
            F.struct(F.xxhash64(F.collect_list("hash").over(ahead(gram))).alias("gram"), "line"),
        ).alias("own"),
    )
    least = grams.select(*_KEY, F.min("own").over(ahead(window)).alias("least"))
    return least.where("least is not null").distinct().select(*_KEY, "least.line", "least.gram")


def _same(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _runs(grams: DataFrame, hashes: DataFrame) -> DataFrame:
    """Each gram but the first of its ``group``, with the lines ``start`` to ``end``
    that it shares with that first one, and the hashes ``before`` and ``after`` them."""
    place = F.struct(*_KEY, "line")
    first = grams.groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    matches = (
        grams.join(first.drop("n"), "group")
        .where(place != F.col("first"))
        .groupBy(*_KEY, F.col("first.doc").alias("doc1"), F.col("first.copy").alias("copy1"))
        .agg(F.collect_set(F.struct("line", F.col("first.line").alias("line1"), "group", "side")).alias("anchors"))
    )
    # One row for each document and each first holder of its passages.
    before = hashes.toDF("doc1", "copy1", "own1")
    both = matches.join(hashes, list(_KEY)).join(before, ["doc1", "copy1"])

    def run(anchor: Column) -> Column:
        at, at1 = anchor["line"], anchor["line1"]
        size = F.size("own")
        ahead = _same(F.slice("own", at, size), F.slice("own1", at1, size))
        back = _same(F.reverse(F.slice("own", F.lit(1), at)), F.reverse(F.slice("own1", F.lit(1), at1)))
        return F.struct(
            at.alias("line"),
            anchor["group"].alias("group"),
            anchor["side"].alias("side"),
            (at - back + 1).alias("start"),
            (at + ahead - 1).alias("end"),
        )

    runs = both.select(*_KEY, "own", F.explode(F.transform("anchors", run)).alias("run")).select(*_KEY, "own", "run.*")
    return runs.withColumns({"before": F.get("own", F.col("start") - 2), "after": F.get("own", F.col("end"))}).drop("own")


def _lines_of(runs: DataFrame) -> DataFrame:
    """Key and ``gone``, the lines of all runs of a document."""
    lines = F.transform("runs", lambda run: F.sequence(run["start"], run["end"]))
    return (
        runs.groupBy(*_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("runs"))
        .select(*_KEY, F.array_distinct(F.flatten(lines)).alias("gone"))
    )


def _growing(runs: DataFrame, gone: DataFrame) -> DataFrame:
    """The grams of ``runs`` in groups that share one more line on a ``side`` (-1 or 1),
    if that line is still to be deleted from any but the first of the group."""
    place = F.struct(*_KEY, "line")
    sides = F.array(
        F.struct(F.lit(-1).alias("side"), (F.col("start") - 1).alias("next"), F.col("before").alias("hash")),
        F.struct(F.lit(1).alias("side"), (F.col("end") + 1).alias("next"), F.col("after").alias("hash")),
    )
    grams = (
        runs.withColumnRenamed("side", "only")
        .select(*_KEY, "line", "group", "only", F.inline(sides))
        .where("hash is not null and only in (0, side)")
        .join(gone, list(_KEY))
        .select(
            *_KEY,
            "line",
            F.xxhash64("group", F.col("next") - F.col("line"), "hash").alias("group"),
            "side",
            (~F.array_contains("gone", F.col("next"))).alias("stays"),
        )
    )
    groups = grams.groupBy("group").agg(F.min(place).alias("first"), F.max(F.when(F.col("stays"), place)).alias("last"))
    return grams.drop("stays").join(groups.where("last > first").select("group"), "group")


def repeated_lines(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Key and ``gone``, the lines to delete, of documents that have any."""
    hashes = docs.select(*_KEY, F.col("lines.hash").alias("own"))
    grams = kept_grams(docs, gram, window).withColumnRenamed("gram", "group").withColumn("side", F.lit(0))
    runs = found = stored(_runs(grams, hashes), "runs")
    while True:
        gone = _lines_of(found)
        grams = stored(_growing(runs, gone), "growing")
        if grams.isEmpty():
            return gone
        if runs is found:  # the first of these rounds; all read the hashes
            hashes = stored(hashes, "hashes")
        runs = stored(_runs(grams, hashes), "runs")
        found = found.union(runs)


def drop_repeated_lines(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """One row per document: ``text`` without repeated passages, ``n_lines`` before, and
    ``n_removed``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Shared runs of
    ``gram`` + ``window`` words or more are always found, shorter ones from ``gram``
    words on if a kept gram lies in them.  A passage repeated inside one document goes
    too, but for its first place.  A missing text stays missing, an empty one empty.
    Rows that repeat both id and text count as one document and get the same result.
    """
    keyed = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumns(
        {"doc": F.struct("doc_id"), "copy": F.xxhash64("text")}
    )
    present = keyed.where("text is not null and text <> ''")
    # Only hashes of lines are shuffled, not the texts.
    hashed = present.select(*_KEY, hashed_lines(F.col("text")).alias("lines")).dropDuplicates(list(_KEY))
    gone = repeated_lines(hashed, gram, window)
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, at: ~F.array_contains("gone", at + 1))
    return keyed.join(gone, list(_KEY), "left").select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )
