"""Find documents with the same text.

Documents are grouped by a 128-bit hash of their text and by the text itself, so that a
hash collision never joins different texts.  Copies meet as grouping keys, which Spark
reduces to one text for each map task before the shuffle: the size of a group doesn't
matter.  Each row then finds its group by the hash alone, if that has only one text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import stored


def single_spaced(text: Column) -> Column:
    """Each run of ASCII white space as one space; a missing text as an empty one."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: ``keep_id``, the smallest ``doc_id`` with the same text;
    ``group_size``, the documents with that text; ``kept``; and ``text_sha256``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Texts that
    differ only in the length or kind of white space are equal, and a missing text
    equals an empty one.  A missing id is kept only if no row of its group has one.
    Rows that repeat both id and text count each in ``group_size`` and get the same result.
    """
    texts = docs.select("doc_id", single_spaced(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    rows = stored(texts.select("doc_id", "digest", F.sha2("text", 256).alias("text_sha256")), "digests")
    groups = texts.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    by_digest = stored(
        groups.groupBy("digest").agg(
            F.count("*").alias("n_texts"), F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        ).where("group_size > 1"),
        "equal-texts",
    )
    found = rows.join(by_digest.where("n_texts = 1").drop("n_texts"), "digest", "left")
    collided = by_digest.where("n_texts > 1").select("digest")
    if not collided.isEmpty():
        apart = texts.join(collided, "digest", "left_semi")
        exact = apart.join(groups.join(collided, "digest", "left_semi"), ["digest", "text"])
        found = found.join(collided, "digest", "left_anti").unionByName(
            exact.select("digest", "doc_id", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        )
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
