"""Prepare a training corpus: from documents to token ids in binary shards.

Each stage takes the documents that its predecessor kept.  All stages but the last
return documents with the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrospark.llm import decontaminate, mixing, near_duplicates, token_store, tokens, toxicity
from metrospark.llm.components import stored
from metrospark.session import new_work_dir
from metrospark.sources.tables import read


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score 0.7 or more; each row is judged by its own text.

    Missing and empty texts stay, and so does everything if there are no toxic labels.
    """
    model = toxicity.fit(docs, read(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity(spark, F.col("text"), model) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-identical ones.

    Missing and empty texts are like no other and stay; so do rows without an id.
    """
    gone = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more is benchmark text; each row is
    judged by its own text, and missing and empty ones stay."""
    return docs.where(~decontaminate.is_contaminated(F.col("text"), read(spark, data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics are balanced.

    Missing sources and languages are groups of their own.  The columns travel inside a
    structure, so that none can clash with those of the sampling.
    """
    packed = docs.select("doc_id", "text", "source", "lang", F.struct(*docs.columns).alias("document"))
    return mixing.sample(mixing.describe(packed).drop("text")).where("mix_kept").select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids to binary shards; return what the shards hold per document,
    missing and empty texts too."""
    folder = new_work_dir(spark, "tokens")
    token_store.write_store(docs, folder, tokens.tokenizer_text())
    return token_store.read_documents(spark, folder)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result stored before the next stage."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
