import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from metrospark.llm import queries

NAMES = [n for n in vars(queries) if callable(getattr(queries, n)) and getattr(queries, n).__module__ == queries.__name__]


@pytest.mark.parametrize("name", NAMES)
def test_query_covers_its_table(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    table, key = {"page_texts": ("pages", "page_id"), "url_verdicts": ("pages", "page_id")}.get(name, ("documents", "doc_id"))
    rows = getattr(queries, name)(spark, folder).collect()
    if name == "nearest_vectors":
        assert {r.rank for r in rows} == set(range(1, 21))
        return
    given = spark.read.parquet(f"{folder}/{table}.parquet").select(key).collect()
    assert sorted(r[key] for r in rows) == sorted(r[key] for r in given)


def test_pipeline_keeps_columns_and_removes_copies(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Names that an operator might use itself.
    extra = ["score", "mix_topic", "mix_kept", "kept", "document"]
    docs = docs.withColumns({name: F.lit("own") for name in extra})
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        n = docs.count()
        assert 0 < n <= before, name
        if name != "token ids":
            assert docs.columns == columns
            assert [tuple(r) for r in docs.select(extra).distinct().collect()] == [("own",) * len(extra)]
        before = n


def test_pipeline_takes_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    none = corpus_pipeline.stored(spark.read.parquet(f"{folder}/documents.parquet").limit(0), "test")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name
