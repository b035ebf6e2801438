"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read
from . import token_store
from .decontaminate import find_passages
from .exact_duplicates import exact_duplicates
from .line_dedup import drop_repeated_lines
from .mixing import mixture
from .near_duplicates import near_duplicates
from .page_text import extract_text
from .secret_scan import scan_secrets
from .tokens import tokenizer_text
from .toxicity import score_documents
from .url_filter import judge_urls
from .vector_search import top_k


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep so that sources, languages and topics are balanced."""
    return mixture(read(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return scan_secrets(read(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary shards and read them back."""
    folder = new_work_dir(spark, "tokens")
    token_store.write_store(read(spark, data_dir, "documents"), folder, tokenizer_text())
    return token_store.read_documents(spark, folder)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_text(read(spark, data_dir, "pages"))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents have."""
    return drop_repeated_lines(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return judge_urls(read(spark, data_dir, "pages"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document holds of the benchmark."""
    found = find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.drop("items")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is."""
    return score_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents, and the one to keep of each."""
    return near_duplicates(read(spark, data_dir, "documents"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one to keep of each."""
    return exact_duplicates(read(spark, data_dir, "documents"))
