"""Extract the main text of web pages.

Gradient-boosted trees judge every block element by its text, its place and its names.
Then the most likely set of elements is chosen in which no part is kept inside a part
that is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosted_trees import Trees, fit_trees
from .page_layouts import training_pages
from .page_nodes import Page, features, kept_nodes, text_of

TRAINING_PAGES = 1000
#: Pages whose nodes the trees judge at a time.
_PAGES = 200


@lru_cache(maxsize=1)
def model(pages: int = TRAINING_PAGES) -> Trees:
    """Trees trained on made-up pages of many layouts."""
    parsed = [Page(html, training=True) for html in training_pages(pages)]
    x = np.concatenate([features(p)[1:] for p in parsed])
    y = np.concatenate([[r[-1] for r in p.rows[1:]] for p in parsed]).astype(float)
    return fit_trees(x, y)


def main_texts(htmls: list[str], trees: Trees) -> list[str]:
    pages = [Page(html) for html in htmls]
    tables = [features(p) for p in pages]
    gains = np.split(trees.log_odds(np.concatenate(tables)), np.cumsum([len(t) for t in tables])[:-1]) if pages else []
    return [text_of(p, kept_nodes(p, g)) for p, g in zip(pages, gains, strict=True)]


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are left out.  Each
    block of the article is a line.  A missing or empty page, and one without article,
    has an empty text.  Repeated rows each get a row.
    """
    trees = model()
    source = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    key = source.schema["page_id"].dataType.simpleString()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _PAGES):
                cut = batch.slice(at, _PAGES)
                texts = main_texts(cut.column("html").to_pylist(), trees)
                arrays = [cut.column("page_id"), cut.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text", "n_chars"])

    return source.mapInArrow(extract, f"page_id {key}, url string, text string, n_chars long")
