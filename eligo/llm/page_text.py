"""The main text of web pages: every block labelled in the context of its page."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eligo.llm.block_labeller import Labeller, train
from eligo.llm.page_blocks import blocks
from eligo.llm.words import slices


def main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` joins the article's blocks by line ends; it is empty where a page
    has none or is null.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html", 1 << 21):
                found = [blocks(page or "") for page in part.column("html").to_pylist()]
                texts = ["\n".join(b.text for b, keep in zip(page, labels.tolist()) if keep)
                         for page, labels in zip(found, labeller.label(found))]
                yield pa.record_batch({
                    "page_id": part.column("page_id").cast(pa.int64()), "url": part.column("url").cast(pa.string()),
                    "text": pa.array(texts, pa.string()), "n_chars": pa.array(list(map(len, texts)), pa.int64())})

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet"), train())
