"""The main text of web pages, without menus, notices, adverts, forms and comments.

A page is cut into leaf blocks; a bidirectional LSTM labels all blocks of a page in one go,
and the blocks labelled as main text are joined.  The labeller is fitted on a
bounded set of pages whose main text is marked, by default made-up ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.block_labeller import Weights, main_text_chances, train
from wattline.llm.html_blocks import Block, page_blocks
from wattline.llm.practice_pages import practice_pages
from wattline.llm.texts import read_table

PRACTICE_PAGES = 800
PAGES_AT_ONCE = 64


def fit_labeller(marked_pages: Sequence[str] | None = None) -> Weights:
    """Weights fitted to pages in which ``data-keep='1'`` marks the main text."""
    pages = practice_pages(PRACTICE_PAGES) if marked_pages is None else marked_pages
    return train([page_blocks(page) for page in pages])


def main_texts(pages: Sequence[list[Block]], weights: Weights) -> Iterator[str]:
    for blocks, chances in zip(pages, main_text_chances(pages, weights)):
        yield "\n".join(block.text for block, chance in zip(blocks, chances) if chance >= 0.5)


def extract_main_text(pages: DataFrame, weights: Weights, html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` but the HTML, and ``text``, the main text of the whole page.

    Character references are decoded and white space inside a block becomes one
    space; blocks follow each other in page order, one a line.  A null or empty
    page, or one without main text, gives an empty text.  Repeated rows are read one by one.
    An earlier column ``text`` is replaced.
    """
    sent = pages.sparkSession.sparkContext.broadcast(weights)
    kept = [name for name in pages.columns if name not in (html_col, "text")]
    schema = pages.select(*kept, F.lit("").alias("text")).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PAGES_AT_ONCE):
                some = batch.slice(at, PAGES_AT_ONCE)
                blocks = [page_blocks(html.as_py()) for html in some.column("_html")]
                columns = [some.column(name) for name in kept]
                columns.append(pa.array(list(main_texts(blocks, sent.value)), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*kept, "text"])

    return pages.select(*kept, F.col(html_col).alias("_html")).mapInArrow(read, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_labeller()).withColumn("n_chars", F.length("text").cast("long"))
