"""From stored listing pages to posting batches.

``page_cards`` runs the card parser over each page inside ``mapInArrow``
(Arrow batches of pages, parsed in the tasks that read them; an input in
fewer partitions than task slots is first spread round-robin). It
emits one row per card, and one row with ``card_pos`` NULL for a page with no
cards or a failed fetch, each row carrying the page's card count. Everything
else is DataFrame work on that output:

* a fetch failed when ``html`` is NULL or ``http_status`` is NULL or outside
  200..299;
* per crawl, the stop page is the first non-failed page without cards; usable
  pages are the non-failed pages before it (one window over ``crawl_id``,
  whose size is bounded by the pages of one crawl);
* a crawl's batch is the cards of its usable pages, keyed by MD5 of title and
  company as extracted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.cards import extract
from hirelens.functions.keys import job_key
from hirelens.operators.spread import ROWS_AT_ONCE, arrow_rows, spread
from hirelens.shipping import ship_package

PAGE_CARDS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("crawl_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("n_cards", T.IntegerType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("salary", T.StringType()),
        T.StructField("skills", T.StringType()),
    ]
)


def _parse_pages(batches: Iterator[pa.RecordBatch], lenient: bool = False) -> Iterator[pa.RecordBatch]:
    """Parse page by page and hand on the cards of a few pages at a time, however many pages a batch holds."""
    out: list[tuple] = []
    for pages in batches:
        for page in zip(*pages.columns):
            page_id, crawl_id, page_no, failed, html = (value.as_py() for value in page)
            cards = [] if failed or html is None else extract(html, lenient)
            head = (page_id, crawl_id, page_no, failed, len(cards))
            if not cards:
                out.append(head + (None, None, None, None, None))
            for i, c in enumerate(cards):
                out.append(head + (i,) + c)
            if len(out) >= ROWS_AT_ONCE:
                yield arrow_rows(out, PAGE_CARDS)
                out = []
    if out:
        yield arrow_rows(out, PAGE_CARDS)


def fetch_failed() -> F.Column:
    status = F.col("http_status")
    return F.col("html").isNull() | status.isNull() | (status < 200) | (status > 299)


def _parse_pages_leniently(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _parse_pages(batches, lenient=True)


def page_cards(pages: DataFrame, lenient: bool = False) -> DataFrame:
    """Cards per page, plus one placeholder row for pages without cards."""
    ship_package(pages.sparkSession)
    src = pages.select(
        "page_id",
        F.col("crawl_id") if "crawl_id" in pages.columns else F.lit(None).cast("string").alias("crawl_id"),
        F.col("page_no") if "page_no" in pages.columns else F.lit(None).cast("int").alias("page_no"),
        (fetch_failed() if "http_status" in pages.columns else F.col("html").isNull()).alias("failed"),
        "html",
    )
    return spread(src).mapInArrow(_parse_pages_leniently if lenient else _parse_pages, PAGE_CARDS)


def extract_cards(pages: DataFrame, lenient: bool = False) -> DataFrame:
    """One row per card of every page with HTML (``page_id``, ``card_pos``, texts)."""
    with_html = pages.where(F.col("html").isNotNull())
    cards = page_cards(with_html.select("page_id", "html"), lenient).where(F.col("card_pos").isNotNull())
    return cards.select("page_id", "card_pos", "job_title", "company", "salary", "skills")


def with_usability(cards: DataFrame) -> DataFrame:
    """Add ``stop_page`` and ``usable`` per row, from one window over the crawl."""
    crawl = Window.partitionBy("crawl_id")
    stop = F.min(F.when(~F.col("failed") & (F.col("n_cards") == 0), F.col("page_no"))).over(crawl)
    usable = ~F.col("failed") & (F.col("n_cards") > 0) & (stop.isNull() | (F.col("page_no") < stop))
    return cards.withColumn("stop_page", stop).withColumn("usable", usable)


def usable_pages(pages: DataFrame) -> DataFrame:
    rows = with_usability(page_cards(pages))
    first = rows.where(F.col("usable") & (F.col("card_pos") == 0))
    return first.select("page_id", "crawl_id", "page_no", "n_cards")


def batches_from(rows: DataFrame) -> DataFrame:
    """Posting rows of usable pages, keyed, in (crawl, page_no, card_pos) order columns."""
    cards = rows.where(F.col("usable") & F.col("card_pos").isNotNull())
    return cards.select(
        "crawl_id",
        "page_no",
        "card_pos",
        job_key("job_title", "company").alias("job_hash"),
        "job_title",
        "company",
        "salary",
        "skills",
    )


def crawl_batches(pages: DataFrame) -> DataFrame:
    return batches_from(with_usability(page_cards(pages)))


def crawl_health(pages: DataFrame) -> DataFrame:
    """Per crawl: pages fetched, failed, the stop page, usable pages, cards and keys.

    One aggregation on the output of the crawl window, which is already
    partitioned by ``crawl_id``, so no further shuffle; the sets it builds are
    bounded by the pages and cards of one crawl.
    """
    rows = with_usability(page_cards(pages))
    card = F.col("usable") & F.col("card_pos").isNotNull()
    out = rows.groupBy("crawl_id").agg(
        F.size(F.collect_set("page_id")).cast("bigint").alias("n_pages"),
        F.size(F.collect_set(F.when(F.col("failed"), F.col("page_id")))).cast("bigint").alias("failed_pages"),
        F.first("stop_page", ignorenulls=True).cast("int").alias("stop_page"),
        F.size(F.collect_set(F.when(F.col("usable"), F.col("page_id")))).cast("bigint").alias("usable"),
        F.count(F.when(card, 1)).alias("n_cards"),
        F.size(F.collect_set(F.when(card, job_key("job_title", "company")))).cast("bigint").alias("n_keys"),
    )
    return out
