"""Job cards of boards whose markup nobody has described.

A board shows each posting with the same few elements, so the elements that
repeat on its pages tell what a card looks like. Elements are known by tag and
class name; the names themselves mean nothing here. ``learn_patterns`` counts,
over all pages of a board, how often each kind of element occurs, whether it
follows one of its own kind, whether it is the first of the repeated kinds on its
page, and how often its text states an amount. From these counts:

* skills are the kind that mostly follows itself;
* the title is the kind that leads the page's repeated elements;
* of the rest, the salary is the one whose texts state amounts;
* the company is the most frequent of what then remains.

Boards with little evidence of their own take the pattern of all boards
together, which often run the same software. A card reaches from one title to
the next; its fields are the texts of its first company and salary and of all
its skills.

Patterns are a small table, one row per board, that can be stored and applied to
new pages without learning again. Rows written by hand work as well: each field
names an element as "tag.class".
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.cards import MISSING, Node, parse
from hirelens.operators.spread import spread
from hirelens.shipping import ship_package

ANY_BOARD = "*"
LEAST_REPEATS = 3  # of a kind on one page, to count as repeated
LEAST_TITLES = 200  # on a board's pages, to trust its own pattern
FOLLOWS_ITSELF = 0.4
HIDDEN = frozenset({"script", "style", "template", "textarea", "noscript", "title"})

FIELDS = ("title", "company", "salary", "skill")
KIND_SCHEMA = "board string, kind string, n long, n_after_own long, n_leads long, n_amounts long"
PATTERN_SCHEMA = "board string, title string, company string, salary string, skill string"
CARD_SCHEMA = "page_id long, card_pos int, job_title string, company string, salary string, skills string"

# An amount: a number of at least three digits, or one with a currency sign or a "k".
_AMOUNT = re.compile(r"\d[\d.,\s]*\d{2}|[$€£₫]\s*\d|\d\s*[$€£₫kK]\b")


def board_of(url: Column) -> Column:
    """The host that serves a page."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def elements(html: str) -> Iterator[tuple[str, Node]]:
    """(kind, element) of the visible elements with a class, in page order; one for each class name."""
    stack = [parse(html, lenient=True)]
    while stack:
        node = stack.pop()
        for name in sorted(node.classes):
            yield f"{node.tag}.{name}", node
        stack.extend(c for c in reversed(node.children) if isinstance(c, Node) and c.tag not in HIDDEN)


def _inside(node: Node, other: Node) -> bool:
    while node.parent is not None and node is not other:
        node = node.parent
    return node is other


def page_kinds(html: str) -> list[tuple[str, int, int, int, int]]:
    """(kind, n, n_after_own, n_leads, n_amounts) of a page's repeated kinds of elements with text.

    Kinds that mostly hold others, such as the box around a card, are no fields.
    """
    found = [(kind, node, text) for kind, node in elements(html) if (text := node.text().strip())]
    n = Counter(kind for kind, _, _ in found)
    found = [f for f in found if n[f[0]] >= LEAST_REPEATS]
    boxes = Counter(kind for (kind, box, _), (_, node, _) in zip(found, found[1:]) if node is not box and _inside(node, box))
    found = [f for f in found if boxes[f[0]] * 2 <= n[f[0]]]
    own = Counter(kind for (kind, _, _), (before, _, _) in zip(found[1:], found) if kind == before)
    amounts = Counter(kind for kind, _, text in found if _AMOUNT.search(text))
    return [(kind, n[kind], own[kind], int(kind == found[0][0]), amounts[kind]) for kind in {f[0]: None for f in found}]


def cut_cards(html: str, title: str, company: str | None, salary: str | None, skill: str | None) -> list[tuple[str, str, str, str]]:
    """(job_title, company, salary, skills) of each card in page order."""
    cards: list[tuple[str, dict[str, str], list[str]]] = []
    for kind, node in elements(html):
        if kind == title:
            cards.append((node.text().strip(), {}, []))
        elif cards and kind == skill:
            cards[-1][2].append(node.text().strip())
        elif cards and kind in (company, salary):
            cards[-1][1].setdefault(kind, node.text().strip())
    return [
        (text, fields.get(company, MISSING), fields.get(salary, MISSING), ", ".join(skills) if skills else MISSING)
        for text, fields, skills in cards
    ]


def _count_kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in KIND_SCHEMA.split(", ")]
    for pages in batches:
        rows = [(board, *kind) for board, html in zip(pages["board"], pages["html"]) for kind in page_kinds(html)]
        yield pd.DataFrame(rows, columns=names)


def learn_patterns(pages: DataFrame) -> DataFrame:
    """What the cards of each board look like; the row of board ``*`` holds for boards that are not listed.

    ``pages`` has url and html. Kinds are summed per board before anything is
    compared, so the choice sees one row per board and kind of element.
    """
    ship_package(pages.sparkSession)
    texts = pages.where(F.col("html").isNotNull()).select(board_of(F.col("url")).alias("board"), "html")
    counted = spread(texts).mapInPandas(_count_kinds, KIND_SCHEMA)
    sums = [F.sum(c).alias(c) for c in ("n", "n_after_own", "n_leads", "n_amounts")]
    kinds = counted.groupBy("board", "kind").agg(*sums)
    kinds = kinds.unionByName(kinds.groupBy("kind").agg(*sums).withColumn("board", F.lit(ANY_BOARD)))

    board = Window.partitionBy("board")
    listed = F.col("n_after_own") > FOLLOWS_ITSELF * F.col("n")

    def best(*order: Column) -> Column:
        """The kind that comes first in ``order`` among those with a role still to give."""
        return F.min_by("kind", F.struct(*order, "kind"))

    title = best(F.when(listed, 1).otherwise(0), -F.col("n_leads"), -F.col("n"))
    led = kinds.withColumn("title", title.over(board)).withColumn("n_titles", F.max(F.when(F.col("kind") == F.col("title"), F.col("n"))).over(board))
    single = ~listed & (F.col("kind") != F.col("title")) & (F.col("n") >= 0.1 * F.col("n_titles"))
    amounts = F.when(single & (F.col("n_amounts") > 0.2 * F.col("n")), F.struct(F.col("n_amounts") / F.col("n"), "kind"))
    paid = led.withColumn("salary", F.max(amounts).over(board)["kind"])
    named = single & ~F.col("kind").eqNullSafe(F.col("salary"))
    patterns = paid.groupBy("board", "title", "n_titles", "salary").agg(
        F.max(F.when(named, F.struct("n", "kind")))["kind"].alias("company"),
        F.max(F.when(listed, F.struct("n", "kind")))["kind"].alias("skill"),
    )
    return patterns.where((F.col("board") == ANY_BOARD) | (F.col("n_titles") >= LEAST_TITLES)).select("board", *FIELDS)


def apply_patterns(pages: DataFrame, patterns: DataFrame) -> DataFrame:
    """One row per card of ``pages`` (page_id, url, html), cut by its board's pattern."""
    ship_package(pages.sparkSession)
    pages = pages.where(F.col("html").isNotNull()).select("page_id", board_of(F.col("url")).alias("board"), "html")
    common = patterns.where(F.col("board") == ANY_BOARD).select(*FIELDS).first() or (None,) * len(FIELDS)
    common = F.struct(*(F.lit(kind).cast("string").alias(f) for f, kind in zip(FIELDS, common)))
    own = patterns.where(F.col("board") != ANY_BOARD).select("board", F.struct(*FIELDS).alias("own"))
    known = spread(pages).join(own, "board", "left").withColumn("pattern", F.coalesce("own", common))
    known = known.where("pattern.title IS NOT NULL")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cards = [
                (page_id, pos, *card)
                for page_id, html, *pattern in rows.itertuples(index=False, name=None)
                for pos, card in enumerate(cut_cards(html, *pattern))
            ]
            yield pd.DataFrame(cards, columns=[c.split()[0] for c in CARD_SCHEMA.split(", ")])

    return known.select("page_id", "html", *(f"pattern.{f}" for f in FIELDS)).mapInPandas(run, CARD_SCHEMA)
