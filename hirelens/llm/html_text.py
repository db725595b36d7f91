"""The main text of web pages, by boosted trees over the page's elements.

A page becomes a tree of its block elements and of the named elements inside
lines. Each has features of its place (depth, siblings, text before it), its
subtree (text, tags, links per character) and its attribute tokens.
Gradient-boosted trees score every element as main text or not. Choices are then
made for the whole tree at once: below an element that is left out nothing is
kept, and of all choices that obey this the one with the best total score is
taken, so ancestors and descendants never contradict each other.

The trees are trained on generated pages with invented words, which cover the
usual ways to mark up an article and what surrounds it. What an attribute token
speaks for is learned from the same pages.

A null or empty page has empty text. Unclosed, crossed and stray tags are
tolerated. Repeated pages are extracted each, an empty table gives an empty
result, and columns other than page_id, url and html are ignored.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.shared import read_table
from hirelens.shipping import ship_package

TRAINING_PAGES = 600
TREES = 16
DEPTH = 5

BLOCKS = set(
    "html body article section main div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption nav header footer aside form fieldset address details summary dialog hgroup menu search center hr br".split()
)
VOID = {"hr", "br"}
RAW = {"script", "style", "textarea", "title", "iframe"}  # hold no tags, and run to the end of the page if not closed
UNSEEN = {"noscript", "template", "select", "svg", "button", "object"}  # left out with all they hold, if closed
CLOSES_P = BLOCKS - {"br", "html", "body"}

# Elements inside a line; those with a class, id or role are judged like blocks.
INLINE = set("span small ins em b i strong u font label mark sup sub cite time code big".split())
SIDE_TAGS = {"nav", "header", "footer", "aside", "form", "fieldset", "address"}

_PART = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*)>"""
    rf"""|<(?P<odd>{"|".join(sorted(RAW | UNSEEN))})(?=[\s/>])[^>]*>""",  # with a quote that is never closed
    re.DOTALL | re.IGNORECASE,
)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.IGNORECASE) for tag in RAW}
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_TOKEN = re.compile(r"[a-z]+")
_SPACES = re.compile(r"\s+")


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    tokens: set[str]
    texts: list[tuple[int, int, str]] = field(default_factory=list)  # (block of text, order in the page, text)
    place: int = 0
    children: int = 0
    chars: int = 0
    linked: int = 0
    tags: int = 0
    before: int = 0  # characters of text before it


def parts(page: str) -> list[tuple[int, int, str, re.Match]]:
    """Start, end, tag name and match of the page's tags; comments and elements that are not seen have no name."""
    found: list[tuple[int, int, str, re.Match]] = []
    open_: list[tuple[str, int]] = []  # unseen elements: tag and place in found
    count, at = dict.fromkeys(UNSEEN, 0), 0
    while m := _PART.search(page, at):
        start, at = m.span()
        tag = (m["tag"] or m["odd"] or "").lower()
        empty = m[0].endswith("/>") and (tag == "svg" or count["svg"] > 0)  # only SVG has self-closed elements
        if tag in RAW and not m["end"]:
            at = at if empty else _RAW_END[tag].search(page, at).end()
            tag = ""
        elif tag in UNSEEN and empty:
            tag = ""
        elif tag in UNSEEN and not m["end"]:
            open_.append((tag, len(found)))
            count[tag] += 1
        elif tag in UNSEEN and count[tag]:
            inner = ""
            while inner != tag:
                inner, first = open_.pop()
                count[inner] -= 1
            start, tag = found[first][0], ""
            del found[first:]
        found.append((start, at, tag, m))
    return found


def parse(page: str | None) -> list[Element]:
    """The page's judged elements, parents first."""
    tree = [Element("page", -1, 0, set())]
    open_ = [("page", 0)]  # tag, and the element that text there belongs to
    block, links, order, seen = 0, 0, 0, 0

    def add(raw: str) -> None:
        nonlocal order, seen
        e, size = tree[open_[-1][1]], len(raw.strip())
        e.texts.append((block, order, raw))
        e.chars += size
        e.linked += size * (links > 0)
        order, seen = order + 1, seen + size

    def begin(tag: str, attrs: str) -> None:
        up = open_[-1][1]
        tokens = {t for v in _NAMES.findall(attrs) for t in _TOKEN.findall(v.lower())} if attrs else set()
        if tag in INLINE and not tokens:
            open_.append((tag, up))
            return
        tree[up].children += 1
        tree.append(Element(tag, up, tree[up].depth + 1, tokens, place=tree[up].children, before=seen))
        open_.append((tag, len(tree) - 1))

    def end(tag: str) -> None:
        """Close the nearest open ``tag``; what is inside a line ends with its block."""
        for k in range(len(open_) - 1, 0, -1):
            if open_[k][0] == tag:
                del open_[k:]
                return
            if tag in INLINE and open_[k][0] in BLOCKS:
                return

    page, at = page or "", 0
    for start, stop, tag, m in parts(page):
        if start > at:
            add(page[at:start])
        at = stop
        if not tag:
            continue
        tree[open_[-1][1]].tags += 1
        if tag == "a":
            links = 0 if m["end"] else 1
        if tag in INLINE:
            end(tag) if m["end"] else begin(tag, m["attrs"] or "")
        if tag not in BLOCKS:
            continue
        block += 1
        if tag in VOID:
            continue
        if m["end"]:
            end(tag)
            continue
        while open_[-1][0] in INLINE:
            open_.pop()
        last = open_[-1][0]
        if tag in CLOSES_P and last == "p" or tag in ("li", "dt", "dd", "tr", "td", "th") and last == tag:
            open_.pop()
        begin(tag, m["attrs"] or "")
    add(page[at:])
    return tree


def joined(tree: list[Element], keep: list[bool] | None = None) -> str:
    """The text of the kept elements: white space folded in each block, blocks joined by a space."""
    blocks: dict[int, list[str]] = {}
    for block, _, text in sorted(t for k, e in enumerate(tree) if keep is None or keep[k] for t in e.texts):
        blocks.setdefault(block, []).append(text)
    texts = (_SPACES.sub(" ", html.unescape("".join(b))).strip() for b in blocks.values())
    return " ".join(t for t in texts if t)


def features(tree: list[Element], leaning: dict[str, float]) -> list[list[float]]:
    """``leaning`` says how much an attribute token speaks for main text."""
    chars, linked, tags = [e.chars for e in tree], [e.linked for e in tree], [e.tags + 1 for e in tree]
    for k in range(len(tree) - 1, 0, -1):
        for total in (chars, linked, tags):
            total[tree[k].parent] += total[k]
    out: list[list[float]] = []
    for k, e in enumerate(tree):
        speaks = [leaning[t] for t in e.tokens if t in leaning]
        above = out[e.parent] if k else [0.0] * 16
        out.append([
            float(e.tag in SIDE_TAGS), float(e.tag in ("article", "main")), sum(speaks), min(speaks, default=0.0),
            min(above[4], above[2]), max(above[5], above[2]), max(above[6], above[1]), max(above[7], above[0]),  # of its ancestors
            math.log1p(chars[k]), linked[k] / (chars[k] + 1), chars[k] / tags[k], float(e.depth),
            e.place / max(1, tree[e.parent].children), math.log1p(tree[e.parent].children),
            e.before / (chars[0] + 1), float(e.tag in INLINE) + 2 * float(e.tag[0] == "h" and e.tag[1:].isdigit()),
        ])
    return out


def decode(tree: list[Element], scores: list[float]) -> list[bool]:
    """Which elements to keep: the best total score with nothing kept below what is left out."""
    kept = [s * (1 + math.log1p(e.chars)) for s, e in zip(scores, tree)]
    gain = kept[:]
    left = [-s for s in kept]
    for k in range(len(tree) - 1, 0, -1):
        gain[tree[k].parent] += max(gain[k], left[k])
        left[tree[k].parent] += left[k]
    out = [True]  # the page itself is no choice
    for k in range(1, len(tree)):
        out.append(out[tree[k].parent] and gain[k] > left[k])
    return out


# Names that sites give to what surrounds an article, and to the article.
SIDE_NAMES = (
    "nav menu navbar navigation breadcrumb breadcrumbs pagination pager toolbar skip masthead branding logo topbar footer colophon "
    "copyright legal disclaimer sidebar aside widget related recommended popular trending more cookie cookies consent gdpr notice alert "
    "popup modal overlay newsletter subscribe signup paywall ad ads advert adverts advertisement sponsored sponsor promo promoted banner "
    "search login comments comment discussion discussions responses response replies reply respond disqus feedback guestbook reactions "
    "share sharing social follow tags"
).split()
MAIN_NAMES = "article content entry post story main body text articlebody prose copy".split()
SIDE_FORMS = ["{}", "{}", "{}", "{}-box", "site-{}", "{}_wrap", "{} block", "js-{}", "{}-list", "{}-area"]

# Layouts: {} stands for words, {links} for list items that are links, {row} for links in a line, {name} for a side name.
ARTICLES = [
    "<article>{}</article>", "<main><article>{}</article></main>", "<main>{}</main>", '<div class="{main}">{}</div>', "<div>{}</div>",
    '<div id="{main}"><div class="{main}-{main}">{}</div></div>', '<div class="{main}"><div>{}</div></div>', "<article><div>{}</div></article>",
    '<section class="{main}">{}</section>',
]
SIDES = [
    "<nav><ul>{links}</ul></nav>", "<header><p>{}</p></header>", "<header><div>{}</div><ul>{links}</ul></header>", "<footer>{}</footer>",
    "<footer><p>{}</p><p>{row}</p></footer>", "<aside><h3>{}</h3><p>{}</p></aside>", "<div>{row}</div>", "<p>{row}</p>", "<ul>{links}</ul>",
    "<form><p>{}</p></form>", '<div class="{name}">{}</div>', '<div class="{name}"><p>{}</p></div>', '<div class="{name}"><p>{}</p></div>',
    '<div id="{name}"><p>{}</p><ul>{links}</ul></div>', '<section class="{name}"><div><p>{}</p></div><div><p>{}</p></div></section>',
    '<div id="{name}"><h3>{}</h3><ol><li><p>{}</p></li><li><p>{}</p></li></ol></div>', '<div class="{name}"><ul>{links}</ul></div>',
    '<div class="{name}"><h4>{}</h4><div><b>{}</b><p>{}</p></div><div><b>{}</b><p>{}</p></div></div>', '<p class="{name}">{}</p>',
]
TITLES = ["<h1>{}</h1>", "<h1>{}</h1>", "<header><h1>{}</h1></header>", "<header><h1>{}</h1><p>{}</p></header>", '<h1 class="{name}-{main}">{}</h1>']
BODIES = ["<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</li><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>",
          "<table><tr><td>{}</td><td>{}</td></tr></table>", "<pre>{}</pre>", "<p><b>{}<br><p>{}</p>", "<div>{}</div>", '<p>{} <a href="/">{}</a> {}</p>',
          '<p>{} <span class="{main}">{}</span> {}</p>', '<p>{} <em class="x">{}</em></p>', '<div class="{name}-{main}"><p>{}</p></div>',
          '<p class="{main}">{}</p>', "<figure><figcaption>{}</figcaption></figure>"]
INSIDE = ['<span class="{name}">{}</span>', '<small class="{name}">{}</small>']


def training_pages(n: int = TRAINING_PAGES, seed: int = 7) -> Iterator[tuple[str, str]]:
    """(html, main text) of invented pages; words of the article begin with m, others with s."""
    r = random.Random(seed)

    def fill(layout: str, mark: str) -> str:
        def words() -> str:
            return " ".join(mark + "x" * r.randint(1, 8) for _ in range(r.choice([1, 2, 4, 12, 40, 90])))

        def link(form: str) -> str:
            return form.replace("{}", " ".join(mark + "x" * r.randint(1, 7) for _ in range(r.choice([1, 1, 2, 4]))))

        parts = {
            "{links}": lambda: "".join(link('<li><a href="/">{}</a></li>') for _ in range(r.randint(2, 9))),
            "{row}": lambda: r.choice([" ", " | ", " · "]).join(link('<a href="/">{}</a>') for _ in range(r.randint(2, 7))),
            "{name}": lambda: r.choice(SIDE_FORMS).format(r.choice(SIDE_NAMES)) if mark == "s" else r.choice(SIDE_NAMES),
            "{main}": lambda: r.choice(MAIN_NAMES),
            "{}": words,
        }
        return re.sub(r"\{\w*\}", lambda m: parts[m[0]](), layout)

    for _ in range(n):
        bodies = [fill(r.choice(BODIES), "m") for _ in range(r.choice([1, 3, 8, 25]))]
        for _ in range(r.choice([0, 0, 1, 2])):
            bodies.insert(r.randint(0, len(bodies)), fill(r.choice(SIDES), "s"))
        if r.random() < 0.3:
            bodies.insert(0, "<p>" + fill("{} ", "m") + fill(r.choice(INSIDE), "s") + fill(" {}", "m") + "</p>")
        body = fill(r.choice(TITLES), "m") + "".join(bodies)
        sides = [fill(x, "s") for x in r.sample(SIDES, r.randint(1, 6))]
        place = fill(r.choice(ARTICLES).replace("{}", "\0"), "m").replace("\0", body)
        sides.insert(r.randint(0, len(sides)), place)
        wrap = r.choice(["{}", "{}", '<div class="page">{}</div>', "<div><div>{}</div></div>", '<div id="wrapper">{}</div>'])
        page = f"<!DOCTYPE html><html><head><title>s</title></head><body>{wrap.replace('{}', ''.join(sides))}</body></html>"
        yield page, " ".join(w for w in joined(parse(page)).split() if w[0] == "m")


def _nodes(tree: object) -> list[tuple]:
    """A fitted tree as (feature, threshold, left, right) and (None, prediction) rows, root first."""
    out: list[tuple] = []

    def add(node: object) -> int:
        at = len(out)
        out.append(())
        if node.getClass().getSimpleName() == "LeafNode":
            out[at] = (None, node.prediction())
        else:
            split = node.split()
            out[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()))
        return at

    add(tree._java_obj.rootNode())
    return out


@dataclass
class Model:
    leaning: dict[str, float]
    trees: list[tuple[float, list[tuple]]]


def _main_and_side(tree: list[Element]) -> list[tuple[int, int]]:
    """Characters of main text and of other text below each element of a training page."""
    out = [(0, 0)] * len(tree)
    for k in range(len(tree) - 1, -1, -1):
        words = " ".join(t for _, _, t in tree[k].texts).split()
        main = sum(len(w) for w in words if w[0] == "m") + out[k][0]
        side = sum(len(w) for w in words if w[0] == "s") + out[k][1]
        out[k] = main, side
        if k:
            up = tree[k].parent
            out[up] = out[up][0] + main, out[up][1] + side
    return out


def train(spark: SparkSession) -> Model:
    """Weighted trees that tell main text from the rest."""
    pages = [(tree, _main_and_side(tree)) for tree in (parse(page) for page, _ in training_pages())]
    counts: dict[str, list[int]] = {}
    for tree, sizes in pages:
        for e, (main, side) in zip(tree, sizes):
            for t in e.tokens if main + side else ():
                counts.setdefault(t, [1, 1])[main == 0] += 1
    leaning = {t: math.log(main / side) for t, (main, side) in counts.items()}
    rows = []
    for tree, sizes in pages:
        rows += [(float(main > 0), Vectors.dense(x)) for x, (main, side) in zip(features(tree, leaning), sizes) if main + side]
    data = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(data)
    return Model(leaning, [(w, _nodes(t)) for w, t in zip(model.treeWeights, model.trees)])


def score(trees: list[tuple[float, list[tuple]]], x: list[float]) -> float:
    total = 0.0
    for weight, nodes in trees:
        node = nodes[0]
        while node[0] is not None:
            node = nodes[node[2] if x[node[0]] <= node[1] else node[3]]
        total += weight * node[1]
    return total


def main_text(page: str | None, model: Model) -> str:
    tree = parse(page)
    return joined(tree, decode(tree, [score(model.trees, x) for x in features(tree, model.leaning)]))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    spark = pages.sparkSession
    ship_package(spark)
    model = train(spark)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            text = [main_text(page, model) for page in rows["html"]]
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": text, "n_chars": [len(t) for t in text]})

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInPandas(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, root, "pages"))
