"""Cards of boards whose markup is learned, on the stored pages and on a made-up board."""

import re
from collections import Counter

from pyspark.sql import functions as F

from hirelens.functions.cards import parse
from hirelens.operators import discover
from hirelens.plans import boards
from hirelens.sources import tables
from hirelens.sources.warehouse import VersionedTable
from tests.compare import data_dir

# Invented postings of an invented board; the expected cards were written by hand.
PAGE = """<html><body><div class="top"><a class="nav">Jobs</a><a class="nav">About</a></div><ol class="hits">
<li class="hit"><h2 class="t"><b>Data</b> Engineer</h2><span class="org">Aurum &amp; Co</span><em class="pay">$2,000 - 3,000</em>
<i class="tag">Spark</i><i class="tag">Python</i><i class="tag">SQL</i></li>
<li class="hit"><h2 class="t">Tester<span class="org">Bolt</span><em class="pay">900 USD</em><i class="tag">Java</i><i class="tag">SQL</i>
<!-- <h2 class="t">Hidden</h2> --><script>"<h2 class='t'>Hidden</h2>"</script>
<li class="hit"><h2 class="t">Designer</h2><em class="pay">1,500 USD</em><i class="tag">Figma</i><i class="tag">CSS</i></li>
<li class="hit"><h2 class="t">Team Lead</h2><span class="org">Delta</span></li>
<li class="hit"><h2 class="t">Java Developer</h2><span class="org">Epsilon</span><em class="pay">Negotiable</em><i class="tag">Java</i><i class="tag">SQL</i></li>
</ol></body></html>"""
CARDS = [
    ("Data Engineer", "Aurum & Co", "$2,000 - 3,000", "Spark, Python, SQL"),
    None,  # a heading that was never closed; its text depends on how far it reaches
    ("Designer", "N/A", "1,500 USD", "Figma, CSS"),
    ("Team Lead", "Delta", "N/A", "N/A"),
    ("Java Developer", "Epsilon", "Negotiable", "Java, SQL"),
]


def cards(df):
    return {(r.page_id, r.card_pos): (r.job_title, r.company, r.salary, r.skills) for r in df.collect()}


def test_a_made_up_board(spark):
    pages = spark.createDataFrame([(1, "https://jobs.example/a", PAGE), (2, None, None), (3, "x", "")], "page_id long, url string, html string")
    patterns = discover.learn_patterns(pages)
    assert patterns.collect() == [("*", "h2.t", "span.org", "em.pay", "i.tag")]
    got = cards(discover.apply_patterns(pages, patterns))
    assert len(got) == len(CARDS) and all(got[1, k] == want for k, want in enumerate(CARDS) if want)
    assert got[1, 1][1:] == ("Bolt", "900 USD", "Java, SQL")


def expected(pages):
    """Cards by the class names of the stored pages."""
    out = []
    for page_id, html in pages.where("html IS NOT NULL").select("page_id", "html").collect():
        found = []
        for n in parse(html, lenient=True).descendants():
            if n.tag == "h3" and "imt-3" in n.classes:
                found.append([n.text().strip(), [], [], []])
            for k, (tag, name) in enumerate((("a", "text-rich-grey"), ("div", "salary"), ("a", "itag")), 1):
                if found and n.tag == tag and name in n.classes:
                    found[-1][k].append(n.text().strip())
        out += [(page_id, t, (c or ["N/A"])[0], (s or ["N/A"])[0], ", ".join(k) or "N/A" if k else "N/A") for t, c, s, k in found]
    return Counter(out)


def test_partner_pages_and_renamed_classes(spark, folder):
    root = data_dir("sf0.01")
    want = expected(tables.loose_pages(spark, root))
    found = boards.discover_cards(spark, root)
    got = Counter((r.page_id, r.job_title, r.company, r.salary, r.skills) for r in found.collect())
    assert (want & got).total() >= 0.95 * max(want.total(), got.total())

    html = F.col("html")
    for k, name in enumerate(("imt-3", "text-rich-grey", "salary", "itag")):
        html = F.regexp_replace(html, rf"\b{name}\b", f"x{k}")
    tables.loose_pages(spark, root).withColumn("html", html).write.parquet(f"{folder}/loose_pages.parquet")
    assert cards(boards.discover_cards(spark, folder)).keys() == cards(found).keys()


def test_what_was_learned_is_kept(spark, folder):
    page = re.sub("</?ol.*?>", "", PAGE)
    spark.createDataFrame([(1, "https://jobs.example/a", page)], "page_id long, url string, html string").write.parquet(f"{folder}/one/loose_pages.parquet")
    assert len(cards(boards.discover_cards(spark, f"{folder}/one", f"{folder}/kept"))) == 5
    short = "<h2 class=t>Only one</h2><span class=org>Zeta</span>"  # too little to learn from
    spark.createDataFrame([(9, "https://jobs.example/b", short)], "page_id long, url string, html string").write.parquet(f"{folder}/two/loose_pages.parquet")
    assert cards(boards.discover_cards(spark, f"{folder}/two")) == {}
    assert cards(boards.discover_cards(spark, f"{folder}/two", f"{folder}/kept")) == {(9, 0): ("Only one", "Zeta", "N/A", "N/A")}
    assert VersionedTable(spark, f"{folder}/kept/{boards.PATTERNS}").read().count() == 1
