"""Card extraction from listing HTML and the usable-page rule."""

from hirelens.functions.cards import extract
from hirelens.operators import extract as ex

# Made-up listing markup for the test.
CARDS = """<div class="card">
  <h3 class="imt-3 wide"> Senior <b>Data</b> Engineer </h3>
  <a class="text-rich-grey">R&amp;D Co</a><br>
  <div class="salary">1,000 - 2,000 USD</div>
  <a class="itag"> Spark </a><a class="itag">SQL</a>
</div>
<div class="card"><h3 class="imt-3">QA Engineer</h3></div>
<div class="card"><h3>Not a job</h3></div>"""


def test_fixture_cards():
    assert extract(CARDS) == [
        ("Senior Data Engineer", "R&D Co", "1,000 - 2,000 USD", "Spark, SQL"),
        ("QA Engineer", "N/A", "N/A", "N/A"),
    ]


def test_script_comment_and_empty_tags():
    html = """<html><head><script>var s = "<h3 class=\\"imt-3\\">fake</h3>";</script>
    <style>.imt-3 { color: red }</style></head><body>
    <!-- <h3 class="imt-3">old</h3> -->
    <div><h3 class="x imt-3">A<span> &lt;B&gt;</span></h3><div class="salary"></div>
    <a class="itag"></a><a class="itag">Go</a><a class="text-rich-grey other">&nbsp;Co&nbsp;</a></div>
    <div><h3 class="imt-30">not a card</h3></div>
    </body></html>"""
    assert extract(html) == [("A <B>", "Co", "", ", Go")]


def test_stray_end_tags_and_void_elements():
    html = "<div><h3 class='imt-3'>T</h3></span><img src=x><br/><a class='itag'>X</a></div>"
    assert extract(html) == [("T", "N/A", "N/A", "X")]


def test_usable_pages(spark):
    def page(n):
        return f"<div><h3 class=\"imt-3\">Job {n}</h3></div>"
    rows = [
        (1, "crawl_20260101_000000", 1, 200, page(1)),
        (2, "crawl_20260101_000000", 2, None, None),
        (3, "crawl_20260101_000000", 3, 200, page(3)),
        (4, "crawl_20260101_000000", 4, 200, "<html>blocked</html>"),
        (5, "crawl_20260101_000000", 5, 200, page(5)),
        (6, "crawl_20260101_000000", 6, 503, page(6)),
        (7, "crawl_20260102_000000", 1, 200, page(7)),
    ]
    pages = spark.createDataFrame(rows, "page_id long, crawl_id string, page_no int, http_status int, html string")
    got = sorted(tuple(r) for r in ex.usable_pages(pages).collect())
    assert got == [(1, "crawl_20260101_000000", 1, 1), (3, "crawl_20260101_000000", 3, 1), (7, "crawl_20260102_000000", 1, 1)]
    health = {r.crawl_id: tuple(r)[1:] for r in ex.crawl_health(pages).collect()}
    assert health["crawl_20260101_000000"] == (6, 2, 4, 2, 2, 2)
    assert health["crawl_20260102_000000"] == (1, 0, None, 1, 1, 1)


def test_pages_without_cards_give_no_rows(spark):
    pages = spark.createDataFrame([(1, "<p><b>unclosed"), (2, None), (3, "<script><h3 class='imt-3'>")], "page_id long, html string")
    assert ex.extract_cards(pages).count() == 0


def test_lenient_parse_recovers_like_a_browser():
    # Made-up malformed markup for the test.
    html = (
        "<div class=card><p>intro<h3 class=imt-3>Data <b>Engineer</h3>"
        "<a class=text-rich-grey>Co<a class=itag>Go</a><div class=salary>1 - 2 USD</div>"
        "<ul><li><a class=itag>SQL<li>x</ul></div>"
        "<div><h3 class=imt-3>First<h3 class=imt-3>Second</h3></div>"
    )
    strict = extract(html)
    lenient = extract(html, lenient=True)
    assert lenient[0] == ("Data Engineer", "Co", "1 - 2 USD", "Go, SQL")
    assert [c[0] for c in lenient[1:]] == ["First", "Second"]
    assert strict != lenient


def test_lenient_matches_strict_on_well_formed_pages(spark):
    import duckdb

    from tests.compare import data_dir

    path = f"{data_dir('sf0.01')}/listing_pages.parquet"
    pages = [r[0] for r in duckdb.connect().execute(f"SELECT html FROM '{path}' WHERE html IS NOT NULL").fetchall()]
    assert all(extract(h) == extract(h, lenient=True) for h in pages)
