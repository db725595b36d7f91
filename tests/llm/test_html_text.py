"""Main text of invented pages that training did not see."""

from collections import Counter

from hirelens.llm import html_text
from tests.llm import page_layouts

PAGES = [
    ("<body><nav><a href='/'>Home</a></nav><article><h1>A  title</h1><p>First &amp; <b>bold</b> part<p>Second\npart</article>"
     "<footer>Foot</footer><script>var t='</p>'</script></body>", "A title First & bold part Second part"),
    ("<div class='sidebar'><p>Side words</p></div><main><h1>Title</h1><p>Body of the page that is long enough to read.</p>"
     "<div class='ad'>Buy now</div><p>End</p></main><div id='comments'><p>I disagree with all of it</p></div>",
     "Title Body of the page that is long enough to read. End"),
    (None, ""), ("", ""), ("<", ""),
]


def test_held_out_pages(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [(i, "u", h, "x") for i, (h, _) in enumerate(PAGES)]
    unseen = list(html_text.training_pages(150, seed=99))
    rows += [(1000 + i, None, h, "x") for i, (h, _) in enumerate(unseen)]
    rows += [(2000 + i, None, h, "x") for i, (h, _) in enumerate(page_layouts.PAGES)]
    got = {r.page_id: r for r in html_text.extract(spark.createDataFrame(rows, schema).repartition(3)).collect()}
    assert [got[i].text for i in range(4)] == [t for _, t in PAGES[:4]]
    assert all(r.n_chars == len(r.text) for r in got.values())
    right = sum(got[2000 + i].text == t for i, (_, t) in enumerate(page_layouts.PAGES))
    assert right / len(page_layouts.PAGES) >= 0.9
    words = [(Counter(got[1000 + i].text.split()), Counter(t.split())) for i, (_, t) in enumerate(unseen)]
    assert sum((a & b).total() for a, b in words) / sum((a | b).total() for a, b in words) >= 0.97


def test_choices_never_contradict():
    tree = html_text.parse(PAGES[1][0])
    kept = html_text.decode(tree, [(-1) ** k * 0.5 for k in range(len(tree))])
    assert all(kept[tree[k].parent] for k in range(1, len(tree)) if kept[k])


def test_unseen_elements_end_where_they_should():
    def text(page):
        return html_text.joined(html_text.parse(page))

    for unseen in (
        "<svg viewBox='0 0 1 1'/>", '<svg aria-label="a > b" />', "<svg><title/><path d='M0'/><svg>x</svg> y</svg>", "<button>x</button>",
        "<script>'<p>'</script >", "<template><button>x</template>", "<SELECT><option>x</SELECT>", "<button>", "<style a='>x</style>",
    ):
        assert text(f"<p>One {unseen}two</p><p>three</p>") == "One two three", unseen
    assert text("<p>One <button-group>two</button-group> <title-bar>three</title-bar></p><p>four") == "One two three four"
    assert text("<p>One</p><script>two <p>three</p>") == "One"
