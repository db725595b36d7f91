"""Job cards in one listing page's HTML.

A card is each ``h3`` whose class attribute holds the token ``imt-3``, in
document order. Its scope is the ``h3``'s parent element. From the scope:
company is the first ``a`` with class token ``text-rich-grey``, salary the
first ``div`` with class token ``salary``, skills every ``a`` with class token
``itag`` (texts joined by ``", "``). Text is the concatenated text of an
element and its descendants, entities decoded, stripped of Unicode
whitespace; an absent element gives ``N/A``, a present empty one ``""``.

Text inside ``script`` and ``style`` is not markup (the parser reads it as raw
text) and is not part of any element's text; comments are dropped. End tags
close the nearest open element of that name, stray end tags are ignored, and
void elements never hold children.

The lenient builder adds the main recovery rules browsers apply to malformed
pages: block-level start tags close an open paragraph, a heading cannot hold
another heading, list items, definition terms, options, table rows and cells
and links close an open sibling of their kind, and end tags only close
elements within scope.
"""

from __future__ import annotations

from html.parser import HTMLParser

MISSING = "N/A"
TITLE_TAG, TITLE_CLASS = "h3", "imt-3"
COMPANY_TAG, COMPANY_CLASS = "a", "text-rich-grey"
SALARY_TAG, SALARY_CLASS = "div", "salary"
SKILL_TAG, SKILL_CLASS = "a", "itag"
RAW_TEXT = frozenset({"script", "style"})
VOID = frozenset(
    {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
)


class Node:
    __slots__ = ("tag", "classes", "children", "parent")

    def __init__(self, tag: str, classes: frozenset, parent: Node | None):
        self.tag = tag
        self.classes = classes
        self.children: list = []
        self.parent = parent

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            elif n.tag not in RAW_TEXT:
                stack.extend(reversed(n.children))
        return "".join(out)

    def descendants(self):
        stack = list(reversed(self.children))
        while stack:
            n = stack.pop()
            if isinstance(n, Node):
                yield n
                stack.extend(reversed(n.children))

    def find_all(self, tag: str, cls: str):
        return [n for n in self.descendants() if n.tag == tag and cls in n.classes]

    def find(self, tag: str, cls: str):
        for n in self.descendants():
            if n.tag == tag and cls in n.classes:
                return n
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", frozenset(), None)
        self.open: list[Node] = [self.root]

    def _node(self, tag: str, attrs) -> Node:
        classes = frozenset()
        for k, v in attrs:
            if k == "class" and v:
                classes = frozenset(v.split())
                break
        node = Node(tag, classes, self.open[-1])
        self.open[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._node(tag, attrs)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self._node(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


# Recovery rules for malformed markup, after the HTML "in body" insertion mode:
# block-level start tags that close an open paragraph,
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer header "
    "hgroup main menu nav ol p pre listing form hr search section summary table ul h1 h2 h3 h4 h5 h6 li dd dt".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# elements that bound the scope in which an open element is searched for,
SCOPE_LIMITS = frozenset("applet caption html table td th marquee object template".split())
# and elements whose start closes an open one of the same family.
SIBLING_FAMILIES = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "option": ("option",),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "a": ("a",),
}
FAMILY_LIMITS = {"li": ("ul", "ol"), "dd": ("dl",), "dt": ("dl",), "option": ("select", "datalist"),
                 "tr": ("table", "tbody", "thead", "tfoot"), "td": ("tr", "table"), "th": ("tr", "table"), "a": ()}


class _BrowserTreeBuilder(_TreeBuilder):
    """Tree builder that recovers from malformed markup the way browsers do (main cases)."""

    def _in_scope(self, names, extra_limits=()) -> int | None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i].tag
            if tag in names:
                return i
            if tag in SCOPE_LIMITS or tag in extra_limits:
                return None
        return None

    def _pop_to(self, i: int) -> None:
        del self.open[i:]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            i = self._in_scope({"p"}, ("button",))
            if i is not None:
                self._pop_to(i)
        if tag in HEADINGS and self.open[-1].tag in HEADINGS:
            self.open.pop()
        family = SIBLING_FAMILIES.get(tag)
        if family:
            i = self._in_scope(set(family), FAMILY_LIMITS[tag])
            if i is not None:
                self._pop_to(i)
        super().handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self._node("br", [])
            return
        if tag in HEADINGS:
            i = self._in_scope(HEADINGS)
            if i is not None:
                self._pop_to(i)
            return
        i = self._in_scope({tag})
        if i is not None:
            self._pop_to(i)


def parse(html: str, lenient: bool = False) -> Node:
    b = _BrowserTreeBuilder() if lenient else _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def _text_or_missing(node: Node | None) -> str:
    return MISSING if node is None else node.text().strip()


def extract(html: str, lenient: bool = False) -> list[tuple[str, str, str, str]]:
    """(job_title, company, salary, skills) per card, in document order.

    A card whose fields cannot be read is skipped; the others are kept.
    ``lenient`` builds the tree with browser-style recovery (implied end tags,
    headings that cannot nest, scoped end tags) for malformed markup.
    """
    root = parse(html, lenient)
    cards = []
    for h3 in root.find_all(TITLE_TAG, TITLE_CLASS):
        try:
            scope = h3.parent
            skills = [s.text().strip() for s in scope.find_all(SKILL_TAG, SKILL_CLASS)]
            cards.append(
                (
                    h3.text().strip(),
                    _text_or_missing(scope.find(COMPANY_TAG, COMPANY_CLASS)),
                    _text_or_missing(scope.find(SALARY_TAG, SALARY_CLASS)),
                    ", ".join(skills) if skills else MISSING,
                )
            )
        except Exception:
            continue
    return cards
