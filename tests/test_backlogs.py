"""Many small files and pages at once: few micro-batches, and parsers that hand on their rows in parts."""

import pyarrow as pa

from hirelens.operators.extract import _parse_pages


def test_cards_are_handed_on_in_parts():
    n, cards = 1000, 10
    html = "<div><h3 class='imt-3'>Data Engineer</h3></div>" * cards
    pages = pa.RecordBatch.from_pydict(
        {"page_id": list(range(n)), "crawl_id": ["c"] * n, "page_no": [1] * n, "failed": [False] * n, "html": [html] * n}
    )
    parts = [part.num_rows for part in _parse_pages(iter([pages]))]
    assert sum(parts) == n * cards
    assert max(parts) < n * cards / 2
