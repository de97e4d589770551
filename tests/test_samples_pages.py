"""Samples against brute-force Python versions, and page parsing on hand-made pages."""

import pytest

from retailrecon.operators.sampling import with_positions
from retailrecon.plans import pages, samples
from retailrecon.tables import read_table


def test_positions_match_a_sorted_list(spark):
    ids = spark.range(0, 5000, 3).withColumnRenamed("id", "k").repartition(7)
    got = {r.k: r.position for r in with_positions(ids, ["k"]).collect()}
    assert got == {k: i for i, k in enumerate(range(0, 5000, 3))}


def test_stride_and_whole_customers(spark, data_dir):
    lines = read_table(spark, data_dir, "order_lines")
    rows = lines.collect()
    paid = sorted({r.order_id for r in rows if r.stage == "paid"})
    expected = [(i, o) for i, o in enumerate(paid) if i % 10 == 0]
    got = sorted((r.position, r.order_id) for r in samples.sample_paid_orders(lines).collect())
    assert got == expected
    created = sorted({(r.customer_id, r.line_id, r.day, r.sale_amount) for r in rows if r.stage == "created"})
    window = created[1000:2000]
    customers = {c for c, *_ in window}
    expected_rows = sorted(r for r in created if r[0] in customers)
    got_rows = sorted(tuple(r) for r in samples.sample_whole_customers(lines).collect())
    assert got_rows == expected_rows


def test_sample_lines_is_repeatable_and_bounded(spark, data_dir):
    lines = read_table(spark, data_dir, "order_lines")
    a = sorted(tuple(r) for r in samples.sample_lines(lines, 5, 7).collect())
    b = sorted(tuple(r) for r in samples.sample_lines(lines.repartition(3), 5, 7).collect())
    assert a == b
    per_day = {}
    for d, line in a:
        per_day.setdefault(d, set()).add(line)
    created = {}
    for r in lines.filter("stage = 'created'").select("day", "line_id").distinct().collect():
        created.setdefault(r.day, set()).add(r.line_id)
    for d, ids in created.items():
        assert per_day.get(d, set()) <= ids and len(per_day.get(d, ())) == min(5, len(ids))
    c = sorted(tuple(r) for r in samples.sample_lines(lines, 5, 8).collect())
    assert c != a


# Made-up pages with the usual breakage: a closing tag inside a script, unclosed
# tags, entities and a nav link relative to the page's folder.
PAGE = ('<html><head><script>var t="</p><article>";</script></head><body>'
        '<nav><a href="/a">A</a><a href="next/2.html">Next</a></nav><nav><a href="/z">Z</a></nav>'
        '<article><h1>Title&nbsp;here</h1><p>One\n\n  two<p>three</article><article>Second</article>')


@pytest.mark.parametrize("url,html,body,link", [
    ("http://h.example/x/y/page.html?q=1", PAGE, "TitlehereOne twothree", "http://h.example/x/y/next/2.html"),
    ("http://h.example/p", "<body><p>No article<nav></nav>", None, None),
    ("http://h.example/p", "<article>open <b>to the end", "open to the end", None),
    ("http://h.example/p", None, None, None),
])
def test_parse_page_cases(url, html, body, link):
    assert pages.parse_page(url, html) == (body, link)


def test_extract_page_content_runs_on_pages(spark, data_dir):
    out = pages.extract_page_content(read_table(spark, data_dir, "pages"))
    rows = out.collect()
    assert len(rows) == read_table(spark, data_dir, "pages").count()
    assert all(r.body_text is None or "\xa0" not in r.body_text for r in rows)
    assert sum(r.next_link is not None for r in rows) > 0


@pytest.mark.parametrize("html, body, link", [
    ("<span><article>one</span> two</article> three", "one two", None),
    ("<b><article>one</b> two</article> three", "one two", None),
    ("<p><article>one</p> two</article> three", "one two", None),
    ("<article><p>one<div>two</p> three</div></article> four", "onetwo three", None),
    ("<article><table><tr><td>one</article> two</table></article> three", "one two", None),
    ("<i><nav><a href='x'>1</a></i><a href='y'>2</a></nav><a href='z'>3</a>", None, "http://a/b/y"),
    ("<nav><ul><li><a href='x'>1</a></span></b><li><a href='y'>2</ul></nav><a href='z'>3</a>", None, "http://a/b/y"),
    ("<article>one</section> two</div></article> three", "one two", None),
])
def test_stray_end_tags_leave_blocks_open(html, body, link):
    # Made-up broken markup and what a browser shows.
    assert pages.parse_page("http://a/b/c.html", html) == (body, link)
