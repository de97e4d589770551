"""Main text and next-page link of stored web pages.

Parsing HTML needs a real parser (scripts may hold ``</p>``, tags are left
open), which Spark has no built-in for, so pages are parsed in
``mapInPandas`` batches with the standard library's tolerant ``html.parser``;
Spark still splits, schedules and retries the work per partition.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ..tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACES = re.compile(r"\s+")


# Elements without content; a slash on any other element's tag means nothing.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


# Blocks: their start tag ends an open paragraph, and their end tag closes all inside them.
_BLOCKS = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset", "figcaption",
           "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "main", "menu", "nav", "ol", "p", "pre",
           "search", "section", "summary", "table", "ul"}
# Elements that end tags outside them cannot close.
_CLOSED_OFF = {"button", "caption", "html", "marquee", "object", "table", "td", "template", "th"}
_LIST_ITEMS = {"dd", "dt", "li"}
# Text styles: closed on their own when a block inside them is still open.
_STYLES = {"a", "b", "big", "code", "em", "font", "i", "nobr", "s", "small", "strike", "strong", "tt", "u"}


class _PageScanner(HTMLParser):
    """Collects the text of the first ``article`` and the links of the first ``nav``.

    Open elements are kept on a stack, as a browser does: the end tag of a block closes all
    elements inside it, that of any other element leaves open blocks alone, one
    without an open element is ignored, and what is never closed extends to the end of the document.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = []
        self.first = {}  # place on the stack of the first article and nav; None once closed
        self.text = []
        self.links = []

    def _inside(self, tag):
        return self.first.get(tag) is not None

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCKS or tag in _LIST_ITEMS or tag == "hr":
            self._close("p")
        if tag == "a" and self._inside("nav"):
            self.links.append(dict(attrs).get("href"))
        if tag in _VOID:
            return
        if tag in ("article", "nav"):
            self.first.setdefault(tag, len(self.open))
        self.open.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _close(self, tag):
        """Close the innermost open ``tag``, if an end tag here can reach it."""
        block = tag in _BLOCKS or tag in _CLOSED_OFF or tag in _LIST_ITEMS
        for at in range(len(self.open) - 1, -1, -1):
            inner = self.open[at]
            if inner == tag:
                break
            if inner in _CLOSED_OFF and tag not in ("html", "table"):
                return
            if not block and tag not in _STYLES and (inner in _BLOCKS or inner in _LIST_ITEMS):
                return
        else:
            return
        if tag in _STYLES and any(x in _BLOCKS or x in _LIST_ITEMS for x in self.open[at:]):
            del self.open[at]
            self.first = {k: v - 1 if v is not None and v > at else v for k, v in self.first.items()}
        else:
            del self.open[at:]
            self.first = {k: None if v is not None and v >= at else v for k, v in self.first.items()}

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        if self._inside("article"):
            self.text.append(data)

    def parse_marked_section(self, i, report=1):
        """``<![`` begins a comment that ends at the next ``>``."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def _resolve(url, href):
    """``href`` against the directory of ``url``; as written if either is malformed."""
    try:
        return urljoin(urljoin(url or "", "."), href)
    except ValueError:
        return href


def parse_page(url, html):
    """``(body_text, next_link)`` of one page."""
    if html is None:
        return None, None
    scanner = _PageScanner()
    scanner.feed(html)
    scanner.close()
    body = None
    if "article" in scanner.first:
        body = _SPACES.sub(" ", "".join(scanner.text).replace("\xa0", "")).strip()
    link = None
    if scanner.links and scanner.links[-1] is not None:
        link = _resolve(url, scanner.links[-1])
    return body, link


def _parse_batches(batches):
    for pdf in batches:
        parsed = [parse_page(u, h) for u, h in zip(pdf["url"], pdf["html"])]
        yield pd.DataFrame({"page_id": pdf["page_id"],
                            "body_text": [p[0] for p in parsed],
                            "next_link": [p[1] for p in parsed]})


def extract_page_content(pages: DataFrame) -> DataFrame:
    """Per page: text of the first ``article`` (non-breaking spaces removed, white space
    collapsed) and the last link of the first ``nav`` resolved against the directory of the page URL."""
    return pages.select("page_id", "url", "html").mapInPandas(
        _parse_batches, "page_id bigint, body_text string, next_link string")


def extract_page_content_job(spark, data_dir):
    return extract_page_content(read_table(spark, data_dir, "pages"))
