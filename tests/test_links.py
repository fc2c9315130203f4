"""Tests for link extraction and URL resolution, using synthetic pages and URLs."""

import random
from html.parser import HTMLParser

from pyspark.sql import functions as F

from tests.support import evaluate_column_function
from wardflow.functions.html_links import decode_entities, hrefs
from wardflow.functions.urls import resolve_url

_MARKUP_CASES = [
    '<a href="double">',
    "<A HREF='single'>",
    "<a href=bare/>",
    '<a\nclass="x"\thref = "spaced" >',
    '<a href="first" href="last">',
    '<a href="replaced" href>',
    '<a title="a > b" href="after-bracket">',
    "<a title='href=\"quoted\"'>",
    '<a data-href="data" hreflang="en">',
    '<a href="it\'s">',
    '<abbr href="abbr">',
    '<link href="link">',
    "<img alt='<a href=\"in-attribute\">'>",
    '<!-- <a href="comment"> -->',
    "<script>s = '<a href=\"script\">';</script>",
    '<STYLE media="all"><a href="style"></STYLE>',
    "<!DOCTYPE html>",
    "</a>",
    "1 < 2 ",
]

# Examples from RFC 3986, section 5.4, for the base URL http://a/b/c/d;p?q.
_RESOLVED_URLS = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "g?y#s": "http://a/b/c/g?y#s",
    "#s": "http://a/b/c/d;p?q#s",
    ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
}


def _parse_hrefs(page: str) -> list[str]:
    links = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            if tag == "a" and (href := dict(attributes).get("href")):
                links.append(href)

    AnchorParser().feed(page)
    return links


def test_extracted_links_match_html_parser(spark):
    rng = random.Random(1)
    pages = _MARKUP_CASES + [
        "".join(rng.choices(_MARKUP_CASES, k=12)) for _ in range(300)
    ]
    assert evaluate_column_function(spark, hrefs, pages) == list(
        map(_parse_hrefs, pages)
    )


def test_ignores_links_in_unterminated_markup(spark):
    pages = [
        f'<a href="kept">{prefix}<a href="lost"' for prefix in ("<!-- ", "<script>", "")
    ]
    assert evaluate_column_function(spark, hrefs, pages) == [["kept"]] * 3


def test_extracts_all_links_from_large_page(spark):
    page = f"<!--{'x' * 500_000}--><p {'a=b ' * 50_000}>" + '<a href="link">' * 20_000
    assert evaluate_column_function(spark, hrefs, [page]) == [["link"] * 20_000]


def test_entities_are_decoded_once(spark):
    cases = {
        "a&amp;b": "a&b",
        "&amp;amp;&lt;": "&amp;<",
        "caf&eacute;&#46;&#x63;sv": "café.csv",
        "&#x1F3E5;&#128;&#0;&#99999999999;": "\U0001f3e5€\ufffd\ufffd",
        "?a=1&copy=2&unknown;&": "?a=1&copy=2&unknown;&",
    }
    assert evaluate_column_function(spark, decode_entities, list(cases)) == list(
        cases.values()
    )


def test_url_resolution_follows_rfc_3986(spark):
    base_url = F.lit("http://a/b/c/d;p?q")
    assert evaluate_column_function(
        spark, lambda href: resolve_url(base_url, href), list(_RESOLVED_URLS)
    ) == list(_RESOLVED_URLS.values())


def test_relative_path_ignores_base_query_and_fragment(spark):
    base_urls = ["https://a", "https://a?x=/y/", "https://a/b?x=/y/#/z/"]
    assert (
        evaluate_column_function(
            spark, lambda base_url: resolve_url(base_url, F.lit("g")), base_urls
        )
        == ["https://a/g"] * 3
    )
