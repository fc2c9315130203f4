import html
import re

import pytest

from tests.llm import corpus
from tests.llm.corpus import collect_rows
from wardflow.llm.main_text import extract_page_text, extract_main_text
from wardflow.llm.queries import extract_page_texts

FIRST = " ".join(
    ["The ward was full by noon, and the last of the patients had to wait in the hall."]
    * 3
)
SECOND_PARAGRAPH = " ".join(
    ["It is not the first time that this has happened in the winter, as we were told."]
    * 3
)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
KEYWORDS = " ".join(
    ["hospital waiting times emergency beds winter pressure statistics"] * 3
)

PAGES = {
    "a short block between good ones stays": (
        f"<p>{FIRST}<p>Not so.<p>{SECOND_PARAGRAPH}",
        [FIRST, "Not so.", SECOND_PARAGRAPH],
    ),
    "a short block between bad ones goes": (
        f"{MENU}<p>Log in</p>{MENU}<p>{FIRST}",
        [FIRST],
    ),
    "text without stop words goes": (
        f"<div>{KEYWORDS}</div><div>{FIRST}</div>",
        [FIRST],
    ),
    "text that is mostly links goes": (
        f"<p><a href=x>{FIRST}</a> more<p>{SECOND_PARAGRAPH} <a>See</a>",
        [f"{SECOND_PARAGRAPH} See"],
    ),
    "a heading joins the text that it heads": (
        f"<div>{MENU}<h2>Beds</h2></div><p>{FIRST}",
        ["Beds", FIRST],
    ),
    "a short block joins the nearer of two unlike neighbours": (
        f"<div><p>{FIRST}</p><p>The end.</p></div><div><p>Follow us</p>{MENU}</div>",
        [FIRST, "The end."],
    ),
    "unmarked notices and footers lie outside the text's container": (
        f"<div>{SECOND_PARAGRAPH[:80]}</div><div><p>Beds<p>{FIRST}<ul><li>One<li>Two</ul></div><div>All rights reserved</div>",
        ["Beds", FIRST, "One", "Two"],
    ),
    "a class names the article": (
        f"<div>{SECOND_PARAGRAPH}</div><h1 class=post-title>Beds</h1><div class=post-body><p>{FIRST}<p>{KEYWORDS}</div>",
        ["Beds", FIRST, KEYWORDS],
    ),
    "furniture goes even if it reads like prose": (
        f"""<header><h1>Site</h1></header><div class="cookieNotice">{SECOND_PARAGRAPH}</div><div role=complementary>{SECOND_PARAGRAPH}</div>
        <p>{FIRST}</p><form><p>{SECOND_PARAGRAPH}</p></form><section id="user_comments"><p>{SECOND_PARAGRAPH * 5}</section><footer>x""",
        [FIRST],
    ),
    "an article keeps its odd blocks but not its adverts or replies": (
        f"""<p>{SECOND_PARAGRAPH}</p><article><header><h1>Beds</h1></header><p>{KEYWORDS}<div class=ad>Buy</div><p>Yes.</p>
        <article>{SECOND_PARAGRAPH}</article></article>""",
        ["Beds", KEYWORDS, "Yes."],
    ),
    "comments that only a heading announces go": (
        f"<div><p>{FIRST}</div><div><h3>2 Comments</h3><div><h4>Sam</h4><p>{SECOND_PARAGRAPH}</div><div><p>{SECOND_PARAGRAPH}</div></div>",
        [FIRST],
    ),
    "the text goes on after such comments": (
        f"<p>{FIRST}<h2>Comments (1)</h2><p>{FIRST}<h2>Beds</h2><div><h2>Kommentare</h2>{FIRST}</div><p>{SECOND_PARAGRAPH}",
        [FIRST, "Beds", SECOND_PARAGRAPH],
    ),
    "a declared article may have a section on comments": (
        f"<article><p>{FIRST}<h2>Comments</h2><p>{SECOND_PARAGRAPH}</article>",
        [FIRST, "Comments", SECOND_PARAGRAPH],
    ),
    "a named title is not the whole article": (
        f"<h1 class=post-title>Beds</h1><p>{FIRST}",
        ["Beds", FIRST],
    ),
    "a teaser is not taken for the article": (
        f"<article><a>Next</a></article><div>{FIRST}</div>",
        [FIRST],
    ),
    "a wrapper is not furniture": (
        f"<form class=with-sidebar><h1>Beds</h1><p>{FIRST}</p></form>",
        ["Beds", FIRST],
    ),
    "an unlisted language needs no stop words": (
        f"{MENU}<p>{'kórház ágy ' * 30}.",
        ["kórház ágy " * 30 + "."],
    ),
    "references, breaks and white space": (
        "<main><p> a&amp;lt;b\n\t&#233;<b>x</b>y<br>z&nbsp;1 < 2<br> <br>next</main>",
        ["a&lt;b éxy z 1 < 2", "next"],
    ),
    "what is never shown goes": (
        """<title>t</title><main><script>s="</p>"</script><style>p{}</style><!-- <p>c --><![odd[ d ]]>
        <p hidden>h</p><p style="display: none">n</p></i></div>shown<button>b</button>""",
        ["shown"],
    ),
    "any depth and length": ("<div>" * 20_000 + f"<p>{FIRST}" * 3000, [FIRST] * 3000),
    "nothing": (MENU, []),
}


@pytest.mark.parametrize("page, blocks", PAGES.values(), ids=list(PAGES))
def test_extracts_expected_blocks(page, blocks):
    assert extract_page_text(page) == "\n\n".join(blocks)


def test_extracts_articles_from_sample_pages(spark, small_data):
    expected = []
    for page in corpus.read_table_rows(small_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<br?>", " ", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(block) for block in blocks if block)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(extract_page_texts(spark, small_data).collect()) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    pages = corpus.with_conflicting_columns(
        corpus.make_documents_df(spark, [None, "", "<", f"<p>{FIRST}", f"<p>{FIRST}"])
    )
    rows = collect_rows(pages.withColumn("main", extract_main_text("text")))
    assert [row["main"] for row in rows] == ["", "", "", FIRST, FIRST]
    corpus.assert_conflicting_columns_preserved(rows)
    assert (
        collect_rows(
            corpus.make_documents_df(spark, []).select(extract_main_text("text"))
        )
        == []
    )
