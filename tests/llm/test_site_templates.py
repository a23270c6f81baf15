"""Tests for main-text extraction. All pages and sites are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import LONG_TEXT, generate_text
from tests.support.compare import assert_same_rows
from tillhouse.llm.html_outline import Outline
from tillhouse.llm.site_templates import extract_main_text

ARTICLE_TEXT = generate_text("story")
MARKUP_CASES = [
    ("<p>a &amp; b&#233;&nbsp;\n c<br>d<p>e<b>f</b>g", "a & bé c d efg"),
    (
        "<title>t</title><style>p{}</style><script>'</p>'</script><!-- c --><p>&lt;p&gt;",
        "<p>",
    ),
    ("just text", "just text"),
    ("<p>a</p><![wrong[ b ]]><p>c", "a c"),
    (
        "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
        "T a b c d e",
    ),
    (
        "<article><b><p>a</b>b</p>c<p hidden>x<p style='display: none'>y</p></article>",
        "ab c",
    ),
    ("<header><h1>Site</h1></header><nav>menu</nav><footer>small print</footer>", ""),
    ("<div>" * 5000 + "deep", "deep"),
    (
        "<header><h1>Site</h1></header><div class='cookie-notice'>We bake.</div><main><article>"
        f"<header><h1>Title</h1></header><p>{ARTICLE_TEXT}</p><div class='adSlot'>Buy</div><p>End.</p>"
        "<form>Name <input><button>Send</button></form><footer>Tags</footer></article>"
        f"<section id='comments'><article><p>{generate_text(1, 300)}</p></article></section></main>"
        "<aside><article>Teaser</article></aside>",
        f"Title {ARTICLE_TEXT} End.",
    ),
    (
        f"<form><div class='with-sidebar'><div><h1>Title</h1><p>{ARTICLE_TEXT}</p></div>"
        "<div class='sidebar'><p>Other</p></div></div></form>",
        f"Title {ARTICLE_TEXT}",
    ),
    (
        f"<div><a href=/>{generate_text(2, 200)}</a></div><div><h1>Title</h1>"
        f"<div class=part><p>{ARTICLE_TEXT}<p>More.</div><div class=part><p>Last.<p>Words.</div></div>",
        f"Title {ARTICLE_TEXT} More. Last. Words.",
    ),
    (
        f"<div><p>{generate_text(3, 30)}</div><h1>Title</h1><div><p>By me</div><div><p>{ARTICLE_TEXT}</div>"
        f"<div><ul><li>{generate_text(4, 100)}<li>{generate_text(5, 100)}</ul></div>",
        f"Title {ARTICLE_TEXT}",
    ),
    (
        f"<table><tr><td><a href=/>Home</a> | <a href=/>News</a><td>{ARTICLE_TEXT}<br>"
        "See <a href=/>it</a>.<td>Weather</table><p>Small print",
        f"{ARTICLE_TEXT} See it.",
    ),
    (
        f"<div><div>{ARTICLE_TEXT}</div><div>End.</div><ul><li><a href=/>Next</a></ul></div>",
        f"{ARTICLE_TEXT} End.",
    ),
    ("<h1>Only a title</h1>", "Only a title"),
    (
        f"<nav>{ARTICLE_TEXT}</nav><div class='post has-comments'><p>Short.</div>",
        "Short.",
    ),
]


def pages(spark, rows):
    return spark.createDataFrame(list(rows), "url string, html string, expected string")


def assert_extracted(df) -> None:
    assert_same_rows(
        extract_main_text(df).select("url", "text"), df.select("url", "expected")
    )


@pytest.mark.parametrize("html, text", MARKUP_CASES, ids=range(len(MARKUP_CASES)))
def test_extracts_main_text_from_single_page_markup(html, text):
    assert Outline(html).article((), ()) == text


def test_removes_recurring_boilerplate_per_host(spark, without_broadcasts):
    about = generate_text("about", 300)
    promo = "Read us every day."
    quote = generate_text("quote", 20)

    def build_page(page_id: int, *paragraphs: str) -> str:
        return (
            f"<div class='c{page_id}'><p>{about}</p><p>Thanks.</p></div>"
            f"<div><p>{generate_text(page_id)}</p><div>{promo}</div><p>{'</p><p>'.join(paragraphs)}</p></div>"
        )

    rows = [
        (f"https://Big.example:8/{i}", build_page(i), generate_text(i))
        for i in range(9)
    ]
    rows += [
        (f"//me@big.example?{i}", build_page(i, quote), f"{generate_text(i)} {quote}")
        for i in range(9, 13)
    ]
    template = "<article><p>{}</p><div>Only on some pages.</div></article>"
    rows += [
        (
            f"http://third.example/{i}",
            template.format(generate_text(i)),
            generate_text(i),
        )
        for i in range(3)
    ]
    rows += [
        (f"http://third.example/{i}", generate_text(i), generate_text(i))
        for i in range(3, 9)
    ]
    rows += [
        (
            "http://other.example/",
            f"<p>{about}</p><div>{promo}</div>",
            f"{about} {promo}",
        )
    ]
    assert_extracted(pages(spark, rows))


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    duplicates = [
        f"<div class=ad>{i}</div><article><p>{ARTICLE_TEXT}</p></article>"
        for i in range(8)
    ]
    assert_extracted(
        pages(
            spark,
            [
                (f"http://a.example/{i}", html, ARTICLE_TEXT)
                for i, html in enumerate(duplicates)
            ],
        )
    )


def test_keeps_republished_article_when_only_comments_are_new():
    article_html = f"<div><h1>Title</h1><p>{ARTICLE_TEXT}</p><p>End.</p></div>"
    outline = Outline(
        f"{article_html}<div><p>{generate_text(1)}</p><p>{generate_text(2)}</p></div>"
    )
    assert (
        outline.article(Outline(article_html).subtrees(), ())
        == f"Title {ARTICLE_TEXT} End."
    )


def test_outline_handles_fuzzed_markup():
    rng = Random(1)
    tags = "a b br div h1 li main nav p script span svg table td title tr article header".split()
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} class=ad>", "<{}/>")
    ]
    fragments += [
        "<",
        "<!--",
        "-->",
        "<![",
        "&#xD800;",
        "&",
        "<p hidden>",
        *["word "] * 30,
    ]
    for _ in range(3000):
        outline = Outline("".join(rng.choices(fragments, k=rng.randint(0, 25))))
        recurring = [digest for digest in outline.subtrees() if rng.random() < 0.3]
        text = outline.article(recurring, recurring[:1])
        assert text == " ".join(text.encode().decode().split())


def test_extracts_expected_text_for_edge_case_pages(spark):
    rows = [(None, f"<p>{i}</p><p>Shared.</p>", f"{i} Shared.") for i in range(5)]
    rows += [
        ("http://a.example", None, ""),
        ("", "", ""),
        (None, None, ""),
        ("::", "<p", ""),
    ]
    rows += [("http://a.example", f"<p>{LONG_TEXT}", LONG_TEXT.replace("\n", " "))] * 4
    conflicting_columns = {
        name: F.lit("mine") for name in ("host", "page", "recurring", "_found", "text")
    }
    df = pages(spark, rows).withColumns(conflicting_columns)
    assert_same_rows(extract_main_text(df), df.withColumn("text", F.col("expected")))
    assert extract_main_text(df.limit(0)).collect() == []
