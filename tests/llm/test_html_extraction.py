"""The pages here are made up for the tests."""

import html
import re

import numpy as np
import pytest

from logmill.llm.html_extraction import (
    cluster_threshold,
    extract_page_text,
    gaussian_smooth,
)
from logmill.llm.queries import extract_articles
from tests.builders import make_df
from tests.comparison import to_multiset
from tests.llm.corpora import write_dataset, make_random_text, read_stored_rows

BLOCKS = [
    "A title",
    make_random_text(1, 70),
    "Short.",
    make_random_text(2, 45),
    "The end.",
]
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE = f"<h1>{BLOCKS[0]}</h1>{BODY}"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
COOKIE_NOTICE = (
    "We use cookies to make this site work, and you agree to that by reading on."
)
COMMENTS = "".join(
    f"<div><b>reader {n}</b><p>{make_random_text(n, 60)}</p></div>"
    for n in range(10, 16)
)

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article><header><h1>{BLOCKS[0]}</h1></header>{BODY}<aside>{make_random_text(3, 50)}</aside>
        <footer>Tags</footer></article><section id="comments"><article>{COMMENTS}</article>
        </section></main><footer>{COOKIE_NOTICE}</footer>""",
    "class names": f"""<div class="cookieBanner">{COOKIE_NOTICE}</div><div class="page has-sidebar">
        <div class="post">{ARTICLE}<div class="ad-slot">{COOKIE_NOTICE}</div></div>
        <div id="sidebar"><p>{make_random_text(3, 80)}</p></div></div>""",
    "no hints": f"""<div class="a"><ul>{LINKS}</ul></div><div class="b">{COOKIE_NOTICE}</div>
        <div class="c">{ARTICLE}</div><div class="d">{COMMENTS}</div><div class="e">(c)</div>""",
    "bare divs": f"""<div><ul>{LINKS}</ul></div>
        <div>{"".join(f"<div>{block}</div>" for block in BLOCKS)}</div><div>{COOKIE_NOTICE}</div>""",
    "table": f"""<table><tr><td colspan=2>Site<tr><td><ul>{LINKS}</ul>
        <td>{"<br><br>".join(BLOCKS)}<tr><td>{COOKIE_NOTICE}</table>""",
    "flat": f"<ul>{LINKS}</ul>{ARTICLE}<div><a href='/'>Home</a> <i>(c)</i> <b>Site</b></div>",
    "one wrapper": f"""<div><div>{COOKIE_NOTICE}</div><p>Sign in</p>{ARTICLE}<div>{COMMENTS}</div>
        <div><p>(c) Site</p></div></div>""",
    "no main heading": f"""<div><h2>{BLOCKS[0]}</h2>{BODY}</div><div>{COMMENTS}</div>""",
    "title outside": f"""<h1>{BLOCKS[0]}</h1><div>By us</div><div>{BODY}</div><p>{COOKIE_NOTICE}</p>""",
    "form around all": f"<form><ul>{LINKS}</ul><div>{ARTICLE}</div><button>Go</button></form>",
    "sections": f"""<div><h1>{BLOCKS[0]}</h1><section><p>{BLOCKS[1]}<p>{BLOCKS[2]}</section>
        <section><p>{BLOCKS[3]}<p>{BLOCKS[4]}</section></div><div>{COOKIE_NOTICE}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert extract_page_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize("lead_size", [1, 2])
@pytest.mark.parametrize(
    "layout",
    [
        "{title}<div class=lead>{lead}</div><div class=body>{body}</div>",
        "{title}<div>{lead}</div><div>{body}</div>",
        "<main>{title}<div class=lead>{lead}</div><div><div class=body>{body}</div></div></main>",
        "<div>{title}<div>{lead}</div></div><aside>{lead}</aside><section>{body}</section>",
    ],
)
def test_extracts_full_article_split_across_different_containers(layout, lead_size):
    texts = [*(make_random_text(n, 70) for n in range(5)), "The end."]
    paragraphs = [f"<p>{text}</p>" for text in texts]
    lead = "".join(paragraphs[:lead_size])
    body = "".join(paragraphs[lead_size:])
    article = layout.format(title="<h1>A title</h1>", lead=lead, body=body)
    page = f"<ul>{LINKS}</ul>{article}<div>{COMMENTS}</div><div>{COOKIE_NOTICE}</div>"
    assert extract_page_text(page).split("\n\n") == ["A title", *texts]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp; simple", "plain & simple"),
        ("<p> a\n\t<b>b</b>c&nbsp; &#x1F600;&eacute;<br>d </p>", "a bc 😀é d"),
        (
            "<p>a<script>x = '</p>'</script><!-- b --><span hidden>c</span><style>d</style>",
            "a",
        ),
        ("</div><p>see <a href='/x'>this</a> page<![odd[ x ]]></b>", "see this page"),
        ("<nav>menu</nav><article></article><footer>legal</footer>", ""),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep nesting"),
        pytest.param(
            f"&#{'9' * 5_000};&#{'0' * 5_000}65;", "\ufffdA", id="huge references"
        ),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_page_text(page) == text


def test_smoothing_preserves_constant_signal_and_threshold_separates_clusters():
    assert gaussian_smooth(np.full(2, 7.0), sigma=1) == pytest.approx([7, 7])
    assert gaussian_smooth(np.array([9.0, 9, 0, 9, 9]), sigma=1)[2] > 5
    assert cluster_threshold(np.array([1.0, 2, 1, 20, 24])) == 11


def test_extracts_article_paragraphs_from_dataset_pages(spark, datasets):
    def get_expected_text(page: str) -> str:
        paragraphs = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split(
            "<p>"
        )
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", "", paragraph)).split())
            for paragraph in paragraphs
        ]
        return "\n\n".join(filter(None, texts))

    pages = read_stored_rows(f"{datasets}/sf0.01", "pages", "page_id", "url", "html")
    assert to_multiset(extract_articles(spark, f"{datasets}/sf0.01")) == to_multiset(
        (page_id, url, get_expected_text(page), len(get_expected_text(page)))
        for page_id, url, page in pages
    )


def test_null_duplicate_and_very_long_pages_each_return_one_row(spark, tmp_path):
    long_text = "\n\n".join(make_random_text(n, 20) for n in range(8_000))
    long_page = long_text.replace("\n\n", "<p>")
    rows = [
        (None, None, None, "x"),
        *[(1, "u", "😀", "x")] * 2,
        (2, "v", long_page, "x"),
    ]
    pages_df = make_df(
        spark, rows, "page_id bigint, url string, html string, text string"
    )
    assert to_multiset(
        extract_articles(spark, write_dataset(tmp_path / "odd", pages=pages_df))
    ) == to_multiset(
        [
            (None, None, "", 0),
            *[(1, "u", "😀", 1)] * 2,
            (2, "v", long_text, len(long_text)),
        ]
    )
    assert extract_articles(
        spark, write_dataset(tmp_path / "none", pages=pages_df.limit(0))
    ).isEmpty()
