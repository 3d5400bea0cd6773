"""Test article extraction across layouts. All pages are synthetic, including the malformed ones."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from staymart.llm import queries
from staymart.llm.html_extraction import extract_main_text, extract_page_text
from staymart.sources.markup import TagCache
from tests.brute_force import read_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.samples import create_df

TEXT_BLOCKS = [
    "The headline",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 40),
]
HTML_PARTS = {
    "h1": f"<h1>{TEXT_BLOCKS[0]}</h1>",
    "first": "".join(f"<p>{block}</p>" for block in TEXT_BLOCKS[1:3]),
    "second": "".join(f"<p>{block}" for block in TEXT_BLOCKS[3:]),
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
    + "</ul>",
    "small": 'Made in 2026 by <a href="/us">us</a>',
    "notice": generate_text(4, 45),
    "talk": "".join(
        f"<div><a href='/u'>Reader</a><p>{generate_text(n, 80)}</p></div>"
        for n in range(9)
    ),
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{links}</nav></header><main><article>{h1}{first}"
    "<aside>{notice}</aside>{second}<footer>{small}</footer></article></main><div>{talk}</div>",
    "named": '<div id="topMenu">{links}</div><div class="cookie-bar">{notice}</div>'
    '<div class="post has-sidebar">{h1}{first}<div class="ad">{notice}</div>{second}</div>'
    "<div id=comments>{talk}",
    "nameless": "<div>{links}</div><div><div>{h1}{first}{second}</div><div>{links}{small}</div>"
    "</div><div>{small}</div>",
    "headline apart": "<div>{links}</div><div>{h1}<div>{first}{second}</div></div><p>{small}",
    "in two parts": "<div>{h1}{first}</div><div>{links}</div><div>{second}</div><div>{small}</div>",
    "sections": "<div>{h1}<section>{first}</section><section>{second}</section>"
    "{links}</div>{small}",
    "table": "<table><tr><td>{links}<td>{h1}{first}{second}<tr><td>{small}</table>",
    "framed": '<form><div class="sidebar-layout">{links}'
    "<div>{h1}{first}{second}</div></div></form>",
    "bare": "<title>T</title>{h1}{first}<div hidden>{notice}</div>{second}<button>More</button>",
    "unnamed comments": "<div><div>{h1}{first}{second}</div><div>{talk}</div></div>",
    "unnamed notice": "<div><p>{notice}</p><button>OK</button></div><div>{h1}{first}{second}</div>",
    "long sidebar": "<div class=a>{h1}{first}{second}</div><div class=b>"
    + "<p>{notice}" * 6,
    "misnamed": '<div class="comments-open">{h1}{first}{second}</div><div>{talk}</div>',
    "lead apart": "<div><div class=a>{h1}</div><div class=b>{first}{second}</div></div>{small}",
    "only a teaser": "<div>{h1}{first}{second}</div><article><p>{small}</article>",
    "many headlines": "<h1>Site</h1><article>{h1}{first}{second}</article><article><h1>Next</h1>"
    "<p>{notice}</article><aside><h1>More</h1>" + "<p>{notice}" * 9,
    "teasers": "<article><p>{small}</article><article><header>{h1}</header>{first}{second}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(
        LAYOUTS[layout].format(**HTML_PARTS), TagCache()
    ) == "\n\n".join(TEXT_BLOCKS)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a\n<b>b</b>c&nbsp; &lt;p&gt;&amp;amp;&#x1F334;",
            "a bc <p>&amp;\U0001f334",
        ),
        ("<p>a<br>b<br> <br>c<script>'</p>'</script><!-- <p>x -->d", "a b\n\ncd"),
        (f"<p>a &#{'9' * 5_000}; b <i class='cut", "a \ufffd b"),
        (
            "<article><p>a</p><p><a href=x>b</a> <a href=y>c</a></p></article>",
            "a\n\nb c",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("only text", "only text"),
    ],
    ids=range(7),
)
def test_decodes_text_and_splits_into_blocks(page, text):
    assert extract_page_text(page, TagCache()) == text


TAGS = "p div li td tr a b h1 br nav svg title body article".split()
TAG_SOUP = [
    "word",
    " ",
    "<",
    "<a href=x>",
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
]


@given(st.lists(st.sampled_from(TAG_SOUP), max_size=40).map("".join))
def test_malformed_html_yields_normalized_text_blocks(page):
    text = extract_page_text(page, TagCache())
    assert text.count("word") <= page.count("word")
    assert not re.search(r"^\s|\s$|  | \n|\n\n\n", text)


def test_handles_edge_case_rows(spark):
    schema = "page_id long, html string, text int"
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, 0),
        (2, "", 0),
        *[(None, "<p>\U0001f334", 0)] * 2,
        (3, f"<p>{long_text}", 0),
    ]
    pages = extract_main_text(with_conflicting_columns(create_df(spark, schema, rows)))
    expected = [
        (1, "", 0),
        (2, "", 0),
        *[(None, "\U0001f334", 1)] * 2,
        (3, long_text, len(long_text)),
    ]
    assert_same_rows(pages.select("page_id", "text", "n_chars"), expected)
    assert extract_main_text(create_df(spark, schema, [])).isEmpty()


def test_query_returns_article_text_for_each_page(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
        non_semantic_html = re.sub(
            '(article|nav|footer|div class="ad")>', "div>", page["html"]
        )
        assert extract_page_text(non_semantic_html, TagCache()) == text
    assert_same_rows(queries.page_main_text(spark, data_dir), expected)
