"""Test HTML parsing of individual pages. All markup, valid or malformed, is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymart.plans.collection.offers import OFFER_CARD, OFFER_FIELDS
from staymart.sources.markup import TokenizedPage, TagCache
from tests.brute_force import parse_cards

CARD_TAG = '<div data-testid="property-card">'
TITLE_TAG = '<div data-testid="title">'
PRICE_TAG = '<span data-testid="price-and-discounted-price">'
SCORE_TAG = '<div data-testid="review-score">'

HTML_FRAGMENTS = [
    *(CARD_TAG, CARD_TAG, TITLE_TAG, TITLE_TAG, PRICE_TAG, SCORE_TAG, SCORE_TAG),
    *("<div>", "<div>", "</div>", "</div>", "</DIV >"),
    *(
        "<DIV title='a>b' Data-TestId=title>",
        '<div data-testid="x" data-testid="title">',
    ),
    *(
        "<span>",
        "</span>",
        "<p>",
        "</p>",
        "<li>",
        "<h2>",
        "</h2>",
        "<b>",
        "</i>",
        "<br>",
        "<br/>",
    ),
    *("<img src=x>", f"<!-- {CARD_TAG} -->"),
    *(f"<script>'{CARD_TAG}</div>'</script>", "<style>p>a{}</style>"),
    *(
        "a",
        "b c",
        " ",
        "\n\t",
        "&amp;",
        "&nbsp;",
        "&#10;",
        "&lt;p&gt;",
        "1 < 2",
        "<!DOCTYPE html>",
    ),
]


def cards(html: str) -> list[tuple]:
    return TokenizedPage(html, TagCache()).cards(
        OFFER_CARD, list(OFFER_FIELDS.values())
    )


def test_parses_full_empty_and_partial_cards():
    html = f"""
    {CARD_TAG}{TITLE_TAG} Sông Hương &amp; Spa </div>{PRICE_TAG}VND&nbsp;1.250.000</span>
      {SCORE_TAG}<div>8,5</div><div><div>Rất tốt</div><div>1.234 đánh giá</div></div></div></div>
    {CARD_TAG}</div>
    {CARD_TAG}{TITLE_TAG}</div>{SCORE_TAG}<div>9,0</div></div></div>"""
    assert cards(html) == [
        ("Sông Hương & Spa", "VND\xa01.250.000", "8,5", "Rất tốt\n1.234 đánh giá"),
        (None, None, None, None),
        ("", None, "9,0", "9,0"),
    ]


@pytest.mark.parametrize(
    "inner, shown",
    [
        ("a <b> b </b>\n c", "a b c"),
        ("a<br><br> b<p>c</p>d", "a\nb\nc\nd"),
        ("a</p>b", "ab"),
        ("<b>a<p>b</b>c", "a\nb\nc"),
        ("a<!-- </div> -->b<SCRIPT>'</div>'</script >c<!-->d", "abcd"),
        ("&am<b></b>p;", "&amp;"),
        ("a<script>never closed", "a"),
        ("a<!-- never closed", "a"),
        ('a<b class="cut', "a"),
    ],
)
def test_extracted_text_matches_browser_rendering(inner, shown):
    assert cards(CARD_TAG + TITLE_TAG + inner)[0][0] == shown


def test_card_selector_ignores_partial_matches():
    assert (
        cards('<div data-testid="property-card-body"><p data-testid="property-card">')
        == []
    )
    assert (
        cards(
            """<div title='data-testid="property-card"' x-data-testid=property-card>"""
        )
        == []
    )


def test_parses_entire_page_with_unclosed_and_unmatched_tags():
    html = CARD_TAG + "<p>x</i>" * 50_000 + TITLE_TAG + "last"
    assert cards(html) == [("last", None, None, None)]


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_random_markup_matches_reference_parser(fragments):
    html = CARD_TAG + "".join(fragments)
    assert cards(html) == parse_cards(html)
