"""Slow, simple reference parsers for stored pages, built on the standard library's HTML parser."""

import re
from collections.abc import Callable, Iterator
from datetime import timedelta
from functools import cache
from html.parser import HTMLParser

import pyarrow.parquet as pq

from staymart.vocabulary import WEEKDAYS

BLOCK_TAGS = {"br", "div", "p", "li", "h1", "h2", "h3", "h4", "h5", "h6"}
VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


class Element:
    def __init__(self, tag: str, attributes: list, parent: "Element | None"):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.parent = parent
        self.content: list[Element | str] = []

    def is_a(self, tag: str, test_id: str) -> bool:
        return self.tag == tag and self.attributes.get("data-testid") == test_id

    def is_child(self, index: int) -> bool:
        return [node for node in self.parent.content if isinstance(node, Element)][
            index
        ] is self

    def descendants(self) -> Iterator["Element"]:
        for node in self.content:
            if isinstance(node, Element):
                yield node
                yield from node.descendants()

    def write(self, lines: list[str]) -> None:
        lines.extend([""] * (self.tag in BLOCK_TAGS))
        for node in self.content:
            if isinstance(node, Element):
                node.write(lines)
            elif self.tag not in ("script", "style"):
                lines[-1] += node
        lines.extend([""] * (self.tag in BLOCK_TAGS))

    def first_text(self, predicate: Callable[["Element"], bool]) -> str | None:
        for element in filter(predicate, self.descendants()):
            element.write(lines := [""])
            normalized = (
                re.sub("[ \t\n\f\r]+", " ", line).strip(" ") for line in lines
            )
            return "\n".join(line for line in normalized if line)
        return None


class HtmlTreeParser(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.root = self.open = Element("", [], None)
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.open.content.append(element := Element(tag, attrs, self.open))
        if tag not in VOID_TAGS:
            self.open = element

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        element = self.open
        while element and element.tag != tag:
            element = element.parent
        if element:
            self.open = element.parent

    def handle_data(self, data):
        self.open.content.append(data)


def parse_cards(html: str | None) -> list[tuple]:
    """Extract the name, price, rating and reviews from each hotel card."""
    selectors = [
        lambda e: e.is_a("div", "title"),
        lambda e: e.is_a("span", "price-and-discounted-price"),
        lambda e: e.tag == "div"
        and e.parent.is_a("div", "review-score")
        and e.is_child(0),
        lambda e: e.tag == "div"
        and e.parent.is_a("div", "review-score")
        and e.is_child(-1),
    ]
    cards = [
        e
        for e in HtmlTreeParser(html).root.descendants()
        if e.is_a("div", "property-card")
    ]
    return [tuple(map(card.first_text, selectors)) for card in cards]


def parse_article(html: str | None) -> tuple | None:
    """Extract the headline, ad, and first and last list items from the first ``<body>``."""
    selectors = [
        lambda e: e.tag == "h1" and e.parent.tag == "article",
        lambda e: e.tag == "div" and e.attributes.get("class") == "ad",
        lambda e: e.tag == "li" and e.parent.tag == "ul" and e.is_child(0),
        lambda e: e.tag == "li" and e.parent.tag == "ul" and e.is_child(-1),
    ]
    bodies = [e for e in HtmlTreeParser(html).root.descendants() if e.tag == "body"]
    return tuple(map(bodies[0].first_text, selectors)) if bodies else None


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@cache
def parsed_pages(data_dir: str) -> list[dict]:
    """Return the result pages, each with its parsed ``cards``."""
    pages = read_rows(data_dir, "result_pages")
    return [page | {"cards": parse_cards(page["html"])} for page in pages]


def extract_raw_offers(data_dir: str) -> list[tuple]:
    """Return the page ID, position and nine raw string fields of every card."""
    offers = []
    for page in parsed_pages(data_dir):
        checkin = page["checkin_date"]
        fetched_at = page["fetched_at"]
        checkout = checkin and checkin + timedelta(1)
        stay_fields = (
            (str(checkin), str(checkout), WEEKDAYS[checkout.weekday()])
            if checkin
            else (None,) * 3
        )
        crawl_time = fetched_at and fetched_at.strftime("%Y-%m-%d %H:%M:%S")
        for position, card in enumerate(page["cards"]):
            with_defaults = zip(card, ("Không rõ", "Hết phòng", "", "Chưa có"))
            name, price, *rest = (
                default if text is None else text.strip()
                for text, default in with_defaults
            )
            card_fields = (name, price.replace("\N{NO-BREAK SPACE}", " "), *rest)
            offers.append(
                (
                    page["page_id"],
                    position,
                    page["city"],
                    *card_fields,
                    *stay_fields,
                    crawl_time,
                )
            )
    return offers
