"""Test the URL filter rules and classifier on synthetic URLs."""

import pytest

from staymart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.samples import create_df

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(BLOCK, "org"),
    UrlRule(ALLOW, "example.org", "/en/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "example.org", "/en/1"),
]
LONG_PATH = "/" + "é" * 200_000
CASES = [
    (
        "https://A.Example.ORG/en/12?q=/#x",
        "a.example.org",
        "/en/12",
        "example.org/en/1",
        BLOCK,
    ),
    ("http://example.org/en/2#/en/1", "example.org", "/en/2", "example.org/en/", ALLOW),
    ("http://example.org/EN/2", "example.org", "/EN/2", "org/", BLOCK),
    ("http://notexample.org/en/2", "notexample.org", "/en/2", "org/", BLOCK),
    ("http://example.org?/en/", "example.org", "", None, ALLOW),
    ("a?b://É.org:80/x\n://y", "É.org:80", "/x\n://y", None, ALLOW),
    (f"://org{LONG_PATH}", "org", LONG_PATH, "org/", BLOCK),
    ("example.org/en/1", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    *[(None, "", "", None, ALLOW)] * 2,
]


def generate_labelled_urls(seeds: range) -> list[tuple[str, bool]]:
    templates = [
        "https://{}.example/{}",
        "http://{}jackpot.example/{}",
        "http://{}.example/{}-pills",
    ]
    return [
        (
            templates[seed % 4 % 3].format(*generate_text(seed, 2).split()),
            seed % 4 % 3 > 0,
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(create_df(spark, LABELLED_URLS_SCHEMA, []))


def test_longest_matching_rule_takes_precedence(spark, untrained):
    pages_df = create_df(
        spark, "url string, host int, rule int", [(case[0], 1, 2) for case in CASES]
    )
    classified_df = classify_urls(with_conflicting_columns(pages_df), untrained, RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), CASES
    )


def test_empty_input_returns_no_rows(spark, untrained):
    assert classify_urls(create_df(spark, "url string", []), untrained).isEmpty()


def test_classifies_held_out_urls_by_host_and_path(spark):
    training_rows = [
        *generate_labelled_urls(range(400)),
        (None, True),
        ("http://unsure.example/", None),
    ] * 2
    model = train_url_model(
        create_df(spark, LABELLED_URLS_SCHEMA, training_rows), sample_rows=200
    )
    classified_df = classify_urls(
        create_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(range(400, 600))),
        model,
    )
    assert set(collect_sorted_rows(classified_df.select("blocked", "verdict"))) == {
        (False, ALLOW),
        (True, BLOCK),
    }
