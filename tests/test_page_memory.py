"""Test per-task memory usage when parsing offer cards from synthetic pages."""

import tracemalloc
from datetime import date, datetime

import pytest

from staymart.plans.collection.offers import parse_pages
from staymart.plans.collection.queries import pages_to_raw_offers
from staymart.plans.quality.queries import sampling_error, selector_health
from staymart.plans.steps.queries import fill_missing
from staymart.sources.pages import CHUNKS_PER_PARSE, CHUNK_BYTES
from tests.compare import assert_same_rows
from tests.samples import write_tables

PAGES, CARDS = 1_200, 25
# Holding the parsed tags and cards of all pages would take about three times this limit.
MAX_BYTES = 10 * 1024 * 1024
# The combined HTML of all pages exceeds 8 MB.
MAX_BATCH_BYTES = 6 * 1024 * 1024

EXPECTED_CARDS = [
    (page, n, f"Hotel {page}/{n}") for page in range(PAGES) for n in range(CARDS)
]


def make_card_html(page_id: int, card_pos: int) -> str:
    return (
        f'<div data-testid="property-card"><a href="/hotel/{page_id}/{card_pos}?{"x" * 120}">'
        f'<div data-testid="title">Hotel {page_id}/{card_pos}</div></a>'
        '<span data-testid="price-and-discounted-price">VND 500.000</span></div>'
    )


@pytest.fixture(scope="module")
def pages_dir(tmp_path_factory) -> str:
    html_docs = [
        "".join(make_card_html(page, n) for n in range(CARDS)) for page in range(PAGES)
    ]
    search_fields = ("Huế", date(2025, 12, 5), datetime(2025, 11, 27, 10))
    pages = [
        (page, *search_fields, html) for page, html in enumerate([*html_docs, None, ""])
    ]
    return write_tables(tmp_path_factory.mktemp("pages"), {"result_pages": pages})


@pytest.fixture
def peak_bytes(spark, monkeypatch):
    """Process all pages in a single task and record its peak Python memory allocation."""
    peak_memory = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def patched_map_in_arrow(df, func, schema):
        def record_peak_memory(batches):
            # Exclude Spark's input batches and the imports triggered by the first page.
            batches = list(batches)
            list(func([batches[0][:1]]))
            tracemalloc.start()
            try:
                yield from func(batches)
                peak_memory.add(tracemalloc.get_traced_memory()[1])
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df.coalesce(1), record_peak_memory, schema)

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    return peak_memory


@pytest.fixture
def batch_bytes(spark, monkeypatch):
    """Process all pages in a single task and record the size of its largest input batch."""
    largest_batch_bytes = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def patched_map_in_arrow(df, func, schema):
        def record_batch_size(batches):
            batches = list(batches)
            largest_batch_bytes.add(max(batch.nbytes for batch in batches))
            yield from func(batches)

        return original_map_in_arrow(df.coalesce(1), record_batch_size, schema)

    monkeypatch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
    return largest_batch_bytes


def test_fill_missing_uses_bounded_memory(spark, pages_dir, peak_bytes):
    expected = [(*card, "VND 500.000", "", "Chưa có") for card in EXPECTED_CARDS]
    assert_same_rows(fill_missing(spark, pages_dir), expected)
    assert 0 < peak_bytes.value < MAX_BYTES


def test_selector_health_uses_bounded_memory(spark, pages_dir, peak_bytes):
    total_cards = PAGES * CARDS
    expected = [
        (date(2025, 11, 27), PAGES + 2, 2, total_cards, 0, 0, total_cards, total_cards)
    ]
    assert_same_rows(selector_health(spark, pages_dir), expected)
    assert 0 < peak_bytes.value < MAX_BYTES


def test_pages_to_raw_offers_uses_bounded_memory(spark, pages_dir, peak_bytes):
    offers_df = pages_to_raw_offers(spark, pages_dir)
    assert_same_rows(
        offers_df.select("page_id", "card_pos", "hotel_name"), EXPECTED_CARDS
    )
    assert 0 < peak_bytes.value < MAX_BYTES


def test_sampling_error_uses_bounded_memory(spark, pages_dir, peak_bytes):
    expected = [("Huế", PAGES * CARDS, 500_000.0, PAGES, 500_000.0, 500_000.0)]
    assert_same_rows(sampling_error(spark, pages_dir), expected)
    assert 0 < peak_bytes.value < MAX_BYTES


def test_selector_health_limits_arrow_batch_size(spark, pages_dir, batch_bytes):
    total_cards = PAGES * CARDS
    expected = [
        (date(2025, 11, 27), PAGES + 2, 2, total_cards, 0, 0, total_cards, total_cards)
    ]
    assert_same_rows(selector_health(spark, pages_dir), expected)
    assert 0 < batch_bytes.value < MAX_BATCH_BYTES


def test_passthrough_columns_are_serialized_once_per_page(spark, setting, batch_bytes):
    note = "n" * 100_000
    html = "".join(make_card_html(0, n) for n in range(CARDS))
    pages_df = spark.createDataFrame(
        [(note, html)], "note string not null, html string"
    )
    parsed_df = parse_pages(pages_df).selectExpr("note", "size(cards)")
    with setting("spark.sql.execution.arrow.pyspark.validateSchema.enabled", "true"):
        assert_same_rows(parsed_df, [(note, CARDS)])
    assert 0 < batch_bytes.value < 2 * len(note)


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_pages_are_reassembled_across_chunk_and_batch_boundaries(
    spark, setting, batch_rows
):
    html_prefix = '<div data-testid="property-card"><div data-testid="title">'
    names = ["x" * n + "ế🏨" for n in range(2 * CHUNK_BYTES)] + [
        "ế" * CHUNK_BYTES * CHUNKS_PER_PARSE
    ]
    html_docs = [None, *(html_prefix + name for name in names), ""]
    expected = list(enumerate([None, *names, None]))
    pages_df = spark.createDataFrame(
        list(enumerate(html_docs)), "page_id long, html string"
    )
    name_expr = "get(cards, 0).hotel_name"
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        assert_same_rows(
            parse_pages(pages_df).selectExpr("page_id", name_expr), expected
        )
        html_only_df = parse_pages(pages_df.select("html")).selectExpr(name_expr)
        assert_same_rows(html_only_df, [row[1:] for row in expected])


def test_pages_to_raw_offers_limits_arrow_batch_size(spark, pages_dir, batch_bytes):
    card_fields = ("VND 500.000", "", "Chưa có")
    date_fields = ("2025-12-05", "2025-12-06", "Thứ Bảy", "2025-11-27 10:00:00")
    expected = [
        (page, n, "Huế", name, *card_fields, *date_fields)
        for page, n, name in EXPECTED_CARDS
    ]
    assert_same_rows(pages_to_raw_offers(spark, pages_dir), expected)
    assert 0 < batch_bytes.value < MAX_BATCH_BYTES


def test_sampling_error_limits_arrow_batch_size(spark, pages_dir, batch_bytes):
    expected = [("Huế", PAGES * CARDS, 500_000.0, PAGES, 500_000.0, 500_000.0)]
    assert_same_rows(sampling_error(spark, pages_dir), expected)
    assert 0 < batch_bytes.value < MAX_BATCH_BYTES
