"""Test column expressions on hand-written values. The malformed strings are synthetic."""

import sys
import unicodedata
from datetime import date, datetime
from urllib.parse import quote_plus

import pytest
from pyspark.sql.functions import col, now, unix_seconds

from staymart.functions import dates, text
from staymart.functions.hashing import digest
from staymart.functions.names import fold_name
from staymart.functions.urls import form_encode, with_query_string
from tests.compare import collect_sorted_rows
from tests.samples import HOTEL_NAMES, create_df


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        input_df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
        assert (
            dict(collect_sorted_rows(input_df.select("value", column_fn(col("value")))))
            == cases
        )

    return assert_cases


def test_whitespace_matches_unicode_definition():
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_clean_text_trims_only_leading_and_trailing_whitespace(check):
    padded = f"{text.WHITE_SPACE}x \xa0y{text.WHITE_SPACE}"
    check(
        text.clean_text, {padded: "x \xa0y", "\u200ba": "\u200ba", "\t": "", None: None}
    )
    check(lambda value: text.clean_text(value, plain_spaces=True), {padded: "x  y"})


def test_parse_amount_concatenates_ascii_digits(check):
    cases = {
        "VND 1.250.000": 1_250_000,
        "VND\xa0850,000": 850_000,
        "0": 0,
        "-12.50": 1250,
        "VND 900.000 VND 750.000": 900_000_750_000,
        "0" * 30 + "7": 7,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "５００": None,
        "Hết phòng": None,
        "": None,
        None: None,
    }
    check(text.parse_amount, cases)


def test_parse_rating_extracts_first_number(check):
    cases = {
        "8,5": 8.5,
        "9.1": 9.1,
        "10": 10.0,
        "Đạt điểm 7,9\n7,9": 7.9,
        "Top 25: 8,5": 25.0,
        "1.234,5": 1.234,
        "8,": 8.0,
        "Mới": 0.0,
        "": 0.0,
        None: 0.0,
    }
    check(text.parse_rating, cases)


def test_parses_review_label_and_count_lines(check):
    cases = {
        "Tuyệt vời\n1.234 đánh giá": ("Tuyệt vời", 1234),
        "Tốt\n12 đánh giá\n99": ("Tốt", 12),
        "Tốt\n\n12 đánh giá": ("Tốt", 0),
        "Tốt\nđánh giá": ("Tốt", 0),
        "Tốt\n99999999999999999999": ("Tốt", 0),
        "12 đánh giá": ("12 đánh giá", 0),
        "\nTốt\n5 đánh giá": ("Tốt", 5),
        "Tốt\xa0\r\n5 đánh giá": ("Tốt", 5),
        "Chưa có": ("Chưa có", 0),
        None: ("Chưa có", 0),
        "": ("Chưa có đánh giá", 0),
        "  ": ("Chưa có đánh giá", 0),
    }
    for index, parse_fn in enumerate((text.review_label, text.review_count)):
        expected = {review: fields[index] for review, fields in cases.items()}
        check(lambda value: parse_fn(text.split_lines(value)), expected)


def test_parse_date_requires_valid_date_in_exact_format(check):
    valid = {"2025-12-01": date(2025, 12, 1), "2024-2-29": date(2024, 2, 29)}
    invalid = [
        "2025-02-29",
        "2025-12",
        "2025",
        "2025-12-01 x",
        "2025-12-01\n",
        " 2025-12-01",
    ]
    check(dates.parse_date, valid | dict.fromkeys([*invalid, "0000-01-01", "", None]))


def test_parse_timestamp_requires_valid_time_in_exact_format(check):
    valid = {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)}
    invalid = [
        "2025-12-01 24:00:00",
        "2025-12-01 10:00:60",
        "2025-12-01 10:00",
        "2025-12-01",
    ]
    unsupported = [
        "2025-12-01T10:00:00",
        "2025-12-01 10:00:00+07:00",
        "2025-12-1 10:00:00",
    ]
    check(
        dates.parse_timestamp, valid | dict.fromkeys([*invalid, *unsupported, "", None])
    )


def test_timestamps_are_truncated_and_formatted_in_utc(check):
    sunday = datetime(2025, 3, 9, 2, 30, 0, 999_999)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    formatted = {
        sunday: "2025-03-09 02:30:00",
        pre_epoch: "1969-12-31 23:59:59",
        None: None,
    }
    check(dates.stamp_time, formatted, "timestamp")
    check(
        dates.utc_day,
        {sunday: date(2025, 3, 9), pre_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    week_starts = {sunday: date(2025, 3, 3), datetime(2025, 3, 10): date(2025, 3, 10)}
    check(dates.week_start, week_starts, "timestamp")


def test_current_timestamp_round_trips_through_staging_format(spark):
    diff_seconds = unix_seconds(now()) - unix_seconds(
        dates.parse_timestamp(dates.stamp_time())
    )
    assert spark.range(1).select(diff_seconds).first()[0] == 0


def test_calendar_flags(check):
    monday = date(2025, 12, 1)
    sunday = date(2025, 12, 7)
    christmas_eve = date(2025, 12, 24)
    check(
        dates.weekday_label, {monday: "Thứ Hai", sunday: "Chủ Nhật", None: None}, "date"
    )
    check(dates.is_weekend_day, {monday: False, sunday: True}, "date")
    check(dates.is_weekend_label, {"Thứ Bảy": True, "thứ bảy": False, None: None})
    check(
        dates.is_peak_holiday,
        {christmas_eve: True, date(2026, 12, 24): False, None: None},
        "date",
    )
    check(
        lambda day: dates.is_peak_holiday(day, []),
        {christmas_eve: False, None: None},
        "date",
    )


def test_form_encoding_matches_standard_library(check):
    texts = ["".join(map(chr, range(128))), "Mũi Né - Phan Thiết", "%7E", "\U0001f334"]
    check(form_encode, {value: quote_plus(value) for value in texts})
    check(
        lambda value: with_query_string("/s?x=1", {"q": value}), {"a b": "/s?x=1&q=a+b"}
    )


def test_fold_name_keeps_only_letters_and_numbers(check):
    def normalize_name(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name).lower().replace("đ", "d")
        return "".join(c for c in decomposed if unicodedata.category(c)[0] in "LN")

    names = [*HOTEL_NAMES, "İstanbul ²", "호텔", "Straße №5"]
    check(fold_name, {name: name and normalize_name(name) for name in names})


def test_digest_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    digests_df = create_df(spark, "x string, y string", rows * 2).select(
        *digest("x", "y")
    )
    assert digests_df.distinct().count() == len(rows)
