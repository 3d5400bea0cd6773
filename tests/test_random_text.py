"""Fuzz parsing and name matching with synthetic text against pure Python implementations."""

import itertools
import random
import re
from datetime import date, datetime

from staymart import schemas
from staymart.plans.hotels.identity import similar_names
from staymart.plans.star.staging import build_staging
from tests.compare import assert_same_rows
from tests.samples import create_df, make_staged_offer

NOISE_FRAGMENTS = [
    *"0123456789.,- \n\r\t\xa0aế５\U0001f334",
    "\N{IDEOGRAPHIC SPACE}",
    "9" * 18,
]


def generate_noise(rng: random.Random) -> str | None:
    return (
        "".join(rng.choices(NOISE_FRAGMENTS, k=rng.randrange(8)))
        if rng.random() < 0.95
        else None
    )


def maybe_add_typo(rng: random.Random, text: str) -> str:
    """Return the text, occasionally with one random deletion, insertion or substitution."""
    if rng.random() < 0.7:
        return text
    pos = rng.randrange(len(text) + 1)
    return (
        text[:pos]
        + rng.choice(["", "", *NOISE_FRAGMENTS])
        + text[pos + rng.randrange(2) :]
    )


def parse_amount(text: str) -> int | None:
    digits = re.sub("[^0-9]", "", text)
    return int(digits) if digits and int(digits) < 2**63 else None


def parse_numbers(pattern: str, text: str) -> list[int]:
    if match := re.fullmatch(pattern, text, re.ASCII):
        return [int(part) for part in match.groups()]
    raise ValueError(text)


def compute_expected_staged_offer(
    city, name, price, rating, review, checkin, checkout, weekday, crawl_time
) -> tuple | None:
    try:
        stay_dates = [
            date(*parse_numbers(r"(\d{4})-(\d\d?)-(\d\d?)", day))
            for day in (checkin, checkout)
        ]
        crawled_at = datetime(
            *parse_numbers(r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", crawl_time)
        )
    except ValueError:
        return None
    if not re.search("[0-9]", price or ""):
        return None
    rating_match = re.search("[0-9]+([.,][0-9]+)?", rating or "")
    label_line, count_line, *_ = (
        "Chưa có" if review is None else review
    ).strip().split("\n") + [""]
    return (
        *(city, name and name.strip(), parse_amount(price)),
        float(rating_match[0].replace(",", ".")) if rating_match else 0.0,
        *(
            label_line.strip() or "Chưa có đánh giá",
            parse_amount(count_line) or 0,
            *stay_dates,
            weekday,
            crawled_at,
        ),
    )


def test_staging_matches_python_reference(spark):
    rng = random.Random(0)
    raw_offers = [
        (
            *(generate_noise(rng) for _ in range(5)),
            *(maybe_add_typo(rng, day) for day in ("2024-02-29", "2000-10-10")),
            *(generate_noise(rng), maybe_add_typo(rng, "2000-04-02 02:50:50")),
        )
        for _ in range(20_000)
    ]
    expected = [
        row for offer in raw_offers if (row := compute_expected_staged_offer(*offer))
    ]
    assert_same_rows(build_staging(create_df(spark, schemas.RAW, raw_offers)), expected)


def test_similar_names_measure_edit_distance_in_code_points(spark):
    def compute_capped_edit_distance(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        if a[0] == b[0]:
            return compute_capped_edit_distance(a[1:], b[1:])
        return 1 if a[1:] == b[1:] or a[1:] == b or a == b[1:] else 2

    alphabet = "aж旅\U0001d400"
    names = sorted(
        "".join(t) for n in range(1, 5) for t in itertools.product(alphabet, repeat=n)
    )
    pairs = itertools.combinations(names, 2)
    expected = [
        ("Huế", a, b, 1) for a, b in pairs if compute_capped_edit_distance(a, b) == 1
    ]
    staging_df = create_df(
        spark, schemas.STAGING, [make_staged_offer(hotel_name=name) for name in names]
    )
    assert_same_rows(similar_names(staging_df), expected)
