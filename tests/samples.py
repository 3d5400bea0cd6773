"""Small test datasets. All hotels, prices and pages are synthetic, including the malformed ones."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staymart import schemas
from staymart.sources.inputs import INPUT_SCHEMAS
from staymart.vocabulary import PEAK_HOLIDAY_DATES, WEEKDAYS

CITIES = ["Huế", "Huế", "Huế", "Đà Lạt", "huế ", "Vũng Tàu", None]
HOTEL_NAMES = [
    *["Sông Hương"] * 8,
    *(
        "song huong",
        "SôngHương",
        "So\u0302ng Hương",
        "Sông Hươn",
        "Sông Hươ",
        "Xông Hương",
    ),
    *(
        "Đồi Thông",
        "doi thong",
        "Đồi Thôngg",
        'The "Inn", \\ & Spa',
        "旅舎",
        "旅館",
        "旅",
    ),
    *(
        "\U0001f334",
        "Ａ Inn",
        "\U0001d400 Inn",
        "***",
        "",
        "Không rõ",
        "khong ro",
        None,
    ),
    *("Nhà " + "rất " * 80 + "dài", "Nhà " + "rất " * 80 + "dàu"),
]
PRICE_TEXTS = [
    *(
        f"VND {thousands}.000"
        for thousands in (200, 400, 450, 500, 500, 500, 550, 900, 999)
    ),
    *(
        "Hết phòng",
        "Hết phòng",
        "Hết phòng",
        "hết phòng",
        "Liên hệ",
        "",
        None,
        "0",
        "US$35",
    ),
    *(
        "VND\u00a01,250,000",
        "1.250.000 ₫",
        "VND 900.000 VND 750.000",
        "-20% VND 400.000",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "VND ５００.０００",
        "10000",
        "100000000",
    ),
]
PRICES = [
    *(200_000, 400_000, 450_000, 500_000, 500_000, 500_001, 500_002, 550_000, 999_999),
    *(0, 35, 9_999, 10_000, 100_000_000, 100_000_001, 2**53 + 1, 2**63 - 1, None),
]
RATING_TEXTS = [
    "8,5",
    "9.1",
    "10",
    "Điểm 7,9\n7,9",
    "Top 25: 8,5",
    "8,",
    "Mới",
    "",
    None,
]
RATINGS = [0.0, 7.9, 8.0, 8.25, 8.3, 8.3, 8.6, 10.0, 12.0]
REVIEW_TEXTS = [
    "Tốt\n1.234 đánh giá",
    "Khá\u00a0\r\n5",
    "\nTốt\n\n7",
    "Chưa có",
    " ",
    "",
    None,
]
INVALID_DATES = [
    "2025-02-30",
    "2025-12",
    "",
    " 2025-12-24",
    "2025-12-24\n",
    "0000-01-01",
    "24/12/2025",
]
INVALID_TIMESTAMPS = [
    "2025-11-02 24:00:00",
    "2025-11-02T10:00:00",
    "2025-11-2 10:00:00",
    "",
]
CHECKIN_DATES = [date(2025, 12, day) for day in (2, 20, 21, 22, 23, 24, 24, 25, 27)] + [
    date(2025, 11, 3)
]
# Crawl times cover frequent ties, gaps of exactly 30 minutes or one week, and a DST transition.
CRAWL_TIMES = [
    datetime(2025, 10, 26) + timedelta(days=days, seconds=seconds)
    for days in (0, 1, 2, 6, 7, 8, 14, 15, 29)
    for seconds in (0, 1800, 3601, 30_600, 34_200, 86_399)
]


def create_arrow_table(schema: StructType, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Create an Arrow table from tuples or mappings.

    Missing columns are null, and naive timestamps are treated as UTC.
    """
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from rows, converting them with :func:`create_arrow_table`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def make_raw_offer(**changes) -> dict:
    """Return a valid raw offer with the given column overrides applied."""
    offer_values = (
        "Huế",
        "B",
        "VND 500.000",
        "8,0",
        "Tốt\n10 đánh giá",
        "2025-12-05",
        "2025-12-06",
    )
    metadata = ("Thứ Bảy", "2025-11-27 10:00:00", 1)
    return dict(zip(schemas.RAW_BATCHES.names, offer_values + metadata)) | changes


def make_staged_offer(**changes) -> dict:
    """Return a realistic staged offer with the given column overrides applied."""
    offer_values = (
        "Huế",
        "B",
        500_000,
        8.0,
        "Tốt",
        10,
        date(2025, 12, 5),
        date(2025, 12, 6),
    )
    metadata = ("Thứ Bảy", datetime(2025, 11, 27, 10))
    return dict(zip(schemas.STAGING.names, offer_values + metadata)) | changes


def write_tables(data_dir: Path, tables: Mapping[str, list]) -> str:
    """Write each input table as three Parquet files and return the data directory.

    Tables missing from ``tables`` are written empty.
    """
    for name, schema in INPUT_SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            part_table = create_arrow_table(schema, tables.get(name, [])[part::3])
            pq.write_table(
                part_table, data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0, size: int = 900) -> dict[str, list]:
    """Generate rows for all input tables with a high density of edge cases.

    Includes nulls, ties, duplicate rows and keys, unusual text, and one skewed hotel key.
    """
    rng = random.Random(seed)

    def generate_with_duplicates(row_factory) -> list:
        rows = [row_factory(rng) for _ in range(size)]
        return rows + rng.choices(rows, k=size // 8) + rows[:1] * (size // 8)

    raw_offers = generate_with_duplicates(_generate_raw_offer)
    pages = [_generate_result_page(rng, page_id) for page_id in range(-3, 360, 3)]
    return {
        "search_cities": [("Huế",), ("Đà Lạt",), (" A&B ~*+%/.-_'",)],
        "pages": [(n, rng.choice(_ARTICLE_HTML_SAMPLES)) for n in range(12)],
        "result_pages": pages
        + [(page[0] + n, *page[1:]) for page in pages[::15] for n in (1, 2)],
        "raw_offers": raw_offers + [(*row[:-1], 12) for row in raw_offers[::20]],
        "stg_offers": generate_with_duplicates(_generate_staged_offer),
        "dim_hotels": [
            _generate_hotel(rng, hotel_key)
            for hotel_key in rng.sample(range(-5, 70), 60)
        ],
        "dim_date": _generate_date_rows(),
        "fact_prices": generate_with_duplicates(_generate_fact_row),
    }


def _maybe_inject_edge_case(chance: random.Random, default, edge_cases: list):
    return chance.choice(edge_cases) if chance.random() < 0.06 else default


def _generate_raw_offer(chance: random.Random) -> tuple:
    choice = chance.choice
    checkin = chance.choice(CHECKIN_DATES)
    name = chance.choice(HOTEL_NAMES)
    return (
        choice(CITIES),
        name
        and choice(["", "", " ", "\u3000\t"])
        + name
        + choice(["", "", "\u00a0", "\r\n"]),
        choice(PRICE_TEXTS),
        choice(RATING_TEXTS),
        choice(REVIEW_TEXTS),
        _maybe_inject_edge_case(
            chance, str(checkin), [*INVALID_DATES, None, "2025-12-2", "2025-12-2"]
        ),
        _maybe_inject_edge_case(
            chance, str(checkin + timedelta(1)), [*INVALID_DATES, None, None]
        ),
        _maybe_inject_edge_case(chance, WEEKDAYS[(checkin.weekday() + 1) % 7], [None]),
        _maybe_inject_edge_case(
            chance, str(choice(CRAWL_TIMES)), [*INVALID_TIMESTAMPS, None, None]
        ),
        choice([-1, 2, 3, 4, 5, 6, 7, 9, 12]),
    )


def _generate_review_fields(chance: random.Random) -> tuple:
    return (
        chance.choice(RATINGS),
        chance.choice(["Tốt", "Đẹp"]),
        chance.choice([0, 5, 9, 700]),
    )


def _generate_staged_offer(chance: random.Random) -> tuple:
    checkin = chance.choice(CHECKIN_DATES)
    date_fields = (
        checkin,
        checkin + timedelta(1),
        WEEKDAYS[(checkin.weekday() + 1) % 7],
        chance.choice(CRAWL_TIMES),
    )
    offer_fields = (
        chance.choice(CITIES),
        chance.choice(HOTEL_NAMES),
        chance.choice(PRICES),
        *_generate_review_fields(chance),
    )
    return (
        *offer_fields,
        *(_maybe_inject_edge_case(chance, value, [None]) for value in date_fields),
    )


def _generate_hotel(chance: random.Random, hotel_key: int) -> tuple:
    return (
        hotel_key,
        chance.choice(CITIES),
        chance.choice(HOTEL_NAMES),
        *_generate_review_fields(chance),
    )


def _generate_date_rows() -> list[tuple]:
    def make_row(day: date, weekday_name: str | None) -> tuple:
        is_weekend = weekday_name and weekday_name in WEEKDAYS[5:]
        return (
            day,
            str(day),
            day.day,
            day.month,
            day.year,
            weekday_name,
            is_weekend,
            day in PEAK_HOLIDAY_DATES,
        )

    days = [date(2025, 12, day) for day in range(19, 28)]
    duplicate_date_rows = [make_row(days[3], WEEKDAYS[5]), make_row(days[4], None)]
    null_date_row = (None, None, None, None, None, WEEKDAYS[6], True, None)
    return [
        *(make_row(day, WEEKDAYS[day.weekday()]) for day in days),
        *duplicate_date_rows,
        null_date_row,
    ]


def _generate_fact_row(chance: random.Random) -> tuple:
    checkin = chance.choice(CHECKIN_DATES)
    checkout = checkin + timedelta(_maybe_inject_edge_case(chance, 1, [0, 2]))
    return (
        chance.choice([7, chance.randrange(-5, 70), chance.randrange(-5, 70)]),
        *(
            checkin,
            checkout,
            chance.choice(PRICES),
            *_generate_review_fields(chance),
            str(checkin),
        ),
        *(chance.choice([*WEEKDAYS, None]), chance.choice([True, False, None])),
        *(checkin in PEAK_HOLIDAY_DATES, str(checkout), checkout in PEAK_HOLIDAY_DATES),
        _maybe_inject_edge_case(chance, chance.choice(CRAWL_TIMES), [None]),
    )


def _generate_card_html(chance: random.Random) -> str:
    name = chance.choice([*HOTEL_NAMES, *(f"Hotel {n}" for n in range(90))])
    price = chance.choice(PRICE_TEXTS)
    score_fragments = [
        "<div>8,5</div><div><p>Tốt<br>12 đánh giá</div>",
        "<div>9</div>",
        "<img><div>7</div>",
    ]
    opening_tags = [
        '<div data-testid="property-card">',
        "<DIV a='>' DATA-TESTID=property-card>",
    ]
    parts = [
        chance.choice(opening_tags),
        f'<div data-testid="title"> <b>{name}&nbsp;</i></div>' * (name is not None),
        f"<span data-testid='price-and-discounted-price'>{price}</span>"
        * (price is not None),
        chance.choice(
            [
                "",
                *(
                    f'<div data-testid="review-score">{inner_html}</div>'
                    for inner_html in score_fragments
                ),
            ]
        ),
    ]
    return "".join(parts) + _maybe_inject_edge_case(chance, "</div>", [""])


def _generate_result_page(chance: random.Random, page_id: int) -> tuple:
    cards = "".join(
        _generate_card_html(chance)
        for _ in range(_maybe_inject_edge_case(chance, chance.randrange(9), [200]))
    )
    html = f"<html><script>'{_generate_card_html(chance)}'</script><!-- {_generate_card_html(chance)} --><body>{cards}</body>"
    fetched_at = chance.choice(CRAWL_TIMES) + timedelta(
        microseconds=chance.choice([0, 999_999])
    )
    return (
        page_id,
        chance.choice(CITIES),
        _maybe_inject_edge_case(chance, chance.choice(CHECKIN_DATES), [None]),
        _maybe_inject_edge_case(chance, fetched_at, [None]),
        _maybe_inject_edge_case(
            chance, html, [None, "", html[: html.rindex("<", 0, -30)]]
        ),
    )


_ARTICLE_HTML_SAMPLES = [
    None,
    "<p>no body",
    "<body></body><body><article><h1>second body</h1></article>",
    "<BODY><h1>bare</h1><article><div><h1>deep</h1></div><h1>A &amp; B</h1></article>",
    '<body><div class="ad wide">no</div><div class=ad></div><ul><li>only</li></ul>',
    "<body><ol><li>no</li></ol><ul><li>one<br>line</li><!-- <li> --><li>two</li>text</ul>",
]
