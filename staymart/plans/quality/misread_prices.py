"""Recover prices that staging misparses by concatenating every digit in the price text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    btrim,
    coalesce,
    col,
    create_map,
    date_add,
    explode,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sequence,
    struct,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from staymart.functions.dates import parse_timestamp, utc_day
from staymart.functions.text import parse_amount
from staymart.operators.joins import join_lookup
from staymart.plans.prices.sightings import is_plausible
from staymart.scratch import materialize

# Full-width digits and non-breaking spaces, normalized to the ASCII characters below.
UNICODE_VARIANTS = "０１２３４５６７８９\u00a0\u202f"
ASCII_EQUIVALENTS = "0123456789  "

PERCENTAGE_PATTERN = "[0-9] ?%"
DECIMALS_PATTERN = "[.,][0-9]{1,2}(?![0-9])"
AMOUNT_PATTERN = f"(?<![0-9])(?:[0-9]{{1,3}}(?:[., ][0-9]{{3}}(?![0-9]))++|[0-9]++)(?:{DECIMALS_PATTERN})?+"
VND_PATTERN = r"(?i:VND|VNĐ|₫|đồng|đ(?!\p{L}))"
FOREIGN_CURRENCY_PATTERN = r"(?:US|S)?[\p{Sc}&&[^₫]]|(?<!\p{L})(?!VND)[A-Z]{3}(?!\p{L})"
CURRENCY_SYMBOLS = {
    "US$": "USD",
    "$": "USD",
    "S$": "SGD",
    "€": "EUR",
    "£": "GBP",
    "฿": "THB",
}

# An exchange rate is forward-filled for up to this many days, until a newer one is available.
MAX_RATE_AGE_DAYS = 7


def find_misparsed_prices(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Return raw offers whose ``staged_price`` is not the ``asked_price``, with the ``cause``.

    The asked price is the lowest plausible amount that appears alone or next to a currency marker,
    since a card shows both the original and the discounted price. Foreign currencies are converted
    at the crawl day's exchange rate. If no amount qualifies, the asked price is null.
    """
    text = translate("price_vnd", UNICODE_VARIANTS, ASCII_EQUIVALENTS)
    stripped = btrim(
        regexp_replace(text, f"(?<![0-9])[0-9]*{PERCENTAGE_PATTERN}", " "),
        lit(" -\t\r\n"),
    )
    amount_count = regexp_count(stripped, lit(AMOUNT_PATTERN))
    symbol = when(
        ~text.rlike(VND_PATTERN), regexp_substr(text, lit(FOREIGN_CURRENCY_PATTERN))
    )
    symbol_to_code = create_map(
        *(lit(item) for pair in CURRENCY_SYMBOLS.items() for item in pair)
    )
    cause = (
        when(symbol.isNotNull(), "foreign_currency")
        .when(amount_count > 1, "several_figures")
        .when(text.rlike(PERCENTAGE_PATTERN), "discount_label")
        .when(text.rlike(f"[0-9]{DECIMALS_PATTERN}"), "decimals")
        .when(col("price_vnd").rlike("[０-９]"), "full_width_digits")
    )
    misparsed = raw.filter(cause.isNotNull() & (amount_count > 0)).withColumns(
        {
            "currency": coalesce(try_element_at(symbol_to_code, symbol), symbol),
            "day": utc_day(parse_timestamp("crawl_time")),
        }
    )
    currency_pattern = f"{VND_PATTERN}|{FOREIGN_CURRENCY_PATTERN}"
    amounts = regexp_extract_all(
        stripped,
        lit(
            rf"(?:{currency_pattern}) *{AMOUNT_PATTERN}|{AMOUNT_PATTERN}(?= *(?:{currency_pattern}))|\A{AMOUNT_PATTERN}\z"
        ),
        0,
    )
    rate = when(isnull("currency"), 1.0).otherwise(col("rate"))
    prices = transform(
        amounts, lambda amount: F.round(_parse_decimal_amount(amount) * rate)
    )
    asked_price = array_min(F.filter(prices, is_plausible)).cast("long")
    with_rates = join_lookup(
        misparsed, materialize(_build_daily_rates(rates)), ["currency", "day"], "left"
    )
    return with_rates.select(
        *raw.columns,
        parse_amount("price_vnd").alias("staged_price"),
        asked_price.alias("asked_price"),
        cause.alias("cause"),
    )


def _parse_decimal_amount(amount_text: Column) -> Column:
    decimal_places = length(regexp_extract(amount_text, "[.,]([0-9]{1,2})$", 1))
    return parse_amount(amount_text) / F.pow(10, decimal_places)


def _build_daily_rates(rates: DataFrame) -> DataFrame:
    """Return the latest ``rate`` per ``currency`` and ``day``, breaking ties by the lowest rate."""
    expanded_rates = rates.filter(col("vnd_per_unit") > 0).select(
        "*", explode(sequence(lit(0), lit(MAX_RATE_AGE_DAYS))).alias("age")
    )
    day = date_add("rate_date", "age").alias("day")
    latest_rate = F.min(struct("age", "vnd_per_unit"))["vnd_per_unit"]
    return expanded_rates.groupBy(upper("currency").alias("currency"), day).agg(
        latest_rate.alias("rate")
    )
