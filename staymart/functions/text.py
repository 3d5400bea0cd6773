"""Parsers for the prices, ratings and reviews in hotel card text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    split,
    when,
)

from staymart.vocabulary import BLANK_REVIEWS, NO_REVIEWS

NO_BREAK_SPACE = "\u00a0"

# Code points with the Unicode White_Space property. By default, Spark's trim only strips U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# ASCII digits with an optional fractional part after a decimal point or comma.
NUMBER_PATTERN = "[0-9]+(?:[.,][0-9]+)?"


def clean_text(text: Column | str, plain_spaces: bool = False) -> Column:
    """Trim Unicode whitespace. If ``plain_spaces`` is set, also replace non-breaking spaces."""
    stripped = btrim(text, lit(WHITE_SPACE))
    return (
        replace(stripped, lit(NO_BREAK_SPACE), lit(" ")) if plain_spaces else stripped
    )


def has_digit(text: Column | str) -> Column:
    """Return whether the text contains an ASCII digit, or null for null input."""
    return rlike(text, lit("[0-9]"))


def parse_amount(text: Column | str) -> Column:
    """Parse all ASCII digits as one integer. Return null if there are none or on 64-bit overflow.

    Separators, signs and currencies are ignored, so multiple numbers in a text are concatenated.
    """
    # Skip texts without digits, since each failed cast throws a costly exception inside Spark.
    return when(has_digit(text), regexp_replace(text, "[^0-9]+", "").try_cast("long"))


def parse_rating(text: Column | str, default: float = 0.0) -> Column:
    """Parse the first number in the text, accepting a point or comma as the decimal separator."""
    number = replace(regexp_substr(text, lit(NUMBER_PATTERN)), lit(","), lit("."))
    return coalesce(number.cast("double"), lit(default))


def split_lines(text: Column | str, if_null: str = NO_REVIEWS) -> Column:
    """Trim the text and split it into lines."""
    return split(coalesce(clean_text(text), lit(if_null)), "\n")


def review_label(lines: Column | str, if_blank: str = BLANK_REVIEWS) -> Column:
    """Extract the label, such as "Rất tốt", from the first line of a review block."""
    return coalesce(nullif(clean_text(get(lines, 0)), lit("")), lit(if_blank))


def review_count(lines: Column | str, default: int = 0) -> Column:
    """Parse the review count from the second line of a review block."""
    return coalesce(parse_amount(get(lines, 1)), lit(default))
