"""DuckDB SQL equivalents of this package's column expressions, used in test queries."""

from staymart.vocabulary import PEAK_HOLIDAY_DATES, WEEKDAYS

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def has_digit(text: str) -> str:
    return f"coalesce(regexp_matches({text}, '[0-9]'), false)"


def parse_amount(text: str) -> str:
    return f"TRY_CAST(regexp_replace({text}, '[^0-9]', '', 'g') AS BIGINT)"


def parse_rating(text: str) -> str:
    number = f"regexp_extract({text}, '[0-9]+([.,][0-9]+)?')"
    return f"coalesce(TRY_CAST(replace({number}, ',', '.') AS DOUBLE), 0)"


def split_lines(text: str) -> str:
    return f"string_split(coalesce({strip_whitespace(text)}, 'Chưa có'), chr(10))"


def parse_review_label(text: str) -> str:
    return f"coalesce(nullif({strip_whitespace(split_lines(text) + '[1]')}, ''), 'Chưa có đánh giá')"


def review_count(text: str) -> str:
    return f"coalesce({parse_amount(split_lines(text) + '[2]')}, 0)"


def day(text: str) -> str:
    matches_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d?') AND {text} >= '0001'"
    )
    return f"(CASE WHEN {matches_format} THEN TRY_CAST({text} AS DATE) END)"


def parse_timestamp(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    matches_format = (
        f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} AND {text} >= '0001'"
    )
    return f"(CASE WHEN {matches_format} THEN {parsed} END)"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def weekday_label(date: str) -> str:
    return f"{list(WEEKDAYS)}[isodow({date})]"


def is_peak_holiday(date: str) -> str:
    holidays = ", ".join(f"DATE '{holiday}'" for holiday in PEAK_HOLIDAY_DATES)
    return f"({date} IN ({holidays}))"


def normalize_name(name: str) -> str:
    """Normalize a name. DuckDB lacks NFD; stripping accents is equivalent except for Hangul."""
    normalized = f"replace(lower(strip_accents({name})), 'đ', 'd')"
    return rf"regexp_replace({normalized}, '[^\pL\pN]', '', 'g')"
