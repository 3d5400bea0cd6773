"""Helpers for building request URLs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, replace, url_encode


def form_encode(text: Column) -> Column:
    """URL-encode text: keep ASCII alphanumerics and ``_.-~``, use ``+`` for spaces, else %XX."""
    # Correct two differences in Spark's encoder: it escapes tildes and leaves asterisks unescaped.
    encoded = replace(url_encode(text), lit("%7E"), lit("~"))
    return replace(encoded, lit("*"), lit("%2A"))


def with_query_string(
    base_url: str, params: Mapping[str, Column | str | int]
) -> Column:
    """Append form-encoded ``params`` to ``base_url`` in order. Non-column values are literals."""
    pairs = [
        concat(lit(f"{name}="), form_encode(lit(value).cast("string")))
        for name, value in params.items()
    ]
    return concat(
        lit(base_url + ("&" if "?" in base_url else "?")), concat_ws("&", *pairs)
    )
