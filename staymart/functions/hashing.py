"""Compact hash digests for wide keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

DIGEST_COLUMNS = ["digest_high", "digest_low"]


def digest(*columns: str) -> list[Column]:
    """Return a 128-bit hash of the columns, split across the two ``DIGEST_COLUMNS``.

    The probability of any collision among a trillion distinct keys is about one in 10^15.
    """
    # Spark's hash skips nulls, so also hash a null indicator to capture their positions.
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    return [
        expr(f"xxhash64('{alias}', {hash_args}) AS {alias}") for alias in DIGEST_COLUMNS
    ]
