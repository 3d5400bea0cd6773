"""Hotel name normalization, so that spelling variants compare equal."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, regexp_replace, replace


def fold_name(name: Column | str) -> Column:
    """Normalize a name to lowercase alphanumerics, stripping accents and mapping đ to d."""

    # Spark has no Unicode normalization, so this step uses Arrow's vectorized kernels.
    @arrow_udf("string")
    def decompose_and_lowercase(names: pa.Array) -> pa.Array:
        return pc.utf8_lower(pc.utf8_normalize(names, form="NFD"))

    normalized = replace(decompose_and_lowercase(name), lit("đ"), lit("d"))
    return regexp_replace(normalized, r"[^\p{L}\p{N}]+", "")
