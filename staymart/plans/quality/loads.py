"""Per-batch data quality checks for the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    regexp_replace,
    unix_seconds,
    when,
    zeroifnull,
)

from staymart.functions.dates import parse_timestamp
from staymart.functions.text import clean_text, has_digit, parse_amount
from staymart.operators.joins import join_lookup
from staymart.operators.ordered import value_band, with_running_aggregate
from staymart.plans.star.staging import (
    violates_any_rule,
    get_join_key_rules,
    get_rejection_rules,
)
from staymart.schemas import RAW
from staymart.scratch import materialize
from staymart.vocabulary import SOLD_OUT


def reconcile_loads(raw: DataFrame) -> DataFrame:
    """Count each batch's rows by load status: sold out, unpriced, rejected or staged."""
    status = (
        when(col("price_vnd") == SOLD_OUT, "sold_out")
        .when(~has_digit("price_vnd").eqNullSafe(True), "unpriced")
        .when(violates_any_rule(get_rejection_rules()), "rejected")
        .otherwise("staged")
    )
    offers = raw.select(
        "batch_id",
        status.alias("fate"),
        parse_amount("price_vnd").cast("decimal(38,0)").alias("price"),
        violates_any_rule(get_join_key_rules()).alias("keyless"),
    )
    is_staged = col("fate") == "staged"
    return offers.groupBy("batch_id").agg(
        count("*").alias("raw_rows"),
        *(
            count_if(col("fate") == name).alias(f"{name}_rows")
            for name in ("sold_out", "unpriced", "rejected", "staged")
        ),
        count_if(is_staged & isnull("price")).alias("overflow_rows"),
        count_if(is_staged & ~col("keyless")).alias("fact_rows"),
        zeroifnull(F.sum(when(is_staged, col("price")))).alias("price_total"),
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each text column per batch: null, blank, padded and distinct counts, max length."""
    unpivoted = raw.unpivot("batch_id", RAW.names, "column_name", "value")
    value_counts = unpivoted.groupBy("batch_id", "column_name", "value").count()
    stripped = clean_text("value")
    checks = {
        "null_rows": isnull("value"),
        "blank_rows": stripped == "",
        "padded_rows": (stripped != "") & (stripped != col("value")),
    }
    return value_counts.groupBy("batch_id", "column_name").agg(
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ),
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
    )


def profile_price_formats(raw: DataFrame) -> DataFrame:
    """Return each price text format, with digits masked as 9, and its range of parsed prices."""
    text_counts = raw.groupBy("batch_id", "price_vnd").count()
    price = parse_amount("price_vnd")
    return text_counts.groupBy(
        regexp_replace("price_vnd", "[0-9]", "9").alias("shape")
    ).agg(
        F.sum("count").alias("offers"),
        count_distinct("batch_id").alias("batches"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def count_late_offers(raw: DataFrame) -> DataFrame:
    """Count each batch's offers that are older than the latest offer of all earlier batches."""
    offers = raw.select("batch_id", parse_timestamp("crawl_time").alias("seen_at"))
    batches = offers.groupBy("batch_id").agg(F.max("seen_at").alias("newest"))
    bucket = value_band("batch_id")
    running_max = with_running_aggregate(
        batches, [], ["batch_id"], bucket, F.max, col("newest")
    )
    watermarks = materialize(
        running_max.select("batch_id", col("before").alias("newest_before"))
    )
    lag = unix_seconds("newest_before") - unix_seconds("seen_at")
    delay = when(lag > 0, lag)
    return (
        join_lookup(offers, watermarks, ["batch_id"])
        .groupBy("batch_id")
        .agg(
            count("seen_at").alias("timed_rows"),
            F.max("newest_before").alias("newest_before"),
            count(delay).alias("late_rows"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
