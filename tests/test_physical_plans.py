"""Test physical plans for column pruning, shuffles and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from staymart.operators.sizes import MAX_INLINE_SLOTS, ensure_parallelism, in_hot_group
from staymart.plans.collection import queries as collection
from staymart.plans.prices import availability, history, levels, trends
from staymart.plans.prices import queries as prices
from staymart.plans.quality.integrity import price_outliers
from staymart.plans.star.facts import build_facts
from staymart.plans.star.hotels import build_hotels, get_incoming_hotels
from staymart.plans.star.staging import build_staging
from staymart.sources.inputs import read_table, read_tables
from tests.compare import get_physical_plan, collect_sorted_rows


def largest_task_share(df: DataFrame, column: str) -> float:
    partition_counts_df = df.groupBy(spark_partition_id()).agg(count(column))
    sizes = [size for _, size in collect_sorted_rows(partition_counts_df)]
    return max(sizes) / sum(sizes)


def test_staging_has_no_shuffle_or_python_udf(spark, small_dir):
    plan = get_physical_plan(build_staging(read_table(spark, small_dir, "raw_offers")))
    assert (
        not re.search("Exchange|Python|Arrow", plan) and "IsNotNull(price_vnd)" in plan
    )


@pytest.mark.parametrize(
    "query", [collection.extract_offer_cards, collection.sample_card_per_page]
)
def test_pages_are_parsed_once_without_a_shuffle(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert len(re.findall(r"\) MapInArrow", plan)) == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<page_id:bigint,html:string>" in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(prices.latest_prices(spark, small_dir))
    pushed_filters, read_schema = (
        re.search(f"{label}: (.*)", plan)[1]
        for label in ("PushedFilters", "ReadSchema")
    )
    assert (
        "IsNotNull(crawl_time)" in pushed_filters
        and "GreaterThanOrEqual(price_vnd,10000)" in pushed_filters
    )
    assert "rating" not in read_schema and "checkout_date" not in read_schema


def test_hotels_use_partial_aggregation_and_avoid_single_partition_numbering(
    spark, small_dir
):
    staging_df = read_table(spark, small_dir, "stg_offers")
    assert "partial_max" in get_physical_plan(get_incoming_hotels(staging_df))
    assert not re.search(
        "Window|SinglePartition", get_physical_plan(build_hotels(staging_df))
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        prices.cheapest_hotels(spark, small_dir)
    )


def test_dimensions_are_broadcast_only_if_they_are_small(spark, small_dir, request):
    tables = read_tables(spark, small_dir, "stg_offers", "dim_hotels", "dim_date")
    assert "hashpartitioning" not in get_physical_plan(build_facts(*tables))
    request.getfixturevalue("as_if_large")
    plan = get_physical_plan(build_facts(*tables))
    assert "Broadcast" not in plan and "_salt" in plan


@pytest.mark.parametrize(
    "report, names, scans",
    [
        (levels.weekend_premium, ["fact_prices", "dim_hotels"], 1),
        (trends.lead_time_curve, ["stg_offers"], 1),
        (trends.waiting_odds, ["stg_offers"], 1),
        (history.earlier_prices, ["stg_offers"], 1),
        (history.price_changes, ["stg_offers"], 1),
        (availability.sold_out_spells, ["raw_offers"], 1),
        (price_outliers, ["stg_offers"], 2),
    ],
)
def test_large_table_scan_count_including_probe_queries(
    spark, awkward_dir, as_if_large, report, names, scans
):
    large_df, *other_dfs = read_tables(spark, awkward_dir, *names)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert collect_sorted_rows(
        report(large_df.mapInArrow(count_rows, large_df.schema), *other_dfs)
    )
    assert rows_read.value == scans * large_df.count()


def test_only_large_groups_are_hot(spark, as_if_large):
    df = spark.range(300).select(least("id", lit(200)).alias("key"))
    assert collect_sorted_rows(df.filter(in_hot_group(df, ["key"])).distinct()) == [
        (200,)
    ]


def test_all_groups_are_treated_as_hot_when_inline_limit_is_exceeded(
    spark, as_if_large
):
    df = spark.range(20 * (MAX_INLINE_SLOTS + 5) + 1).select(expr("id div 20 AS key"))
    assert df.filter(~in_hot_group(df, ["key"])).isEmpty()


def test_hot_key_price_history_is_distributed_across_partitions(spark, as_if_large):
    staging_df = spark.range(20_000).select(
        *(lit("hot").alias(name) for name in ("city", "hotel_name")),
        lit(date(2026, 1, 1)).alias("checkin_date"),
        timestamp_seconds(col("id") * 4).alias("crawl_time"),
        (col("id") + 500_000).alias("price_vnd"),
    )
    changes_df = history.price_changes(staging_df)
    comparisons_df = history.earlier_prices(staging_df, hours=1)
    assert largest_task_share(changes_df, "previous_price") < 0.25
    assert largest_task_share(comparisons_df, "earlier_price") < 0.25


def test_inputs_with_few_splits_are_repartitioned_regardless_of_size(spark):
    cores = spark.sparkContext.defaultParallelism
    single_split_df, parallel_df = (
        spark.range(0, 10**10, numPartitions=n) for n in (1, cores)
    )
    assert ("Exchange" in get_physical_plan(ensure_parallelism(single_split_df))) == (
        cores > 1
    )
    assert ensure_parallelism(parallel_df) is parallel_df
