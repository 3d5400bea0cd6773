"""Streaming crawl monitoring: hourly offer counts per city, and crawl sessions."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from staymart.functions.conditions import all_not_null
from staymart.functions.dates import parse_timestamp
from staymart.functions.text import clean_text, has_digit
from staymart.schemas import LONG, STRING, TIMESTAMP, build_schema
from staymart.scratch import materialize
from staymart.sources.table import Table
from staymart.sources.warehouse import Warehouse
from staymart.streaming.sinks import build_foreach_batch_writer, build_upsert_writer
from staymart.vocabulary import SOLD_OUT, UNNAMED

CITY_HOURS_SCHEMA = build_schema(
    city=STRING,
    hour_start=TIMESTAMP,
    offers=LONG,
    priced_offers=LONG,
    sold_out_offers=LONG,
    unnamed_offers=LONG,
)
SESSIONS_SCHEMA = build_schema(
    city=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    offers=LONG,
    priced_offers=LONG,
)


def city_hours(warehouse: Warehouse) -> Table:
    """Return the table maintained by :func:`count_city_hours`."""
    return warehouse.table("city_hours", CITY_HOURS_SCHEMA, ["city", "hour_start"])


def count_city_hours(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count total, priced, sold-out and unnamed offers per city and crawl hour."""
    is_unnamed = isnull("hotel_name") | clean_text("hotel_name").isin("", UNNAMED)
    hourly_counts = _group_by_window(raw, 60).agg(
        *_offer_count_aggs(),
        count_if(col("price_vnd") == SOLD_OUT).alias("sold_out_offers"),
        count_if(is_unnamed).alias("unnamed_offers"),
    )
    hourly_counts = hourly_counts.withColumn("hour_start", col("window.start"))
    return build_upsert_writer(
        hourly_counts, warehouse, "city_hours", city_hours(warehouse)
    )


def crawl_sessions(warehouse: Warehouse) -> Table:
    """Return the table maintained by :func:`track_crawl_sessions`."""
    return warehouse.table("crawl_sessions", SESSIONS_SCHEMA, ["city", "started_at"])


def track_crawl_sessions(
    raw: DataFrame, warehouse: Warehouse, gap_minutes: int = 30
) -> DataStreamWriter:
    """Sessionize offers per city, starting a new session after a gap of over ``gap_minutes``.

    Spark's session window would shuffle all of a city's offers to one task. Instead, offers are
    pre-aggregated per city into tumbling windows of ``gap_minutes``, which cannot span two
    sessions. The windows are merged with adjacent stored sessions, so a late offer can still
    merge two sessions, and only changed sessions are written.
    """
    table = crawl_sessions(warehouse)
    gap_seconds = gap_minutes * 60

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        time_range_aggs = F.min("seen_at").alias("started_at"), F.max("seen_at").alias(
            "ended_at"
        )
        windows = materialize(
            _group_by_window(batch_df, gap_minutes)
            .agg(*time_range_aggs, *_offer_count_aggs())
            .drop("window")
        )
        bounds = (
            unix_seconds(F.min("started_at")) - gap_seconds,
            unix_seconds(F.max("ended_at")) + gap_seconds,
        )
        min_ts, max_ts = (
            timestamp_seconds(lit(bound or 0)) for bound in windows.agg(*bounds).first()
        )
        adjacent_sessions = table.read().filter(
            (col("ended_at") >= min_ts) & (col("started_at") <= max_ts)
        )
        table.upsert(
            _get_changed_sessions(adjacent_sessions, windows, gap_seconds), tag
        )

    return build_foreach_batch_writer(
        raw.filter(all_not_null("city")), warehouse, "crawl_sessions", process_batch
    )


def _group_by_window(raw: DataFrame, minutes: int) -> GroupedData:
    timestamped = raw.withColumn("seen_at", parse_timestamp("crawl_time"))
    return timestamped.groupBy("city", window("seen_at", f"{minutes} minutes"))


def _offer_count_aggs() -> list[Column]:
    return [
        count("*").alias("offers"),
        count_if(has_digit("price_vnd")).alias("priced_offers"),
    ]


def _get_changed_sessions(
    stored_sessions: DataFrame, windows: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return sessions containing a new window, plus superseded stored keys marked ``removed``."""
    intervals = stored_sessions.withColumn("new", lit(False))
    intervals = intervals.unionByName(windows.withColumn("new", lit(True)))
    window_spec = Window.partitionBy("city").orderBy("started_at", "new")
    previous_max_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = (
        intervals.withColumn(
            "pause", unix_seconds("started_at") - unix_seconds(previous_max_end)
        )
        .withColumn("session", count_if(col("pause") > gap_seconds).over(window_spec))
        .groupBy("city", "session")
        .agg(
            F.min("started_at").alias("first"),
            F.max("ended_at").alias("ended_at"),
            F.sum("offers").alias("offers"),
            F.sum("priced_offers").alias("priced_offers"),
            F.max("new").alias("changed"),
            collect_list(when(~col("new"), col("started_at"))).alias("stored_starts"),
        )
    )
    start_times = explode(array_union(array("first"), "stored_starts"))
    changes = sessions.filter("changed").withColumn("started_at", start_times)
    return changes.withColumn("removed", col("started_at") != col("first"))
