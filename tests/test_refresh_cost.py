"""Test that refresh query plans avoid unnecessary work."""

import re

from staymart.plans.star.hotels import get_incoming_hotels
from staymart.plans.star.staging import get_accepted_offers
from staymart.sources.inputs import read_table
from tests.compare import get_physical_plan


def test_latest_offer_per_hotel_sorts_by_key_hash(spark, small_dir):
    plan = get_physical_plan(
        get_incoming_hotels(read_table(spark, small_dir, "stg_offers"))
    )
    hash_match = re.search(r"xxhash64\(.*city.*hotel_name.*\) AS (\w+#\w+)", plan)
    assert hash_match and f"Arguments: [{hash_match[1]} ASC" in plan


def test_date_and_timestamp_columns_are_parsed_once(spark, small_dir):
    plan = get_physical_plan(
        get_accepted_offers(read_table(spark, small_dir, "raw_offers"))
    )
    parsed_columns = re.findall(r"try_cast\((\w+)#\d+ as (?:date|timestamp)", plan)
    assert sorted(parsed_columns) == ["checkin_date", "checkout_date", "crawl_time"]
