"""End-to-end CLI tests, from ingesting stored pages to querying the warehouse."""

import re

import pyarrow.parquet as pq
import pytest

from staymart.catalog import QUERIES
from staymart.cli import main
from staymart.plans.star import sql as star_sql
from staymart.plans.star.maintenance import COMPACTED_SCHEMA
from tests.brute_force import extract_raw_offers
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> None:
    main(command.split())


def test_list_prints_every_query_with_description(capsys):
    run("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)
    assert all(description.endswith(".") for _, description in lines)


def test_plan_writes_full_and_sampled_searches(small_dir, tmp_path):
    plan_args = (
        f"--cities {small_dir}/search_cities.parquet --first-date 2026-05-01 --days 2"
    )
    run(f"plan {plan_args} --out {tmp_path}/all")
    run(f"plan {plan_args} --out {tmp_path}/drawn --draws 70")
    plan, samples = (
        collect_sorted_rows(pq.read_table(tmp_path / name)) for name in ("all", "drawn")
    )
    assert (len(plan), len(samples)) == (30, 70) and {
        sample[1:] for sample in samples
    } <= set(plan)


def test_default_plan_covers_thirty_nights_in_fifteen_cities(tmp_path):
    run(f"plan --out {tmp_path}/all")
    assert len(set(collect_sorted_rows(pq.read_table(tmp_path / "all")))) == 450


def test_collect_restore_refresh_and_report(small_dir, warehouse, tmp_path):
    warehouse_arg = f"--warehouse {warehouse.root}"
    pages_arg = f"--pages {small_dir}/result_pages.parquet"
    run(f"collect {warehouse_arg} {pages_arg} --backup {tmp_path}/backup --count 12")
    run(f"restore {warehouse_arg} --backup {tmp_path}/backup")
    run(f"refresh {warehouse_arg} --strict --holidays")
    run(f"query reconcile_loads --data {warehouse.root} --out {tmp_path}/loads")
    loads = pq.read_table(
        tmp_path / "loads", columns=["batch_id", "raw_rows", "fact_rows"]
    )
    fact_count = warehouse.facts.read().count()
    assert fact_count > 0
    assert_same_rows(loads, [(1, 12, fact_count // 2), (2, 12, fact_count // 2)])


def test_update_loads_only_selected_batches(awkward_dir, warehouse):
    run(
        f"update --warehouse {warehouse.root} --raw {awkward_dir}/raw_offers.parquet --batches 2 7"
    )
    assert collect_sorted_rows(
        warehouse.facts.read("batch_id").select("batch_id").distinct()
    ) == [(2,), (7,)]


def test_adopt_repair_and_compact(awkward_dir, warehouse):
    warehouse_arg = f"--warehouse {warehouse.root}"
    run(f"adopt stg_offers dim_hotels fact_prices --data {awkward_dir} {warehouse_arg}")
    run(f"repair --run-id first {warehouse_arg}")
    run(f"compact {warehouse_arg}")
    repaired_df = warehouse.facts.read("old_hotel_key")
    assert_same_table(repaired_df, run_sql(star_sql.REPAIRED_FACTS, awkward_dir))
    compacted_df = warehouse.table("stg_offers_compacted", COMPACTED_SCHEMA).read()
    assert_same_table(compacted_df, run_sql(star_sql.COMPACTED_STAGING, awkward_dir))


def test_extract_loads_every_card(awkward_dir, warehouse):
    run(
        f"extract --warehouse {warehouse.root} --pages {awkward_dir}/result_pages.parquet"
    )
    assert_same_rows(
        warehouse.raw.read(), [row[2:] for row in extract_raw_offers(awkward_dir)]
    )


def test_status_lists_superseded_paths_after_overwrite(small_dir, warehouse, capsys):
    for _ in range(2):
        warehouse.import_tables(small_dir, "dim_date")
    run(f"status --warehouse {warehouse.root}")
    output = capsys.readouterr().out
    assert re.search(rf"dim_date *\|{warehouse.dates.read().count()} ", output)
    assert re.findall(r"superseded: .*/(\w+/\d+)-", output) == ["dim_date/00000001"]


def test_stream_processes_each_file_exactly_once(awkward_dir, warehouse):
    for _ in range(2):
        run(
            f"stream staging --warehouse {warehouse.root} --inbox {awkward_dir}/raw_offers.parquet"
        )
    assert_same_table(
        warehouse.staging.read(), run_sql(star_sql.STAGED_OFFERS, awkward_dir)
    )
