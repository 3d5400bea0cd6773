"""Tests for table storage, backups, inputs and scratch space. Edge-case strings are synthetic."""

import csv
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from staymart import schemas
from staymart.scratch import clearing_scratch, materialize, get_app_scratch_dir
from staymart.session import run_concurrently
from staymart.sources.csv_backup import read_backup, write_backup
from staymart.sources.folders import SUCCESS_MARKER_OPTIONS, VersionedFolder
from staymart.sources.inputs import read_table
from staymart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import create_df, make_raw_offer

ID_SCHEMA = schemas.build_schema(id=schemas.LONG)


@pytest.fixture
def table(warehouse):
    return warehouse.table("numbers", ID_SCHEMA)


def ids(df) -> list[int]:
    return sorted(row[0] for row in collect_sorted_rows(df))


def create_failing_df(spark):
    """Return a DataFrame that raises in its last partition, to simulate a partial write."""
    return spark.range(0, 40, numPartitions=4).filter(
        assert_true(col("id") < 39).isNull()
    )


def test_table_is_created_on_first_write_and_can_be_reopened(spark, warehouse, table):
    assert not table.exists() and ids(table.read()) == []
    assert ids(table.append(spark.range(0))) == [] and table.exists()
    table.append(spark.range(2))
    assert ids(table.append(spark.range(1, 3))) == [1, 2]
    reopened = Warehouse(spark.newSession(), warehouse.root).table("numbers", ID_SCHEMA)
    assert ids(reopened.read()) == [0, 1, 1, 2]


def test_replace_can_read_from_target_table(spark, table):
    table.append(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") * 10).alias("id")))
    table.append(spark.range(1, 2))
    assert ids(table.read()) == [0, 1, 10, 20] and ids(snapshot_df) == [0, 1, 2]
    assert [Path(path).stem for path in table.superseded_paths()] == ["00000001-append"]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged_and_cleans_up(spark, table, write):
    table.append(spark.range(2))
    with pytest.raises(Exception, match="is not true"):
        getattr(table, write)(create_failing_df(spark).coalesce(1))
    assert ids(table.read()) == [0, 1] and len(table.folder.find("*")) == 1


def test_read_ignores_uncommitted_files(spark, table):
    table.append(spark.range(2))
    writer = spark.range(5, 9).write.options(
        **dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")
    )
    writer.parquet(f"{table.folder.path}/00000002-replace.0")
    assert table.superseded_paths() == []
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]
    assert table.superseded_paths() == [f"{table.folder.path}/00000002-replace.0"]


def test_tagged_write_is_idempotent(spark, table):
    for tag, start in (("job-1", 0), ("job-11", 5), ("job-1", 9)):
        stored_df = table.append(spark.range(start, start + 1), tag)
    assert ids(stored_df) == [0] and ids(table.read()) == [0, 5]


@pytest.mark.parametrize("tag", ["../elsewhere", "job-*"])
def test_rejects_tags_with_path_traversal_or_wildcards(spark, table, tag):
    table.append(spark.range(1), "job-1")
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), tag)


def test_replay_overwrites_only_replayed_batches_even_if_empty(spark, table):
    schema = "id long, batch_id long"
    table.replace_batches(
        create_df(spark, schema, [(1, -1), (2, 2), (3, 3), (4, 4)]), [-1, 2, 3]
    )
    table.replace_batches(create_df(spark, schema, [(20, 2), (21, 2)]), [2, 3])
    assert_same_rows(table.read("batch_id"), [(1, -1), (20, 2), (21, 2)])


def test_database_exposes_current_tables_to_sql(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), "shown").table("numbers", ID_SCHEMA)
    assert (
        spark.table("shown.fact_prices").dtypes
        == create_df(spark, schemas.FACT_PRICES, []).dtypes
    )
    table.append(spark.range(2))
    table.replace_batches(create_df(spark, "id long, batch_id long", [(7, 1)]), [1, 2])
    assert ids(spark.sql("SELECT * FROM shown.numbers")) == [0, 1, 7]
    table.replace(spark.table("shown.numbers").filter("id > 0"))
    assert ids(spark.table("shown.numbers")) == [1, 7]


def test_tables_are_registered_in_catalog_by_default(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "My prices")).table("numbers", ID_SCHEMA).append(
        spark.range(2)
    )
    spark.sql("DROP VIEW my_prices.numbers")
    Warehouse(spark.newSession(), str(tmp_path / "My prices")).table(
        "numbers", ID_SCHEMA
    )
    assert ids(spark.sql("SELECT * FROM my_prices.numbers")) == [0, 1]


def test_upserts_are_idempotent_visible_in_sql_and_compacted(
    spark, tmp_path, monkeypatch
):
    def pairs_to_df(*pairs):
        return create_df(spark, "key string, value long", pairs)

    def assert_table_rows(*pairs) -> None:
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(spark.table("keyed.pairs"))
            == collect_sorted_rows(pairs)
        )

    monkeypatch.setattr("staymart.sources.table.FOLD_EVERY", 4)
    table = Warehouse(spark, str(tmp_path), "keyed").table(
        "pairs", pairs_to_df().schema, ["key"]
    )
    table.upsert(pairs_to_df(("a", 1), (None, 1)))
    for _ in range(2):
        table.upsert(pairs_to_df((None, 2)))
    assert_table_rows(("a", 1), (None, 2))
    table.upsert(pairs_to_df(("b", 3)))
    assert_table_rows(("a", 1), (None, 2), ("b", 3))
    assert len(table.superseded_paths()) == 4
    table.upsert(
        pairs_to_df(("a", 0), (None, 4)).withColumn("removed", col("value") == 0)
    )
    assert_table_rows((None, 4), ("b", 3))


def test_vacuum_deletes_only_superseded_writes_from_current_process(
    spark, warehouse, table
):
    spark.range(9).write.parquet(f"{table.folder.path}/00000001-append.other")
    for size in (1, 2):
        table.replace(spark.range(size))
    assert warehouse.vacuum()["numbers"] > 0 and warehouse.vacuum() == {"numbers": 0}
    remaining = [name.partition(".")[0] for name in table.folder.find("*")]
    assert remaining == ["00000001-append", "00000003-replace"] and ids(
        table.read()
    ) == [0, 1]


def test_paths_are_made_absolute_and_may_contain_spaces(spark, tmp_path):
    assert VersionedFolder(spark, "relative/").path == f"file:{Path.cwd()}/relative"
    table = Warehouse(spark, str(tmp_path / "hotel prices 100%")).table(
        "numbers", ID_SCHEMA
    )
    table.append(spark.range(2))
    assert ids(table.read()) == [0, 1]


def test_missing_column_raises_on_write_and_read(spark, warehouse, tmp_path):
    missing_rating_df = create_df(spark, schemas.RAW_BATCHES, [make_raw_offer()]).drop(
        "rating"
    )
    with pytest.raises(schemas.MissingColumnsError, match="rating"):
        warehouse.raw.append(missing_rating_df)
    assert warehouse.raw.folder.find("*") == []
    missing_rating_df.write.parquet(str(tmp_path / "raw_offers.parquet"))
    with pytest.raises(schemas.MissingColumnsError, match="rating"):
        read_table(spark, str(tmp_path), "raw_offers")


def test_backup_round_trips_special_characters_and_is_standard_csv(spark, tmp_path):
    texts = [
        None,
        "",
        '""',
        '"',
        "a\r\nb",
        "\r",
        "\n",
        "\\N",
        " a ",
        "\\",
        'a\\"b',
        "\0",
        "#",
        ",",
    ]
    texts += [
        "\ufeffcity",
        "city",
        "null",
        "\t",
        "\N{LINE SEPARATOR}",
        "\U0001f334" * 9000,
    ]
    rows = [(a, b, *[a] * 6, b) for a in texts for b in texts] + [
        tuple(schemas.RAW.names)
    ] * 2
    folder = write_backup(
        create_df(spark, schemas.RAW, rows).repartition(3), str(tmp_path)
    )
    assert_same_rows(read_backup(spark, str(tmp_path)), rows)

    records = []
    for file in Path(urlparse(folder).path).glob("*.csv"):
        assert file.read_bytes().startswith(b"\xef\xbb\xbfcity,hotel_name,")
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == schemas.RAW.names
        records += data_rows
    assert_same_rows(records, [[value or "" for value in row] for row in rows])


def test_backup_replaces_previous_backup_only_on_success(spark, tmp_path):
    def to_raw_offers(df):
        return df.select(*(col("id").alias(name) for name in schemas.RAW.names))

    with pytest.raises(FileNotFoundError):
        read_backup(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("unrelated")
    write_backup(to_raw_offers(spark.range(5)), str(tmp_path))
    write_backup(to_raw_offers(spark.range(7, 8)), str(tmp_path))
    with pytest.raises(Exception, match="is not true"):
        write_backup(to_raw_offers(create_failing_df(spark)), str(tmp_path))
    assert ids(read_backup(spark, str(tmp_path))) == ["7"]
    prefixes = {
        path.name.partition(".")[0] for path in tmp_path.glob("[!.]*") if path.is_file()
    }
    assert prefixes == {"00000002-backup", "notes"} and not [
        *tmp_path.glob("*00000001-*")
    ]
    write_backup(to_raw_offers(spark.range(0)), str(tmp_path))
    assert ids(read_backup(spark, str(tmp_path))) == []


def test_backup_from_another_run_is_superseded_but_not_deleted(spark, tmp_path):
    previous_backup = tmp_path / "00000007-backup.0.00000.csv"
    previous_backup.write_text(
        ",".join(schemas.RAW.names) + "\n" + ",".join("x" * 9) + "\n"
    )
    (tmp_path / "00000007-backup.0.complete").touch()
    write_backup(create_df(spark, schemas.RAW, [make_raw_offer()]), str(tmp_path))
    assert (
        ids(read_backup(spark, str(tmp_path))) == ["Huế"] and previous_backup.exists()
    )


def test_materialize_writes_to_shared_scratch_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(get_app_scratch_dir(spark)).path in file for file in files
    )


def test_clearing_scratch_deletes_only_dirs_created_in_scope(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with clearing_scratch(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert existing_file.exists() and not any(
        file.parent.exists() for file in scoped_files
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark, table):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: table.append(spark.range(1)))
    assert ids(table.read()) == [0]


def mock_session_without_checkpoints(master: str, configured_dir: str | None) -> Mock:
    session = Mock(conf={"spark.checkpoint.dir": configured_dir})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    return session


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_uses_configured_checkpoint_dir(master):
    session = mock_session_without_checkpoints(master, "hdfs:///shared")
    get_app_scratch_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_app_scratch_dir(mock_session_without_checkpoints(master, None))
