"""Tests for versioned table sets and the shared scratch folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from crossline.session import session_options
from crossline.settings import SettingsError
from crossline.sources import table_set
from crossline.sources.files import Folder
from crossline.sources.table_set import Table, TableSet
from crossline.sources.workspace import (
    CHECKPOINT_SETTING,
    compact_partitions,
    create_scratch_folder,
    short_lived_stages,
    stage,
)
from tests.support import frame

PRICES = Table("prices", "ticker STRING, price DOUBLE", key=("ticker",))
LOG = Table("log", PRICES.schema)


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet(spark, str(tmp_path))


def prices(spark, **price_by_ticker):
    return frame(spark, price_by_ticker.items(), PRICES.schema)


def test_keyed_tables_upsert_and_unkeyed_tables_append(spark, tables, monkeypatch):
    monkeypatch.setattr(table_set, "MAX_FOLDERS", 3)
    expected = {}
    for batch in (
        {"A": 1.0, "B": 1.0},
        {"B": 2.0},
        {"B": None, "C": 3.0},
        {"A": 4.0},
        {"C": 5.0},
    ):
        with tables.update() as txn:
            txn.add(PRICES, prices(spark, **batch))
            txn.add(LOG, prices(spark, **batch))
        expected |= batch
        assert sorted(tables.read(PRICES).collect()) == sorted(expected.items())
    assert tables.read(LOG).count() == 7
    assert len(tables.current().folders[PRICES.name]) == 2


def test_compacting_small_updates_does_not_rewrite_large_table(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(table_set, "MAX_FOLDERS", 2)
    with tables.update() as txn:
        txn.replace(PRICES, prices(spark, **dict.fromkeys("ABCDEF", 0.0)))
    [base_folder] = tables.current().folders[PRICES.name]
    for price in (1.0, 2.0, 3.0):
        with tables.update() as txn:
            txn.add(PRICES, prices(spark, A=price))
    assert base_folder in tables.current().folders[PRICES.name]
    assert sorted(tables.read(PRICES).collect()) == [
        ("A", 3.0),
        *[(ticker, 0.0) for ticker in "BCDEF"],
    ]


def test_failed_update_commits_nothing(spark, tables):
    with tables.update() as txn:
        txn.replace(PRICES, prices(spark, A=1.0))
    with pytest.raises(ConnectionError), tables.update() as txn:
        txn.replace(PRICES, prices(spark, A=2.0))
        assert txn.read(PRICES).collect() == [("A", 2.0)]
        raise ConnectionError
    assert tables.read(PRICES).collect() == [("A", 1.0)]


def test_snapshot_is_isolated_from_later_commits(spark, tables):
    with tables.update() as txn:
        txn.replace(PRICES, prices(spark, A=1.0))
    snapshot = tables.current()
    with tables.update() as txn:
        txn.replace(PRICES, prices(spark, A=2.0))
    assert snapshot.read(PRICES).collect() == [("A", 1.0)]


def test_writer_expires_only_its_own_unreferenced_folders(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_set, "KEPT_VERSIONS", 2)
    with TableSet(spark, str(tmp_path)).update() as other_writer_txn:
        other_writer_txn.replace(PRICES, prices(spark, A=0.0))
    for price in range(6):
        with tables.update() as txn:
            txn.replace(PRICES, prices(spark, A=float(price)))
            txn.add(LOG, prices(spark, A=float(price)))
    assert len(list((tmp_path / PRICES.name).iterdir())) == 1 + 2
    assert (tmp_path / other_writer_txn.created[0]).exists()
    assert (tables.read(PRICES).collect(), tables.read(LOG).count()) == (
        [("A", 5.0)],
        6,
    )


def test_latest_version_is_found_without_directory_listing(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "names")
    for version in range(1, 20):
        with tables.update():
            pass
        assert TableSet(spark, str(tmp_path)).current().number == version


def test_folder_refuses_to_remove_paths_it_does_not_own(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(KeyError):
        Folder(spark, str(tmp_path)).remove_own("theirs")
    assert (tmp_path / "theirs").exists()


def test_short_lived_stages_are_deleted_on_context_exit(spark):
    outer_df = stage(prices(spark, A=1.0), "prices")
    with short_lived_stages(spark):
        temp_path = stage(outer_df, "prices").inputFiles()[0]
    assert not Folder(spark, temp_path).exists()
    assert outer_df.count() == 1


def test_second_concurrent_commit_fails(tables):
    with pytest.raises(FileExistsError), tables.update(), tables.update() as faster_txn:
        faster_txn.notes["writer"] = "faster"
    assert tables.current().notes == {"writer": "faster"}


def test_staged_data_is_written_under_checkpoint_folder(spark):
    staged_df = stage(prices(spark, A=1.0), "prices")
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path for path in staged_df.inputFiles()
    )
    assert staged_df.collect() == [("A", 1.0)]


def test_compact_partitions_limits_file_count_without_adaptive_coalescing(spark):
    options = {
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(spark, options):
        staged_df = stage(
            compact_partitions(spark.range(1000).groupBy("id").count()), "counts"
        )
    assert (
        staged_df.count() == 1000
        and len(staged_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    )


def test_cluster_requires_shared_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )
