"""Test stored tables, catalog naming and scratch storage."""

from dataclasses import replace
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stakebook.session import run_concurrently
from stakebook.storage import tables
from stakebook.storage.files import (
    is_finished,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from stakebook.storage.tables import StoredTable
from stakebook.storage.targets import GOLD, OPERATIONS, SEEDS, SILVER, Target
from stakebook.storage.warehouse import Warehouse
from tests.support import inject_executor_failure, create_df, collect_sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "k string, v int", values)


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), keys=["k"])
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    snapshot_df = table.read()
    table.upsert(rows(("a", 6), (None, 7), ("d", 8)))
    table.upsert(rows(("b", 9)), replacing=rows(("b", 0), ("c", 0), ("d", 0)))

    assert collect_sorted_tuples(
        StoredTable(spark, str(tmp_path), keys=["k"]).read()
    ) == [(None, 7), ("a", 6), ("b", 9)]
    assert collect_sorted_tuples(
        table.read(only=rows((None, 0), (None, 0), ("c", 0)))
    ) == [(None, 7)]
    assert snapshot_df.count() == 5


def test_upsert_compaction_preserves_deletes(warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_AT", 2)
    table = warehouse.table(GOLD, "things", ["k"], warehouse.by_hash("k"))
    table.replace(rows(("c", 7), ("d", 8)))
    for batch_id, key in enumerate("abab"):
        table.upsert(
            rows((key, batch_id)),
            f"batch-{batch_id}",
            replacing=rows(*[("c", 0)] * (batch_id == 0)),
        )
    table.upsert(rows(("a", 99)), label="batch-2")

    assert [change.kind for change in table.changes()] == ["full", "upsert"]
    published_df = warehouse.publish_stored(GOLD, "things", table)
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(published_df)
        == [("a", 2), ("b", 3), ("d", 8)]
    )
    table.compact()
    assert len(table.changes()) == 1 and collect_sorted_tuples(table.original()) == [
        ("c", 7),
        ("d", 8),
    ]


def test_batch_cost_does_not_grow_with_history(warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_AT", 3)
    table = warehouse.table(SILVER, "log", partitioning=warehouse.by_hash("k"))
    for batch_id in range(20):
        table.append(rows((f"key {batch_id}", batch_id)), f"batch-{batch_id}")
    assert collect_sorted_tuples(table.append(rows(("replayed", 0)), "batch-4")) == [
        ("key 4", 4)
    ]
    assert collect_sorted_tuples(table.read(), "v") == list(zip(range(20)))

    checked_paths = []
    monkeypatch.setattr(
        tables,
        "is_finished",
        lambda spark, path: checked_paths.append(path) or is_finished(spark, path),
    )
    bucket_rows = (
        table.read(only=rows(("key 7", 0))).select("v", F.input_file_name()).collect()
    )
    assert len(checked_paths) == 4
    assert (
        7 in dict(bucket_rows)
        and len({Path(file).parent.name for _, file in bucket_rows}) == 1
    )


def test_changing_bucket_count_does_not_lose_rows(warehouse, rows):
    warehouse.table(SILVER, "log", partitioning=warehouse.by_hash("k")).append(
        rows(*((str(n), n) for n in range(9)))
    )
    table = warehouse.table(
        SILVER, "log", partitioning=replace(warehouse, buckets=5).by_hash("k")
    )
    assert collect_sorted_tuples(table.read(rows(("3", 0), ("8", 0)), by=["k"])) == [
        ("3", 3),
        ("8", 8),
    ]


def test_append_is_idempotent_per_label(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    table.append(rows(("a", 1)), "first")
    assert collect_sorted_tuples(table.append(rows(("b", 2)), "first")) == [("a", 1)]
    table.append(rows(("a", 1)), "second")
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("a", 1)]


def test_failed_write_preserves_last_committed_state(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), keys=["k"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="cut off"):
        table.upsert(inject_executor_failure(rows(("a", 2))), "retried")
    assert collect_sorted_tuples(table.read()) == [("a", 1)]

    table.upsert(rows(("a", 2)), "retried")
    assert collect_sorted_tuples(table.read()) == [("a", 2)]


@pytest.mark.parametrize(
    "target, area, names",
    [
        (Target("dev"), SILVER, ("SILVER_DEV", "ANALYTICS_STAGING")),
        (Target("prod", schema="ignored"), GOLD, ("GOLD_PROD", "ANALYTICS")),
        (Target("ci_prod"), SEEDS, ("BRONZE_DEV", "UNKNOWN_PR")),
        (Target("ci_dev", ci_schema=" pr_12 "), GOLD, ("GOLD_DEV", "PR_12")),
        (Target("ops_prod", schema=" ops_main "), GOLD, ("GOLD_DEV", "OPS_MAIN")),
        (Target("prod", database="house"), OPERATIONS, ("HOUSE", "MONITORING")),
        (
            Target("ci_prod", database="house"),
            OPERATIONS,
            ("OPERATIONS_PROD", "UNKNOWN_PR"),
        ),
        (Target("ops_dev", schema="x"), OPERATIONS, ("OPERATIONS_DEV", "X")),
    ],
)
def test_target_resolves_database_and_schema_names(target, area, names):
    assert (target.database_name(area), target.schema_name(area)) == names


@pytest.mark.parametrize("name", ["staging", "ops_dev"])
def test_invalid_targets_are_rejected(name):
    with pytest.raises(ValueError):
        Target(name)


def test_publish_replaces_table_and_views_read_new_data(spark, tmp_path, rows):
    warehouse = Warehouse(
        spark,
        str(tmp_path / "it's a folder"),
        Target("ci_dev", ci_schema="pr-7"),
        "publishing",
    )
    assert warehouse.name(GOLD, "things") == "publishing__gold_dev__pr_7.things"

    warehouse.publish_table(GOLD, "things", rows(("a", 1)))
    warehouse.publish_view(
        SILVER, "names", f"SELECT k FROM {warehouse.name(GOLD, 'things')}"
    )
    warehouse.publish_table(GOLD, "things", rows(("b", 2)))
    assert collect_sorted_tuples(warehouse.read(SILVER, "names")) == [("b",)]

    warehouse.publish_table(GOLD, "things", rows(("c", 3)).drop("v"))
    assert collect_sorted_tuples(warehouse.read(GOLD, "things")) == [("c",)]


def test_materialize_writes_to_shared_dir(spark, rows):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    assert all(
        str(shared_dir) in file for file in materialize(rows(("a", 1))).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(rows):
    def exists_on_disk(df):
        return all(
            Path(file.removeprefix("file:")).exists() for file in df.inputFiles()
        )

    before_df = materialize(rows(("a", 1)))
    with scratch_scope():
        scoped_df = materialize(before_df)
        assert exists_on_disk(scoped_df)
    after_df = materialize(before_df)
    assert [exists_on_disk(df) for df in (before_df, scoped_df, after_df)] == [
        True,
        False,
        True,
    ]


def test_concurrent_writes_restore_session_config(cluster, monkeypatch):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    cluster.conf.set(config_key, "false")
    first_started = Event()
    second_started = Event()
    first_finished = Event()
    original_write = DataFrameWriter.parquet
    observed_values = []

    def write_in_order(writer, *args, **options):
        started, can_proceed = (
            (second_started, first_finished)
            if first_started.is_set()
            else (first_started, second_started)
        )
        started.set()
        assert can_proceed.wait(60)
        observed_values.append(cluster.conf.get(config_key))
        original_write(writer, *args, **options)

    def run_first_write():
        materialize(cluster.range(1))
        first_finished.set()

    def run_second_write():
        assert first_started.wait(60)
        materialize(cluster.range(1))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_in_order)
    run_concurrently(cluster, run_first_write, run_second_write)
    assert (observed_values, cluster.conf.get(config_key)) == (
        ["true", "true"],
        "false",
    )
