"""Tests for incrementally loaded tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, xxhash64

from haulsight.jobs.registration import Registry
from haulsight.sources import files, stores
from haulsight.sources.scratch import materialize, new_scratch_path, scratch_scope
from haulsight.sources.stores import AppendOnlyTable, MergeTable
from haulsight.sources.tables import CARRIERS, CREATE_REQUESTS, SHIPMENT_REGISTRY
from tests.events import ExecutionTracker
from tests.support import assert_rows, timestamp_at, create_df, collect_sorted_rows

SCHEMA = "key string, amount bigint"


def add_up(df):
    return df.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_loads_are_idempotent_for_any_load_id_format(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for load_id in ("day=2025-03-01 [a]*", "day=2025-03-01 [a]*", 7, "7"):
        table.add(create_df(spark, SCHEMA, [("a", 1)]), load_id)
    assert list(map(table.has_load, ["day=2025-03-01 [a]*", 7, "day*"])) == [
        True,
        True,
        False,
    ]
    assert_rows(table.read(), [("a", 1), ("a", 1)])


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, add_up, fold_share=0)
    df = create_df(spark, SCHEMA, [("a", 1)])
    table.add(df, "first")
    with pytest.raises(Exception, match="simulated stop"):
        table.add(
            df.withColumn("amount", raise_error("simulated stop").cast("bigint")),
            "second",
        )
    assert_rows(table.read(), [("a", 1)])

    table.add(df, "other")
    table.add(df, "second")
    assert all(map(table.has_load, ["first", "other", "second"]))
    assert_rows(table.read(), [("a", 3)])


def test_small_loads_do_not_rewrite_large_table(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, add_up)
    large_batch = [(f"k{i}", i) for i in range(20_000)]
    table.add(create_df(spark, SCHEMA, large_batch), 0)
    initial_files = set(table.read().inputFiles())
    for load_id in (1, 2, 3):
        table.add(create_df(spark, SCHEMA, [("k5", 1), ("new", 1)]), load_id)
    assert initial_files < set(table.read().inputFiles())
    assert_rows(
        table.read_keys(create_df(spark, "key string", [("k5",), ("new",)])),
        [("k5", 8), ("new", 3)],
    )

    for load_id in (4, 5):
        table.add(create_df(spark, SCHEMA, large_batch), load_id)
    assert initial_files.isdisjoint(table.read().inputFiles())
    assert_rows(table.read().filter("key IN ('k5', 'k6')"), [("k5", 18), ("k6", 18)])


def test_small_batch_avoids_full_registry_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "ROW_GROUP_BYTES", 16 * 1024)
    registry = Registry(spark, str(tmp_path))
    row_count = 200_000
    template_df = create_df(
        spark,
        SHIPMENT_REGISTRY.schema,
        [("", "ACME", "pending", "Avon", "Bree", 1.0, timestamp_at())],
    )
    registry.seed(
        template_df.crossJoin(spark.range(row_count)).withColumn(
            "shipment_id", F.hex("id")
        )
    )
    requests = [
        (i, timestamp_at(), shipment_id, "ACME", "Avon", "Bree", 5.0)
        for i, shipment_id in enumerate(["ABC", "NEW"])
    ]
    carriers_df = create_df(spark, CARRIERS.schema, [("ACME", "Acme", 2)])
    tracker = ExecutionTracker(spark)
    counts = registry.apply(
        create_df(spark, CREATE_REQUESTS.schema, requests), carriers_df
    )
    assert counts == {"created": 1, "duplicate": 1, "invalid": 0}
    assert 0 < tracker.rows_read() < row_count / 20


def test_loads_are_compacted_without_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(files, "list_names")
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA, xxhash64("key"))
    for i in range(20):
        table.add(create_df(spark, SCHEMA, [(f"k{i}" if i else None, i)]), i)
    assert len(table.read().inputFiles()) < 10
    assert collect_sorted_rows(table.read(), "amount") == [(i,) for i in range(20)]
    keys_df = create_df(spark, "key string", [("k3",), (None,), ("other",)])
    assert_rows(table.read_keys(keys_df), [("k3", 3), (None, 0)])
    assert_rows(table.unseen(keys_df, "key"), [("other",)])


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_table_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(spark.range(3)))
        assert scoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists()
    assert not scoped_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")
