from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from retailflow import folders
from retailflow.session import materialize, get_shared_dir
from retailflow.sinks import loads
from retailflow.sinks.loads import PublishedLoads
from retailflow.sinks.tables import TableSpec
from tests.comparison import assert_same_rows, create_df

NAMES_TABLE = TableSpec("names", "id bigint, name string, deleted boolean", key=("id",))
VERSIONS_TABLE = TableSpec(
    "versions", "id bigint, name string, seq bigint", key=("id",), order=("seq",)
)
EVENTS_TABLE = TableSpec("events", "id bigint, name string")


def names(spark, *rows):
    return create_df(spark, "id bigint, name string", rows)


def published(warehouse, spec):
    return PublishedLoads(warehouse.spark, f"{warehouse.root}/{spec.name}")


def test_replayed_load_skips_write_and_reads_previous_snapshot(spark, warehouse):
    warehouse.during("job", 0).log(EVENTS_TABLE).append(names(spark, (1, "a")))
    warehouse.during("job", 1).log(EVENTS_TABLE).append(names(spark, (2, "b")))
    replayed_log = warehouse.during("job", 1).log(EVENTS_TABLE)
    assert_same_rows(replayed_log.read().collect(), [(1, "a")])
    assert_same_rows(
        replayed_log.append(names(spark, (3, "c"))).written().collect(), [(2, "b")]
    )
    assert_same_rows(warehouse.log(EVENTS_TABLE).read().collect(), [(1, "a"), (2, "b")])


def test_failed_write_commits_no_rows(spark, warehouse):
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "id", "if(id < 99, 'a', raise_error('lost')) AS name"
    )
    with pytest.raises(PySparkException):
        warehouse.during("job", 0).log(EVENTS_TABLE).append(failing_df)
    assert warehouse.log(EVENTS_TABLE).read().isEmpty()


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, warehouse):
    warehouse.during("job", 5).log(EVENTS_TABLE).append(names(spark, (1, "a")))
    with pytest.raises(RuntimeError, match="another recovery folder"):
        warehouse.during("job", 0).log(EVENTS_TABLE).append(names(spark, (2, "b")))


def test_detects_concurrent_writer(spark, warehouse):
    stale_table = warehouse.during("slow").table(NAMES_TABLE)
    assert stale_table.is_new
    warehouse.during("quick").table(NAMES_TABLE).upsert(names(spark, (1, "a")))
    with pytest.raises(RuntimeError, match="another job"):
        stale_table.upsert(names(spark, (2, "b")))


def test_table_is_read_only_outside_load(spark, warehouse):
    with pytest.raises(RuntimeError, match="reading only"):
        warehouse.table(NAMES_TABLE).upsert(names(spark, (1, "a")))


def test_ordering_columns_take_precedence_over_write_order(spark, warehouse):
    for row in [(1, "new", 7), (1, "old", 3)]:
        warehouse.during("job").table(VERSIONS_TABLE).upsert(
            create_df(spark, VERSIONS_TABLE.columns, [row])
        )
    assert_same_rows(warehouse.table(VERSIONS_TABLE).read().collect(), [(1, "new", 7)])


def test_fetch_and_search_match_only_current_values(spark, warehouse):
    warehouse.during("job").table(NAMES_TABLE).upsert(
        names(spark, (1, "a"), (2, "a"), (3, None))
    )
    warehouse.during("job").table(NAMES_TABLE).upsert(names(spark, (1, "b")))
    table = warehouse.table(NAMES_TABLE)
    assert_same_rows(
        table.fetch(
            create_df(spark, "name string", [("a",), ("a",), (None,)])
        ).collect(),
        [(2, "a")],
    )
    assert_same_rows(table.search(col("name") == "a").collect(), [(2, "a")])


def test_compaction_preserves_upserts_and_deletes(spark, warehouse):
    rng, expected = random.Random(1), {}
    for batch_id in range(11):
        deleted_key, *upserted_keys = rng.sample(range(8), 3)
        rows = [(key, f"write {batch_id}") for key in upserted_keys]
        table = (
            warehouse.during("job", batch_id)
            .table(NAMES_TABLE)
            .replace(names(spark, (deleted_key, None)), names(spark, *rows))
        )
        assert_same_rows(table.written().collect(), rows)
        expected.pop(deleted_key, None)
        expected.update(rows)
        assert batch_id > 8 or published(warehouse, NAMES_TABLE).superseded() == []

    assert_same_rows(
        warehouse.table(NAMES_TABLE).read().collect(), list(expected.items())
    )
    published_loads = published(warehouse, NAMES_TABLE)
    assert [(folder.first, folder.last) for folder in published_loads.covering(11)] == [
        (0, 8),
        (9, 9),
        (10, 10),
    ]
    assert [folder.last for folder in published_loads.superseded()] == list(range(8))


def test_compacting_small_upserts_does_not_rewrite_large_initial_load(spark, warehouse):
    warehouse.during("job").table(NAMES_TABLE).upsert(
        spark.range(100_000).selectExpr("id", "md5(string(id)) AS name")
    )
    for key in range(9):
        warehouse.during("job").table(NAMES_TABLE).upsert(
            names(spark, (key, "changed"))
        )
    assert [
        (folder.first, folder.last)
        for folder in published(warehouse, NAMES_TABLE).covering(10)
    ] == [(0, 0), (1, 9)]
    counts_df = (
        warehouse.table(NAMES_TABLE)
        .read()
        .selectExpr("count(*)", "count_if(name = 'changed')")
    )
    assert counts_df.first() == (100_000, 9)


def test_empty_write_leaves_no_load_directory(spark, warehouse):
    assert (
        warehouse.during("job", 0)
        .log(EVENTS_TABLE)
        .append(names(spark))
        .written()
        .isEmpty()
    )
    assert [
        path.name for path in Path(warehouse.root, EVENTS_TABLE.name).rglob("*")
    ] == ["_staged"]


def test_write_lists_only_latest_directory_group(spark, warehouse, monkeypatch):
    listed_paths = []
    list_entries = folders.entry_names
    monkeypatch.setattr(loads, "WRITES_PER_GROUP", 2)
    monkeypatch.setattr(
        folders,
        "entry_names",
        lambda spark, path: listed_paths.append(path) or list_entries(spark, path),
    )
    for batch_id in range(6):
        listed_paths.clear()
        warehouse.during("job", batch_id).log(EVENTS_TABLE).append(
            names(spark, (batch_id, "a"))
        )
    assert {Path(path).name for path in listed_paths if "/_staged/" not in path} == {
        EVENTS_TABLE.name,
        "writes=2",
    }
    assert warehouse.log(EVENTS_TABLE).read().count() == 6


def test_fetch_finds_sparse_and_boundary_keys(spark, warehouse):
    spec = replace(NAMES_TABLE, range_by="id")
    rng = random.Random(1)
    keys = [-(2**63), -1, 0, 2**63 - 1, *rng.sample(range(1, 1 << 21), 12_000)]
    warehouse.during("job").table(spec).upsert(
        names(spark, *((key, "a") for key in keys))
    )
    for num_keys in (4, 300, 9000):
        key_rows = [(key,) for key in keys[:num_keys]]
        assert_same_rows(
            warehouse.table(spec)
            .fetch(create_df(spark, "id bigint", key_rows))
            .select("id")
            .collect(),
            key_rows,
        )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in path for path in files
    )
