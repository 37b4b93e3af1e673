"""Table storage tests: atomic commits, concurrent writers and safe file cleanup."""

import os
import re
import time
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import make_df, get_query_plan, collect_sorted_rows
from weirlake.concurrency import run_in_parallel
from weirlake.sources.stored import read_table, table_history
from weirlake.storage import keyed
from weirlake.storage.files import Folder
from weirlake.storage.keyed import DistinctTable, KeyedTable, ResultTable
from weirlake.storage.lease import ConcurrentWriterError, sole_writer
from weirlake.storage.scratch import (
    discard,
    materialize,
    shared_root,
    short_lived_scratch,
)
from weirlake.storage.versioned import (
    MissingTableError,
    SchemaChangeError,
    VersionedTable,
    publish,
)

KEYED_TABLE_SCHEMA = "id bigint, value string, at bigint, deleted boolean"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def make_keyed_table(spark, path):
    return KeyedTable(spark, path, KEYED_TABLE_SCHEMA, ["id"], ["at"])


def test_failed_write_leaves_table_unchanged(spark, path):
    table = VersionedTable(spark, path)
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="halfway"):
        table.replace(
            spark.range(100).selectExpr("if(id < 90, id, raise_error('halfway')) AS id")
        )
    table.draft(spark.range(50))
    assert collect_sorted_rows(read_table(spark, path)) == [(0,), (1,)]


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, tmp_path):
    v1_df = publish(spark.range(1), str(tmp_path), "table")
    v2_df = publish(spark.range(5, 6), str(tmp_path), "table")
    assert (collect_sorted_rows(v1_df), collect_sorted_rows(v2_df)) == ([(0,)], [(5,)])
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "table"), version=1)
    ) == [(0,)]


def test_concurrent_appends_are_all_committed(spark, path):
    batches = [spark.range(n, n + 1) for n in range(8)]
    run_in_parallel(spark, lambda df: VersionedTable(spark, path).append(df), batches)
    assert collect_sorted_rows(read_table(spark, path)) == [(n,) for n in range(8)]
    history_df = table_history(spark, path, last=2).select(
        "version", "rows_written", "stored_rows"
    )
    assert collect_sorted_rows(history_df) == [(7, 1, 7), (8, 1, 8)]


def test_missing_table_raises_unless_schema_is_declared(spark, path):
    with pytest.raises(MissingTableError):
        read_table(spark, path)
    assert VersionedTable(spark, path, "id bigint").read().isEmpty()


def test_append_rejects_column_type_mismatch(spark, path):
    table = VersionedTable(spark, path)
    table.append(spark.range(1))
    with pytest.raises(SchemaChangeError):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_vacuum_removes_only_expired_segments_from_current_run(spark, path):
    previous_run_version = VersionedTable(spark, path).replace(spark.range(1))
    table = VersionedTable(spark, path)
    current_run_version = table.replace(spark.range(2))
    table.replace(spark.range(3))

    assert table.vacuum().files == 0
    assert table.vacuum(timedelta(0)).bytes > 0
    assert not any(map(table.folder.exists, current_run_version.segments))
    assert (
        table.expired_segments(timedelta(0)).keys()
        == previous_run_version.segments.keys()
    )
    assert table.read().count() == 3


def test_folder_rejects_removal_of_unowned_paths(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(KeyError):
        Folder(spark, str(tmp_path)).remove_own("precious")
    assert (tmp_path / "precious").exists()


def test_auto_compaction_preserves_rows(spark, path):
    table = make_keyed_table(spark, path)
    for seq in range(20):
        table.upsert(
            make_df(spark, [(seq % 3, f"v{seq}", seq, seq == 18)], KEYED_TABLE_SCHEMA)
        )
    assert len(table.latest().segments) < 10
    table.upsert(make_df(spark, [(0, "stale", 17, False)], KEYED_TABLE_SCHEMA))
    assert collect_sorted_rows(read_table(spark, path)) == [
        (1, "v19", 19),
        (2, "v17", 17),
    ]


def test_read_with_few_changes_uses_broadcast_anti_join(huge, path):
    table = make_keyed_table(huge, path)
    table.upsert(
        make_df(
            huge,
            [(key, "old", 5, False) for key in [None, *range(100)]],
            KEYED_TABLE_SCHEMA,
        )
    )
    changes = [(None, "new", 6, False), (1, "new", 6, False), (2, "stale", 4, False)]
    table.upsert(make_df(huge, [*changes, (3, None, 6, True)], KEYED_TABLE_SCHEMA))

    assert "BroadcastHashJoin LeftAnti" in get_query_plan(table.read())
    expected = {key: "old" for key in range(100) if key != 3} | {None: "new", 1: "new"}
    assert dict(table.read().select("id", "value").collect()) == expected


@pytest.mark.parametrize("is_seeded", [False, True])
def test_read_with_many_changes_does_not_shuffle_base_segment(
    huge, path, monkeypatch, is_seeded
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    table = make_keyed_table(huge, path)
    base_df = make_df(
        huge,
        [(key, "old", 5, False) for key in [None, *range(100)]],
        KEYED_TABLE_SCHEMA,
    )
    if is_seeded:
        table.seed(base_df)
    else:
        table.upsert(base_df)
    table.compact()
    table.upsert(
        make_df(
            huge,
            [(key, "new", 6, key == 3) for key in [None, *range(50)]],
            KEYED_TABLE_SCHEMA,
        )
    )
    table.upsert(
        make_df(
            huge,
            [(key, "stale", 4, False) for key in range(40, 60)],
            KEYED_TABLE_SCHEMA,
        )
    )

    result_df = table.read().select("id", "value")
    expected = {key: "new" if key < 50 else "old" for key in range(100) if key != 3} | {
        None: "new"
    }
    assert dict(result_df.collect()) == expected
    final_plan = get_query_plan(result_df).split("== Initial Plan ==")[0]
    assert re.findall(r"ShuffleQueryStage.*rowCount=(\d+)", final_plan) == ["71"]


def test_writer_is_rejected_until_other_process_lease_expires(spark, tmp_path):
    with sole_writer(spark, str(tmp_path)), sole_writer(spark, str(tmp_path)):
        other_lease = tmp_path / "_writers/another-process"
        other_lease.touch()
    with pytest.raises(ConcurrentWriterError), sole_writer(spark, str(tmp_path)):
        pytest.fail("two processes may write")
    os.utime(other_lease, (0, 0))
    with sole_writer(spark, str(tmp_path), timedelta(seconds=0.4)):
        lease_files = set(other_lease.parent.iterdir())
        time.sleep(1)
        assert set(other_lease.parent.iterdir()) - lease_files
    assert list(other_lease.parent.iterdir()) == [other_lease]


def test_read_by_keys_pushes_down_range_filters(huge, path):
    table = make_keyed_table(huge, path)
    table.upsert(
        make_df(
            huge, [(key, "v", 1, False) for key in range(-500, 500)], KEYED_TABLE_SCHEMA
        )
    )
    filtered_df = table.read(
        among=make_df(huge, [(-400,), (7,), (8,), (2**40,)], "id bigint")
    )
    assert "GreaterThanOrEqual(id," in get_query_plan(filtered_df)
    assert collect_sorted_rows(filtered_df.select("id")) == [(-400,), (7,), (8,)]


def test_result_table_accumulates_sums_and_drops_zero_count_groups(spark, path):
    schema = "day int, records bigint, amount bigint"
    table = ResultTable(spark, path, schema, ["day"])
    table.add(make_df(spark, [(1, 2, 30), (2, 1, 5)], schema), "records", {})
    table.add(make_df(spark, [(1, 1, -30), (2, -1, -5)], schema), "records", {})
    assert collect_sorted_rows(table.read()) == [(1, 3, 0)]


def test_distinct_table_detects_new_rows_across_compaction(spark, path):
    table = DistinctTable(spark, path, "id bigint", ["id"])
    start_version = table.absorb(make_df(spark, [(1,), (1,), (None,)], "id bigint"))
    table.absorb(make_df(spark, [(1,), (2,), (None,)], "id bigint"))
    assert collect_sorted_rows(table.added_between(start_version, table.compact())) == [
        (2,)
    ]
    assert collect_sorted_rows(table.read()) == [(None,), (1,), (2,)]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_context_removes_only_its_temporary_files_on_exit(spark):
    before_df = materialize(spark.range(3))
    with short_lived_scratch():
        temp_files = materialize(spark.range(3)).inputFiles()
        retained_df = materialize(spark.range(3), lasting=True)
    after_df = materialize(spark.range(3))
    assert not any(Folder(spark, file).exists() for file in temp_files)
    assert before_df.count() == retained_df.count() == after_df.count() == 3


def test_discard_removes_only_materialized_files(spark, path):
    spark.range(3).write.parquet(path)
    source_df = spark.read.parquet(path)
    materialized_df = materialize(source_df)
    discard(source_df, materialized_df)
    assert source_df.count() == 3
    assert not any(
        Folder(spark, file).exists() for file in materialized_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert shared_root(
        SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "/x/"})
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
