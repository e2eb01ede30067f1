"""Tests for atomic multi-table publishing and the scratch directory used for staging."""

import re
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from starkeep import Partitioning, Store, StoreError, Table
from starkeep.plans.tables import CUSTOMER
from starkeep.session import JOB_DEFAULTS, run_concurrently
from starkeep.sources.scratch import get_scratch_dir, stage, staging_scope
from tests.support import row_multiset, explain_plan

NUMBERS = Table("numbers", {"id": "bigint"})
OTHERS = Table("others", {"id": "bigint"})
PARTITIONED_NUMBERS = Table(
    "numbers", {"id": "bigint"}, partitioning=Partitioning("ten", "id DIV 10")
)


def ids(rows):
    return sorted(row.id for row in rows.collect())


def local(uri):
    return Path(urlparse(uri).path)


def folder_names(store):
    return [local(path).name for path in store.latest().paths(PARTITIONED_NUMBERS)]


def test_update_is_atomic_and_isolated_from_readers(spark, store):
    with store.update() as draft:
        draft.replace(NUMBERS, spark.range(2))
    previous_release = store.latest()
    with store.update() as draft:
        draft.replace(NUMBERS, draft.read(NUMBERS).withColumn("id", col("id") + 10))
        draft.append(OTHERS, spark.range(1))
        assert ids(draft.read(NUMBERS)) == [10, 11]
        assert ids(store.read(NUMBERS)) == [0, 1]
        assert not store.latest().has(OTHERS)
    assert (ids(store.read(NUMBERS)), ids(store.read(OTHERS))) == ([10, 11], [0])
    assert ids(previous_release.read(NUMBERS)) == [0, 1]


def test_failed_update_is_not_visible_after_retry(spark, store):
    with pytest.raises(ZeroDivisionError), store.update() as draft:
        draft.append(NUMBERS, spark.range(2))
        raise ZeroDivisionError
    with store.update() as draft:
        draft.append(NUMBERS, spark.range(2))
    assert ids(store.read(NUMBERS)) == [0, 1]


def test_write_conflict_fails_the_later_publish(spark, store):
    with pytest.raises(StoreError, match="published"), store.update() as slow_draft:
        slow_draft.replace(NUMBERS, spark.range(1))
        with store.update() as fast_draft:
            fast_draft.replace(NUMBERS, spark.range(3))
    assert ids(store.read(NUMBERS)) == [0, 1, 2]


def test_update_without_writes_publishes_nothing(store):
    with store.update():
        pass
    assert store.latest().number == 0


def test_missing_table_raises_and_cleared_table_is_empty(store):
    with pytest.raises(StoreError, match="no table numbers"):
        store.read(NUMBERS)
    with store.update() as draft:
        draft.clear(NUMBERS)
    assert store.read(NUMBERS).dtypes == [("id", "bigint")]
    assert ids(store.read(NUMBERS)) == []


def test_working_copy_does_not_modify_original(store_of):
    original = store_of(src_customer=[(1, 2, 3)])
    original_files = sorted(local(original.location).rglob("*"))
    copy = original.working_copy()
    with copy.update() as draft:
        draft.append(CUSTOMER, draft.read(CUSTOMER))
    assert row_multiset(copy.working_copy().read(CUSTOMER)) == {(1, 2, 3): 2}
    assert row_multiset(original.read(CUSTOMER)) == {(1, 2, 3): 1}
    assert sorted(local(original.location).rglob("*")) == original_files


def test_rewrite_migrates_unpartitioned_table_then_replaces_only_selected_partitions(
    spark, store
):
    with store.update() as draft:
        draft.replace(NUMBERS, spark.range(30))
        draft.rewrite(PARTITIONED_NUMBERS, [0], lambda rows: rows.filter("id <> 5"))
    previous_paths = set(store.latest().paths(PARTITIONED_NUMBERS))
    with store.update() as draft:
        draft.rewrite(PARTITIONED_NUMBERS, [1], lambda rows: rows.filter("id <> 15"))
    release = store.latest()
    assert [
        local(path).name
        for path in previous_paths - set(release.paths(PARTITIONED_NUMBERS))
    ] == ["ten=1"]
    assert ids(release.read(PARTITIONED_NUMBERS)) == [
        n for n in range(30) if n not in (5, 15)
    ]
    assert ids(release.read(PARTITIONED_NUMBERS, [2])) == list(range(20, 30))


def test_small_appends_are_partitioned_and_support_partition_pruning(spark, store):
    for start, end in ((8, 12), (19, 21)):
        with store.update() as draft:
            draft.append(PARTITIONED_NUMBERS, spark.range(start, end))
    assert folder_names(store) == ["ten=0", "ten=1", "ten=1", "ten=2"]
    copy = store.working_copy()
    with copy.update() as draft:
        draft.append(PARTITIONED_NUMBERS, spark.range(15, 16))
    pruned_df = copy.latest().read(PARTITIONED_NUMBERS, [1, 7])
    assert ids(pruned_df) == [10, 11, 15, 19]
    assert re.search(
        r"PartitionFilters: \[ten#\d+ IN \(1,7\)", explain_plan(pruned_df, "formatted")
    )
    assert ids(copy.latest().read(PARTITIONED_NUMBERS, [])) == []


def test_read_marked_flags_rows_written_after_given_release(spark, store):
    with store.update() as draft:
        draft.append(NUMBERS, spark.range(1))
    previous_release = store.latest()
    with store.update() as draft:
        draft.append(NUMBERS, spark.range(1, 2))
    assert row_multiset(
        store.latest().read_marked(NUMBERS, previous_release, "new")
    ) == row_multiset([(0, False), (1, True)])


def test_job_defaults_apply_to_unset_configs_only_during_update(spark, tmp_path):
    session, (unset_key, overridden_key) = spark.newSession(), list(JOB_DEFAULTS)[-2:]
    session.conf.set(overridden_key, "7")
    store = Store(session, str(tmp_path))
    store.latest()
    assert session.conf.get(unset_key, None) is None
    with store.update():
        assert (session.conf.get(unset_key), session.conf.get(overridden_key)) == (
            JOB_DEFAULTS[unset_key],
            "7",
        )
    assert (session.conf.get(unset_key, None), session.conf.get(overridden_key)) == (
        None,
        "7",
    )


def test_store_can_be_copied_to_another_location(spark, store, tmp_path):
    with store.update() as draft:
        draft.replace(NUMBERS, spark.range(2))
    copied_dir = shutil.copytree(local(store.location), tmp_path / "else where")
    release = Store(spark, str(copied_dir)).latest()
    assert ids(release.read(NUMBERS)) == [0, 1]
    assert all("else where" in path for path in release.paths(NUMBERS))


def test_staging_tables_use_scratch_dir_and_are_deleted_on_scope_exit(spark):
    with staging_scope():
        staged_dfs = run_concurrently(
            spark, lambda: stage(spark.range(3)), lambda: stage(spark.range(2))
        )
        folders = [local(df.inputFiles()[0]).parent for df in staged_dfs]
        assert list(map(ids, staged_dfs)) == [[0, 1, 2], [0, 1]]
    assert {folder.parent for folder in folders} == {local(get_scratch_dir(spark))}
    assert not any(folder.exists() for folder in folders)


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StoreError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
