from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fieldtrace.session import (
    CHECKPOINT_SETTING,
    create_local_dataframe,
    new_scratch_path,
    get_shared_dir,
)
from fieldtrace.sources import store
from tests.builders import collect_as_dict


def rows(spark, *values: tuple):
    return create_local_dataframe(spark, values, "slice string, item int")


def test_reading_unpublished_table_raises(workspace):
    with pytest.raises(FileNotFoundError):
        workspace.table("absent").read()


def test_failed_write_preserves_previous_version(spark, workspace):
    table = workspace.table("with space")
    previous_df = table.publish(rows(spark, ("a", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.publish(
            spark.range(4).selectExpr("'b' as slice", "int(1 / (id - 3)) as item")
        )
    assert table.read().collect() == [("a", 1)]
    assert table.publish(rows(spark, ("c", 3))).collect() == [("c", 3)]
    assert previous_df.collect() == [("a", 1)]


def test_empty_partitioned_table_preserves_schema(spark, workspace):
    empty_df = workspace.table("empty", partition_by=["slice"]).publish(rows(spark))
    assert (
        empty_df.dtypes == [("slice", "string"), ("item", "int")] and empty_df.isEmpty()
    )


def test_sorted_table_evaluates_input_once(spark, workspace):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda x: call_count.add(1) or x, "long")
    numbers_df = spark.range(0, 100, numPartitions=2).select(
        counting_udf("id").alias("number")
    )
    stored_df = workspace.table("numbers", sort_by=["number"]).publish(numbers_df)
    assert set(collect_as_dict(stored_df, "number")) == set(range(100))
    assert call_count.value == 100 and not numbers_df.storageLevel.useDisk


def test_upsert_replaces_by_key_and_is_idempotent_after_compaction(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 2)
    table = workspace.table("sliced", keys=["slice"], partition_by=["slice"])
    table.upsert(rows(spark, ("a", 1), ("a", 2), ("b", 3)), batch=0)
    table.upsert(rows(spark, ("a", 4)), batch=1)
    assert collect_as_dict(table.read(), "item", "slice") == {3: "b", 4: "a"}

    table.upsert(rows(spark, ("c", 5), ("a", 6)), batch=2)
    assert table.properties()["whole"]
    reopened = workspace.table("sliced", keys=["slice"], partition_by=["slice"])
    reopened.upsert(rows(spark, ("a", 4)), batch=1)
    reopened.upsert(rows(spark), batch=3)
    assert collect_as_dict(reopened.read(), "item", "slice") == {3: "b", 5: "c", 6: "a"}


def test_read_does_not_require_upsert_keys(spark, workspace):
    table = workspace.table("sliced", keys=["slice"])
    table.upsert(rows(spark, ("a", 1), ("b", 2)))
    table.upsert(rows(spark, ("a", 3)))
    assert collect_as_dict(workspace.table("sliced").read(), "slice", "item") == {
        "a": 3,
        "b": 2,
    }


def test_open_table_reads_new_versions_with_arbitrary_start_version(spark, workspace):
    Path(workspace.path, "aged/version=7").mkdir(parents=True)
    reader = workspace.table("aged")
    assert not reader.exists()
    for item in (1, 2):
        workspace.table("aged").publish(rows(spark, ("a", item)))
    assert [marker["version"] for marker in reader.versions()] == [8, 9]
    assert reader.read().collect() == [("a", 2)]


def fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_cluster_scratch_path_uses_configured_checkpoint_dir():
    assert new_scratch_path(fake_session("yarn", "hdfs:///scratch/")).startswith(
        "hdfs:///scratch/f"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            get_shared_dir(fake_session(master, None))
