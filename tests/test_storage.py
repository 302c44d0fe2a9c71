"""Tests for the data lake, shared scratch directory and JDBC warehouse."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from hailway.jobs.retention import find_orphaned_folders
from hailway.schemas import SchemaError
from hailway.session import materialize, new_scratch_path
from hailway.sources.catalog import ExternalTable
from hailway.sources.lake import Lake, MissingTableError
from hailway.sources.warehouse import ReconciliationError, Warehouse
from tests.compare import assert_same_rows
from tests.failures import FAILURE_MESSAGE, inject_call_failures, inject_task_failure


def make_range_df(spark, start, end):
    return spark.range(start, end).withColumn("part", F.col("id") % 3)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_falls_back_to_scratch_env_var_then_warehouse_dir(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/data/tables/"}
    )
    monkeypatch.setenv("HAILWAY_SCRATCH_DIR", "/data/scratch")
    assert new_scratch_path(session).startswith("/data/scratch/")
    monkeypatch.delenv("HAILWAY_SCRATCH_DIR")
    assert new_scratch_path(session).startswith("file:/data/tables/scratch/")


def test_missing_table_error_includes_table_name(lake):
    with pytest.raises(MissingTableError, match="absent"):
        lake.read("absent")


def test_rejects_database_registered_at_different_location(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="name another one"):
        Lake(spark, str(tmp_path), lake.database)


def test_drop_rejects_managed_table(spark, lake):
    spark.range(3).write.saveAsTable(lake.identifier("t"))
    with pytest.raises(ValueError, match="left alone"):
        lake.drop("t")
    assert ids(lake.read("t")) == [0, 1, 2]


def test_locations_and_partition_values_support_special_characters(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "the team's lake é"), "odd_location")
    df = spark.sql(
        "FROM VALUES (1, 'a/b=c'), (2, \"it's 100%\"), (3, NULL) AS t(id, part)"
    )
    for _ in range(2):
        assert_same_rows(lake.replace("t", df, ["part"]), df)
    assert ids(lake.replace("t", df.filter("id = 1"), ["part"])) == [1]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_replace_overwrites_all_rows(spark, lake, partition_by):
    lake.replace("t", make_range_df(spark, 0, 6), partition_by)
    assert ids(lake.replace("t", lake.read("t").filter("id < 2"), partition_by)) == [
        0,
        1,
    ]
    assert ids(spark.sql(f"FROM {lake.identifier('t')}")) == [0, 1]
    assert ids(lake.replace("t", make_range_df(spark, 0, 0), partition_by)) == []


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_failed_replace_preserves_existing_rows(spark, lake, partition_by):
    lake.replace("t", make_range_df(spark, 0, 3), partition_by)
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        lake.replace(
            "t",
            inject_task_failure(make_range_df(spark, 10, 20), "id", F.col("id") == 19),
            partition_by,
        )
    assert ids(lake.read("t")) == [0, 1, 2]


@pytest.mark.parametrize(
    "failures",
    [[1], [2], [3], [3, 4]],
    ids=["register", "step aside", "step in", "step back"],
)
def test_failed_table_swap_preserves_existing_rows_and_retry_succeeds(
    spark, lake, monkeypatch, failures
):
    lake.replace("t", make_range_df(spark, 0, 3), ["part"])
    inject_call_failures(monkeypatch, ExternalTable, "_alter", *failures)
    with pytest.raises(RuntimeError, match=FAILURE_MESSAGE):
        lake.replace("t", make_range_df(spark, 10, 13), ["part"])
    assert ids(lake.read("t")) == [0, 1, 2]
    assert spark.catalog.tableExists(lake.identifier("t")) == (len(failures) == 1)
    assert ids(lake.replace("t", make_range_df(spark, 10, 13), ["part"])) == [
        10,
        11,
        12,
    ]
    assert [
        table.name
        for table in spark.catalog.listTables(lake.database)
        if not table.isTemporary
    ] == ["t"]


@pytest.mark.parametrize(
    "failures",
    [[1], [2], [3], [3, 4]],
    ids=["register", "step aside", "step in", "step back"],
)
def test_multi_partition_exchange_is_atomic(spark, lake, monkeypatch, failures):
    lake.exchange_partitions("t", make_range_df(spark, 0, 3), ["part"])
    unchanged_folders = {
        folder for folder in lake.data_folders("t") if folder.endswith("=2")
    }
    inject_call_failures(monkeypatch, ExternalTable, "_alter", *failures)
    with pytest.raises(RuntimeError, match=FAILURE_MESSAGE):
        lake.exchange_partitions("t", make_range_df(spark, 9, 11), ["part"])
    assert ids(lake.read("t")) == [0, 1, 2]
    lake.exchange_partitions("t", make_range_df(spark, 9, 11), ["part"])
    assert ids(lake.read("t")) == [2, 9, 10]
    assert unchanged_folders and unchanged_folders < lake.data_folders("t")


def test_only_full_replace_can_change_schema_or_partitioning(spark, lake):
    lake.replace("t", make_range_df(spark, 0, 3), ["part"])
    extra_column_df = make_range_df(spark, 5, 7).withColumn("note", F.lit("x"))
    with pytest.raises(SchemaError):
        lake.replace_partitions("t", extra_column_df, ["part"])
    assert_same_rows(lake.replace("t", extra_column_df, ["part"]), extra_column_df)
    assert_same_rows(lake.replace("t", extra_column_df), extra_column_df)


def test_interrupted_partition_replace_resumes_idempotently(spark, lake, monkeypatch):
    def increment_ids():
        lake.replace_partitions(
            "t",
            lake.read("t").withColumn("id", F.col("id") + 100),
            ["part"],
            write_id="once",
        )

    lake.replace("t", make_range_df(spark, 0, 3), ["part"])
    inject_call_failures(monkeypatch, ExternalTable, "_alter", 2)
    with pytest.raises(RuntimeError, match=FAILURE_MESSAGE):
        increment_ids()
    increment_ids()
    increment_ids()
    assert ids(lake.read("t")) == [100, 101, 102]


def test_add_partitions_skips_existing_partitions(spark, lake):
    lake.add_partitions("t", make_range_df(spark, 0, 2), ["part"])
    lake.add_partitions("t", make_range_df(spark, 4, 6), ["part"])
    assert ids(lake.read("t")) == [0, 1, 5]


def test_split_replaces_every_table_even_when_output_is_empty(spark, lake):
    destination = F.when(F.col("id") < 3, "low").otherwise("high")
    table_columns = {"low": ["id"], "high": ["id", "part"]}
    lake.split(make_range_df(spark, 0, 5), destination, table_columns)
    assert_same_rows(lake.read("low"), spark.range(3))
    assert_same_rows(lake.read("high"), make_range_df(spark, 3, 5))
    lake.split(make_range_df(spark, 0, 2), destination, table_columns)
    assert (ids(lake.read("low")), ids(lake.read("high"))) == ([0, 1], [])


def test_tables_do_not_depend_on_orphaned_folders(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake é"), "retention")
    for start in (0, 3):
        lake.replace("plain", make_range_df(spark, start, start + 3))
        lake.split(
            make_range_df(spark, start, start + 3),
            F.lit("all"),
            {"all": ["id"], "none": ["id"]},
        )
    lake.replace("parted", make_range_df(spark, 0, 3), ["part"])
    lake.replace_partitions("parted", make_range_df(spark, 3, 4), ["part"])
    lake.create_view("seen", "plain", ["id"])
    assert find_orphaned_folders(lake, timedelta(hours=1)) == []
    assert (
        find_orphaned_folders(
            Lake(spark, lake.location, "wrong_database"), timedelta(0)
        )
        == []
    )

    orphaned = find_orphaned_folders(lake, timedelta(0))
    assert len(orphaned) == 3
    for file in (
        file
        for folder in orphaned
        for file in Path(folder.removeprefix("file:")).rglob("*.parquet")
    ):
        file.write_bytes(b"deliberately corrupted for this test")
    assert [ids(lake.read(table)) for table in ("plain", "all", "parted")] == [
        [3, 4, 5],
        [3, 4, 5],
        [1, 2, 3],
    ]


def test_failed_warehouse_write_raises_and_preserves_existing_rows(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        warehouse.replace(
            "t", inject_task_failure(spark.range(10, 20), "id", F.col("id") == 19)
        )
    assert ids(warehouse.read("t")) == [0, 1, 2]


def test_warehouse_append_is_idempotent_per_batch(spark, warehouse):
    for batch_id in [0, 0, 1, 1]:
        warehouse.append(
            "t", spark.range(batch_id * 2, batch_id * 2 + 2), {"batch_id": batch_id}
        )
    assert ids(warehouse.read("t")) == [0, 1, 2, 3]


def test_concurrent_appends_preserve_rows_and_drop_staging_tables(
    spark, warehouse, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc
    pending_stream_ids = [2]

    def write_with_concurrent_append(*args):
        original_jdbc(*args)
        if pending_stream_ids:
            warehouse.append(
                "t", spark.range(10, 12), {"stream_id": pending_stream_ids.pop()}
            )

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_concurrent_append)
    warehouse.append("t", spark.range(2), {"stream_id": 1})
    assert ids(warehouse.read("t")) == [0, 1, 10, 11]
    assert warehouse.read(
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') AS own"
    ).collect() == [("T",)]


def test_identical_rows_are_read_without_partition_skew(spark, warehouse):
    warehouse.replace("t", spark.range(40_000).select(F.lit(7).alias("hour")))
    partition_sizes = warehouse.read("t").groupBy(F.spark_partition_id()).count()
    assert (
        partition_sizes.count() == 8
        and partition_sizes.agg(F.max("count")).first()[0] < 8000
    )


def test_duplicates_from_task_retries_are_not_committed(spark, warehouse, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    duplicate_flags = iter([True, False, True, True])

    def write_with_retries(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if next(duplicate_flags):
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_retries)
    warehouse.replace("t", spark.range(3))
    with pytest.raises(ReconciliationError):
        warehouse.replace("t", spark.range(7))
    assert ids(warehouse.read("t")) == [0, 1, 2]


def test_connection_settings_load_from_environment_and_repr_hides_password(
    spark, monkeypatch
):
    # The URL and password are dummy values.
    monkeypatch.setenv("HAILWAY_JDBC_URL", "jdbc:example://host.invalid/db")
    monkeypatch.setenv("HAILWAY_JDBC_PASSWORD", "not-a-password")
    monkeypatch.setenv("HAILWAY_JDBC_CONNECTIONS", "32")
    warehouse = Warehouse.from_environment(spark)
    assert warehouse.max_connections == 32
    assert warehouse.properties == {"password": "not-a-password"}
    assert "not-a-password" not in repr(warehouse)
