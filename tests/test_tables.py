"""Tests for table writes: replacing matching rows, preserving others and recovering from interruption."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest

from tagtide.schemas import ANSWERS, TableSpec, conform_schema
from tagtide.sources import keyed
from tagtide.sources.catalog import append_snapshot, create_if_absent, scan_table
from tagtide.sources.files import SupersededFolderCleaner
from tagtide.sources.keyed import KeyedTable
from tagtide.sources.tables import SHARDS_SETTING, Table
from tests.compare import rows
from tests.executed import capture_executed_plans
from tests.tables import HUGE_ID, day

PARTITIONED_SPEC = TableSpec(
    "daily", "day date, tag string, n bigint", partition_by="day"
)
SHARDED_SPEC = TableSpec("keyed", "id bigint", shard_by=("id",))
EXISTING_ROWS = [(day(1), "a", 1), (day(2), "a", 2), (day(2), "b", 3)]


def create_daily_df(spark, values: list[tuple]):
    return spark.createDataFrame(pa.table(list(zip(*values)), ["day", "tag", "n"]))


def list_parquet_files(folder: str, pattern: str) -> set[Path]:
    return set(Path(folder).glob(f"{pattern}/*.parquet"))


@pytest.fixture
def table(spark, out) -> Table:
    daily_table = Table(spark, out, PARTITIONED_SPEC)
    daily_table.overwrite(create_daily_df(spark, EXISTING_ROWS))
    return daily_table


def test_missing_table_reads_as_empty(spark, out):
    df = Table(spark, out, PARTITIONED_SPEC).read()
    assert (df.columns, df.collect()) == (["day", "tag", "n"], [])


def test_replace_preserves_unmatched_rows_and_unaffected_partition_files(
    spark, table, out
):
    unaffected_files = list_parquet_files(out, "daily.parquet/day=2024-01-01")
    for _ in range(2):
        table.replace(
            create_daily_df(spark, [(day(2), "a", 8), (day(3), "c", 9)]), ["day", "tag"]
        )
    assert rows(table.read()) == [
        EXISTING_ROWS[0],
        (day(2), "a", 8),
        EXISTING_ROWS[2],
        (day(3), "c", 9),
    ]
    assert list_parquet_files(out, "daily.parquet/day=2024-01-01") == unaffected_files


def test_overwrite_with_empty_df_clears_partition(spark, table):
    table.overwrite_partitions(
        create_daily_df(spark, EXISTING_ROWS).limit(0), [day(2), day(9)]
    )
    assert rows(table.read()) == EXISTING_ROWS[:1]


def test_retry_recovers_rows_after_interrupted_commit(spark, table, monkeypatch):
    def retire_then_interrupt(cleaner, name):
        original_retire(cleaner, name)
        raise KeyboardInterrupt

    updates_df = create_daily_df(spark, [(day(2), "a", 8)])
    original_retire = SupersededFolderCleaner.retire
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SupersededFolderCleaner, "retire", retire_then_interrupt)
        table.replace(updates_df, ["day", "tag"])
    assert rows(table.read()) == EXISTING_ROWS[:1]

    table.replace(updates_df, ["day", "tag"])
    assert rows(table.read()) == [EXISTING_ROWS[0], (day(2), "a", 8), EXISTING_ROWS[2]]
    table.replace(create_daily_df(spark, [(day(2), "a", 9)]), ["day", "tag"])
    table.replace(create_daily_df(spark, [(day(1), "a", 7)]), ["day", "tag"])
    assert rows(table.read()) == [(day(1), "a", 7), (day(2), "a", 9), EXISTING_ROWS[2]]


def test_replace_writes_partition_once_and_retains_backup(spark, table, out):
    for n in (7, 8, 9):
        updates_df = create_daily_df(spark, [(day(2), "a", n)])
        plans = capture_executed_plans(
            spark, lambda: table.replace(updates_df, ["day", "tag"])
        )
        writes = [
            plan
            for plan in plans
            if re.search(r"Arguments: file:\S*daily.parquet", plan)
        ]
        assert len(writes) == 1
    (backup_dir,) = Path(out).glob("daily.parquet.replaced/day=2024-01-02/*")
    assert rows(spark.read.parquet(str(backup_dir))) == [
        row[1:] for row in EXISTING_ROWS[1:]
    ]


def test_upsert_preserves_existing_files_and_compacts_only_small_segments(
    spark, out, monkeypatch
):
    def get_max_per_id(df):
        return df.groupBy("id").max("n").toDF("id", "n")

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(keyed, "MAX_SEGMENTS", 3)
    table = KeyedTable(
        spark, out, TableSpec("keyed", "id bigint, n bigint"), get_max_per_id
    )
    assert not table.exists() and rows(table.read()) == []
    table.upsert(spark.range(200_000).selectExpr("id", "0 AS n"))
    files_before = list_parquet_files(out, "keyed.parquet/*")
    for n in (1, 3, 3, 2):
        table.upsert(spark.range(199_980, 200_020).selectExpr("id", f"{n} AS n"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SupersededFolderCleaner, "retire", raise_interrupt)
        table.upsert(spark.range(1).selectExpr("id", "4 AS n"))
    assert files_before < list_parquet_files(out, "keyed.parquet/*")
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert rows(table.read().groupBy("n").count()) == [(0, 199_979), (3, 40), (4, 1)]
    assert rows(table.read(spark.range(199_979, 199_981))) == [
        (199_979, 0),
        (199_980, 3),
    ]


def test_merge_preserves_shard_count_and_rewrites_only_affected_shards(
    spark, out, settings
):
    def upsert(ids_df):
        Table(spark, out, SHARDED_SPEC).merge(
            ids_df, lambda existing_df, new_df: existing_df.union(new_df).distinct()
        )

    settings({SHARDS_SETTING: "3"})
    upsert(spark.range(50))
    files_before = list_parquet_files(out, "keyed.parquet/shard*")
    settings({SHARDS_SETTING: "5"})
    upsert(spark.range(7, 8))
    assert rows(Table(spark, out, SHARDED_SPEC).read()) == [(n,) for n in range(50)]
    assert len(files_before & list_parquet_files(out, "keyed.parquet/shard*")) == 2


def test_shards_within_partition_are_replaced_and_cleared_independently(spark, out):
    table = Table(spark, out, replace(PARTITIONED_SPEC, shard_by=("tag",)))
    initial_rows = [
        (day(day_number), f"tag{n}", n) for day_number in (1, 2) for n in range(9)
    ]
    table.overwrite(create_daily_df(spark, initial_rows))
    files_before = list_parquet_files(out, "daily.parquet/day=*/shard*")
    table.replace(create_daily_df(spark, initial_rows[-1:]), ["day", "tag"])
    assert (
        len(files_before - list_parquet_files(out, "daily.parquet/day=*/shard*")) == 1
    )
    table.replace_scope(
        create_daily_df(spark, initial_rows).limit(0),
        create_daily_df(spark, initial_rows[1:]).drop("n"),
    )
    assert rows(table.read()) == initial_rows[:1]


def test_overwrite_rejects_mismatched_partition_layout(spark, out):
    create_daily_df(spark, EXISTING_ROWS).write.parquet(PARTITIONED_SPEC.path(out))
    with pytest.raises(ValueError, match="not a folder partitioned by"):
        Table(spark, out, PARTITIONED_SPEC).overwrite(
            create_daily_df(spark, EXISTING_ROWS[:1])
        )
    assert rows(Table(spark, out, PARTITIONED_SPEC).read()) == EXISTING_ROWS


def test_conform_schema_casts_fills_and_drops(spark):
    batch_df = spark.range(1).selectExpr(
        f"'{HUGE_ID}' AS N", "'2024-01-02' AS day", "1 AS `a.b`"
    )
    assert rows(conform_schema(batch_df, PARTITIONED_SPEC.schema)) == [
        (day(2), None, HUGE_ID)
    ]


def test_catalog_table_appends_by_column_name_and_recovers_data_after_drop(spark, out):
    create_if_absent(spark, "Named_History", PARTITIONED_SPEC, f"{out}/it's here")
    append_snapshot(create_daily_df(spark, EXISTING_ROWS), "Named_History")
    spark.sql("DROP TABLE named_history")
    create_if_absent(spark, "Named_History", PARTITIONED_SPEC, f"{out}/it's here")
    reordered_df = create_daily_df(spark, EXISTING_ROWS[:1]).selectExpr(
        "n", "day", "0 AS extra"
    )
    append_snapshot(reordered_df, "NAMED_HISTORY")
    stored_rows = rows(scan_table(spark, "named_history", PARTITIONED_SPEC))
    assert stored_rows == [EXISTING_ROWS[0], (day(1), None, 1), *EXISTING_ROWS[1:]]


def test_scan_table_maps_source_columns_to_declared_schema(spark):
    columns = ["DATE '2024-01-01' AS `current_date`", "7.0 AS `owner.user_id`"]
    spark.range(1).selectExpr(*columns).createOrReplaceTempView("foreign_answers")
    answers_df = scan_table(
        spark, "foreign_answers", ANSWERS, {"current_date": "snapshot_date"}
    )
    assert rows(answers_df, "snapshot_date", "owner_user_id", "post_id") == [
        (day(1), 7, None)
    ]
