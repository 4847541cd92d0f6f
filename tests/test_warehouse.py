"""Tests that table writes are atomic and rewrite only the affected partitions."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlewick.runtime import run_concurrently
from candlewick.schemas import INT, TEXT, schema
from candlewick.sources.scratch import (
    CHECKPOINT_SETTING,
    RollingTable,
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from candlewick.sources.warehouse import TableSpec, Warehouse
from tests.rows import make_df, values

ROW_SCHEMA = schema(year=INT, name=TEXT, n=INT)
BY_YEAR = TableSpec("by_year", ROW_SCHEMA, partition_by="year")
UNPARTITIONED = TableSpec("undivided", ROW_SCHEMA)
ROWS = [(2024, "a", 1), (2025, "b", 2)]


def collect_rows(df) -> list:
    return values(df, *ROW_SCHEMA.names)


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(BY_YEAR)
    table.replace(make_df(spark, ROW_SCHEMA, ROWS))
    return table


@pytest.mark.parametrize("spec", [BY_YEAR, UNPARTITIONED])
def test_empty_table_preserves_schema(spark, warehouse, spec):
    table = warehouse.table(spec)
    empty_df = make_df(spark, ROW_SCHEMA, [])
    assert not table.exists() and table.read().collect() == []
    for create in (table.create_if_absent, lambda: table.replace(empty_df)):
        create()
        assert table.exists() and table.read().collect() == []
        assert warehouse.view(spec.name).dtypes == empty_df.dtypes


def test_create_if_absent_preserves_existing_rows(table):
    assert collect_rows(table.create_if_absent().read()) == ROWS


def test_failed_write_leaves_table_unchanged(warehouse, table):
    failing_expr = F.when(
        F.col("year") == 2025, F.raise_error(F.lit("disk full"))
    ).otherwise(0)
    with pytest.raises(Exception, match="disk full"):
        table.rewrite(lambda df: df.withColumn("n", failing_expr))
    assert (
        collect_rows(table.read()) == collect_rows(warehouse.view(BY_YEAR.name)) == ROWS
    )


def test_reads_use_snapshot_isolation(spark, warehouse, table):
    table_df = table.read()
    view_df = warehouse.view(BY_YEAR.name)
    table.replace(make_df(spark, ROW_SCHEMA, [(2026, "c", 3)]))
    assert collect_rows(table_df) == collect_rows(view_df) == ROWS
    assert (
        collect_rows(table.read())
        == collect_rows(warehouse.view(BY_YEAR.name))
        == [(2026, "c", 3)]
    )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse, table):
    unaffected_files = table.read(["2024"]).inputFiles()
    table.upsert(make_df(spark, ROW_SCHEMA, [(2025, "b", 7), (2026, "c", 3)]), ["name"])
    assert table.read(["2024"]).inputFiles() == unaffected_files
    assert collect_rows(warehouse.view(BY_YEAR.name)) == [
        ROWS[0],
        (2025, "b", 7),
        (2026, "c", 3),
    ]


def test_partition_key_change_appends_rows_to_target_partition(table):
    table.rewrite(lambda df: df.withColumn("year", F.lit(2024)), ["2025"])
    assert table.partitions() == ["2024"]
    assert values(table.read(), "name") == ["a", "b"]


def test_consolidate_compacts_appended_folders_and_preserves_increment(spark, table):
    table.append(make_df(spark, ROW_SCHEMA, ROWS[1:]), increment="seventh")
    unaffected_files = table.read(["2024"]).inputFiles()
    table.consolidate()
    assert len({Path(file).parent for file in table.read(["2025"]).inputFiles()}) == 1
    assert table.read(["2024"]).inputFiles() == unaffected_files
    assert (collect_rows(table.read()), table.increment()) == (
        [*ROWS, ROWS[1]],
        "seventh",
    )


def test_concurrent_write_conflict_fails_second_commit(spark, table):
    def commit_concurrent_write(df):
        table.replace(make_df(spark, ROW_SCHEMA, [(2026, "first", 3)]))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(commit_concurrent_write)
    assert values(table.read(), "name") == ["first"]


@pytest.mark.parametrize(
    "pattern", ["seed", "seed/*.parquet"], ids=["folder", "single file"]
)
def test_seed_is_fully_copied_and_never_modified(spark, warehouse, tmp_path, pattern):
    make_df(spark, ROW_SCHEMA, ROWS).coalesce(1).write.parquet(str(tmp_path / "seed"))
    (seed_path,) = map(str, tmp_path.glob(pattern))
    table = warehouse.table(BY_YEAR).create_if_absent([seed_path])
    assert collect_rows(warehouse.view(BY_YEAR.name)) == ROWS
    assert collect_rows(table.read(["2025"])) == ROWS[1:]

    table.replace(make_df(spark, ROW_SCHEMA, [(2025, "z", 9)]), ["2025"])
    assert collect_rows(table.read()) == [ROWS[0], (2025, "z", 9)]
    assert not any(seed_path in path for path in table.read().inputFiles())
    assert collect_rows(spark.read.parquet(seed_path)) == ROWS


def test_reopened_warehouse_finds_existing_tables(spark, warehouse, table):
    reopened = Warehouse(spark, warehouse.root, "reopened")
    reopened.table(BY_YEAR).create_if_absent()
    assert collect_rows(spark.sql("SELECT * FROM reopened.by_year")) == ROWS


def test_drop_namespace_preserves_data(spark, tmp_path):
    root = str(tmp_path / "the team's tables")
    Warehouse(spark, root, "dropped").table(BY_YEAR).replace(
        make_df(spark, ROW_SCHEMA, ROWS)
    )
    spark.sql("DROP NAMESPACE dropped CASCADE")
    Warehouse(spark, root, "dropped").table(BY_YEAR).create_if_absent()
    assert collect_rows(spark.table("dropped.by_year")) == ROWS


def test_only_unreferenced_folders_are_superseded(spark, table):
    assert table.superseded_folders() == []
    table.replace(make_df(spark, ROW_SCHEMA, [(2025, "z", 9)]), ["2025"])
    (folder,) = table.superseded_folders()
    assert collect_rows(spark.read.parquet(folder)) == ROWS[1:]
    assert collect_rows(table.read()) == [ROWS[0], (2025, "z", 9)]


def test_sorted_table_is_globally_ordered_across_files(skewed_spark):
    warehouse = Warehouse.scratch(skewed_spark)
    df = skewed_spark.range(1000).selectExpr("2024 + id div 500 AS year", "id AS n")
    warehouse.table(TableSpec("ordered", ROW_SCHEMA, "year", sort_by=["n"])).replace(
        df.repartition(5)
    )
    files = sorted(Path(urlparse(warehouse.root).path).rglob("*.parquet"))
    assert len(files) > 2
    assert [n for file in files for n in pq.read_table(file)["n"].to_pylist()] == list(
        range(1000)
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_short_lived_scratch_deletes_only_folders_created_in_context(spark):
    existing_folder = create_scratch_folder(spark)
    with short_lived_scratch():
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
    folders = [existing_folder, *scoped_folders, create_scratch_folder(spark)]
    assert [Path(folder).exists() for folder in folders] == [True, False, False, True]


def test_rolling_table_retains_only_source_and_latest_state(spark):
    source_df = materialize(spark.range(3))
    intermediate_dfs = []

    def double_ids(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[-1].selectExpr("2 * id AS id")

    table = RollingTable(source_df)
    first_df = table.advance(double_ids)
    second_df = table.advance(double_ids)
    with pytest.raises(Exception, match="broken pass"):
        table.advance(
            lambda df: double_ids(df).selectExpr("bigint(raise_error('broken pass'))")
        )

    files = (
        df.inputFiles()[0] for df in (source_df, second_df, first_df, *intermediate_dfs)
    )
    assert [Path(urlparse(file).path).exists() for file in files] == [True] * 2 + [
        False
    ] * 4
    assert values(table.rows, "id") == [0, 4, 8]


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        create_scratch_folder(spark)
