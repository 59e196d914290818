"""Test table consistency and exactly-once writes, including after an interrupted write."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from postlake import filesystem, workspace
from postlake.schemas import DATE, LONG, record
from postlake.sinks.daily import DailyTable
from postlake.sinks.tables import append_table, create_unique_database, read_table
from postlake.sinks.versioned import MergedTable, VersionedTable, replace_table
from tests.comparing import assert_rows

ID_SCHEMA = record(id=LONG)
COUNTER_SCHEMA = record(id=LONG, n=LONG)


def _inject_failure(df):
    return df.selectExpr("if(id = 3, raise_error('stop'), id) AS id")


@pytest.mark.parametrize("in_catalog", [False, True])
def test_append_is_idempotent_only_with_same_token(spark, tmp_path, in_catalog):
    location = f"{tmp_path}/it's 100% odd"
    table = (
        f"{create_unique_database(spark, location)}.numbers" if in_catalog else location
    )
    for token in ("a", None, "a", "b", None):
        append_table(spark.range(1), table, token)
    assert_rows(read_table(spark, table, ID_SCHEMA), [(0,)] * 4)


def test_append_registers_existing_table_missing_from_catalog(spark):
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    spark.range(1).write.parquet(f"{warehouse_dir}/forgotten.db/numbers")
    append_table(spark.range(1, 2), "forgotten.Numbers")
    assert_rows(read_table(spark, "forgotten.numbers", ID_SCHEMA), [(0,), (1,)])


def test_columns_are_matched_by_name(spark):
    append_table(spark.range(1).selectExpr("1L AS id", "2L AS n"), "fresh.counters")
    append_table(spark.range(1).selectExpr("2L AS n", "1L AS id"), "fresh.counters")
    assert_rows(read_table(spark, "fresh.counters", COUNTER_SCHEMA), [(1, 2)] * 2)


def test_append_with_token_resumes_interrupted_move(spark, tmp_path, monkeypatch):
    original_move = filesystem.move

    def move_and_crash(*args):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move", move_and_crash)
        append_table(spark.range(0, 8, 1, 4), str(tmp_path), "load")
    append_table(spark.range(0, 8, 1, 2), str(tmp_path), "load")
    assert_rows(read_table(spark, str(tmp_path), ID_SCHEMA), [(n,) for n in range(8)])


def test_append_with_token_rejects_schema_mismatch_and_invalid_token(spark, tmp_path):
    table = f"{create_unique_database(spark, str(tmp_path))}.words"
    append_table(spark.range(1).selectExpr("'x' AS id"), table)
    with pytest.raises(ValueError, match="plain Parquet table"):
        append_table(spark.range(1), table, "load")
    with pytest.raises(ValueError, match="token"):
        append_table(spark.range(1), str(tmp_path), "../x")


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ID_SCHEMA)
    assert_rows(table.read(), [])
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="stop"):
        table.replace(_inject_failure(spark.range(8)))
    assert_rows(table.read(), [(0,)])
    table.replace(table.read().selectExpr("id + 5 AS id"))
    assert_rows(table.read(), [(5,)])


def test_writer_removes_only_own_stale_versions_and_retains_tokens(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), ID_SCHEMA).replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), ID_SCHEMA)
    for token in "abcd":
        table.replace(spark.range(1), token)
    assert sorted(int(path.name[:10]) for path in tmp_path.glob("*.full.*")) == [
        1,
        4,
        5,
    ]
    assert [table.has_applied(token) for token in "abcde"] == [True] * 4 + [False]


def test_large_table_accumulates_deltas_before_compaction(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergedTable(
        spark, str(tmp_path), COUNTER_SCHEMA, sum_by_id, always_rewrite_rows=0
    )
    table.merge(spark.range(8).selectExpr("id", "1L AS n"), "start")
    for n_merges, token in enumerate("abc", start=1):
        for _ in range(2):
            table.merge(spark.range(1).selectExpr("id", "1L AS n"), token)
        assert_rows(table.read(), [(0, 1 + n_merges)] + [(n, 1) for n in range(1, 8)])
    version_types = [path.name.split(".")[1] for path in sorted(tmp_path.iterdir())]
    assert version_types == ["full", "changes", "changes", "full"]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_interleaved_appends_and_replacements_are_consistent(
    spark, tmp_path, in_catalog
):
    location = f"{tmp_path}/it's 100% odd"
    table = (
        f"{create_unique_database(spark, location)}.numbers" if in_catalog else location
    )
    append_table(spark.range(1), table, "first")
    for offset in (10, 100):
        replace_table(
            read_table(spark, table, ID_SCHEMA).selectExpr(f"id + {offset} AS id"),
            table,
        )
        append_table(spark.range(1), table, "first")
        append_table(spark.range(1, 2), table)
    assert_rows(read_table(spark, table, ID_SCHEMA), [(110,), (101,), (1,)])


def test_unreadable_table_raises_instead_of_returning_empty(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/unknown/some folder")
    merged_table = MergedTable(
        spark, f"{tmp_path}/merged", ID_SCHEMA, lambda df: df.distinct(), 0
    )
    for _ in range(2):
        merged_table.merge(spark.range(2))
    errors = {
        "unknown": "no table",
        "merged": "unmerged changes",
        "missing": "PATH_NOT_FOUND",
    }
    for name, error in errors.items():
        with pytest.raises(Exception, match=error):
            read_table(spark, f"{tmp_path}/{name}", ID_SCHEMA)
    merged_table.compact()
    assert_rows(read_table(spark, merged_table.path, ID_SCHEMA), [(0,), (1,)])


def test_daily_table_overwrites_and_clears_individual_partitions(spark, tmp_path):
    schema = record(day=DATE, id=LONG)
    table = DailyTable(spark, str(tmp_path), schema, "day")
    days = [date(2024, 7, n) for n in (1, 2, 3)]
    table.replace_days(spark.createDataFrame([(day, 1) for day in days], schema), days)
    table.replace_days(spark.createDataFrame([(days[1], 2)], schema), days[1:])
    assert_rows(table.read(), [(days[0], 1), (days[1], 2)])


def test_scratch_scope_cleans_up_only_its_own_temp_data(spark, tmp_path):
    outer_df = workspace.materialize(spark.range(1))
    with workspace.scratch_scope():
        scoped_df = workspace.materialize(spark.range(1))
        explicit_path_df = workspace.materialize(spark.range(1), str(tmp_path / "kept"))
    assert "shared" in scoped_df.inputFiles()[0]
    assert_rows(outer_df.union(explicit_path_df), [(0,), (0,)])
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scoped_df.collect()


def test_cluster_never_falls_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
