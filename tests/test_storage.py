from __future__ import annotations

import itertools
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import upper

from quayside.plans import compaction
from quayside.sources import scratch, tables
from quayside.sources.quarantine import Quarantine
from quayside.sources.tables import MissingTableError, Table
from tests.compare import assert_rows_equal
from tests.rows import create_df

SCHEMA = "part int, value string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "a table"), ["part"])
    table.replace(create_df(spark, SCHEMA, [(1, "a"), (2, "b"), (12, "c")]))
    return table


def test_read_before_first_write_raises_missing_table_error(spark, tmp_path):
    with pytest.raises(MissingTableError, match="no table has been written"):
        Table(spark, str(tmp_path)).read()


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, table):
    unchanged_files = table.read([[12]]).inputFiles()
    table.replace_partitions(create_df(spark, SCHEMA, [(1, "new")]), [[1], [2]])
    assert_rows_equal(table.read(), [(1, "new"), (12, "c")])
    assert table.read([[12]]).inputFiles() == unchanged_files
    assert table.read([[2]]).dtypes == table.read().dtypes
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "part=1",
        "part=2",
    ]


def test_self_overwrite_keeps_previous_snapshot_readable(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", upper("value")))
    assert_rows_equal(table.read(), [(1, "A"), (2, "B"), (12, "C")])
    assert_rows_equal(snapshot_df, [(1, "a"), (2, "b"), (12, "c")])


def test_failed_write_leaves_rows_and_commit_metadata_unchanged(
    spark, table, crash_once
):
    table.append(create_df(spark, SCHEMA, [(1, "d")]), batch=1)
    crash_once(table)
    with pytest.raises(OSError, match="simulated"):
        table.replace(create_df(spark, SCHEMA, [(1, "lost")]), batch=2)
    assert_rows_equal(table.read(), [(1, "a"), (1, "d"), (2, "b"), (12, "c")])
    assert table.marks() == {"batch": 1}
    assert len(table.superseded_folders()) == 1


def test_append_allows_new_columns_but_rejects_missing_or_retyped_columns(spark, table):
    table.append(create_df(spark, f"{SCHEMA}, note string", [(1, "d", "new")]))
    assert_rows_equal(table.read([[1]]), [(1, "a", None), (1, "d", "new")])
    for schema in (SCHEMA, f"{SCHEMA}, note int"):
        with pytest.raises(ValueError, match="note"):
            table.append(create_df(spark, schema, []))


def test_writer_removes_only_its_own_superseded_folders(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "GRACE_VERSIONS", 1)
    (previous_load_dir,) = Path(table.path).glob("_loads/*")
    writer = Table(spark, table.path, ["part"])
    for value in "wxyz":
        writer.replace(create_df(spark, SCHEMA, [(1, value)]))
    assert previous_load_dir.exists()
    assert len(list(Path(table.path).glob("_loads/*"))) == 3
    assert_rows_equal(table.read(), [(1, "z")])


def test_direct_parquet_read_cannot_mix_table_versions(spark, table):
    table.replace(table.read())
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)
    assert (
        spark.read.schema(SCHEMA)
        .parquet(table.path, recursiveFileLookup=True)
        .isEmpty()
    )
    assert spark.read.parquet(*table.current_folders()).count() == 3


def test_append_compacting_limits_folder_count_and_preserves_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    folder_counts = []
    for i in range(17):
        table.append_compacting(spark.range(i, i + 1, 1, 1))
        folder_counts.append(len(table.current_folders()))
    assert folder_counts == [1, 2, 3, 1, 2, 3, 4, 2, 3, 4, 5, 3, 4, 5, 6, 1, 2]
    assert_rows_equal(table.read(), zip(range(17)))


def test_failed_compaction_can_be_retried_without_changing_rows(
    spark, table, crash_once
):
    table.append(
        create_df(spark, SCHEMA, [(1, "a")] * 6).repartition(3), rebalance=False
    )
    expected_rows = table.read().collect()
    small_files = table.read([1]).inputFiles()
    unchanged_files = set(table.read([2, 12]).inputFiles())
    crash_once(table)
    with pytest.raises(OSError, match="simulated"):
        compaction.compact(table)
    assert_rows_equal(table.read(), expected_rows)

    superseded_files = compaction.compact(table).superseded_files.collect()
    assert_rows_equal(table.read(), expected_rows)
    assert {Path(file.path).name for file in superseded_files} == {
        Path(uri).name for uri in small_files
    }
    assert len(table.read([1]).inputFiles()) == 1
    assert set(table.read([2, 12]).inputFiles()) == unchanged_files
    assert compaction.compact(table).superseded_files.isEmpty()


def test_large_partition_is_compacted_to_target_file_size(spark, table):
    partition_df = spark.range(0, 800, 1, 8).selectExpr("7 AS part", "'same' AS value")
    table.append(partition_df, rebalance=False)
    partition_bytes = (
        compaction.list_data_files(table)
        .where("part = 7")
        .agg(F.sum("length"))
        .first()[0]
    )
    compaction.compact(table, partition_bytes // 3 + 1)
    assert len(table.read([7]).inputFiles()) == 3 and table.read([7]).count() == 800


def test_frees_scratch_deletes_intermediate_data_and_preserves_result(spark):
    staging_dirs = []

    @scratch.frees_scratch
    def double_ids(df):
        staged = scratch.stage(df)
        staging_dirs.append(Path(staged.folder.path.removeprefix("file:")))
        return staged.rows.selectExpr("id * 2")

    staged_input = scratch.stage(spark.range(3))
    assert_rows_equal(double_ids(staged_input.rows), [(0,), (2,), (4,)])
    assert not staging_dirs[0].exists() and staged_input.rows.count() == 3


def test_quarantine_round_trips_arbitrary_text(spark, tmp_path):
    # Synthetic text covering every character with special meaning in delimited files.
    special_chars = ['"', ";", "\n", "\r", "\\", " ", "Ñ", "\0", "#"]
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=n)
    ]
    texts += [None, "NULL", "\ufeff€", "\t\xa0", "x" * 100_000]
    rows = [("bultos", "bad_id", text, text) for text in texts]
    columns = ["source_name", "reason", "numeroident", "cantidadbulto"]
    quarantine = Quarantine(spark, str(tmp_path))
    quarantine.append(
        create_df(spark, ", ".join(f"{name} string" for name in columns), rows)
    )
    assert_rows_equal(quarantine.read().select(*columns), rows)
    assert quarantine.read().where("fobunitario IS NOT NULL").isEmpty()
    quarantine.reset()
    assert quarantine.read().isEmpty()


def test_staging_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "other.txt").write_text("someone else's")

    df = create_df(session, SCHEMA, [(1, "ab"), (2, None)])
    with scratch.stage(df, highest=F.max("part")) as staged:
        assert (staged.count, staged.size, staged.figures) == (2, 50, {"highest": 2})
        assert_rows_equal(staged.rows, df)
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "other.txt"
    ]


def test_size_estimate_includes_nested_column_contents(spark):
    select_list = (
        "array(1, 2), array('abc', NULL), map('k', struct(1)), NULL::array<int>"
    )
    df = spark.sql(f"SELECT {select_list}")
    with scratch.stage(df.toDF("numbers", "texts", "pairs", "nothing")) as staged:
        assert staged.size == 8 + (16 + 16) + (16 + 11 + 8) + (16 + 16 + 9 + 24) + 16


def test_staging_on_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.scratch_folder(spark, "work").startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark, "work")
