"""Tests for stored tables, scratch storage, and restricting cleanup to a job's own files."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from duebell.storage import scratch
from duebell.storage.location import StorageCleaner, Location
from duebell.storage.ranges import MAX_RANGES, KeyRanges
from duebell.storage.stored import KeyedTable, StoredTable, load, overwrite_table
from tests.helpers import row_counts, list_file_names

SCHEMA = "key int, value string"


def rows(spark, values: str):
    return spark.sql(
        f"SELECT int(col1) AS key, string(col2) AS value FROM VALUES {values}"
    )


def read_as_dict(table) -> dict:
    counts = row_counts(load(table.spark, table.versions.root.uri))
    assert set(counts.values()) <= {1}
    return dict(counts.keys())


def test_unwritten_table_is_empty(spark, tmp_path):
    assert StoredTable(spark, tmp_path, SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        load(spark, tmp_path)


def test_failed_write_leaves_data_and_metadata_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.upsert(rows(spark, "(1, 'a')"), step=1)
    failing_df = spark.range(1).selectExpr(
        "1 AS key", "string(raise_error('made-up fault')) AS value"
    )
    with pytest.raises(Exception, match="made-up fault"):
        table.upsert(failing_df, step=2)
    assert (read_as_dict(table), table.notes["step"]) == ({1: "a"}, 1)
    table.upsert(rows(spark, "(1, 'b')"), step=2)
    assert (read_as_dict(table), table.notes["step"]) == ({1: "b"}, 2)


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], max_change_sets=2)
    table.upsert(rows(spark, "(1, 'a'), (2, 'a'), (3, 'a'), (NULL, 'a')"))
    table.upsert(rows(spark, "(NULL, 'b')"), remove=rows(spark, "(2, ''), (3, '')"))
    table.upsert(rows(spark, "(1, NULL), (3, 'back')"))
    assert read_as_dict(table) == {1: None, 3: "back", None: "b"}
    table.upsert(rows(spark, "(4, 'c')"))
    assert read_as_dict(table) == {1: None, 3: "back", 4: "c", None: "b"}
    assert list_file_names(tmp_path) == ["duebell_version=5"]


def test_overwrite_passes_previous_version_to_dispose_callback(spark, tmp_path):
    overwrite_table(rows(spark, "(1, 'a')"), tmp_path)
    disposed_paths = []
    overwrite_table(rows(spark, "(2, 'b')"), tmp_path, disposed_paths.append)
    assert load(spark, tmp_path).collect() == [(2, "b")]
    assert disposed_paths == [str(tmp_path / "duebell_version=1")]
    assert list_file_names(tmp_path) == ["duebell_version=1", "duebell_version=2"]


def test_leftover_versions_are_passed_to_later_dispose_callback(spark, tmp_path):
    disposed_paths = []
    for dispose in (None, None, disposed_paths.append):
        overwrite_table(rows(spark, "(1, 'a')"), tmp_path, dispose)
    assert disposed_paths == [
        str(tmp_path / f"duebell_version={version}") for version in (1, 2)
    ]


def test_compacting_small_changes_does_not_rewrite_base_version(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], max_change_sets=1)
    table.upsert(
        spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    table.upsert(rows(spark, "(1, 'a'), (2, 'a')"), remove=rows(spark, "(3, '')"))
    table.upsert(rows(spark, "(1, 'b')"))
    assert list_file_names(tmp_path) == ["duebell_version=1", "duebell_version=4"]
    actual = read_as_dict(table)
    assert (len(actual), actual[1], actual[2], 3 in actual) == (19_999, "b", "a", False)


@pytest.mark.parametrize(
    "key", ["id - 9", "concat('é\\'', id)", "date_from_unix_date(id)"]
)
def test_key_ranges_cover_all_keys_and_are_exact_for_small_key_sets(spark, key):
    df = spark.range(3_000).selectExpr("id", f"IF(id = 0, NULL, {key}) AS key")
    small_df = df.filter("id % 100 = 0")
    large_df = df.filter("id % 3 = 1")
    assert row_counts(
        df.filter(KeyRanges.covering(small_df, "key").hold("key"))
    ) == row_counts(small_df)
    ranges = KeyRanges.covering(large_df, "key")
    assert len(ranges.bounds) <= MAX_RANGES
    assert row_counts(large_df.filter(ranges.hold("key"))) == row_counts(large_df)


def test_key_ranges_are_exact_for_clustered_keys_with_outliers(spark):
    df = spark.range(100_000)
    keys_df = df.filter("id >= 99000 OR id % 2000 = 0")
    assert row_counts(
        df.filter(KeyRanges.covering(keys_df, "id").hold("id"))
    ) == row_counts(keys_df)


def test_uncommitted_version_is_ignored_and_passed_to_dispose_callback(spark, tmp_path):
    overwrite_table(rows(spark, "(1, 'a')"), tmp_path)
    uncommitted_path = str(tmp_path / "duebell_version=2")
    disposed_paths = []
    rows(spark, "(2, 'b')").write.parquet(uncommitted_path)
    assert load(spark, tmp_path).collect() == [(1, "a")]
    StoredTable(spark, tmp_path, SCHEMA, dispose=disposed_paths.append).append(
        rows(spark, "(3, 'c')")
    )
    assert sorted(load(spark, tmp_path).collect()) == [(1, "a"), (3, "c")]
    assert disposed_paths == [uncommitted_path]


def test_cleaner_deletes_only_inside_folders_it_created(spark, tmp_path):
    (tmp_path / "own-not").mkdir()
    cleaner = StorageCleaner()
    root = Location(spark, tmp_path)
    owned_folder = cleaner.create(root / "own")
    with pytest.raises(FileExistsError):
        cleaner.create(root / "own-not")
    for location in (root / "own-not", owned_folder / "../own-not", root, owned_folder):
        cleaner.release(location)
    assert list_file_names(tmp_path) == ["own-not"]
    assert len(cleaner.handed_over) == 3


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    target = Location(spark, tmp_path / "a.json")
    source = Location(spark, tmp_path / "b.json")
    target.write_json(["é"])
    source.write_json({})
    with pytest.raises(FileExistsError):
        source.move_to(target)
    assert target.read_json() == ["é"]


def test_scratch_tables_use_checkpoint_folder_and_can_be_freed(spark):
    with scratch.temporary_table(spark.range(3)) as df:
        file = df.inputFiles()[0]
        assert scratch.get_checkpoint_folder(spark).removeprefix("file:") in file
    assert not Location(spark, file).exists()
    df = scratch.materialize(spark.range(3))
    file = df.inputFiles()[0]
    scratch.free_materialized(df)
    assert not Location(spark, file).exists()
    assert scratch.materialize_with_count(spark.range(3).filter(F.lit(False)))[1] == 0


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
