"""Tests for atomic writes to a StoredTable."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from heliofit.sources import stored_table
from heliofit.sources.files import write_json_atomic, read_json
from heliofit.sources.stored_table import StoredTable
from heliofit.sources.tables import create_local_df

SCHEMA = "key int, version bigint"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


def collect_sorted_rows(table):
    return sorted(table.read().collect())


def test_append_is_idempotent_per_load_id(table, rows):
    assert collect_sorted_rows(table) == []
    for load_id in (None, None, "a", "a", "b"):
        table.append(rows((1, 1)), load_id)
    assert collect_sorted_rows(table) == [(1, 1)] * 4


def test_upsert_keeps_latest_version_despite_late_and_duplicate_rows(table, rows):
    for batch_df in (
        rows((1, 5), (2, 1)),
        rows((1, 3), (2, 2), (3, 1), (3, 0)),
        rows((2, 1)),
    ):
        table.upsert(batch_df, ["key"], ["version"])
    assert collect_sorted_rows(table) == [(1, 5), (2, 2), (3, 1)]


def test_repeated_upserts_limit_write_amplification_and_file_count(
    table, rows, tmp_path
):
    table.upsert(rows(*((key, 0) for key in range(200))), ["key"], ["version"])
    dir_counts, oldest_part_names = [], set()
    for version in range(1, 20):
        table.upsert(
            rows((version, version), (100, version), (199, -1)), ["key"], ["version"]
        )
        dir_counts.append(len(list((tmp_path / "a table" / "data").iterdir())))
        oldest_part_names.add(table._newest().parts[0].name)

    assert max(dir_counts) <= 7 and len(oldest_part_names) == 3
    assert collect_sorted_rows(table) == [
        (key, key if key < 20 else 19 * (key == 100)) for key in range(200)
    ]


def test_key_lookup_reads_only_matching_blocks(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "ROWS_PER_BLOCK", 20)
    table = StoredTable(spark, str(tmp_path), SCHEMA, "key")
    for start in range(0, 400, 100):
        table.append(rows(*((key or None, 1) for key in range(start, start + 100))))

    new_df = table.unseen(
        rows((None, 1), (3, 1), (4, 2), (399, 1), (400, 1)), ["key", "version"]
    )

    assert sorted(new_df.collect()) == [(4, 2), (400, 1)]
    assert (len(new_df.inputFiles()), len(table.read().inputFiles())) == (2, 20)
    assert table.read().count() == 400


def test_orphaned_parts_from_another_run_are_listed_but_not_deleted(
    spark, table, rows, tmp_path
):
    StoredTable(spark, str(tmp_path / "a table"), SCHEMA).append(rows((1, 1)))
    (previous_part_dir,) = (tmp_path / "a table" / "data").iterdir()
    for _ in range(4):
        table.append(rows((1, 1)))
    assert list(map(Path, table.leftovers())) == [previous_part_dir]
    assert collect_sorted_rows(table) == [(1, 1)] * 5


def test_accumulate_is_idempotent_per_load_id(table, rows):
    table.accumulate(rows((1, 5), (1, 1)), ["key"], "a")
    for _ in range(2):
        table.accumulate(rows((1, 10), (2, 1)), ["key"], "b")
    assert collect_sorted_rows(table) == [(1, 16), (2, 1)]


def test_unseen_returns_only_rows_with_new_keys(table, rows):
    table.append(rows((1, 1), (None, 1), (9, 1)))
    assert table.unseen(rows((1, 2), (None, 2), (4, 2)), ["key"]).collect() == [(4, 2)]


def test_failed_append_leaves_table_unchanged(spark, table, rows):
    table.append(rows((1, 1)))
    failing_df = spark.range(99, numPartitions=4).selectExpr(
        "int(id) AS key", "IF(id < 98, id, raise_error('made-up failure')) AS version"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        table.append(failing_df)
    assert collect_sorted_rows(table) == [(1, 1)]


def test_atomic_write_does_not_overwrite_existing_version(spark, tmp_path):
    path = str(tmp_path / "1.json")
    write_json_atomic(spark, path, ["first"])
    with pytest.raises(FileExistsError):
        write_json_atomic(spark, path, ["second"])
    assert read_json(spark, path) == ["first"]
