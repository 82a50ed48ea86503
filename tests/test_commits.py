"""Atomicity of partition commits under writer failures and concurrent writes."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path
from threading import Barrier

import pytest

from redeemark.schemas import LONG
from redeemark.sources import files
from redeemark.sources.formats import CSV, PARQUET
from redeemark.sources.tables import PartitionedTable
from tests.tables import get_file_mtimes


def numbers(spark, start, end, fold=1):
    return spark.range(start, end, numPartitions=2).selectExpr("id", f"{fold} AS fold")


def collect_ids(df):
    return sorted(int(row.id) for row in df.collect())


def read_ids_directly(table):
    return collect_ids(
        table.spark.read.load(table.path, table.file_format.source, header=True)
    )


def get_data_file_inodes(folder):
    return {path: path.stat().st_ino for path in Path(folder).rglob("part-*")}


def inject_failure_after(patch, num_operations):
    """Raise InterruptedError immediately after ``num_operations`` of the library's file operations succeed."""
    calls = count(1)

    def with_failure(operation):
        def wrapper(*args):
            result = operation(*args)
            if next(calls) >= num_operations:
                raise InterruptedError
            return result

        return wrapper

    for name in ("write_text", "rename", "claim"):
        patch.setattr(files, name, with_failure(getattr(files, name)))


def add_barrier_before_claims(patch, num_writers):
    barrier = Barrier(num_writers, timeout=60)
    original_claim = files.claim
    patch.setattr(
        files, "claim", lambda *args: (barrier.wait(), original_claim(*args))[1]
    )


@pytest.mark.parametrize("file_format", [PARQUET, CSV])
def test_interrupted_overwrite_is_atomic_for_all_readers(
    spark, out_dir, monkeypatch, file_format
):
    table = PartitionedTable(spark, out_dir, {"id": LONG}, "fold", file_format)
    committed = []
    table.write_parts(numbers(spark, 0, 2), [1])
    for num_operations in range(1, 6):
        old = collect_ids(table.read())
        new = list(range(10 * num_operations, 10 * num_operations + 3))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_failure_after(patch, num_operations)
            table.replace_parts(
                numbers(spark, new[0], new[-1] + 1), [1], {1: {"first": new[0]}}
            )
        actual = collect_ids(table.read())
        assert (
            actual in (old, new)
            and read_ids_directly(table) in (old, new)
            and table.about(1).get("first", 0) == actual[0]
        )
        committed.append(actual == new)
        assert (
            table.write_parts(numbers(spark, 0, 1), [1]) == []
            and read_ids_directly(table) == actual
        )
    assert committed == [False, False, True, True, True]


def test_commit_moves_no_data_files_and_preserves_reader_snapshots(
    spark, out_dir, monkeypatch
):
    table = PartitionedTable(spark, out_dir, {"id": LONG}, "fold")
    inodes_at_claim = []
    original_claim = files.claim
    table.write_parts(numbers(spark, 0, 2).union(numbers(spark, 2, 4, fold=2)), [1, 2])
    snapshot_df = table.read()
    replaced_path = table.parts()[1]
    monkeypatch.setattr(
        files,
        "claim",
        lambda *args: inodes_at_claim.append(get_data_file_inodes(out_dir))
        or original_claim(*args),
    )
    replaced_df = table.replace_parts(numbers(spark, 7, 9), [1])
    assert inodes_at_claim == [get_data_file_inodes(out_dir)] and (
        collect_ids(replaced_df),
        collect_ids(snapshot_df),
    ) == ([0, 1], [0, 1, 2, 3])
    assert collect_ids(table.read()) == read_ids_directly(table) == [2, 3, 7, 8]
    assert table.unused_folders() == [f"file:{replaced_path}"]
    assert collect_ids(spark.read.parquet(out_dir).filter("fold = 2")) == [2, 3]


def test_table_copied_to_path_with_glob_characters_is_self_contained(spark, tmp_path):
    PartitionedTable(spark, f"{tmp_path}/first", {"id": LONG}, "fold").write_parts(
        numbers(spark, 0, 3), [1]
    )
    copy = PartitionedTable(
        spark,
        shutil.copytree(f"{tmp_path}/first", f"{tmp_path}/a [copy]"),
        {"id": LONG},
        "fold",
    )
    assert collect_ids(copy.read()) == [0, 1, 2] and not any(
        "/first/" in path for path in copy.read().inputFiles()
    )


@pytest.mark.parametrize("conditional", [False, True])
def test_claim_succeeds_only_for_first_owner(spark, out_dir, monkeypatch, conditional):
    monkeypatch.setattr(files, "_stores_objects_conditionally", lambda *_: conditional)
    assert [files.claim(spark, f"{out_dir}/turn/owner", owner) for owner in "aba"] == [
        True,
        False,
        True,
    ]
    assert [
        path.name for path in get_file_mtimes(out_dir) if path.suffix != ".crc"
    ] == ["owner"]


def test_exactly_one_concurrent_claim_succeeds(spark, out_dir, monkeypatch):
    add_barrier_before_claims(monkeypatch, 8)
    with ThreadPoolExecutor(8) as pool:
        for trial in range(20):
            path = f"{out_dir}/{trial}/owner"
            acquired = list(pool.map(files.claim, [spark] * 8, [path] * 8, "01234567"))
            assert acquired.count(True) == 1 and Path(path).read_text() == str(
                acquired.index(True)
            )


def test_concurrent_writes_to_new_partition_commit_exactly_once(
    spark, out_dir, monkeypatch
):
    table = PartitionedTable(spark, out_dir, {"id": LONG}, "fold")
    add_barrier_before_claims(monkeypatch, 2)
    with ThreadPoolExecutor(2) as pool:
        added = list(
            pool.map(
                lambda start: table.write_parts(numbers(spark, start, start + 2), [1]),
                (0, 10),
            )
        )
    start = 10 * added.index([1])
    assert sorted(added) == [[], [1]] and collect_ids(
        table.read()
    ) == read_ids_directly(table) == [start, start + 1]
    assert table.unused_folders() == [] and len(get_data_file_inodes(out_dir)) == 2


@pytest.mark.parametrize(
    "write", [PartitionedTable.write, lambda table, df: table.replace_parts(df, [1])]
)
def test_write_conflict_raises_instead_of_losing_rows(
    spark, out_dir, monkeypatch, write
):
    table = PartitionedTable(spark, out_dir, {"id": LONG}, "fold")
    add_barrier_before_claims(monkeypatch, 2)
    with ThreadPoolExecutor(2) as pool:
        futures = [
            pool.submit(write, table, numbers(spark, start, start + 2))
            for start in (0, 10)
        ]
    errors = [future.exception() for future in futures]
    winner = errors.index(None)
    assert isinstance(errors[1 - winner], FileExistsError) and collect_ids(
        table.read()
    ) == [10 * winner, 10 * winner + 1]
