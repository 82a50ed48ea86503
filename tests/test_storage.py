"""Tests that stored tables preserve values and tolerate failed writes, reruns and replays."""

import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from redeemark.plans.features.stages import read_stage_csv
from redeemark.schemas import FLAG, INT, MERCHANT_TABLE, TEXT, from_struct_type
from redeemark.sources import files, keyed
from redeemark.sources.formats import CSV, MULTILINE_CSV, PARQUET
from redeemark.sources.keyed import KeyedTable, compute_changes
from redeemark.sources.literals import create_literal_df
from redeemark.sources.logs import (
    HEADER_SETTING,
    LOG_NAMES,
    RAW_COLUMNS,
    offline_log,
    read_raw_table,
)
from redeemark.sources.tables import PartitionedTable, publish_version
from redeemark.sources.workspace import (
    new_temp_path,
    materialize,
    shared_folder,
    working_tables,
)
from tests.comparison import assert_same_rows
from tests.plans import configured, get_final_plan, capture_stages
from tests.tables import read_csv_lines, get_file_mtimes

COLUMNS = {"key": INT, "text": TEXT}
SPECIAL_CHARACTERS = st.sampled_from('a ,"\\\r\n\t#\0\ufeff折')


def rows_of(spark, *rows):
    return create_literal_df(spark, COLUMNS, rows)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(SPECIAL_CHARACTERS | st.characters(codec="utf-8"), min_size=1),
        min_size=30,
    )
)
@example(['"', '""', "\r\n", "\n", "\r", " null", '"null"', "null\n", "\\n", "\0"])
def test_multiline_csv_round_trips_arbitrary_text(spark, texts):
    rows = list(enumerate([None, *(text for text in texts if text != "null")]))
    assert_same_rows(
        publish_version(
            rows_of(spark, *rows), new_temp_path(spark, "text"), MULTILINE_CSV
        ),
        rows,
    )


@pytest.mark.parametrize("file_format", [CSV, PARQUET])
def test_write_parts_commits_requested_partitions_even_if_empty(
    spark, out_dir, file_format
):
    table = PartitionedTable(spark, out_dir, COLUMNS, "fold", file_format)
    table.write_parts(
        rows_of(spark, (1, "a"), (12, "b"), (5, "unwanted")).withColumn(
            "fold", F.col("key")
        ),
        [1, 2, 12],
    )
    assert sorted(table.parts()) == [1, 2, 12]
    assert_same_rows(table.read_parts(), [(1, 1, "a"), (12, 12, "b")])
    assert table.read([2]).collect() == []


def test_committed_partition_is_not_overwritten(spark, out_dir):
    table = PartitionedTable(spark, out_dir, COLUMNS)
    table.write(rows_of(spark, (1, "first")), 1)
    mtimes_before = get_file_mtimes(out_dir)
    table.write(rows_of(spark, (1, "second")), 1)
    table.write_parts(rows_of(spark, (1, "third")).withColumn("version", F.lit(1)), [1])
    assert get_file_mtimes(out_dir) == mtimes_before


def test_failed_write_is_not_committed_and_its_version_is_reused(spark, out_dir):
    table = PartitionedTable(spark, out_dir, COLUMNS)
    table.write(rows_of(spark, (1, "old")))
    failing_df = spark.range(4).selectExpr(
        "CAST(id AS INT) AS key", "CAST(raise_error('stop') AS STRING) AS text"
    )
    with pytest.raises(SparkRuntimeException):
        table.write(failing_df)
    assert table.latest() == 1
    assert table.write(rows_of(spark, (2, "new")), about={"note": "é"}) == 2
    assert_same_rows(table.read([2]), [(2, "new")])
    assert table.about(2) == {"note": "é"}


def test_csv_columns_are_resolved_by_header_name(spark, out_dir):
    partition_dir = Path(out_dir, "_data", "attempt=elsewhere", "fold=7")
    partition_dir.mkdir(parents=True)
    (partition_dir / "rows.csv").write_text("extra,text,key\nx,null,4\n")
    files.write_text(
        spark, f"{out_dir}/fold=7/_commit-1/pointer", "_data/attempt=elsewhere/fold=7"
    )
    assert_same_rows(
        PartitionedTable(spark, out_dir, COLUMNS, "fold", CSV).read_parts(),
        [(7, 4, None)],
    )
    with pytest.raises(ValueError, match="lack the columns other"):
        PartitionedTable(spark, out_dir, {"other": INT}, "fold", CSV).read()


def test_csv_writes_nulls_as_literal_null(spark, out_dir):
    publish_version(rows_of(spark, (None, "a"), (1, None)).coalesce(1), out_dir, CSV)
    assert read_csv_lines(out_dir) == ["key,text", "null,a", "1,null"]


@pytest.mark.parametrize(
    "header",
    ["", "User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received,Date\r\n"],
)
def test_reads_csv_log_with_or_without_header(spark, tmp_path, header):
    (tmp_path / "offline_log.csv").write_text(
        f"{header}1,2,null,null,far,null,null\r\n3,4,5,20:5,0,null,null\r\n"
    )
    expected = [(1, 2, None, None, None, None, None), (3, 4, 5, "20:5", 0, None, None)]
    assert_same_rows(offline_log(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("name", LOG_NAMES)
@pytest.mark.parametrize("with_header", [0, 2])
def test_reads_directory_mixing_files_with_and_without_header(
    spark, tmp_path, name, with_header
):
    columns = RAW_COLUMNS[name]
    log_dir = tmp_path / f"{name}.csv"
    log_dir.mkdir()
    for index in range(3):
        lines = [
            ",".join([str(user_id)] * len(columns))
            for user_id in (2 * index, 2 * index + 1)
        ]
        (log_dir / f"{index}.csv").write_text(
            "\n".join([",".join(columns).title()] * (index == with_header) + lines)
        )
    assert sorted(
        row.user_id for row in read_raw_table(spark, str(tmp_path), name).collect()
    ) == list(range(6))


def test_nonstandard_header_requires_header_setting(spark, tmp_path):
    (tmp_path / "scoring_log.csv").write_text(
        "customer,shop,offer,discount,distance,day\n1,2,3,0.9,0,20160701\n"
    )
    with pytest.raises(SparkRuntimeException, match="Malformed user_id"):
        read_raw_table(spark, str(tmp_path), "scoring_log").collect()
    session = spark.newSession()
    session.conf.set(HEADER_SETTING, "true")
    assert read_raw_table(session, str(tmp_path), "scoring_log").collect() == [
        (1, 2, 3, "0.9", "0", "20160701")
    ]


def test_read_stage_csv_handles_reordered_and_extra_columns(spark, tmp_path):
    columns = ["note", *reversed(MERCHANT_TABLE)]
    (tmp_path / "shops.csv").write_text(
        ",".join(columns) + "\n" + "null," * (len(columns) - 1) + "7\n"
    )
    df = read_stage_csv(spark, str(tmp_path / "shops.csv"))
    assert (
        from_struct_type(df.schema) == {**MERCHANT_TABLE, "note": TEXT}
        and df.first().merchant_id == 7
    )


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="scoring_log is absent"):
        read_raw_table(spark, str(tmp_path), "scoring_log")


@pytest.mark.parametrize("batches_per_snapshot", [2, 16])
def test_upsert_replaces_and_deletes_rows_by_key(spark, out_dir, batches_per_snapshot):
    table = KeyedTable(spark, out_dir, COLUMNS, ["key"], batches_per_snapshot)
    assert table.read().collect() == []
    table.load(
        rows_of(
            spark, (1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "kept"), (5, "kept")
        )
    )
    table.upsert(rows_of(spark, (1, "e"), (3, "f"), (None, "g")), 1)
    table.upsert(
        create_literal_df(
            spark, {**COLUMNS, "removed": FLAG}, [(2, None, True), (3, None, True)]
        ),
        2,
    )
    table.upsert(rows_of(spark, (3, "h"), (3, "i")), 3)
    table.upsert(rows_of(spark, (1, "replayed")), 1)
    assert_same_rows(
        table.read(),
        [(1, "e"), (3, "h"), (3, "i"), (None, "g"), (5, "kept"), (5, "kept")],
    )


def test_small_batch_reads_and_rewrites_only_affected_partition(
    spark, out_dir, monkeypatch
):
    table = KeyedTable(spark, out_dir, COLUMNS, ["key"], 2)
    keys_df = rows_of(spark, (7, None)).select("key")
    table.load(rows_of(spark, *((key, "old") for key in range(1000))))
    initial_files = set(table.read().inputFiles())
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        df = table.rows_of(keys_df)
        assert (len(initial_files), len(df.inputFiles())) == (
            8,
            1,
        ) and "hashpartitioning" not in get_final_plan(df)
    for batch_id in (1, 2):
        table.upsert(rows_of(spark, (7, f"new {batch_id}")), batch_id)
    assert (
        len(set(table.read().inputFiles()) - initial_files) == 1
        and table.read().count() == 1000
    )
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    assert table.rows_of(keys_df).collect() == [(7, "new 2")]


def test_sparse_key_lookup_scans_small_fraction_of_large_table(spark, out_dir):
    table = KeyedTable(spark, out_dir, COLUMNS, ["key"])
    keys = [None, *range(7, 500_000, 10_000)]
    actual = []
    table.load(
        spark.range(500_000).selectExpr(
            "nullif(CAST(id * 7919 % 500000 AS INT), 0) AS key", "'old' AS text"
        )
    )
    table.upsert(rows_of(spark, (7, "new"), (8, "unwanted")), 1)
    df = table.rows_of(rows_of(spark, *zip(keys)).select("key"))
    records_read = sum(
        stage.inputRecords()
        for stage in capture_stages(spark, lambda: actual.extend(df.collect()))
    )
    assert_same_rows(actual, [(key, "new" if key == 7 else "old") for key in keys])
    assert len(keys) < records_read < 0.06 * 500_000


def test_read_skips_batches_older_than_latest_snapshot(spark, out_dir, monkeypatch):
    table = KeyedTable(spark, out_dir, COLUMNS, ["key"], 2)
    table.load(rows_of(spark, (1, "loaded")))
    for batch_id in (1, 9, 10):
        table.upsert(rows_of(spark, (batch_id, "changed")), batch_id)
    monkeypatch.setattr(files, "find", find_spy := Mock(wraps=files.find))
    assert table.last_batch() == 10
    assert_same_rows(table.read(), [(1, "changed"), (9, "changed"), (10, "changed")])
    patterns = re.sub(
        r"_data/attempt=\w+/",
        "",
        " ".join(call.args[1] for call in find_spy.call_args_list),
    )
    assert set(re.findall(r"(\w+/batch=[\d*]+)/", patterns)) == {
        "snapshots/batch=9",
        "changes/batch=10",
    }


def test_version_lookup_ignores_uncommitted_writes_and_unrelated_directories(
    spark, out_dir
):
    table = PartitionedTable(spark, out_dir, COLUMNS)
    assert (table.latest(default=0), table.numbers_after(-1)) == (0, [])
    for version in (0, 2, 10):
        table.write(rows_of(spark, (version, "a")), version)
    for orphan_dir in (
        "version=5/_claim-stopped",
        "version=11/_claim-stopped",
        "version=12.old",
    ):
        Path(out_dir, orphan_dir).mkdir(parents=True)
    assert (table.latest(), table.latest(up_to=9), table.latest(up_to=0)) == (10, 2, 0)
    assert (table.numbers_after(0), table.numbers_after(10)) == ([2, 10], [])
    assert table.write(rows_of(spark, (11, "b"))) == 11


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables():
        temp_file = materialize(spark.range(3)).inputFiles()[0]
        assert files.exists(spark, temp_file)
    assert (
        not files.exists(spark, temp_file) and materialize(spark.range(3)).count() == 3
    )


def test_compute_changes_uses_null_safe_equality(spark):
    old_df = rows_of(spark, (1, None), (2, None), (3, "x"), (4, None))
    new_df = rows_of(spark, (1, None), (2, "y"), (3, None), (5, None))
    expected = [
        (2, "update", "y", False),
        (3, "update", None, False),
        (4, "delete", None, True),
        (5, "insert", None, False),
    ]
    assert_same_rows(compute_changes(old_df, new_df, ["key"]), expected)


def test_working_tables_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
