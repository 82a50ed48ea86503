"""Ingestion of files from disk, including incremental reruns."""

from itertools import groupby
from pathlib import Path

import pytest

from redeemark.operators.validation import OFFLINE
from redeemark.plans.ingest.exports import (
    ingest_offline_files,
    log_table,
    quarantine_table,
    rejected_lines,
)
from redeemark.sources.exports import read_folder_lines
from redeemark.statements import statement
from redeemark.streaming.exports import start_drop_folder_ingestion
from redeemark.streaming.sinks import StreamWorkspace
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.plans import configured
from tests.tables import read_table


def write_landing_files(folder, lines):
    for name, file_lines in groupby(sorted(lines), key=lambda line: line[0]):
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{text}\n" for _, _, text in file_lines).encode())
    return str(folder)


@pytest.fixture(scope="module")
def lines(odd_dir):
    return read_table(odd_dir, "log_lines")


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, lines):
    folder = write_landing_files(tmp_path / "drop folder+é", lines)
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert_same_rows(read_folder_lines(spark, folder), lines)


def test_rerun_ingests_only_new_files(spark, tmp_path, out_dir, odd_dir, lines):
    folder = write_landing_files(
        tmp_path / "drop", [line for line in lines if "odd" in line[0]]
    )
    initial_count = ingest_offline_files(spark, folder, out_dir).count()
    write_landing_files(folder, lines)
    assert 0 < initial_count < ingest_offline_files(spark, folder, out_dir).count()

    assert_matches_sql(
        ingest_offline_files(spark, folder, out_dir),
        statement("ingest_offline_files"),
        odd_dir,
    )
    offline_rejects_sql = f"SELECT * FROM ({statement('rejected_lines')}) WHERE file_name LIKE 'offline/%'"
    assert_matches_sql(
        quarantine_table(spark, out_dir).read(), offline_rejects_sql, odd_dir
    )
    assert_matches_sql(
        rejected_lines(spark, folder, out_dir), statement("rejected_lines"), odd_dir
    )


def test_streaming_ingestion_resumes_after_restart(
    spark, tmp_path, out_dir, odd_dir, lines
):
    for is_odd_batch in (True, False):
        folder = write_landing_files(
            tmp_path / "drop",
            [line for line in lines if ("odd" in line[0]) == is_odd_batch],
        )
        ledger_df = start_drop_folder_ingestion(
            folder, StreamWorkspace(spark, out_dir)
        ).finish()
    assert_matches_sql(ledger_df, statement("stream_ingest_files"), odd_dir)
    assert_matches_sql(
        log_table(spark, out_dir, OFFLINE).read(),
        statement("ingest_offline_files"),
        odd_dir,
    )


@pytest.mark.parametrize(
    "name", ["offline/_late.csv", "offline/.late.csv", "offline/_old/late.csv"]
)
def test_file_hidden_from_spark_raises_descriptive_error(
    spark, tmp_path, out_dir, name
):
    folder = write_landing_files(
        tmp_path / "drop", [(name, 1, "1,2,null,null,0,null,20160101")]
    )
    with pytest.raises(ValueError, match=name):
        ingest_offline_files(spark, folder)
    with pytest.raises(ValueError, match=name):
        start_drop_folder_ingestion(folder, StreamWorkspace(spark, out_dir))


def test_missing_drop_folder_raises_descriptive_error(spark, out_dir):
    with pytest.raises(FileNotFoundError, match="drop folder"):
        ingest_offline_files(spark, out_dir)
