"""Tests that streaming jobs stay correct with incremental, out-of-order input and mid-batch failures."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from redeemark.sources.tables import PartitionedTable
from redeemark.statements import statement
from redeemark.streaming import till_feed
from redeemark.streaming.arrivals import replay_table, read_landing_stream
from redeemark.streaming.refit import stream_refit_ranker
from redeemark.streaming.sinks import StreamWorkspace
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import read_table, write_rows

NUM_DELIVERIES = 3


class LandingSimulator:
    """Writes randomly ordered input rows to landing directories, one delivery at a time."""

    def __init__(self, spark, data_dir, folder, table_names):
        self.spark, self.folder = spark, Path(folder)
        self.tables = {name: read_table(data_dir, name) for name in table_names}
        for rows in self.tables.values():
            Random(1).shuffle(rows)

    def deliver(self, delivery_index):
        for name, rows in self.tables.items():
            write_rows(
                self.folder / name / f"wave{delivery_index}.parquet",
                name,
                rows[delivery_index::NUM_DELIVERIES],
            )

    def streams(self):
        return [
            read_landing_stream(
                self.spark, str(self.folder / name), name, files_per_batch=1
            )
            for name in self.tables
        ]


def fail_after_first_batch_write(monkeypatch, batch_id):
    """Inject a failure after the given batch's first table write, before Spark commits the batch."""
    original_write = PartitionedTable.write

    def write_then_fail(table, df, number=None, about=None):
        written_number = original_write(table, df, number, about)
        if number == batch_id:
            raise RuntimeError("stopped by the test")
        return written_number

    monkeypatch.setattr(PartitionedTable, "write", write_then_fail)


def delete_last_commit(out_dir, query_name):
    """Delete the last checkpoint commit to simulate a crash after the batch's rows are written."""
    for path in Path(out_dir, "checkpoints", query_name, "commits").glob(
        f"*{NUM_DELIVERIES - 2}*"
    ):
        path.unlink()


def run_with_restart(spark, data_dir, tmp_path, monkeypatch, start_job, table_names):
    landing = LandingSimulator(spark, data_dir, tmp_path / "landing", table_names)
    workspace = StreamWorkspace(spark, str(tmp_path / "out"))
    landing.deliver(0)
    landing.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_after_first_batch_write(patch, 1)
        start_job(*landing.streams(), workspace).finish()
    landing.deliver(2)
    return start_job(*landing.streams(), workspace).finish()


def test_late_sales_are_quarantined_exactly_once(
    spark, odd_dir, tmp_path, out_dir, monkeypatch
):
    totals_df = run_with_restart(
        spark,
        odd_dir,
        tmp_path,
        monkeypatch,
        till_feed.start_daily_sales,
        ["offline_feed"],
    )
    assert_matches_sql(totals_df, statement("stream_daily_sales"), odd_dir)
    late_messages_sql = (
        f"{statement('stream_feed_dedupe')} WHERE sent_at::DATE - date > 3"
    )
    assert_matches_sql(
        spark.read.parquet(f"{out_dir}/late_messages"), late_messages_sql, odd_dir
    )


def test_deduplicates_messages_across_restarts_and_crash(
    spark, odd_dir, tmp_path, out_dir
):
    landing = LandingSimulator(spark, odd_dir, tmp_path / "landing", ["offline_feed"])
    for delivery_index in range(NUM_DELIVERIES):
        landing.deliver(delivery_index)
        messages_df = till_feed.start_message_log(
            *landing.streams(), StreamWorkspace(spark, out_dir)
        ).finish()
        if delivery_index == NUM_DELIVERIES - 2:
            delete_last_commit(out_dir, "messages")
    assert_matches_sql(messages_df, statement("stream_feed_dedupe"), odd_dir)


def test_duplicate_burst_is_deduplicated_before_shuffle(
    spark, small_dir, tmp_path, out_dir
):
    message = read_table(small_dir, "offline_feed")[0]
    write_rows(
        tmp_path / "landing" / "flood.parquet", "offline_feed", [message] * 50_000
    )
    feed_df = read_landing_stream(spark, str(tmp_path / "landing"), "offline_feed")
    job = till_feed.start_message_log(feed_df, StreamWorkspace(spark, out_dir))
    assert job.finish().count() == 1
    assert (
        job.queries[0]
        .lastProgress.stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, small_dir, tmp_path, out_dir, files
):
    rows = read_table(small_dir, "scoring_log")
    workspace = StreamWorkspace(spark, out_dir)
    batch_sizes = []
    for index in range(files):
        write_rows(
            tmp_path / "scoring_log.parquet" / f"{index}.parquet",
            "scoring_log",
            rows[index::files],
        )
    for _ in range(2):
        stream_df = replay_table(workspace, str(tmp_path), "scoring_log")
        workspace.for_each_batch(
            stream_df, "sizes", lambda df, _: batch_sizes.append(df.count())
        ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(rows)
    assert Path(out_dir, "replayed").exists() == (files == 1)


@pytest.fixture(scope="module")
def refitted(spark, medium_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("refitted"))
    return out_dir, stream_refit_ranker(spark, medium_dir, out_dir).collect()


def test_online_ranker_is_unaffected_by_file_layout_or_restart(
    spark, medium_dir, refitted, tmp_path, out_dir, monkeypatch
):
    for name in ("offline_log", "scoring_log", "offline_feed", "model_trees"):
        rows = read_table(medium_dir, name)
        for index in range(8):
            write_rows(
                tmp_path / f"{name}.parquet" / f"{index}.parquet", name, rows[index::8]
            )
    monkeypatch.setattr(
        "redeemark.sources.workspace.shared_folder", lambda _: str(tmp_path / "shared")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        fail_after_first_batch_write(patch, 2)
        stream_refit_ranker(spark, str(tmp_path), out_dir)
    assert_same_rows(stream_refit_ranker(spark, str(tmp_path), out_dir), refitted[1])
    assert list((tmp_path / "shared" / "redeemark").iterdir()) == []
