"""Tests for multi-partition writes in a session without the recommended settings."""

from redeemark.schemas import LONG
from redeemark.sources.tables import PartitionedTable
from tests.plans import capture_stages

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def measure_fold_write_memory(spark, path):
    table = PartitionedTable(spark, path, {"id": LONG}, "fold")
    df = spark.range(3000).selectExpr("id", "int(id % 3) AS fold")
    stages = capture_stages(spark, lambda: table.write_parts(df, [0, 1, 2]))
    assert sorted(table.read_parts().collect()) == sorted(
        (row_id % 3, row_id) for row_id in range(3000)
    )
    return max(stage.peakExecutionMemory() for stage in stages)


def test_fold_write_avoids_sort_and_restores_session_config(spark, out_dir):
    session = spark.newSession()
    assert measure_fold_write_memory(session, out_dir) == 0
    assert session.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


def test_fold_write_respects_explicit_max_file_writers(spark, out_dir):
    session = spark.newSession()
    session.conf.set(MAX_FILE_WRITERS_SETTING, "0")
    assert measure_fold_write_memory(session, out_dir) > 0
    assert session.conf.get(MAX_FILE_WRITERS_SETTING, None) == "0"
