"""Tests that stages too wide to JIT-compile fall back from whole-stage codegen to per-operator execution."""

from pyspark.sql import DataFrameWriter

from redeemark.models.blocks import BlockTable
from redeemark.models.boosting import training_data
from redeemark.models.trees import Ensemble
from redeemark.schemas import TRAINING_SET
from redeemark.sources.csv_files import read_csv_table
from redeemark.sources.workspace import materialize

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


def test_wide_csv_cast_applies_method_limit_and_restores_session_conf(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "set.csv").write_text(
        f"{','.join(TRAINING_SET)}\n{','.join(['2.0'] * len(TRAINING_SET))}\n"
    )
    session = spark.newSession()
    limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        limits.append(session.conf.get(METHOD_LIMIT_SETTING))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    df = materialize(read_csv_table(session, str(tmp_path / "set.csv"), TRAINING_SET))
    assert df.collect() == [(2,) * len(TRAINING_SET)]
    assert limits == ["8000"] and session.conf.get(METHOD_LIMIT_SETTING, None) is None


def test_training_data_applies_method_limit_while_hashing_and_packing(
    spark, monkeypatch
):
    session = spark.newSession()
    limits = []
    original_pack = BlockTable.pack
    monkeypatch.setattr(
        BlockTable,
        "pack",
        lambda *args: limits.append(session.conf.get(METHOD_LIMIT_SETTING))
        or original_pack(*args),
    )
    with training_data(
        session.range(100).selectExpr("id % 2 AS label", "id"),
        None,
        ["id"],
        8,
        Ensemble(),
    ) as data:
        assert data.sets["train"].digest[0] == 100
        assert (
            limits == ["8000"] and session.conf.get(METHOD_LIMIT_SETTING, None) is None
        )
