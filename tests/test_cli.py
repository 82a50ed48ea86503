"""Command-line interface tests."""

from argparse import Namespace

import pytest
from redeemark.cli import main
from tests.tables import read_csv_lines


def options(**overrides):
    names = [
        "out",
        "model",
        "format",
        "rounds",
        "learning_rate",
        "patience",
        "exact_auc",
        "single_file",
    ]
    return Namespace(**dict.fromkeys([*names, "stock", "day"]) | overrides)


def test_job_writes_to_output_dir_and_prints_result(spark, small_dir, out_dir, capsys):
    main(
        [
            "feature_split_counts",
            small_dir,
            "--out",
            out_dir,
            "--save",
            f"{out_dir}/saved",
        ]
    )
    assert "rank_no" in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{out_dir}/saved").count()
        == len(read_csv_lines(f"{out_dir}/feature_scores")) - 1
    )
