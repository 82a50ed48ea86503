"""CSV import and export for exchanging data with external tools."""

import csv
import shutil
from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from redeemark.plans.features.exchange import (
    export_stage_files,
    features_from_split_files,
    rank_split_files,
    scan_split_files,
)
from redeemark.plans.features.inputs import load_or_build_scoring_input
from redeemark.plans.features.stages import (
    SCORING_SET,
    TRAINING_SET,
    StageFolder,
    read_stage_csv,
)
from redeemark.plans.features.tables import merchant_features
from redeemark.schemas import MERCHANT_TABLE, OFFLINE_LOG, SCORING_LOG, TEXT
from redeemark.sources.csv_files import read_numbered_lines, write_csv_file
from redeemark.sources.formats import HEADERLESS_CSV
from redeemark.sources.tables import publish_version
from redeemark.statements import statement
from tests.comparison import assert_same_rows, run_sql
from tests.plans import configured, capture_stages
from tests.tables import read_csv_lines, get_file_mtimes

HEADER = ",".join(OFFLINE_LOG) + "\n"
SCORING_HEADER = ",".join(SCORING_LOG) + "\n"


@pytest.fixture(scope="module")
def split_dir(odd_dir, tmp_path_factory):
    """Write the six splits with pandas, using different CSV options per fold, alongside unrelated files."""
    folder, (columns, rows) = tmp_path_factory.mktemp("splits"), run_sql(
        statement("sliding_folds"), odd_dir
    )
    pdf = pd.DataFrame(
        rows, columns=[name for name, _ in columns], dtype=object
    ).sample(frac=1, random_state=0)
    for name in ("date_received", "date"):
        pdf[name] = pdf[name].map(lambda day: day and float(f"{day:%Y%m%d}"))
    csv_options = {
        1: {"index": False, "na_rep": "null"},
        2: {
            "quoting": csv.QUOTE_ALL,
            "lineterminator": "\r\n",
            "encoding": "utf-8-sig",
        },
        3: {"index_label": "row.no"},
    }
    for (fold, role), split in pdf.astype({"distance": float}).groupby(
        ["fold", "role"]
    ):
        names = list(SCORING_LOG if (fold, role) == (3, "candidate") else OFFLINE_LOG)[
            :: -1 if fold == 2 else 1
        ]
        split[names].to_csv(
            folder / f"{'feature' if role == 'history' else 'dataset'}{fold}.csv",
            **csv_options[fold],
        )
    for unrelated_file in (
        "readme.txt",
        "user1_feature.csv",
        "other_feature1.csv",
        "dataset1.csv.bak",
        "feature.csv",
    ):
        (folder / unrelated_file).write_text("no split")
    return str(folder)


def test_arbitrary_folds_are_built_incrementally_and_exported(
    spark, small_dir, tmp_path, out_dir
):
    (tmp_path / "history12.csv").mkdir()
    for name, text in {
        "history12.csv/a.csv": HEADER + "1,10,,,0,,20160105\n",
        "history12.csv/b.csv": HEADER + "2,10,,,0,,20160106\n",
        "dataset12.csv": SCORING_HEADER + "1,10,5,20:5,1,20160702\n",
        "feature2.csv": "",
        "candidate2.csv": HEADER,
    }.items():
        (tmp_path / name).write_text(text)
    shutil.copy(f"{small_dir}/model_trees.parquet", tmp_path)
    assert rank_split_files(spark, str(tmp_path), out_dir).collect() == [
        (1, 1, 5, date(2016, 7, 2), 0.0)
    ]
    assert load_or_build_scoring_input(spark, out_dir).first().total_sales == 2

    (tmp_path / "history12.csv/b.csv").write_text(HEADER)
    original_mtimes = get_file_mtimes(f"{out_dir}/features/coupon_features.parquet")
    report_df = features_from_split_files(spark, str(tmp_path), out_dir).where(
        "table_name = 'user_features'"
    )
    assert_same_rows(report_df.select("fold", "row_count"), [(2, 0), (12, 1)])
    assert (
        get_file_mtimes(f"{out_dir}/features/coupon_features.parquet")
        == original_mtimes
    )

    assert export_stage_files(spark, out_dir, f"{out_dir}/plain").count() == 16
    assert (
        Path(out_dir, "plain/candidate12.csv").read_text()
        == (tmp_path / "dataset12.csv").read_text()
    )
    assert_same_rows(
        scan_split_files(spark, f"{out_dir}/plain"),
        scan_split_files(spark, str(tmp_path)),
    )


@pytest.mark.parametrize(
    ("texts", "error", "message"),
    [
        ({}, FileNotFoundError, "no split"),
        ({"feature1.csv": HEADER}, FileNotFoundError, "Fold 1 has no candidate split"),
        (
            {"feature1.csv": HEADER, "history01.csv": HEADER},
            ValueError,
            "history split of fold 1",
        ),
        (
            {"feature1.csv": SCORING_HEADER},
            ValueError,
            "feature1.csv lacks the columns date",
        ),
        # The malformed date is synthetic test data.
        (
            {"feature1.csv": HEADER + "1,1,,,,,2016\n", "dataset1.csv": ""},
            PySparkException,
            "Bad date in .*feature1",
        ),
    ],
)
def test_invalid_split_folder_raises_descriptive_error(
    spark, tmp_path, texts, error, message
):
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    with pytest.raises(error, match=message):
        features_from_split_files(spark, str(tmp_path))


def test_schema_inference_uses_all_rows_across_partitions(spark, tmp_path):
    # Column name -> (typical field, last row's field, inferred type, last row's parsed value).
    cases = {
        "day": ("20160229", "20991231.0", "date", date(2099, 12, 31)),
        "nearly_day": ("20160229", "20160230", "bigint", 20160230),
        "shop_id": ("20160229", "20160301", "bigint", 20160301),
        "large": ("null", "-9223372036854775808", "bigint", -(2**63)),
        "too_large": ("1", "9223372036854775808", "string", "9223372036854775808"),
        "rate": ("1", "2.5e-07", "double", 2.5e-07),
        "discount": ("0.9", "20:5", "string", "20:5"),
        "zip code": ("10115", "01067", "string", "01067"),
        "is.`new`": ("True", "false", "boolean", False),
        "blank": ("", "null", "string", None),
    }
    typical_row, last_row, expected_types, expected_values = zip(*cases.values())
    (tmp_path / "any.csv").write_text(
        "\n".join(map(",".join, [cases, *[typical_row] * 400, last_row]))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        df = read_stage_csv(spark, f"{tmp_path}/any.csv")
        assert (
            df.dtypes == list(zip(cases, expected_types))
            and df.rdd.getNumPartitions() > 3
        )
        assert df.count() == 401 and df.tail(1) == [expected_values]


@pytest.fixture
def file_systems(spark, tmp_path):
    """Expose ``tmp_path`` as a locally mounted path and through a stream-only file system (ViewFs)."""
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{id(tmp_path)}.link./out", tmp_path.as_uri()
    )
    return {"mounted": str(tmp_path), "streamed": f"viewfs://{id(tmp_path)}/out"}


@pytest.mark.parametrize("kind", ["mounted", "streamed"])
def test_single_file_matches_sorted_part_files_and_uses_distributed_sort(
    spark, tmp_path, file_systems, kind
):
    df = spark.range(20_000).selectExpr(
        "xxhash64(id) % 5000 AS key", "concat('é', id % 7) AS text"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sorted_df = df.orderBy("key", "text")
        path = f"{file_systems[kind]}/one.csv"
        stages = capture_stages(spark, lambda: write_csv_file(sorted_df, path))
        publish_version(sorted_df, f"{tmp_path}/parts", HEADERLESS_CSV)
    assert (tmp_path / "one.csv").read_text().splitlines() == [
        "key,text",
        *read_csv_lines(tmp_path / "parts"),
    ]
    assert [stage.numTasks() for stage in stages if stage.shuffleReadRecords()] == [4]
    assert {path.name for path in tmp_path.iterdir() if path.suffix != ".crc"} == {
        "one.csv",
        "parts",
    }
    with pytest.raises(FileExistsError):
        write_csv_file(df, path)


def test_line_numbers_span_partitions_and_empty_input_writes_empty_file(
    spark, tmp_path
):
    for name, num_rows in (("full.csv", 3000), ("empty.csv", 0)):
        write_csv_file(
            spark.range(num_rows).selectExpr("concat('line ', id + 1)"),
            f"{tmp_path}/{name}",
            HEADERLESS_CSV,
        )
        with configured(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
            numbered_df = read_numbered_lines(
                spark, f"{tmp_path}/{name}", {"text": TEXT}, HEADERLESS_CSV
            )
            assert_same_rows(
                numbered_df,
                [(line_no, f"line {line_no}") for line_no in range(1, num_rows + 1)],
            )
    assert (tmp_path / "empty.csv").read_bytes() == b""


def test_failed_write_leaves_no_file(spark, tmp_path):
    with pytest.raises(PySparkException):
        write_csv_file(
            spark.range(9).selectExpr("CAST(assert_true(id < 8) AS STRING)"),
            f"{tmp_path}/one.csv",
        )
    assert not (tmp_path / "one.csv").exists()
