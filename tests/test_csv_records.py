"""Parsing of CSV files with line breaks in quoted fields. All test data is synthetic."""

import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from redeemark.plans.features.exchange import scan_split_files
from redeemark.plans.features.stages import read_stage_csv
from redeemark.schemas import SCORING_LOG
from redeemark.sources.csv_files import read_raw_fields
from redeemark.sources.csv_records import has_multiline_records
from tests.comparison import assert_same_rows
from tests.plans import configured, capture_stages

SMALL_PARTITION_SETTINGS = {"spark.sql.files.maxPartitionBytes": 400}


def generate_csv_lines(count):
    """Generate records with delimiters and line breaks in quoted fields, and literal quotes in unquoted fields."""
    rng = random.Random(count)

    def generate_field():
        text = "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", "\r", "é", "x", " "], k=rng.randrange(9)
            )
        )
        return rng.choice(
            ['"' + text.replace('"', '""') + '"'] * 4 + ['5"', 'a"b"c"', "plain"]
        )

    return [
        f"{row_id},{generate_field()},{generate_field()}" for row_id in range(count)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_parallel_read_matches_sequential_parse(spark, tmp_path, line_end):
    multi_block_record = '-1,"' + f"7,like,a record{line_end}" * 100 + '",end'
    text = line_end.join(
        [
            "id,one,other",
            *generate_csv_lines(200),
            "",
            multi_block_record,
            *generate_csv_lines(100),
        ]
    )
    (tmp_path / "notes.csv").write_bytes(text.encode())
    header, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    actual = []
    with configured(spark, SMALL_PARTITION_SETTINGS):
        stages = capture_stages(
            spark,
            lambda: actual.extend(
                read_raw_fields(spark, [f"{tmp_path}/notes.csv"], header).collect()
            ),
        )
    assert_same_rows(([row[name] or "" for name in header] for row in actual), expected)
    assert max(stage.inputRecords() / stage.numTasks() for stage in stages) < 100


def test_schema_inference_and_split_tagging_handle_multiline_records(spark, tmp_path):
    (tmp_path / "dataset4.csv").mkdir()
    for name, user_id in (
        ("dataset4.csv/a.csv", 1),
        ("dataset4.csv/b.csv", 2),
        ("dataset5.csv", 3),
    ):
        (tmp_path / name).write_text(
            ",".join(SCORING_LOG)
            + f',seen\n{user_id},9,5,"20:\n5",,20160702,20160703\n'
        )
    tagged_df = scan_split_files(spark, str(tmp_path)).select(
        "fold", "role", "user_id", "discount_rate"
    )
    assert_same_rows(
        tagged_df,
        [
            (fold, "candidate", user_id, "20:\n5")
            for user_id, fold in enumerate((4, 4, 5), 1)
        ],
    )
    assert read_stage_csv(spark, f"{tmp_path}/dataset5.csv").dtypes[
        len(SCORING_LOG) :
    ] == [("seen", "date")]


def test_literal_and_escaped_quotes_do_not_trigger_multiline_parsing(spark, tmp_path):
    (tmp_path / "sizes.csv").write_text('size,name\n5",nail\n"1,5","a ""long"" one"\n')
    assert not has_multiline_records(spark, [f"{tmp_path}/sizes.csv"])
    assert_same_rows(
        read_stage_csv(spark, f"{tmp_path}/sizes.csv"),
        [('5"', "nail"), ("1,5", 'a "long" one')],
    )


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        ('a,b\n1,"x\n2,y\n', PySparkException, "never closed in .*second.csv"),
        ('a,b\n1,"x\ny",3\n', (PySparkException, Py4JJavaError), "MALFORMED"),
        ("b,a\n1,2\n", ValueError, "second.csv differs"),
    ],
)
def test_malformed_file_fails_job(spark, tmp_path, text, error, message):
    (tmp_path / "first.csv").write_text('a,b\n1,"x\ny"\n')
    (tmp_path / "second.csv").write_text(text)
    with pytest.raises(error, match=message):
        read_raw_fields(spark, [str(tmp_path)], ["a", "b"]).collect()
