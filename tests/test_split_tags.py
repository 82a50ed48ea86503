"""Tests that split file rows are tagged by file name and cast by generated code the JVM can JIT-compile."""

from redeemark.plans.features.exchange import scan_split_files
from tests.plans import get_final_plan, get_max_codegen_method_size

HEADER = "user_id,merchant_id,coupon_id,discount_rate,distance,date_received,date\n"


def test_files_and_directories_are_tagged_in_one_scan_without_per_row_regex(
    spark, tmp_path
):
    input_dir = tmp_path / "my feature7.csv"
    for user, name in enumerate(
        ["feature1.csv", "history012.csv", "dataset1.csv/part 0.csv", "candidate12.csv"]
    ):
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(f"{HEADER}{user},10,5,20:5,1,20160105,null\n")
    tagged_df = scan_split_files(spark, str(input_dir)).select(
        "user_id", "fold", "role"
    )
    plan = get_final_plan(tagged_df)
    assert "regexp_extract" not in plan and plan.count("FileScan") == 1
    expected = [
        (0, 1, "history"),
        (1, 12, "history"),
        (2, 1, "candidate"),
        (3, 12, "candidate"),
    ]
    assert sorted(tagged_df.collect()) == expected


def test_split_cast_codegen_stays_below_jit_method_size_limit(spark, tmp_path):
    (tmp_path / "feature1.csv").write_text(
        f"{HEADER}1.0,10,,20:5,1.0,20160105.0,null\n"
    )
    assert get_max_codegen_method_size(scan_split_files(spark, str(tmp_path))) < 8000
