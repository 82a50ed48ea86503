"""The redemption rate cube, including all subtotals."""

from itertools import product

from redeemark.plans.campaigns.coupons import redemption_cube
from tests.plans import capture_stages
from tests.tables import write_tables


def test_users_are_not_shuffled_separately_per_weekday(spark, tmp_path):
    receipts = [
        (user, 1, 1, "20:5", "3", f"2016050{day}", None)
        for user in range(500)
        for day in range(1, 8)
    ]
    data_dir = write_tables(tmp_path, offline_log=receipts)
    actual = []
    stages = capture_stages(
        spark, lambda: actual.extend(redemption_cube(spark, data_dir).collect())
    )
    cells = product(["20", "all"], ["3", "all"], [*"1234567", "all"])
    assert sorted(actual) == [
        (*cell, 3500 if cell[2] == "all" else 500, 500, 0, 0.0) for cell in cells
    ]
    assert max(stage.shuffleWriteRecords() for stage in stages) < 5 * 500
