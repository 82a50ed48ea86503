"""On-disk size of stored tables."""

from redeemark.schemas import LONG
from redeemark.sources.tables import PartitionedTable


def test_stored_id_table_is_smaller_than_default_parquet(spark, tmp_path):
    df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "2000000000 + pmod(xxhash64(id), 300000000) AS id"
    )
    df.write.parquet(str(tmp_path / "plain"))
    table = PartitionedTable(spark, str(tmp_path / "stored"), {"id": LONG})
    assert table.read([table.write(df)]).collect() == df.collect()

    def get_size_bytes(name):
        return sum(path.stat().st_size for path in (tmp_path / name).rglob("*.parquet"))

    assert get_size_bytes("stored") < 0.85 * get_size_bytes("plain")
