"""Tests for writing tables to files."""

from heliofit.sources.tables import write_csv


def test_write_csv_creates_one_file_per_partition_and_overwrites_output(
    spark, tmp_path
):
    df = spark.range(6, numPartitions=1).selectExpr("id div 2 AS batch_id", "id")
    output_path = str(tmp_path / "predictions")
    df.selectExpr("batch_id + 1 AS batch_id", "id").write.partitionBy("batch_id").csv(
        output_path
    )

    write_csv(df, output_path, ["batch_id"])

    contents = [
        path.read_bytes() for path in sorted(tmp_path.glob("predictions/batch_id=*/*"))
    ]
    assert contents == [b"id\n0\n1\n", b"id\n2\n3\n", b"id\n4\n5\n"]
    assert spark.read.csv(output_path, header=True).count() == 6
