"""Single lines, files and lists at the edge of what imports accept."""

from pyspark.sql import functions as F
from itemrec.operators import quality
from itemrec.sources.files import read_delivered_files


def test_one_line_end_closes_a_file_and_a_second_is_an_empty_line(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b"1,10,4.0\n")
    (tmp_path / "two.csv").write_bytes(b"1,10,4.0\n\n")
    rows = read_delivered_files(spark, str(tmp_path)).groupBy("file_path").agg(F.sort_array(F.collect_list("line"))).collect()
    assert sorted(r[1] for r in rows) == [["", "1,10,4.0"], ["1,10,4.0"]]


def test_only_the_broken_list_of_a_version_is_flagged(spark):
    rows = [(1, [(2, 0.5)], 9), (1, [(1, 0.5)], 9), (3, [], 9)]
    cells = spark.createDataFrame(rows, "item_id long, top_items array<struct<item_id:long,similarity:double>>, version long")
    flagged = {(r["item_id"], len(r["top_items"])): r["problems"] for r in quality.flag_model_lists(cells).collect() if r["problems"]}
    assert flagged == {(1, 1): ["self"], (3, 0): ["empty"]}


def test_a_file_read_in_splits_keeps_its_line_numbers(spark, tmp_path):
    lines = [f"{i},{i % 7},3.5" for i in range(1, 3001)]
    (tmp_path / "big.csv").write_bytes("\r\n".join(lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 3
        rows = read_delivered_files(spark, str(tmp_path)).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["line_no"] for r in rows] == list(range(1, 3001))
    assert [r["line"] for r in rows] == lines
