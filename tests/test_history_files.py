"""CSV exports: every line is read once, with its place, whatever the order of columns and the split into blocks."""

import pytest

from airshed.sources.history import read_history_files


@pytest.fixture
def folder(tmp_path):
    # Export files made up for the test: reordered and missing columns, quotes, line ends and lines without values.
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "one +%.csv").write_text("co,aqi,note\n1,2.5,x\n,,\n\n3,abc,y\nNaN,4,z\n")
    (tmp_path / "two.csv").write_bytes('\ufeff"AQI", "co"\r\n"7","8"\r\n9,\r\n'.encode())
    (tmp_path / "empty.csv").write_text("aqi,co\n")
    (tmp_path / "long.csv").write_text("aqi,co\n" + "".join(f"{i},{-i}\n" for i in range(5000)))
    return str(tmp_path)


@pytest.mark.parametrize("block", ["128m", "4k"])
def test_lines_keep_their_place(spark, folder, block):
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = sorted((tuple(r) for r in read_history_files(spark, folder, ["aqi", "co", "no2"]).collect()),
                      key=lambda r: r[:2])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    one = [("a/one +%.csv", i, *values, None) for i, values in enumerate(
        [(2.5, 1.0), (None, None), (None, None), (None, 3.0), (4.0, None)], 1)]
    long = [("long.csv", i + 1, float(i), float(-i), None) for i in range(5000)]
    assert rows == one + long + [("two.csv", 1, 7.0, 8.0, None), ("two.csv", 2, 9.0, None, None)]
