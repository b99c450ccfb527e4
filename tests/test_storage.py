"""Stored tables are found by any path, and a damaged one is an error."""

import pytest

from khohang.sources.storage import has_files, stored_table


def test_a_table_is_found_by_path_and_by_uri(spark, tmp_path):
    path = str(tmp_path / "table")
    assert stored_table(spark, path) is None and stored_table(spark, f"file:{path}") is None
    spark.range(3).write.parquet(path)
    assert stored_table(spark, path).count() == 3
    assert stored_table(spark, f"file:{path}").count() == 3


def test_a_folder_without_data_has_no_table(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    assert not has_files(spark, str(tmp_path))


def test_a_damaged_table_stops_the_load(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_bytes(b"damaged on purpose for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        stored_table(spark, str(tmp_path))
