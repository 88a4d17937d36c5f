"""Replacing stored results: what was there stays readable until the new rows are complete."""

import uuid

import pytest
from pyspark.sql import functions as F
from quarry.sources import files


def failing(spark):
    """Rows of which one fails while it is written."""
    broken = F.when(F.col("id") == 999, F.raise_error(F.lit("lost"))).otherwise(F.col("id"))
    return spark.range(0, 1000, numPartitions=4).select(broken.cast("long").alias("n"))


def test_a_failed_export_keeps_the_date(spark, tmp_path):
    root = str(tmp_path / "events")
    for day in ("2025-01-01", "2025-01-02"):
        files.export_dated_parquet(spark.createDataFrame([(1,)], "n long"), root, day)
    with pytest.raises(Exception, match="lost"):
        files.export_dated_parquet(failing(spark), root, "2025-01-02")
    assert files.read_dated_root(spark, root).count() == 2
    files.export_dated_parquet(spark.createDataFrame([], "n long"), root, "2025-01-02")
    assert [str(r.ds) for r in files.read_dated_root(spark, root).collect()] == ["2025-01-01"]
    assert sorted(map(str, files.stored_dates(spark, root))) == ["2025-01-01", "2025-01-02"]
    assert files.stored_dates(spark, str(tmp_path / "none")) == set()


def test_texts_with_line_feeds_read_back_whole(spark, tmp_path):
    texts = ["one", "two\nlines", "", " spaces ", "two\nlines", "carriage\r\nreturn\n"]
    df = spark.createDataFrame([(t,) for t in texts], "message string").repartition(2)
    assert sorted(r.value for r in files.write_text_lines(df, str(tmp_path / "a"), "message").collect()) == sorted(texts)
    with pytest.raises(Exception, match="end of a line"):
        files.write_text_lines(spark.createDataFrame([("a\x1e\nb",)], "value string"), str(tmp_path / "b"))
