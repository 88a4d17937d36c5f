"""Dated Parquet exports and plain text datasets."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# The control character for the end of a record, then a line feed for readers that know no other end.
LINE_END = "\x1e\n"


def _date_text(ds) -> str:
    if isinstance(ds, dt.date):
        return ds.isoformat()
    return dt.date.fromisoformat(str(ds)).isoformat()


def dated_folder(root: str, ds) -> str:
    """The folder of run date ``ds`` below ``root``: ``<root>/ds=YYYY-MM-DD``."""
    return f"{root.rstrip('/')}/ds={_date_text(ds)}"


def export_dated_parquet(df: DataFrame, root: str, ds) -> str:
    """Write ``df`` as Parquet into the folder of run date ``ds``, replacing only that date.

    The new rows are written beside the old ones, which they replace once they are complete: an
    export that fails leaves the date as it was. An empty result replaces it too. Returns the folder.
    """
    folder, seen = dated_folder(root, ds), Observation()
    dated = df.withColumn("ds", F.lit(_date_text(ds))).observe(seen, F.count("*").alias("rows"))
    _replace_dates(dated, root)
    if not seen.get["rows"]:
        df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").parquet(folder)
    return folder


def export_dates(df: DataFrame, root: str, first: dt.date, last: dt.date) -> None:
    """Write the rows of every date (column ``ds``) from ``first`` to ``last``, replacing these dates only.

    ``df`` is read twice, so store it first if it is costly. Fails like :func:`export_dated_parquet`.
    """
    filled = {r.ds for r in df.select("ds").distinct().collect()}
    _replace_dates(df.withColumn("ds", F.col("ds").cast("string")), root)
    empty = df.sparkSession.createDataFrame([], df.drop("ds").schema)
    for day in (first + dt.timedelta(n) for n in range((last - first).days + 1)):
        if day not in filled:
            empty.write.mode("overwrite").parquet(dated_folder(root, day))


def _replace_dates(df: DataFrame, root: str) -> None:
    """Dynamic overwriting moves complete dates into place at its end; dates without new rows stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(root)


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # Nothing stored yet; any other error is one.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stored_dates(spark: SparkSession, root: str) -> set[dt.date]:
    """The run dates stored below ``root``, from the names of the files alone."""
    stored = try_read(spark, root)
    return {dt.date.fromisoformat(name.rsplit("/ds=", 1)[1][:10]) for name in (stored.inputFiles() if stored else ())}


def read_dated_root(spark: SparkSession, root: str) -> DataFrame:
    """Every row stored below ``root`` with its run date as DATE column ``ds``."""
    stored = spark.read.option("basePath", root).parquet(root)
    return stored.withColumn("ds", F.col("ds").cast("date"))


def read_dated_parquet(spark: SparkSession, root: str, ds, columns: list[str] | None = None) -> DataFrame:
    """The rows stored for run date ``ds`` only.

    The filter on the partition column prunes the listing to the one ``ds=`` folder, so the
    other dates' files are never opened. An absent date gives no rows.
    """
    day = dt.date.fromisoformat(_date_text(ds))
    rows = read_dated_root(spark, root).where(F.col("ds") == F.lit(day))
    if columns is None:
        columns = [c for c in rows.columns if c != "ds"]
    return rows.select(*columns)


def write_text_lines(lines: DataFrame, path: str, column: str = "value") -> DataFrame:
    """Write one string column as a plain text dataset, replacing earlier output.

    Each row becomes one line with no quoting or header. Lines end in :data:`LINE_END`, so a text may
    have line feeds of its own; one with a whole line end in it fails the job. Returns the dataset read back.
    """
    text = F.col(column)
    whole = F.when(text.contains(LINE_END), F.raise_error(F.lit("a text holds the end of a line"))).otherwise(text)
    lines.select(whole.alias("value")).write.mode("overwrite").option("lineSep", LINE_END).text(path)
    return lines.sparkSession.read.option("lineSep", LINE_END).text(path)
