"""Readers for Parquet tables and landing prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def parquet_prefix_scan(spark: SparkSession, prefix: str) -> DataFrame:
    """Every row of every Parquet file below ``prefix``, sub-folders included.

    ``recursiveFileLookup`` walks nested folders and disables partition discovery, so folder
    names never turn into extra columns; the schema is the files' own. The scan is split by
    file and row group, so the row order and file layout do not affect the result.
    """
    return spark.read.option("recursiveFileLookup", "true").parquet(prefix)
