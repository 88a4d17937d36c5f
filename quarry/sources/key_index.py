"""The keys of an append-only table in hash buckets, so that a batch meets only the keys it could share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.files import try_read


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def index_new_files(table: DataFrame, key: str, folder: str, buckets: int) -> DataFrame:
    """Bring the index at ``folder`` up to date with ``table``; return its ``key``, ``file`` and ``bucket``.

    Only files that the table has gained since the last call are read, and only their keys. The list of
    indexed files is written last: a run that fails before that indexes them again, and a key that the
    index holds twice does no harm. Keys of files that left the table don't count.
    """
    spark = table.sparkSession
    current, listed = set(table.inputFiles()), try_read(spark, f"{folder}/{buckets}/files")
    added = sorted(current - {r.file for r in listed.collect()} if listed else current)
    if added:
        keys = spark.read.schema(table.schema).parquet(*added).select(key, F.input_file_name().alias("file"))
        keys = keys.where(F.col(key).isNotNull()).withColumn("bucket", bucket_of(key, buckets))
        keys.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(f"{folder}/{buckets}/keys")
        spark.createDataFrame([(f,) for f in added], "file string").coalesce(1).write.mode("append").parquet(f"{folder}/{buckets}/files")
    keys = try_read(spark, f"{folder}/{buckets}/keys")
    if keys is None:
        return table.select(key, F.lit("").alias("file"), F.lit(0).alias("bucket")).limit(0)
    return keys.join(spark.createDataFrame([(f,) for f in sorted(current)], "file string"), "file", "left_semi")


def held_keys(batch: DataFrame, table: DataFrame, key: str, folder: str, buckets: int = 256) -> DataFrame:
    """The keys of ``table`` in those buckets that ``batch`` has keys in. ``batch`` is read for its buckets
    alone, so store it first if it is costly."""
    index = index_new_files(table, key, folder, buckets)
    touched = [r.bucket for r in batch.select(bucket_of(key, buckets).alias("bucket")).distinct().collect()]
    return index.where(F.col("bucket").isin(touched)).select(key)
