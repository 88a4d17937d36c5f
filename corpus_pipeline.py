"""Prepares a corpus for training: from raw documents to packed sequences of tokens.

Each stage takes what the one before it kept, stored as Parquet, and returns the documents it keeps;
the last returns the pieces of the packed sequences. Documents are kept or rejected row by row, by a
key that they get when they are first stored, since ids may be missing or repeated. Null texts are empty
ones, long texts are read whole, no documents give no rows, and other columns are passed on as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, packing, secrets, simhash, toxicity
from quarry.llm.columns import without
from quarry.llm.queries import learnt_labels
from quarry.session import new_run_folder
from quarry.sources.tables import read_table


# A reserved name: the first stage drops a column of this name that the documents bring along.
ROW = "_corpus_row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a key of its own for each row, unless they have one. Keys ascend with
    ``doc_id``; rows without an id come last."""
    if ROW in docs.columns:
        return docs
    folder = new_run_folder(docs.sparkSession, "keyed")
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(ROW, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with their row keys as ids."""
    return docs.withColumn("doc_id", F.col(ROW))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, with its language's threshold, finds clean."""
    docs = with_row_keys(docs.drop(ROW))
    model = toxicity.train(docs, learnt_labels(read_table(spark, sf_dir, "labels")))
    return without(docs, toxicity.toxicity(by_row(docs), model).where("toxic"), ROW)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, one with the smallest id."""
    docs = with_row_keys(docs)
    return without(docs, exact_dedup.exact_duplicates(by_row(docs)).where("NOT kept"), ROW)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, one document with the smallest id."""
    docs = with_row_keys(docs)
    return without(docs, simhash.near_duplicates(by_row(docs), words=3, distance=3).where("doc_id != component_id"), ROW)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with its secrets masked and its length as it is now."""
    masked = secrets.mask_secrets(docs, secrets.train(secrets.samples(docs)))
    kinds = dict(docs.dtypes)
    return masked.withColumn("n_chars", F.length("text").cast(kinds["n_chars"])) if "n_chars" in kinds else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the training sequences that hold every document."""
    return packing.pack(docs, length=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
