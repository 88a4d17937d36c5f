"""Column helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def texts(docs: DataFrame, *also: str) -> DataFrame:
    """Only ``doc_id``, ``text`` (null becomes empty) and the columns named, so that no other
    column of ``docs`` can clash with those an operator adds."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *also)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose ``key`` is a ``doc_id`` in ``rejected``. Rows that share a key
    stay or go together; rows without one stay."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")), F.col(key) == F.col("_rejected"), "left_anti")
