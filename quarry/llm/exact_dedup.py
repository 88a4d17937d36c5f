"""Exact deduplication by sorting the texts themselves.

Sampled splitters deal the texts out by range, an external sort brings equal ones together, and
each text is compared in full with the one before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import texts

HEAD = 32


def _merge_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the equal texts of a batch, so that a text that fills a third of the table
    arrives at its range as a few rows."""
    for batch in batches:
        merged = pa.table(batch).group_by("text").aggregate([("doc_id", "min"), ("doc_id", "max"), ("doc_id", "count"), ("text", "count")])
        yield from merged.select(["text", "doc_id_min", "doc_id_max", "text_count"]).rename_columns(["text", "least", "most", "n"]).combine_chunks().to_batches()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups of equal neighbours in sorted texts; only the last group is held open."""
    last = None

    def row(text, least, most, n):
        return hashlib.sha256(text.encode()).hexdigest(), least, most, n

    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("text")
        new = pa.concat_arrays([pa.array([True]), pc.not_equal(text[1:], text[:-1])]).to_numpy(zero_copy_only=False)
        starts = [*new.nonzero()[0].tolist(), batch.num_rows]
        least, most, n = (batch.column(c) for c in ("least", "most", "n"))
        out = []
        for a, b in zip(starts, starts[1:]):
            # A group of nothing but rows without an id has no smallest and no largest id.
            own = (text[a].as_py(), pc.min(least[a:b]).as_py(), pc.max(most[a:b]).as_py(), pc.sum(n[a:b]).as_py()) if b > a + 1 else (text[a].as_py(), least[a].as_py(), most[a].as_py(), n[a].as_py())
            if last and last[0] == own[0]:
                ids = [x for x in (*last[1:3], *own[1:3]) if x is not None]
                last = (own[0], min(ids, default=None), max(ids, default=None), last[3] + own[3])
            else:
                if last:
                    out.append(row(*last))
                last = own
        yield _batch(out)
    if last:
        yield _batch([row(*last)])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
    columns = zip(*rows) if rows else [()] * 4
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["text_sha256", "least", "most", "group_size"])


def equal_texts(docs: DataFrame) -> DataFrame:
    """``text_sha256``, ``least``, ``most`` (the smallest and largest ``doc_id``) and
    ``group_size`` for each different text.

    The range key is a text's first characters and its hash: the splitters stay small, and texts
    that share their opening still spread over many ranges.
    """
    merged = texts(docs).select("text", F.col("doc_id").cast("long")).mapInArrow(_merge_in_batch, "text string, least long, most long, n long")
    keyed = merged.select(F.substring("text", 1, HEAD).alias("head"), F.xxhash64("text").alias("hash"), "*")
    ranges = keyed.repartitionByRange("head", "hash").sortWithinPartitions("head", "hash", "text")
    return ranges.select("text", "least", "most", "n").mapInArrow(_groups, "text_sha256 string, least long, most long, group_size long")


def exact_duplicates(docs: DataFrame, keep: str = "least") -> DataFrame:
    """One row for every row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Of equal texts the smallest id stays, or the largest with ``keep="most"``.

    A null text is an empty one. Rows that repeat an id with the same text all count in
    ``group_size`` and stay or go together. A row without an id gives way to any equal text that
    has one, and stays (``keep_id`` null) where none has. No documents give no rows.
    """
    rows = texts(docs).select(F.col("doc_id").cast("long"), F.sha2("text", 256).alias("text_sha256"))
    return rows.join(equal_texts(docs), "text_sha256").select(
        "doc_id", F.col(keep).alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(F.col(keep)).alias("kept"), "text_sha256"
    )
