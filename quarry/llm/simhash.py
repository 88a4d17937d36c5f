"""Near-duplicate documents by SimHash fingerprints.

Fingerprints a few bits apart agree on most of their blocks of bits (pigeonhole), so they meet in a
join on some choice of blocks, where the bit distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarry.llm.columns import texts
from quarry.operators.graph import connected_components
from quarry.session import new_run_folder

SEED = 42
# A group of fingerprints that share a key is compared as a whole up to this size. Larger groups
# are dealt out by keys that leave 12 bits free, and so can't hold more than this.
GROUP = 4096


def simhash(text: str, words: int = 3, at_once: int = 1 << 16) -> int:
    """The 64-bit fingerprint: a bit is set if over half the hashes of the text's shingles have it.
    Without words it is zero."""
    tokens = text.encode().lower().split()
    runs = max(1, len(tokens) - words + 1) if tokens else 0
    votes = np.zeros(64, np.int64)
    for i in range(0, runs, at_once):
        part = tokens[i : i + at_once + words - 1]
        shingles = map(b" ".join, zip(*(part[j:] for j in range(words)))) if len(tokens) >= words else iter([b" ".join(tokens)])
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > runs).tobytes(), "big", signed=True)


def _masks(blocks: int, distance: int) -> list[int]:
    """For every choice of ``blocks - distance`` of the blocks, a mask of their bits."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [signed(sum(chosen)) for chosen in combinations(bits, blocks - distance)]


def _with_keys(prints: DataFrame, masks: list[int]) -> DataFrame:
    all_masks = F.split(F.lit(",".join(map(str, masks))), ",").cast("array<bigint>")
    return prints.select("print", F.explode(all_masks).alias("mask")).select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("bits"), "print")


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that join each group of fingerprints as all close pairs in it would."""

    def spanning(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends: tuple[list, list] = ([], [])
            for members in batch.column("members"):
                left, reached = np.array(members.values.to_numpy(), np.int64), []
                while len(left):
                    if not reached:
                        reached, left = [left[0]], left[1:]
                    one = reached.pop()
                    near = np.bitwise_count((left ^ one).view(np.uint64)) <= distance
                    if near.any():
                        found = left[near].tolist()
                        ends[0].extend(repeat(int(one), len(found)))
                        ends[1].extend(found)
                        reached.extend(found)
                        left = left[~near]
            yield pa.record_batch([pa.array(e, pa.int64()) for e in ends], names=["a", "b"])

    groups = prints.groupBy("mask", "bits").agg(F.collect_list("print").alias("members"))
    return groups.select("members").mapInArrow(spanning, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``distance`` bits or fewer; a component
    is named by its smallest ``doc_id``. Equal fingerprints count once in all comparisons. A null
    text is an empty one, with fingerprint zero. Rows without an id take part; a component of them
    alone has no id. No documents give no rows.
    """

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), words) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], names=["doc_id", "print"])

    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "simhash")
    texts(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(prints_of, "doc_id long, print long").write.parquet(f"{folder}/prints")
    rows = spark.read.parquet(f"{folder}/prints")
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("least"))
    keyed = _with_keys(distinct.select("print"), _masks(2 * distance, distance) if distance else [-1])
    sizes = keyed.groupBy("mask", "bits").agg(F.count("*").alias("n")).where("n > 1")
    keyed.join(sizes, ["mask", "bits"]).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    crowded = _with_keys(shared.where(F.col("n") > GROUP).select("print").distinct(), _masks(16, distance))
    pairs = _links(shared.where(F.col("n") <= GROUP), distance).union(_links(crowded, distance))
    parts = connected_components(spark, pairs)
    classes = distinct.join(parts, F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("component", "print").alias("class"))
    named = classes.join(classes.groupBy("class").agg(F.min("least").alias("component_id")), "class").select("print", "component_id")
    return rows.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
