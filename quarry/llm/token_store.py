"""Token ids of documents in binary shards with constant-time access by key.

A shard is one row of a Parquet table, so writes are committed by Spark and survive lost executors
and retries on any file system. It holds the raw ids of neighbouring documents, their keys and end
positions, and a minimal perfect hash index from key to document.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import texts
from quarry.llm.tokens import encoder, read_tokenizer

# The key of rows without an id.
NO_ID = -(1 << 63)
SHARD = "part int, shard int, start long, n_ids long, first_key long, last_key long, width int, keys binary, ends binary, index binary, ids binary"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit keys; different keys have different hashes."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Minimal perfect hash: ``n`` different keys get the slots 0 to ``n - 1``.

    Each level is a row of bits, one set wherever a single key fell; keys that fell together go on
    to the next level. A slot keeps 32 bits of its key's hash, which tell other keys apart, and the
    position of the document.
    """

    def __init__(self, levels: list[np.ndarray], checks: np.ndarray, positions: np.ndarray):
        self.levels, self.checks, self.positions = levels, checks, positions
        self.ranks = np.cumsum(np.concatenate([*levels, [0]]), dtype=np.int64) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        levels, left = [], keys
        while len(left):
            places = _mix(left, len(levels)) % np.uint64(2 * len(left))
            alone = np.bincount(places.astype(np.int64), minlength=2 * len(left)) == 1
            levels.append(alone)
            left = left[~alone[places]]
        index = cls(levels, np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<u4"))
        slots = index._slots(keys)
        index.checks[slots], index.positions[slots] = _mix(keys, -1) >> np.uint64(32), np.arange(len(keys))
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 where no level has one."""
        slots, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
        for number, level in enumerate(self.levels):
            places = (_mix(keys[left], number) % np.uint64(len(level))).astype(np.int64)
            hit = level[places]
            slots[left[hit]] = self.ranks[before + places[hit]]
            left, before = left[~hit], before + len(level)
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key's document; -1 for keys that the shard doesn't hold."""
        if not len(self.checks):
            return np.full(len(keys), -1)
        slots = self._slots(keys)
        same = (slots >= 0) & (self.checks[slots] == _mix(keys, -1) >> np.uint64(32))
        return np.where(same, self.positions[slots].astype(np.int64), -1)

    def dump(self) -> bytes:
        sizes = [len(x) for x in self.levels]
        head = struct.pack(f"<{len(sizes) + 2}I", len(self.checks), len(sizes), *sizes)
        return b"".join([head, *(np.packbits(x).tobytes() for x in self.levels), self.checks.tobytes(), self.positions.tobytes()])

    @classmethod
    def load(cls, raw: bytes) -> KeyIndex:
        n, count = struct.unpack_from("<2I", raw)
        at, levels = 8 + 4 * count, []
        for size in struct.unpack_from(f"<{count}I", raw, 8):
            levels.append(np.unpackbits(np.frombuffer(raw, np.uint8, (size + 7) // 8, at), count=size).astype(bool))
            at += (size + 7) // 8
        return cls(levels, np.frombuffer(raw, "<u4", n, at), np.frombuffer(raw, "<u4", n, at + 4 * n))


def _pack(part: int, shard: int, start: int, width: int, keys: list[int], parts: list[bytes]) -> pa.RecordBatch:
    keys_, ends = np.array(keys, "<i8"), np.cumsum([len(p) // width for p in parts], dtype="<i8")
    # Of rows that repeat a key, the index has the first; the others follow it.
    firsts = np.flatnonzero(np.append(True, keys_[1:] != keys_[:-1]))
    index = KeyIndex.build(keys_[firsts])
    index.positions[:] = firsts[index.positions]
    row = (part, shard, start, int(ends[-1]), keys[0], keys[-1], width, keys_.tobytes(), ends.tobytes(), index.dump(), b"".join(parts))
    kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 4, pa.int32(), *[pa.binary()] * 4]
    return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)], names=[c.split()[0] for c in SHARD.split(", ")])


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, shard_ids: int = 1 << 20) -> None:
    """Encode every whole text and write the shards to ``path`` by ascending ``doc_id``.

    An end id follows each document. A shard ends at the first document that takes it to
    ``shard_ids`` ids. Null texts are empty; rows without an id come first; rows that repeat an id
    follow each other. No documents give a table without rows.
    """
    model = read_tokenizer(tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = encoder(model).encode, encoder(model).kind.itemsize
        part, shard, start, size, keys, parts = TaskContext.get().partitionId(), 0, 0, 0, [], []
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                keys.append(key)
                parts.append(encode(text.as_py()))
                size += len(parts[-1]) // width
                if size >= shard_ids:
                    yield _pack(part, shard, start, width, keys, parts)
                    shard, start, size, keys, parts = shard + 1, start + size, 0, [], []
        if keys:
            yield _pack(part, shard, start, width, keys, parts)

    keyed = texts(docs).select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), "text")
    keyed.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(shards, SHARD).write.option("compression", "zstd").parquet(path)


def _bases(shards: DataFrame) -> DataFrame:
    """For each part, the number of ids in the parts before it: one row for each writing task."""
    from pyspark.sql import Window

    totals = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    return totals.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of
    every document, each looked up by its key in the shard's index."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, ids, ends = np.frombuffer(row["keys"], "<i8"), np.frombuffer(row["ids"], f"<u{row['width']}"), np.frombuffer(row["ends"], "<i8")
                copies = np.arange(len(keys)) - np.searchsorted(keys, keys)
                at = KeyIndex.load(row["index"]).find(keys) + copies
                starts = np.append(0, ends)[at]
                crcs = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends[at])]
                out = (pa.array(keys, mask=keys == NO_ID), pa.array(row["start"] + starts), pa.array(ends[at] - starts), pa.array(crcs, pa.int64()))
                yield pa.record_batch(list(out), names=["doc_id", "start", "n_tokens", "ids_crc32"]).append_column("part", pa.array([row["part"]] * len(keys), pa.int32()))

    shards = spark.read.parquet(path)
    rows = shards.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long, part int")
    return rows.join(F.broadcast(_bases(shards)), "part").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def _near(keys: np.ndarray, most: int = 64) -> Column:
    """Whether a shard's range of keys meets one of ``most`` stretches that hold all of the sorted
    ``keys``, cut at the widest gaps. The scan skips stored blocks by it."""
    cuts = np.sort(np.argsort(-np.diff(keys.astype(np.float64)), kind="stable")[: most - 1]) + 1
    stretches = np.split(keys, cuts)
    return reduce(Column.__or__, [(F.col("first_key") <= int(some[-1])) & (F.col("last_key") >= int(some[0])) for some in stretches])


def find_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``doc_id`` and ``ids`` of the given documents; of rows that repeat an id, all.

    Only blocks of shards near the given keys are read. In a shard each key that its range can hold
    takes one look at the index, and the document found there is compared by its whole key.
    """
    wanted = np.array(sorted(set(doc_ids)), np.int64)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                here = wanted[np.searchsorted(wanted, row["first_key"]) : np.searchsorted(wanted, row["last_key"], "right")]
                if not len(here):
                    continue
                keys, ids, ends = np.frombuffer(row["keys"], "<i8"), np.frombuffer(row["ids"], f"<u{row['width']}"), np.append(0, np.frombuffer(row["ends"], "<i8"))
                hits: list[tuple[int, list[int]]] = []
                for key, at in zip(here.tolist(), KeyIndex.load(row["index"]).find(here).tolist()):
                    while 0 <= at < len(keys) and keys[at] == key:
                        hits.append((key, ids[ends[at] : ends[at + 1]].tolist()))
                        at += 1
                yield pa.record_batch([pa.array([h[0] for h in hits], pa.int64()), pa.array([h[1] for h in hits], pa.list_(pa.int64()))], names=["doc_id", "ids"])

    shards = spark.read.parquet(path)
    return shards.where(_near(wanted) if len(wanted) else F.lit(False)).mapInArrow(found, "doc_id long, ids array<long>")
