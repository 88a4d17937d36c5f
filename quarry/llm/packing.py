"""Packing of documents into training sequences with a controlled mixture of sources.

Deficit round-robin: the sources of a part stand in a ring. At each visit a source is credited its
share of a sequence and gives tokens for the credit it has; what it can't use yet, because a piece
would be too small or a sequence ended, it carries on to later sequences. What the parts before
over- or underserved is the credit that a source begins the next part with.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import texts
from quarry.llm.tokens import encoder, read_tokenizer

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"


class Mixer:
    """Cuts the documents of several sources into sequences of ``length`` tokens."""

    def __init__(self, length: int, least: int):
        self.length, self.least, self.room, self.made = length, least, length, 0

    def pieces(self, queues: dict, shares: dict, credit: dict) -> Iterator[tuple]:
        """``(document, start, tokens, sequence, offset)`` until all queues are empty. A document is
        any tuple that ends with its number of tokens; ``credit`` is what each source is owed."""
        ring = deque((source, deque(docs)) for source, docs in queues.items() if docs)
        owed = {source: credit.get(source, 0.0) for source in queues}
        start = dict.fromkeys(queues, 0)
        # Credit for a round; a source without a target still gets its turn.
        quantum = {source: max(shares.get(source, 0.0) * self.length, 1.0) for source in queues}
        while ring:
            source, docs = ring[0]
            owed[source] += quantum[source]
            # A lone source has no one to wait for.
            while docs and (owed[source] >= self.least or len(ring) == 1):
                left = docs[0][-1] - start[source]
                take = min(left, self.room, max(int(owed[source]), self.least))
                yield docs[0], start[source], take, self.made, self.length - self.room
                owed[source] -= take
                start[source] += take
                self.room -= take
                if take == left:
                    docs.popleft()
                    start[source] = 0
                if not self.room:
                    self.made, self.room = self.made + 1, self.length
            if docs:
                ring.rotate(-1)
            else:
                ring.popleft()


def _tail(pieces: list[tuple], length: int) -> Iterator[tuple]:
    """The pieces of a part's last sequence, cut so that each sequence is a power of two long and
    needs no padding."""
    left, sequence, offset = sum(p[2] for p in pieces), pieces[0][3] if pieces else 0, 0
    size = 1 << (left.bit_length() - 1) if left else 0
    for doc, start, take, _, _ in pieces:
        while take:
            now = min(take, size - offset)
            yield doc, start, now, sequence, offset
            start, take, offset, left = start + now, take - now, offset + now, left - now
            if offset == size and left:
                sequence, offset, size = sequence + 1, 0, 1 << (left.bit_length() - 1)


def _balance(docs: DataFrame, shares: dict[str, float] | None, total: int) -> DataFrame:
    """For each part and source, ``share`` (the source's target) and ``credit``: the characters, of
    ``total`` in all, that it is owed from the parts before. One row for each source of a part."""
    held = docs.groupBy("part", "source").agg(F.sum(F.length("text") + 1).cast("double").alias("chars"))
    parts = held.groupBy("part").agg(F.sum("chars").alias("all"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("all").over(earlier.orderBy("part")), F.lit(0.0)).alias("before"))
    own = F.coalesce(F.sum("chars").over(earlier.partitionBy("source").orderBy("part")), F.lit(0.0))
    if shares is None:
        share = F.sum("chars").over(Window.partitionBy("source")) / F.lit(float(total or 1))
    else:
        weight = sum(shares.values())
        share = F.coalesce(F.create_map(*[F.lit(x) for k, v in shares.items() for x in (k, v / weight)])[F.col("source")], F.lit(0.0))
    served = held.select("part", "source", own.alias("own"), share.alias("share"))
    return served.join(parts, "part").select("part", "source", "share", (F.col("share") * F.col("before") - F.col("own")).alias("credit"))


def pack(
    docs: DataFrame,
    length: int = 1024,
    shares: dict[str, float] | None = None,
    tokenizer: str | None = None,
    part_chars: int = 16_000_000,
    least: int = 128,
) -> DataFrame:
    """One row for each piece of a document: :data:`PIECE`.

    Each document is encoded and ends with id 0. Sequences have ``length`` tokens; the last of a
    part is cut into powers of two, so nothing is padded. ``shares`` are target proportions of
    tokens by source; without them each source keeps its share of the corpus. When a source is used
    up the others go on, so every token is packed. Pieces are ``least`` tokens long or more, unless
    the document or the sequence ends. Documents are dealt to parts of about ``part_chars``
    characters by hash, which mixes each part like the corpus and bounds what a task holds.

    A null text is an empty one (its end id is packed) and a null source is a source of its own.
    Repeated rows, and rows without an id, are packed like any other. No documents give no rows.
    """
    model = read_tokenizer(tokenizer)
    rows = texts(docs, F.col("source").cast("string").alias("source")).withColumn("doc_id", F.col("doc_id").cast("long"))
    total = rows.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    count = max(1, round(total / part_chars))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")).withColumn("source", F.coalesce("source", F.lit("")))
    plans = _balance(dealt, shares, total)
    stream = plans.select("part", F.lit(0).cast("long").alias("order"), F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"), "source", "share", "credit")
    stream = stream.unionByName(dealt.select("part", F.xxhash64("doc_id").alias("order"), "doc_id", "text", "source"), allowMissingColumns=True)
    # A task takes many parts one after the other where there are more parts than Spark can well track tasks.
    tasks = min(count, 20_000)
    in_parts = stream.repartitionById(tasks, F.pmod("part", F.lit(tasks))).sortWithinPartitions("part", F.col("share").isNull(), "order", "doc_id", "text", "source")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind = encoder(model).encode, encoder(model).kind
        shares_, credit, queues, chars, tokens, now = {}, {}, {}, 0, 0, None

        def finish() -> Iterator[pa.RecordBatch]:
            owed = {s: c * tokens / max(chars, 1) for s, c in credit.items()}
            out, last = [], []
            for piece in Mixer(length, least).pieces(queues, shares_, owed):
                if last and last[0][3] != piece[3]:
                    out += last
                    last = []
                last.append(piece)
                if len(out) >= 50_000:
                    yield _rows(out, now)
                    out = []
            full = sum(p[2] for p in last) == length
            yield _rows(out + (last if full else list(_tail(last, length))), now)

        for batch in batches:
            columns = [batch.column(c) for c in ("part", "doc_id", "text", "source", "share", "credit")]
            for part, doc_id, text, source, share, owed in zip(*(c if i == 2 else c.to_pylist() for i, c in enumerate(columns))):
                if part != now:
                    if queues:
                        yield from finish()
                    shares_, credit, queues, chars, tokens, now = {}, {}, {}, 0, 0, part
                if share is not None:
                    shares_[source], credit[source] = share, owed
                    continue
                whole = text.as_py()
                ids = np.frombuffer(encode(whole), kind).astype("<u4")
                chars, tokens = chars + len(whole) + 1, tokens + len(ids)
                queues.setdefault(source, []).append((doc_id, source, ids, len(ids)))
        if queues:
            yield from finish()

    return in_parts.mapInArrow(packed, PIECE)


def _rows(pieces: list[tuple], part: int) -> pa.RecordBatch:
    rows = [
        (doc_id, start, take, zlib.crc32(ids[start : start + take]), n, (part << 32) + sequence, offset, source)
        for (doc_id, source, ids, n), start, take, sequence, offset in pieces
    ]
    kinds = [*[pa.int64()] * 7, pa.string()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 8, kinds)], names=[c.split()[0] for c in PIECE.split(", ")])
