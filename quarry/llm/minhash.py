"""Near-duplicate documents by the Jaccard similarity of their sets of shingles.

Documents meet when a band of their MinHash signatures is equal. Of such candidates the signatures
are then compared a batch of hashes at a time, and a pair is let go as soon as what has been seen
leaves almost no chance that it is similar enough. Pairs that are left are verified on their full sets.

Groups of near copies can be very large, so not all their pairs are looked at. First every document
of a band's group meets the group's first document. After the links this gives, only documents that
are still apart from it need to meet the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, groupby
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarry.llm.columns import texts
from quarry.operators.graph import connected_components
from quarry.session import new_run_folder

# 32 bands of 5 hashes: documents 0.8 alike miss each other in all of them 3 times in a million.
BANDS, DEPTH, BATCH = 32, 5, 32
FACTORS = np.random.default_rng(13).integers(1 << 63, size=(BANDS * DEPTH, 1), dtype=np.uint64) * 2 + 1
# A task compares about this many documents with as many others; larger groups are dealt out.
GROUP = 512


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """The distinct hashes of the shingles of ``text``; fewer words than one has count as one shingle."""
    tokens = text.encode().lower().split()
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens] if tokens else []
    return np.unique(np.fromiter(map(xxh64_intdigest, map(b" ".join, runs)), np.uint64))


def signature(hashes: np.ndarray, at_once: int = 4096) -> np.ndarray:
    """For each hash function, the least value over the set."""
    least = [(FACTORS * hashes[i : i + at_once]).min(1) for i in range(0, len(hashes), at_once)]
    return (np.minimum.reduce(least) >> np.uint64(32)).astype("<u4")


def fewest_matches(similarity: float, miss: float) -> list[int]:
    """How many hashes must agree after 1, 2, ... batches: with fewer, the chance that the similarity
    reaches ``similarity`` is below ``miss``, all similarities being equally likely beforehand."""
    found = []
    for n in range(BATCH, BANDS * DEPTH + 1, BATCH):
        chance = np.cumsum([comb(n + 1, i) * similarity**i * (1 - similarity) ** (n + 1 - i) for i in range(n + 1)])
        found.append(int(np.argmax(chance >= miss)))
    return found


def _prints(docs: DataFrame, words: int) -> DataFrame:
    """Per document the size of its set, a digest of the set and its signature, both null if it is empty."""

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t.as_py(), words) for t in batch.column("text")]
            digests = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            signs = [signature(s).tobytes() if len(s) else None for s in sets]
            found = [pa.array([len(s) for s in sets]), pa.array(digests, pa.binary()), pa.array(signs, pa.binary())]
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_id"), *found], names=["doc_id", "text_id", "n_shingles", "digest", "print"])

    return docs.mapInArrow(prints_of, "doc_id long, text_id string, n_shingles long, digest binary, print binary")


def _bands(sets: DataFrame) -> DataFrame:
    """``band``, a hash of each band of a signature, and the ``node`` it belongs to."""

    def bands_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.frombuffer(b"".join(batch.column("print").to_pylist()), "<u4").astype(np.uint64)
            bands = (prints.reshape(-1, BANDS, DEPTH) * FACTORS.reshape(BANDS, DEPTH)).sum(2).view(np.int64)
            yield pa.record_batch([pa.array(bands.ravel()), pa.array(np.repeat(batch.column("node").to_numpy(), BANDS))], names=["band", "node"])

    return sets.select("node", "print").mapInArrow(bands_of, "band long, node long")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``node``, ``print`` and ``shingles``: the whole set of each text."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingle_hashes(t.as_py(), words).tobytes() for t in batch.column("text")], pa.binary())
            yield pa.record_batch([batch.column("node"), batch.column("print"), sets], names=["node", "print", "shingles"])

    return docs.select("node", "print", "text").mapInArrow(sets_of, "node long, print binary, shingles binary")


def in_common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted sets share."""
    return np.count_nonzero(a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b)


def _links(rows: DataFrame, sets: DataFrame, per_cent: int, miss: float) -> DataFrame:
    """Links ``a``, ``b`` between the guests of each ``home`` and its members, for those in different parts.

    ``rows`` has ``home``, ``node``, the ``part`` that the node is known to belong to, and whether it is a
    ``guest``. Once a guest is linked to the home's own part, further links to it are left out. Each task
    holds up to about ``GROUP`` guests and reads as many members one by one; larger homes are dealt out
    so that every guest still meets every member.
    """
    least = fewest_matches(per_cent / 100, miss)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        links = []
        for (home, _, _), tile in groupby(rows, itemgetter(0, 1, 2)):
            tile = ((visits, node, part, *map(np.frombuffer, both, ("<u4", "<u8"))) for _, _, _, visits, node, part, *both in tile)
            guests = []
            for visits, node, part, own, shingles in tile:
                if visits:
                    guests.append((node, part, own, shingles))
                    continue
                if isinstance(guests, list):
                    nodes, parts, prints, sets = zip(*guests)
                    guests, parts, prints, linked = nodes, np.array(parts), np.array(prints), np.zeros(len(nodes), bool)
                left, agree = np.flatnonzero((parts != part) & ~(linked & (part == home))), 0
                for k, enough in enumerate(least):
                    some = slice(k * BATCH, (k + 1) * BATCH)
                    agree = agree + (prints[left, some] == own[some]).sum(1)
                    left, agree = left[agree >= enough], agree[agree >= enough]
                for i in left:
                    both = in_common(sets[i], shingles)
                    if 100 * both >= per_cent * (len(sets[i]) + len(shingles) - both):
                        links.append((guests[i], node))
                        linked[i] |= part == home
            if len(links) >= GROUP:
                yield pa.record_batch([pa.array(e, pa.int64()) for e in zip(*links)], names=["a", "b"])
                links = []
        if links:
            yield pa.record_batch([pa.array(e, pa.int64()) for e in zip(*links)], names=["a", "b"])

    tiles = lambda n: F.ceil(n / GROUP)
    sizes = rows.groupBy("home").agg(tiles(F.count("*")).alias("across"), tiles(F.count_if("guest")).alias("down"))
    one = lambda n: F.array(F.pmod(F.xxhash64("node"), F.col(n)))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    dealt = lambda some, x, y, visits: some.withColumn("x", F.explode(x("across"))).withColumn("y", F.explode(y("down"))).withColumn("visits", F.lit(visits))
    placed = rows.join(sizes, "home")
    both = dealt(placed, one, every, False).union(dealt(placed.where("guest"), every, one, True)).join(sets, "node")
    keys = ["home", "x", "y"]
    tiled = both.repartition(*keys).sortWithinPartitions(*keys, F.desc("visits"))
    return tiled.select(*keys, "visits", "node", "part", "print", "shingles").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, per_cent: int = 80, miss: float = 1e-4) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked when they have at least ``per_cent`` of all their distinct shingles of
    ``words`` words in common. A component is named by its smallest ``doc_id``, whose document is kept.
    ``miss`` is the chance at which a pair is let go after a batch of hashes.

    A text with fewer words than a shingle is one shingle; one without words, or null, is linked with
    nothing. Equal sets count once in all comparisons. Long texts are read whole. Rows without an id take
    part; a component of them alone has no id and keeps them all. No documents give no rows.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "minhash")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known = texts(docs).select(F.col("doc_id").cast("long"), "text", F.md5("text").alias("text_id"))
    rows = stored(_prints(known, words), "prints")
    example = F.first(F.struct("doc_id", "text_id", "print"))
    distinct = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("least"), example.alias("example"))
    sets = stored(distinct.select("digest", "least", "example.*", F.monotonically_increasing_id().alias("node")), "sets")

    bands = _bands(sets)
    shared = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("first")).where("n > 1").drop("n")
    met = stored(bands.join(shared, "band"), "bands")
    nodes = sets.join(met.select("node").distinct(), "node").select("node", "print", F.col("doc_id").alias("id"), F.col("text_id").alias("example"))
    whole = known.join(nodes, (known.text_id == nodes.example) & known.doc_id.eqNullSafe(nodes.id)).dropDuplicates(["node"])
    whole = stored(_sets(whole, words), "sets-met")

    firsts = met.select(F.col("first").alias("home"), "node").distinct()
    firsts = firsts.withColumns({"part": F.col("node"), "guest": F.col("node") == F.col("home")})
    links = stored(_links(firsts, whole, per_cent, miss), "links")

    parts = connected_components(spark, links)
    homes = parts.select(F.col("node").alias("first"), F.col("component").alias("home"))
    placed = met.join(parts, "node", "left").join(homes, "first", "left")
    placed = placed.select("band", "node", F.coalesce("component", "node").alias("part"), F.coalesce("home", "first").alias("home"))
    placed = stored(placed.withColumn("guest", F.col("part") != F.col("home")), "parts")
    apart = placed.join(placed.where("guest").select("band").distinct(), "band").drop("band").distinct()
    rest = stored(_links(apart, whole, per_cent, miss), "rest")

    parts = connected_components(spark, links.union(rest))
    classes = sets.join(parts, "node", "left").select("digest", "least", F.coalesce("component", "node").alias("class"))
    named = classes.join(classes.groupBy("class").agg(F.min("least").alias("named")), "class").select("digest", "named")
    component = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("named"))
    found = rows.join(named, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
