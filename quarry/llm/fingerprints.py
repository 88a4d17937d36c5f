"""Document fingerprints as homomorphic multiset hashes.

A text is cut into passages: the sentences of its lines, without the line ends and spaces between
them, which are only counted. A passage hashes to a wide vector of bits, and a fingerprint is the sum
of its passages' vectors, each lane modulo a power of two. So the order of passages doesn't matter, and a passage can be added to or taken from a fingerprint
without the rest of the text. Two fingerprints also tell how much their texts have in common:
lanes of different passages agree by chance only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cuts around each line end, and around the space after a sentence. They keep every character.
CUT = r"(?=\n)|(?<=\n)|(?<=[.!?])(?= )|(?<=[.!?] )"
# A 64-bit word carries three lanes of 20 bits, each with a free bit above it for the carry.
LANE, STEP = 0xFFFFF, 21
LANES = LANE | LANE << STEP | LANE << 2 * STEP
ONES = 1 | 1 << STEP | 1 << 2 * STEP


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of column ``text`` as column ``name``: one word with the numbers of
    passages, of line ends and of spaces between sentences, then 126 lanes in 42 words, all modulo 2**20."""
    passages = F.filter("_parts", lambda p: ~p.isin("", "\n", " "))
    hashes = F.transform(passages, lambda p: F.struct(F.xxhash64(p).alias("a"), F.xxhash64(F.lit(1), p).alias("b")))
    zero = F.lit(0).cast("long")

    def word(part: str, shift: int) -> Column:
        return F.aggregate("_hashes", zero, lambda s, h: (s + F.shiftrightunsigned(h[part], shift).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(LANES)))

    numbers = [F.size("_hashes"), *(F.size(F.filter("_parts", lambda p: p == mark)) for mark in ("\n", " "))]
    counts = [F.shiftleft(n.cast("long").bitwiseAND(F.lit(LANE)), i * STEP) for i, n in enumerate(numbers)]
    words = F.array(counts[0] + counts[1] + counts[2], *[word(part, shift) for part in "ab" for shift in range(STEP)])
    return df.withColumn("_parts", F.split(F.col(text), CUT)).withColumn("_hashes", hashes).withColumn(name, words).drop("_parts", "_hashes")


def add(a: Column, b: Column) -> Column:
    """The fingerprint of the passages of both."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(LANES)))


def subtract(a: Column, b: Column) -> Column:
    """The fingerprint of the passages of ``a`` less those of ``b``, which it must hold."""
    borrow = F.lit((LANE + 1) * ONES)
    return F.zip_with(a, b, lambda x, y: (x + (borrow - y)).bitwiseAND(F.lit(LANES)))


def as_text(words: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.concat_ws("", F.transform(words, lambda w: F.lpad(F.hex(w), 16, "0")))


def centred(words: Column) -> Column:
    """Each lane less what chance gives it, times two; lanes of unlike texts are then unrelated."""
    lanes = F.flatten(F.transform(F.slice(words, 2, 2 * STEP), lambda w: F.array(*[F.shiftright(w, i * STEP).bitwiseAND(F.lit(LANE)) for i in range(3)])))
    return F.transform(lanes, lambda x: (2 * x - words[0].bitwiseAND(F.lit(LANE))).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """About the share of passages that two texts have in common (0 to 1), from centred lanes."""

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    whole = dot(a, a) + dot(b, b)
    return F.when(a == b, 1.0).when(whole > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * dot(a, b) / whole))).otherwise(0.0)


def compare(df: DataFrame, text: str, *others: str) -> DataFrame:
    """``df`` with ``fingerprint``, that of column ``text``, and for each of the columns ``others`` its
    fingerprint as ``<name>_fingerprint`` and how alike the texts are as ``near_<name>`` (0 to 1).

    A null text is an empty one; an empty text has no passages, and is like another empty one only.
    Long texts are read whole, repeated rows are alike, and no rows give no rows. ``df`` may have no
    other columns named like those added.
    """
    for name in (text, *others):
        df = with_fingerprint(df.withColumn(name, F.coalesce(name, F.lit(""))), name, f"_{name}")
    like = {f"near_{name}": likeness(centred(F.col(f"_{text}")), centred(F.col(f"_{name}"))) for name in others}
    prints = {f"{name}_fingerprint": as_text(F.col(f"_{name}")) for name in others}
    return df.withColumns({"fingerprint": as_text(F.col(f"_{text}")), **prints, **like}).drop(*(f"_{name}" for name in (text, *others)))
