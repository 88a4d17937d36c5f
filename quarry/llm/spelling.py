"""Groups the spelling variants of a vocabulary around its common words.

Two words are near if one inserted, deleted or replaced character turns one into the other. Such
words are equal outside the part of the word that holds the difference, so they meet in a group of
words that share the rest. In a group, an index by position and letter holds the set of words with
that letter there, as bits of one number. Reading a word letter by letter, a few operations on whole
sets keep track of which words agree so far, and which do so but for one difference.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import LOWER, UPPER, texts
from quarry.session import new_run_folder

# Larger groups are dealt out by all of a word but one letter. With the letters of WORD, no more than
# 90 + 90**2 words can share that.
GROUP = 1 << 14
WORD = "A-Za-zÀ-ÿ"


def words(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in every whole text, with A-Z in lower case."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"[{WORD}]{{{min_chars},}}"), F.lit(0)))
    return texts(docs).select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def near_words(group: list[str], shorter: int) -> Iterator[tuple[int, int]]:
    """The places in ``group`` of every two near words, both ways. Its words have the length ``shorter``
    or are one longer; two of the longer ones don't count."""
    holders: dict = defaultdict(int)
    for i, word in enumerate(group):
        for at in (len(word), *enumerate(word)):
            holders[at] |= 1 << i
    for i, word in enumerate(group):
        # Words that agree with the letters read so far, and those that do but for one letter that is
        # replaced, one that only they have, or one that they lack.
        same, replaced, longer, less = (1 << len(group)) - 1, 0, 0, 0
        for at, letter in enumerate(word):
            here = holders.get((at, letter), 0)
            longer = (longer | same) & holders.get((at + 1, letter), 0)
            less = less & holders.get((at - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            same &= here
        if len(word) == shorter:
            near = replaced & holders[shorter] | (longer | same) & holders[shorter + 1]
        else:
            near = less & holders[shorter]
        while near:
            last = near.bit_length() - 1
            near ^= 1 << last
            yield i, last


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each group, how many of the group's words are near, and the most frequent of them."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
    found = []
    for (length, start, end, _), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        *_, names, counts = zip(*group)
        near = defaultdict(list)
        for i, j in near_words(names, length):
            # Words can share the rest of more than one part; the first difference decides.
            if start <= min(len(commonprefix((names[i], names[j]))), length - 1) < end:
                near[i].append((-counts[j], names[j]))
        found.extend((names[i], len(others), *min(others)) for i, others in near.items())
        if len(found) >= GROUP:
            yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["word", "n_near", "order", "form"])
            found = []
    if found:
        yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["word", "n_near", "order", "form"])


def _with_rest(parts: DataFrame) -> DataFrame:
    """The word without its part from ``start`` to ``end``, where ``length`` is that of the shorter of two
    near words; and the number of words that share it (``size``)."""
    after = F.substring(F.col("word"), F.char_length("word") - F.col("length") + F.col("end") + 1, F.col("length"))
    rest = F.concat_ws("\n", F.substring(F.col("word"), F.lit(1), F.col("start")), after)
    keys = ["length", "start", "end", "rest"]
    return parts.withColumn("rest", rest).select(*keys, "word", "n").withColumn("size", F.count("*").over(Window.partitionBy(*keys)))


def variants(found: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word that occurs at least
    ``min_count`` times in column ``word`` of ``found`` and has ``min_chars`` characters or more.

    ``n`` counts its rows and ``n_near`` its near words. Its ``form`` is the most frequent near word, or the
    first in code-point order of equally frequent ones, if that occurs ``ratio`` times as often; else null.
    ``root`` is where the forms lead in the end. Null words don't count; no words give no rows.
    """
    spark, folder = found.sparkSession, new_run_folder(found.sparkSession, "spelling")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    size = F.char_length("word")
    counts = found.where(size >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = stored(counts, "vocabulary")
    lengths = vocabulary.withColumn("length", F.explode(F.array(size, size - 1))).where(F.col("length") >= max(min_chars, 1))
    middle = F.floor(F.col("length") / 2).cast("int")
    halves = F.array(F.struct(F.lit(0).alias("start"), middle.alias("end")), F.struct(middle.alias("start"), F.col("length").alias("end")))
    groups = _with_rest(lengths.select("*", F.inline(halves)).where("start < end"))
    crowded = groups.where(F.col("size") > GROUP).withColumn("start", F.explode(F.sequence("start", F.col("end") - 1)))
    near = None
    for part in (groups.where(F.col("size") <= GROUP), _with_rest(crowded.withColumn("end", F.col("start") + 1))):
        dealt = part.where("size > 1").sortWithinPartitions("length", "start", "end", "rest").drop("size")
        pairs = dealt.mapInArrow(_compare, "word string, n_near long, order long, form string")
        near = near.union(pairs) if near else pairs
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("order", "form")).alias("best"))
    likely = F.col("n") * ratio <= -F.col("best.order")
    own = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(likely, x).alias(a) for x, a in ((F.col("best.form"), "form"), (-F.col("best.order"), "form_n"))]
    )
    own = stored(own, "forms")
    # Forms grow more frequent at every step, so they end; each round doubles the steps taken.
    steps, n = stored(own.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            break
        n += 1
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{n}")
    return own.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
