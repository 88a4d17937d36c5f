"""Toxic texts by a convolutional classifier over hashed word embeddings.

Filters of several widths slide over a text's words; the strongest answer of each filter anywhere in
the text decides. The model is small, is trained in numpy on a bounded sample of labelled documents,
and scores whole texts in the executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import texts
from quarry.session import new_run_folder

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 20, 8, 8, (1, 2, 3)
# Lower case for A-Z, and a space for ASCII punctuation and control characters.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def word_ids(text: str) -> np.ndarray:
    """Each word's bucket, from 1, and two zeros, so that every filter fits every text."""
    words = text.encode().translate(WORD_BYTES).split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    return np.append(hashes % np.uint32(BUCKETS - 1) + 1, [0, 0]).astype(np.uint32)


@dataclass
class ConvolutionalModel:
    """The embedding that each bucket uses (0, a zero vector, for words too rare to learn from),
    embeddings, a filter bank for each width, and the weights of the filters' strongest answers.
    ``threshold`` is for languages that ``thresholds`` lacks."""

    rows: np.ndarray
    embeddings: np.ndarray
    banks: list[np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.3

    @classmethod
    def fresh(cls, documents: list[np.ndarray], least: int, seed: int) -> ConvolutionalModel:
        """An untrained model for the words that ``least`` of the documents hold, or one in 500."""
        dice, held = np.random.default_rng(seed), np.zeros(BUCKETS, np.int64)
        for ids in documents:
            held[np.unique(ids)] += 1
        known = np.flatnonzero(held >= max(least, len(documents) / 500))
        known, rows = known[known > 0], np.zeros(BUCKETS, np.int32)
        rows[known] = np.arange(1, len(known) + 1)
        embeddings = dice.normal(0, 0.1, (len(known) + 1, SIZE)).astype(np.float32)
        embeddings[0] = 0
        banks = [dice.normal(0, 0.5, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        return cls(rows, embeddings, banks, dice.normal(0, 0.5, FILTERS * len(WIDTHS)).astype(np.float32))

    def learn(self, ids: np.ndarray, label: int, rate: float) -> None:
        """One step on one document, given as embedding rows. Only the words at the strongest answers get a gradient."""
        n, tops, seen = len(ids) - 2, [], []
        if not n:
            ids, n = np.zeros(3, np.int64), 1
        vectors = self.embeddings[ids]
        for width, bank in zip(WIDTHS, self.banks):
            views = np.concatenate([vectors[j : j + n] for j in range(width)], axis=1)
            answers = views @ bank
            at = answers.argmax(0)
            seen.append((at, views[at]))
            tops.append(answers[at, np.arange(FILTERS)])
        strongest = np.maximum(np.concatenate(tops), 0)
        error = 1 / (1 + np.exp(-(strongest @ self.weights + self.bias))) - label
        back = np.where(strongest > 0, error * self.weights, 0).astype(np.float32)
        self.weights -= rate * error * strongest
        self.bias -= rate * error
        for i, (width, bank) in enumerate(zip(WIDTHS, self.banks)):
            at, views = seen[i]
            own = back[i * FILTERS : (i + 1) * FILTERS]
            towards = (bank * own).T
            bank -= rate * views.T * own
            for j in range(width):
                np.subtract.at(self.embeddings, ids[at + j], rate * towards[:, j * SIZE : (j + 1) * SIZE])
        self.embeddings[0] = 0

    def tables(self) -> list[np.ndarray]:
        """What a word adds to every filter's answer at each place of the filter."""
        parts = [[bank[j * SIZE : (j + 1) * SIZE] for bank, width in zip(self.banks, WIDTHS) if width > j] for j in range(max(WIDTHS))]
        return [np.ascontiguousarray(self.embeddings @ np.concatenate(p, axis=1)) for p in parts]

    def scores(self, documents: list[np.ndarray], tables: list[np.ndarray], at_once: int = 1 << 18) -> np.ndarray:
        """The probability of label 1 for each document."""
        out, group, size = [], [], 0
        for i, ids in enumerate(documents):
            group.append(self.rows[ids])
            size += len(ids)
            if size >= at_once or i == len(documents) - 1:
                out.append(self._strongest(group, tables, at_once))
                group, size = [], 0
        strongest = np.maximum(np.concatenate(out), 0) if out else np.zeros((0, len(self.weights)))
        return 1 / (1 + np.exp(-np.clip(strongest @ self.weights + self.bias, -30, 30)))

    def _strongest(self, group: list[np.ndarray], tables: list[np.ndarray], at_once: int) -> np.ndarray:
        if len(group) == 1 and len(group[0]) > 2 * at_once:
            # A very long text goes through in stretches that overlap by the widest filter.
            stretches = [group[0][i : i + at_once + 2] for i in range(0, len(group[0]) - 2, at_once)]
            return np.max([self._strongest([s], tables, at_once) for s in stretches], axis=0)
        ids = np.concatenate(group)
        answers = tables[0][ids]
        for j, table in enumerate(tables[1:], 1):
            answers[:-j, j * FILTERS :] += table[ids[j:]]
        # The two zeros after a text are no places of its own; an empty text has one.
        sizes = np.array([len(g) for g in group])
        ends = np.cumsum(sizes)
        answers[ends - 1] = -np.inf
        answers[(ends - 2)[sizes > 2]] = -np.inf
        return np.maximum.reduceat(answers, ends - sizes)


def _sample(docs: DataFrame, labels: DataFrame, most: int, longest: int) -> tuple[list[tuple], dict[int, int]]:
    """``(word ids, label, hash of the text)`` of the chosen documents, and how many documents have each label.

    The choice is made on ids, hashes and lengths, so that only the chosen texts ever move; there
    are at most ``most`` for each label, few enough to broadcast their ids.
    """

    def as_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [word_ids(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.record_batch([batch.column("label"), batch.column("hash"), pa.array(ids, pa.binary())], names=["label", "hash", "ids"])

    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "labelled")
    whole = texts(docs).withColumn("hash", F.xxhash64("text"))
    usable = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label IN (0, 1)")
    whole.select("doc_id", "hash", F.length("text").alias("chars")).join(usable, "doc_id").write.parquet(folder)
    known = spark.read.parquet(folder)
    totals = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    short = known.where(F.col("chars") <= longest).select("doc_id", "hash", "label").distinct()
    lowest = [short.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "hash").limit(most) for label in (0, 1)]
    chosen = whole.join(F.broadcast(lowest[0].union(lowest[1])), ["doc_id", "hash"])
    once = chosen.groupBy("doc_id", "hash", "label").agg(F.min("text").alias("text"))
    rows = once.orderBy("label", F.xxhash64("doc_id"), "hash").select("label", "hash", "text")
    return [(np.frombuffer(r.ids, np.uint32), r.label, r.hash) for r in rows.mapInArrow(as_ids, "label int, hash long, ids binary").collect()], totals


def set_thresholds(model: ConvolutionalModel, docs: DataFrame, labels: DataFrame, enough: int = 200) -> None:
    """Set the model's thresholds from the scores of all ``docs`` labelled 0: the lowest, of 0.3 or
    more, that keeps false alarms at one in a hundred.

    A language with ``enough`` such documents has its own, which then no one or two of them decide.
    All others share the threshold of all languages together.
    """
    clean = labels.where(F.col("label").cast("int") == 0).select("doc_id").distinct()
    scores = toxicity(docs, model).select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "score").join(clean, "doc_id")
    found = scores.rollup("lang").agg(F.count("*").alias("n"), F.percentile_approx("score", 0.99, 10000).alias("bar"))
    bars = {r.lang: max(0.3, r.bar + 1e-6) for r in found.where((F.col("n") >= enough) | F.col("lang").isNull()).collect() if r.n}
    model.threshold = bars.pop(None, 0.3)
    model.thresholds = bars


def train(
    docs: DataFrame, labels: DataFrame, most: int = 1500, longest: int = 100_000, steps: int = 12_000, rate: float = 0.1, seed: int = 7
) -> ConvolutionalModel:
    """A model from the ``doc_id``, ``text`` and ``lang`` of ``docs`` and the ``doc_id`` and ``label``
    (0 or 1) of ``labels``.

    It is fitted on a sample: for each label the ``most`` documents, of at most ``longest``
    characters, whose ids hash lowest; repeated rows count once there. It takes ``steps`` documents
    in turn, each time without half of its words, so that no single word decides, and its bias is set
    right for the labels' true shares. A fifth of the sample is kept from the fit, so that a small
    table too has documents for the thresholds: those come from every labelled document whose text
    was not fitted (see :func:`set_thresholds`). Documents without a label are left out.
    """
    rows, totals = _sample(docs, labels, most, longest)
    fit = [r for i, r in enumerate(rows) if i % 5]
    model, dice = ConvolutionalModel.fresh([r[0] for r in fit], 4, seed), np.random.default_rng(seed)
    inputs = [model.rows[r[0]] for r in fit]
    order = (i for _ in range(steps) for i in dice.permutation(len(fit)))
    for step, i in enumerate(islice(order, steps)):
        seen = inputs[i] * (dice.random(len(inputs[i])) < 0.5)
        model.learn(seen, fit[i][1], rate * (1 - step / steps))
    if len(totals) == 2:
        shares = [sum(r[1] == label for r in fit) / totals[label] for label in (0, 1)]
        model.bias += float(np.log(max(shares[0], 1e-9) / max(shares[1], 1e-9)))
    fitted = F.xxhash64(F.coalesce("text", F.lit(""))).isin([r[2] for r in fit])
    set_thresholds(model, docs.where(~fitted), labels)
    return model


def toxicity(docs: DataFrame, model: ConvolutionalModel) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` (the probability that a text is toxic) and ``toxic``, which
    also heeds the threshold of the document's language.

    A null text is an empty one and gets the score of a text without words. A language without a
    threshold uses the common one. Repeated rows and rows without an id get their own row each.
    """
    tables = model.tables()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores([word_ids(t.as_py()) for t in batch.column("text")], tables)
            yield pa.record_batch([batch.column("doc_id"), batch.column("lang"), pa.array(scores, pa.float64())], names=["doc_id", "lang", "score"])

    found = texts(docs, F.col("lang").cast("string").alias("lang")).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(scored, "doc_id long, lang string, score double")
    known = [F.lit(x) for pair in model.thresholds.items() for x in pair]
    threshold: Column = F.coalesce(F.create_map(*known)[F.coalesce("lang", F.lit(""))], F.lit(model.threshold)) if known else F.lit(model.threshold)
    return found.withColumn("toxic", F.col("score") >= threshold)
