"""A gated recurrent language model with a class-factored output, and scores of whole documents.

The model reads a document word by word and gives each next word a probability: that of the word's
class, times that of the word within its class. The most frequent words share out among classes
whose inner shares depend on the state, too; every other word belongs to a class by its ending, where
it has its share of the counts. Word counts cover all training documents, and so does the training:
each task trains on its own documents, and the tasks' models are averaged between rounds.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import texts
from quarry.session import new_run_folder

END = b" "
STATE, CLASSES, WORDS, ENDINGS = 24, 32, 32, 64
WINDOW = 24
# Rows whose chances are computed at once.
BLOCK = 1024
# Documents, and bytes of their texts, that a task splits into words at once and reads side by side
# with those of like length; a longer text is held alone.
POOL, POOL_BYTES = 4096, 1 << 24
# Training reads a longer text in stretches of this many words, so that no text holds up the others.
STRETCH = 480
# A word that makes up this share of the training tokens or more is known to every task; there are
# at most as many such words as the share's inverse. The counts of all others are joined.
SHARE = 1 / 200_000
# The parts of the training documents that each round learns from, in hundredths.
ROUNDS = (3, 12, 100)


def _pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most :data:`POOL` of them and :data:`POOL_BYTES` of text at once."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        start, before = 0, 0
        while start < batch.num_rows:
            fits = int(np.searchsorted(ends, before + POOL_BYTES, "right"))
            end = min(max(fits, start + 1), start + POOL)
            yield batch.slice(start, end - start)
            start, before = end, ends[end - 1]


def numbered_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts (UTF-8), the number there of each word as the texts are read,
    and the edges between texts. White space separates words, A-Z are in lower case, and each text
    ends with the end."""
    # The space after a text leaves an empty last word, in whose place the end stands.
    spaced = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(pc.ascii_lower(texts), "", " "))
    split = pc.ascii_split_whitespace(spaced)
    words, edges = split.flatten().dictionary_encode(), split.offsets.to_numpy()
    distinct = words.dictionary.cast(pa.binary())
    return pc.if_else(pc.equal(distinct, b""), END, distinct), words.indices.to_numpy(), edges - edges[0]


def endings(words: pa.Array) -> np.ndarray:
    """A number for each word's last two bytes."""
    last = pc.binary_slice(words, -2).dictionary_encode()
    return np.array([zlib.crc32(w) % ENDINGS for w in last.dictionary.to_pylist()], np.int64)[last.indices.to_numpy()]


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (UTF-8), ``n`` and ``ending`` over all texts, counted in each task before the shuffle."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _pools(batches):
            words, numbers, _ = numbered_words(part.column("text"))
            columns = [words, pa.array(np.bincount(numbers)), pa.array(endings(words).astype(np.int32))]
            yield pa.record_batch(columns, names=["word", "n", "ending"])

    parts = docs.select("text").mapInArrow(counted, "word binary, n long, ending int")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.first("ending").alias("ending"))


@dataclass
class Lexicon:
    """What every task knows of the words: the frequent ones, and totals of the rest."""

    places: dict[bytes, int]
    # By place: class, number within it (-1 where the class is one of endings), and both models' logs.
    group: np.ndarray
    inner: np.ndarray
    base: np.ndarray
    fixed: np.ndarray
    norms: np.ndarray
    tokens: int
    types: int

    @classmethod
    def build(cls, counts: DataFrame) -> Lexicon:
        tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        rows = counts.where(F.col("n") >= tokens * SHARE).collect()
        rows.sort(key=lambda r: (-r.n, r.word))
        words, n = [bytes(r.word) for r in rows], np.array([r.n for r in rows], np.float64)
        chosen = min(CLASSES * WORDS, len(rows))
        sums = {r.ending: r.mass for r in counts.groupBy("ending").agg((F.sum("n") + 0.1 * F.count("*")).alias("mass")).collect()}
        norms = np.array([sums.get(e, 0.0) + 0.1 for e in range(ENDINGS)])
        endings = np.array([r.ending for r in rows], np.int64)
        np.subtract.at(norms, endings[:chosen], n[:chosen] + 0.1)
        norms = np.log10(np.maximum(norms, 0.1))
        group, inner = CLASSES + endings, np.full(len(rows), -1)
        group[:chosen], inner[:chosen] = np.arange(chosen) % CLASSES, np.arange(chosen) // CLASSES
        logs = np.log10(n + 0.1)
        fixed = np.where(inner < 0, logs - norms[endings], 0.0)
        return cls(dict(zip(words, range(len(words)))), group, inner, logs - math.log10(tokens + 0.1 * (types + 1)), fixed, norms, tokens, types)

    def look_up(self, words: list[bytes] | pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places (-1 for words that aren't here), and the class and inner number of each word."""
        if isinstance(words, list):
            words = pa.array(words, pa.binary())
        # Places are in the order of the words.
        at = pc.index_in(words, pa.array(self.places, pa.binary())).fill_null(-1).to_numpy().astype(np.int64)
        known, group, inner = at >= 0, CLASSES + endings(words), np.full(len(words), -1)
        group[known], inner[known] = self.group[at[known]], self.inner[at[known]]
        return at, group, inner


def _sigmoid(x: np.ndarray) -> None:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5


def _choices(x: np.ndarray, chosen: np.ndarray, slopes: bool) -> np.ndarray:
    """The natural log of the share that the chosen number's exponential has in each row, from limits
    that no sum overflows. In place, with ``slopes``: the gradient of the log's negative."""
    np.clip(x, -80, 80, out=x)
    flat, at = x.reshape(-1), np.arange(0, x.size, x.shape[1]) + chosen
    logs = flat.take(at)
    np.exp(x, out=x)
    sums = x @ np.ones(x.shape[1], x.dtype)
    if slopes:
        x *= (1 / sums)[:, None]
        flat[at] -= 1
    return logs - np.log(sums)


class GatedModel:
    """Weights: input of each symbol to the gates, state to gates, state to classes, state to the
    words of each class. A symbol is a frequent word or an ending."""

    NAMES = ("inputs", "gates", "classes", "class_bias", "words", "word_bias")

    def __init__(self, weights: list[np.ndarray]):
        self.weights = weights

    @classmethod
    def fresh(cls, lexicon: Lexicon, seed: int = 11) -> GatedModel:
        """A model that starts from the words' frequencies, whatever the state."""
        dice = np.random.default_rng(seed)
        word_bias, mass = np.full((CLASSES, WORDS), -30.0), np.concatenate([np.full(CLASSES, 1e-3), 10**lexicon.norms])
        own = lexicon.inner >= 0
        n = 10 ** (lexicon.base[own] + math.log10(lexicon.tokens + 0.1 * (lexicon.types + 1)))
        word_bias[lexicon.group[own], lexicon.inner[own]] = np.log(n)
        np.add.at(mass, lexicon.group[own], n)
        inputs = dice.normal(0, 0.3, (CLASSES * WORDS + ENDINGS, 3 * STATE))
        gates = dice.normal(0, 0.2, (STATE, 3 * STATE))
        blank = [np.zeros((STATE, CLASSES + ENDINGS)), np.log(mass / mass.sum()), np.zeros((CLASSES, STATE, WORDS)), word_bias]
        return cls([w.astype(np.float32) for w in (inputs, gates, *blank)])

    def window(self, state: np.ndarray, symbols: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list]:
        """Read some words of many documents, which end from the last document to the first. Returns
        the states before each word, the state after the window, and what the way back needs.

        Within a step, documents are columns: so each gate is one unbroken piece of memory."""
        inputs, gates, state, steps = self.weights[0], self.weights[1].T, np.ascontiguousarray(state.T), []
        for column in symbols:
            own = state if len(column) == state.shape[1] else np.ascontiguousarray(state[:, : len(column)])
            given = np.ascontiguousarray(inputs.take(column, 0).T)
            both, new = given[: 2 * STATE], given[2 * STATE :]
            both += gates[: 2 * STATE] @ own
            _sigmoid(both)
            new += gates[2 * STATE :] @ (both[STATE:] * own)
            np.tanh(new, out=new)
            steps.append((own, given))
            state = new - own
            state *= both[:STATE]
            state += own
        return np.concatenate([own.T for own, _ in steps]), state.T, steps

    def log_probabilities(self, states: np.ndarray, group: np.ndarray, inner: np.ndarray, grads: list | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural logs for each word's class and, for a frequent word, the word within it; with
        ``grads``, also adds the weights' gradients there and returns that of the states."""
        _, _, classes, class_bias, words, word_bias = self.weights
        learns = grads is not None
        # Rows by class: each class has a product of its own for its words.
        order = np.argsort(group, kind="stable")
        states, group = states.take(order, 0), group.take(order)
        logs, back = np.empty(len(states), states.dtype), np.empty_like(states) if learns else None
        # Some rows at a time, which stay in the processor's cache.
        for here in (slice(i, i + BLOCK) for i in range(0, len(states), BLOCK)):
            chances = states[here] @ classes
            chances += class_bias
            logs[here] = _choices(chances, group[here], learns)
            if learns:
                grads[2] += states[here].T @ chances
                grads[3] += chances.sum(0)
                np.matmul(chances, classes.T, out=back[here])
        edges = np.searchsorted(group, np.arange(CLASSES + 1)).tolist()
        parts = [(c, slice(a, b)) for c, a, b in zip(range(CLASSES), edges, edges[1:]) if a < b]
        within = np.empty((edges[-1], WORDS), states.dtype)
        for c, here in parts:
            np.matmul(states[here], words[c], out=within[here])
            within[here] += word_bias[c]
        logs[: edges[-1]] += _choices(within, inner.take(order[: edges[-1]]), learns)
        if learns:
            for c, here in parts:
                grads[4][c] += states[here].T @ within[here]
                grads[5][c] += within[here].sum(0)
                back[here] += within[here] @ words[c].T
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return logs.take(place), back.take(place, 0) if learns else None

    def backward(self, steps: list, back: np.ndarray, symbols: list[np.ndarray], grads: list) -> None:
        """Truncated backpropagation: through the steps of one window."""
        gates, edge, later, found = self.weights[1], len(back), np.zeros((STATE, 0), back.dtype), []
        for own, given in reversed(steps):
            update, reset, new = given[:STATE], given[STATE : 2 * STATE], given[2 * STATE :]
            # ``later`` is the gradient of the state after this step, for documents that go on.
            after = later
            if later.shape != own.shape:
                after = np.zeros_like(own)
                after[:, : later.shape[1]] = later
            gated, moved, reset_state = np.empty_like(given), after * update, reset * own
            stayed = after - moved
            # Each is the gradient of the gate, times the slope of its curve.
            to_update, to_reset, to_new = gated[:STATE], gated[STATE : 2 * STATE], gated[2 * STATE :]
            np.subtract(new, own, out=to_update)
            to_update *= stayed
            to_update *= update
            np.multiply(new, new, out=to_new)
            np.subtract(1, to_new, out=to_new)
            to_new *= moved
            through = gates[:, 2 * STATE :] @ to_new
            through *= reset
            np.subtract(1, reset, out=to_reset)
            to_reset *= through
            to_reset *= own
            later = gates[:, : 2 * STATE] @ gated[: 2 * STATE]
            later += back[edge - own.shape[1] : edge].T
            later += stayed
            later += through
            edge -= own.shape[1]
            grads[1][:, : 2 * STATE] += own @ gated[: 2 * STATE].T
            grads[1][:, 2 * STATE :] += reset_state @ to_new.T
            found.append(gated)
        ids, size = np.concatenate(symbols).astype(np.intp), len(grads[0])
        grads[0] += np.array([np.bincount(ids, part, size) for part in np.concatenate(found[::-1], axis=1)]).T


def _windows(documents: list[tuple[np.ndarray, np.ndarray]], size: int = WINDOW) -> Iterator[tuple]:
    """``(documents, symbols, classes, inner numbers)`` for each window of many documents side by
    side, longest first. Each is a list with one array for every step."""
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i][0]))
    sizes = np.array([len(documents[i][0]) for i in order])
    starts = np.cumsum(sizes) - sizes
    group = np.concatenate([documents[i][0] for i in order]) if order else np.zeros(0, np.int64)
    inner = np.concatenate([documents[i][1] for i in order]) if order else group
    symbols = np.where(inner >= 0, group + CLASSES * inner, group - CLASSES + CLASSES * WORDS)
    order, longest = np.array(order), sizes[0] if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest))
    for t in range(0, longest, size):
        at = [starts[: active[s]] + s for s in range(t, min(t + size, longest))]
        flat = np.concatenate(at)
        yield np.concatenate([order[: len(a)] for a in at]), [symbols[a] for a in at], group[flat], inner[flat]


class Trainer:
    """Adam for one copy of a model; a step takes the gradients of ``least`` words or more."""

    def __init__(self, model: GatedModel, rate: float, least: int):
        self.model, self.rate, self.least, self.steps, self.tokens = model, rate, least, 0, 0
        self.grads, self.means, self.squares = ([np.zeros_like(w) for w in model.weights] for _ in range(3))

    def read(self, documents: list) -> None:
        """Go through some documents side by side, window by window."""
        state = np.zeros((len(documents), STATE), np.float32)
        for _, symbols, group, inner in _windows(documents):
            before, state, steps = self.model.window(state, symbols)
            _, back = self.model.log_probabilities(before, group, inner, self.grads)
            self.model.backward(steps, back, symbols, self.grads)
            self.tokens += len(group)
            if self.tokens >= self.least:
                self.step()

    def step(self) -> None:
        self.steps += 1
        for w, g, m, v in zip(self.model.weights, self.grads, self.means, self.squares):
            g /= max(self.tokens, 1)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-6)
            g[:] = 0
        self.tokens = 0


def _by_length(documents: list, size: int) -> Iterator[list]:
    """Groups of documents of like length, in a mixed but fixed order."""
    documents = sorted(documents, key=lambda d: len(d[0]))
    for i in np.random.default_rng(len(documents)).permutation(range(0, len(documents), size)).tolist():
        yield documents[i : i + size]


def train(docs: DataFrame, lexicon: Lexicon, rate: float = 0.01, side_by_side: int = 256) -> GatedModel:
    """A model from the texts of all ``docs``, each read in one round only.

    In a round every task trains a copy of the model on its documents. The copies are averaged,
    weighted by their tokens, in up to 32 tasks and then here, so what arrives here is bounded.
    """
    model, done = GatedModel.fresh(lexicon), 0
    shapes = [w.shape for w in model.weights]
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(100))

    def flat(weights: list[np.ndarray], tokens: int) -> pa.RecordBatch:
        raw = np.concatenate([w.ravel() for w in weights]).astype(np.float32).tobytes()
        return pa.record_batch([pa.array([raw], pa.binary()), pa.array([float(tokens)]), pa.array([TaskContext.get().partitionId() % 32], pa.int32())], names=["weights", "tokens", "part"])

    for until in ROUNDS:
        started = model.weights

        def trained(batches: Iterator[pa.RecordBatch], started=started) -> Iterator[pa.RecordBatch]:
            own = GatedModel([w.copy() for w in started])
            trainer, tokens, held = Trainer(own, rate, side_by_side * WINDOW // 2), 0, []
            for part in _pools(batches):
                words, numbers, edges = numbered_words(part.column("text"))
                group, inner = (x.astype(np.int16)[numbers] for x in lexicon.look_up(words)[1:])
                tokens += len(numbers)
                for start, end in pairwise(edges.tolist()):
                    cuts = [*range(start, end, STRETCH), end]
                    held += [(group[a:b], inner[a:b]) for a, b in pairwise(cuts)]
                    if len(held) >= POOL:
                        for some in _by_length(held, side_by_side):
                            trainer.read(some)
                        held = []
            for some in _by_length(held, side_by_side):
                trainer.read(some)
            if trainer.tokens:
                trainer.step()
            if tokens:
                yield flat(own.weights, tokens)

        def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, tokens = 0.0, 0.0
            for batch in batches:
                for raw, n in zip(batch.column("weights"), batch.column("tokens").to_pylist()):
                    total, tokens = total + n * np.frombuffer(raw.as_py(), np.float32).astype(np.float64), tokens + n
            if tokens:
                yield flat([total / tokens], tokens)

        form = "weights binary, tokens double, part int"
        copies = docs.where((spread >= done) & (spread < until)).select("text").mapInArrow(trained, form)
        means = [(np.frombuffer(r.weights, np.float32), r.tokens) for r in copies.repartition(32, "part").mapInArrow(averaged, form).collect()]
        if means:
            mean = np.average([m for m, _ in means], axis=0, weights=[n for _, n in means]).astype(np.float32)
            edges = np.cumsum([math.prod(s) for s in shapes])[:-1]
            model = GatedModel([w.reshape(s).copy() for w, s in zip(np.split(mean, edges), shapes)])
        done = until
    return model


def score_documents(model: GatedModel, documents: list, side_by_side: int = 512) -> np.ndarray:
    """The natural log of each document's probability, its state carried from window to window."""
    scores, order = np.zeros(len(documents)), sorted(range(len(documents)), key=lambda i: -len(documents[i][0]))
    for some in (order[i : i + side_by_side] for i in range(0, len(order), side_by_side)):
        sums, state = np.zeros(len(some)), np.zeros((len(some), STATE), np.float32)
        for which, symbols, group, inner in _windows([documents[i] for i in some]):
            before, state, _ = model.window(state, symbols)
            sums += np.bincount(which, model.log_probabilities(before, group, inner)[0], len(some))
        scores[some] = sums
    return scores


def language_scores(docs: DataFrame, training: DataFrame, side_by_side: int = 256) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for every
    row of ``docs``: log10 probabilities of the whole text by smoothed word frequencies and by a
    model trained on ``training``, ``side_by_side`` documents at a time.

    Words are what white space separates, A-Z in lower case; each text ends with an end token. A null
    text is an empty one, which is its end token alone. Repeated rows and rows without an id get
    their own row each. Without training documents every word is unknown and ``base_score`` is 0.
    """
    spark, learnt = docs.sparkSession, texts(training)
    folder = new_run_folder(spark, "word-counts")
    count_words(learnt).write.parquet(folder)
    counts = spark.read.parquet(folder)
    lexicon = Lexicon.build(counts)
    model = train(learnt, lexicon, side_by_side=side_by_side)
    total = math.log10(lexicon.tokens + 0.1 * (lexicon.types + 1))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document and one for each of its words that has to be looked up. Only a
        document's own row has scores; its key begins with a space, as no word does."""
        for part in _pools(batches):
            words, numbers, edges = numbered_words(part.column("text"))
            at, group, inner = lexicon.look_up(words)
            classes, within = group.astype(np.int16)[numbers], inner.astype(np.int16)[numbers]
            logs = score_documents(model, [(classes[a:b], within[a:b]) for a, b in pairwise(edges.tolist())]) / math.log(10)
            size, places, owner = part.num_rows, at[numbers], np.repeat(np.arange(part.num_rows), np.diff(edges))
            known = places >= 0
            here, places = owner[known], places[known]
            logs += np.bincount(here, lexicon.fixed[places], size)
            # Each other word once for each document that has it.
            others, times = np.unique(owner[~known] * len(words) + numbers[~known], return_counts=True)
            holder, rare = np.divmod(others, len(words))
            owner = np.concatenate([np.arange(size), holder])
            lacks = np.arange(len(owner)) >= size
            columns = {
                "word": pa.concat_arrays([pa.array([b" %d" % r for r in part.column("row").to_pylist()], pa.binary()), words.take(pa.array(rare))]),
                "doc_id": part.column("doc_id").take(pa.array(owner)),
                "row": part.column("row").take(pa.array(owner)),
                "times": pa.array(np.concatenate([np.bincount(here, minlength=size), times])),
                "norm": pa.array(np.concatenate([np.zeros(size), lexicon.norms[group[rare] - CLASSES]])),
                "base": pa.array(np.bincount(here, lexicon.base[places], size)[owner], pa.float64(), mask=lacks),
                "score": pa.array(logs[owner], mask=lacks),
            }
            yield pa.record_batch(list(columns.values()), names=list(columns))

    # A row's key comes from its content, so a task that runs again gives its words the same one. Equal
    # rows of a task share a key: their sums are split evenly, and each gets its row back.
    keyed = texts(docs).select(F.col("doc_id").cast("long"), F.xxhash64("text", F.spark_partition_id()).alias("row"), "text")
    found = keyed.mapInArrow(scored, "word binary, doc_id long, row long, times long, norm double, base double, score double")
    joined = found.join(counts.where(F.col("n") < lexicon.tokens * SHARE).select("word", "n"), "word", "left")
    log, own = F.log10(F.coalesce("n", F.lit(0)) + 0.1), F.col("base").isNotNull()
    sums = joined.groupBy("doc_id", "row").agg(
        F.count("base").alias("copies"),
        F.sum("times").alias("n_tokens"),
        F.sum(F.when(own | F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.when(own, F.col("base")).otherwise(F.col("times") * (log - total))).alias("base_score"),
        F.sum(F.when(own, F.col("score")).otherwise(F.col("times") * (log - F.col("norm")))).alias("score"),
    )
    each = sums.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return each.select(
        "doc_id",
        *[(F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        *[(F.col(c) / F.col("copies")).alias(c) for c in ("base_score", "score")],
    )
