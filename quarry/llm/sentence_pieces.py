"""SentencePiece encoding and decoding with a Viterbi search that words share.

Words carry the mark of the space before them. The distinct words of a batch are sorted, which lays
out their trie depth first: a word keeps the search's states for the characters that it shares with
the word before, and only goes on from there.

In a model of merges (BPE), the pieces of every prefix of a word end in one certain piece, and two
pieces may follow each other if merging their characters gives just these two. So the search keeps,
for every prefix, the last piece that may follow; the result is the same as merging step by step.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import texts

MARK = "▁"
# The score of characters that are never merged.
NEVER = float("-inf")
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")


def read_model(path: str | None = None) -> bytes:
    """The content of a model file, read where the job is started. Without a path it is
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


class PieceCoder:
    """Encodes and decodes with the pieces of a merge model that leaves the text as it is, puts a
    space first and falls back to bytes. ``most`` words and pairs of pieces are remembered."""

    def __init__(self, model: bytes, most: int = 600_000):
        from sentencepiece import SentencePieceProcessor

        file = SentencePieceProcessor(model_proto=model)
        size = file.get_piece_size()
        plain = [i for i in range(size) if not (file.is_byte(i) or file.is_control(i) or file.is_unknown(i))]
        self.ids = {file.id_to_piece(i): i for i in plain}
        self.scores = {file.id_to_piece(i): file.get_score(i) for i in plain}
        self.first_byte = file.piece_to_id("<0x00>")
        self.raw = [b""] * size
        for piece, i in self.ids.items():
            self.raw[i] = piece.replace(MARK, " ").encode()
        for b in range(256):
            self.raw[self.first_byte + b] = bytes([b])
        self.most, self.words, self.pairs, self.steps = most, {}, {}, {}
        # Pieces that merging their characters leads to, the two parts that each is merged from last,
        # and what a search may stand in: the beginnings of pieces.
        self.parts = {p: parts for p in self.ids if (parts := self.last_merge(p))}
        self.begun = {p[:i] for p in self.parts for i in range(1, len(p) + 1)}

    def last_merge(self, piece: str) -> tuple[str, ...] | None:
        """The two parts that merging leaves of a piece before the last merge, or the piece itself if
        it is one character. None if merging never leads to the piece."""
        parts = list(piece)
        while len(parts) > 2:
            best = max(range(len(parts) - 1), key=lambda i: (self.scores.get(parts[i] + parts[i + 1], NEVER), -i))
            if parts[best] + parts[best + 1] not in self.scores:
                return None
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return tuple(parts)

    def may_follow(self, first: str, second: str) -> bool:
        """Whether merging the characters of both leaves just these two. It does unless, at some time,
        the parts that meet in the middle would be merged before either grows into its piece."""
        pair = (first, second)
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= self.most:
                self.pairs.clear()
            scores, until, left = self.scores, NEVER, True
            while True:
                meet = scores.get(first + second, NEVER)
                # Of equal merges the one further left comes first.
                known = meet < until or (meet == until and left)
                if not known or len(first) == len(second) == 1:
                    break
                # Undo the later of the merges that made the two.
                left = len(second) == 1 or (len(first) > 1 and scores[first] < scores[second])
                if left:
                    until, first = scores[first], self.parts[first][1]
                else:
                    until, second = scores[second], self.parts[second][0]
            self.pairs[pair] = known
        return known

    def step(self, begun: str) -> tuple[str, list[tuple[str, int, bytes]]]:
        """Where the search stands after these characters: the longest end of them that begins a piece,
        and the pieces that end there with their lengths and ids, longest first."""
        if len(self.steps) >= self.most:
            self.steps.clear()
        stands = next((begun[i:] for i in range(len(begun)) if begun[i:] in self.begun), "")
        ends = [stands[i:] for i in range(len(stands) - 1) if stands[i:] in self.parts] + [begun[-1]]
        found = self.steps[begun] = stands, [(p, len(p), np.array(self.numbers(p), "<u4").tobytes()) for p in ends]
        return found

    def learn(self, words: list[str]) -> None:
        """Encode distinct words, in order, each from where it parts from the word before."""
        if len(self.words) + len(words) > self.most:
            self.words.clear()
        pairs, steps = self.pairs, self.steps
        # For every prefix of the word: where the search stands, the last piece, and all ids.
        before, stands, last, ids = "", [""], [""], [b""]
        for word in sorted(words):
            marked, shared = MARK + word, 0
            for a, b in zip(before, marked):
                if a != b:
                    break
                shared += 1
            del stands[shared + 1 :], last[shared + 1 :], ids[shared + 1 :]
            at = stands[-1]
            for end, char in enumerate(marked[shared:], shared + 1):
                at, ends = steps.get(at + char) or self.step(at + char)
                for piece, size, code in ends:
                    start = end - size
                    if start:
                        fits = pairs.get((last[start], piece))
                        if not (self.may_follow(last[start], piece) if fits is None else fits):
                            continue
                    stands.append(at)
                    last.append(piece)
                    ids.append(ids[start] + code)
                    break
            self.words[word] = ids[-1]
            before = marked

    def numbers(self, piece: str) -> list[int]:
        return [self.ids[piece]] if piece in self.ids else [self.first_byte + b for b in piece.encode()]

    def split(self, text: str) -> list[str]:
        """The marked words of a text, without their first mark. Only spaces in a row need a closer look."""
        if not text:
            return []
        if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
            return [word[1:] for word in MARKED_WORD.findall(MARK + text.replace(" ", MARK))]
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        split = [self.split(t) for t in texts]
        self.learn([w for w in set(chain.from_iterable(split)) if w not in self.words])
        out = []
        for words in split:
            try:
                ids = b"".join(map(self.words.__getitem__, words))
            except KeyError:  # forgotten to make room
                self.learn(list(set(words)))
                ids = b"".join(map(self.words.__getitem__, words))
            out.append(np.frombuffer(ids, "<u4"))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space put first. Bytes that are no text are replaced."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def coder(model: bytes) -> PieceCoder:
    """One coder for each worker process, which keeps the words it knows from task to task."""
    return PieceCoder(model)


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (the piece ids of the whole text) for every row of ``docs``.

    A null text is an empty one, without ids. Repeated rows and rows without an id get their own row
    each.
    """
    file = read_model(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = coder(file).encode(part.column("text").to_pylist())
                edges = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.record_batch([part.column("doc_id"), lists], names=["doc_id", "ids"])

    return texts(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_crc32`` and the decoded ``text`` for rows of ``doc_id`` and
    ``ids``. Null ids are none."""
    file = read_model(model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                lists = [x.values.to_numpy() if x.is_valid else np.zeros(0, np.int32) for x in part.column("ids")]
                columns = (
                    part.column("doc_id"),
                    pa.array([len(x) for x in lists], pa.int64()),
                    pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in lists], pa.int64()),
                    pa.array([coder(file).decode(x) for x in lists], pa.string()),
                )
                yield pa.record_batch(list(columns), names=["doc_id", "n_tokens", "ids_crc32", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, n_tokens long, ids_crc32 long, text string")
