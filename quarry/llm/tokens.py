"""Token ids of whole texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file, read where the job is started so that executors need no
    copy of it. Without a path it is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


# What no space stands before begins with this.
BARE = "\0"
# Places inside words where the tokenizer always begins anew: a full stop or comma that ends a word, and
# the last line feed before a line.
CUTS = [(re.compile(place), f" {BARE}{sign}") for place, sign in (
    (r"\.(?!\S)(?<=[0-9A-Za-zÀ-ÖØ-öø-ÿ].)", "."),
    (r",(?!\S)(?<=[0-9A-Za-zÀ-ÖØ-öø-ÿ].)", ","),
    (r"\n(?=\S)", "\n"),
)]


class Encoder:
    """Encodes a text word by word and remembers words, which gives the ids of the whole text.

    The tokenizer never joins what a single space separates: the space begins the next word's
    tokens. Only a space before more white space, or at the end, belongs to the white space; texts
    that have one, or a special token, are encoded whole. Memory is bounded: about ``most`` words are remembered, and those
    not met for long are forgotten first.
    """

    def __init__(self, model: str, end: int = 0, most: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_str(model), most
        size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.end = np.array([end], self.kind).tobytes()
        self.special = [BARE, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        # Words met lately, and those met before them.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, *texts: str) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def _learn(self, words: list[str]) -> bool:
        """Remember words, those after a space encoded together. False if one has to be seen with its
        neighbours."""
        bare, spaced = [w for w in words if w[:1] == BARE], [w for w in words if w[:1] != BARE]
        if any(not w or w[0].isspace() for w in spaced):
            return False
        if spaced:
            ids = self._ids(" " + " ".join(spaced))[0]
            starts = np.flatnonzero(self.begins[ids])
            if len(starts) != len(spaced):
                return False
            raw, edges = ids.tobytes(), (np.append(starts, len(ids)) * self.kind.itemsize).tolist()
            self.words.update(zip(spaced, [raw[a:b] for a, b in zip(edges, edges[1:])]))
        if bare:
            self.words.update(zip(bare, [ids.tobytes() for ids in self._ids(*(w[1:] for w in bare))]))
        return True

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` and the end id, as unsigned integers of ``kind``."""
        if any(sign in text for sign in self.special):
            return self._ids(text)[0].tobytes() + self.end
        cut = BARE + text
        for place, sign in CUTS:
            cut = place.sub(sign, cut)
        words = cut.split(" ")
        ids = list(map(self.words.get, words))
        missing = [i for i, found in enumerate(ids) if found is None]
        if missing:
            new = {words[i] for i in missing}
            if len(self.words) + len(new) > self.most // 2:
                self.words, self.older, new = {}, self.words, set(words)
            known = {w: self.older[w] for w in new if w in self.older}
            self.words.update(known)
            new.difference_update(known)
            if new and not self._learn(list(new)):
                return self._ids(text)[0].tobytes() + self.end
            for i in missing:
                ids[i] = self.words[words[i]]
        return b"".join(ids) + self.end


@lru_cache(maxsize=1)
def encoder(model: str) -> Encoder:
    """One encoder for each worker process, which keeps the words it knows from task to task."""
    return Encoder(model)
