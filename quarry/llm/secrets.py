"""Secrets in texts: three known forms, and other strings that look random.

Two Markov models of characters, one of random strings and one of ordinary tokens, are counted
from labelled samples. A long token is random if the first explains it better than the second by a
margin. Everything is a column expression over whole texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import texts

# Kind, pattern, the group that holds the secret, and its least number of characters.
FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
KINDS = [*[kind for kind, *_ in FORMS], "random"]
# Tokens that the models judge, and their characters; every character has a number from 1.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Ordinary tokens: letters and underscores alone, or words, words with a short number and numbers,
# set apart by other characters (paths, slugs, dates), or those characters alone (rules).
PART = r"(?:[A-Z]?[a-z]++[0-9]{0,4}+|[A-Z]++[0-9]{0,4}+|[0-9]++)(?![A-Za-z0-9])"
ORDINARY = rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{{12}})(?:[A-Za-z_]++|(?:[+/_=-]*+{PART})*+[+/_=-]*+)(?![A-Za-z0-9+/_=-])"
MASK = "[SECRET]"


@dataclass(frozen=True)
class RandomStringModel:
    """For each pair of characters, by how much random strings explain it better (natural log)."""

    ratios: tuple[float, ...]
    margin: float = 10.0

    def is_random(self, token: Column) -> Column:
        size = len(ALPHABET)
        table = F.split(F.lit(",".join(f"{x:.4f}" for x in self.ratios)), ",").cast("array<double>")
        places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
        pairs = F.zip_with(places, F.slice(places, 2, F.length(token)), lambda a, b: F.coalesce(F.get(table, (a - 1) * size + b - 1), F.lit(0.0)))
        return F.aggregate(pairs, F.lit(0.0), lambda s, x: s + x) > self.margin


def train(samples: DataFrame, margin: float = 10.0) -> RandomStringModel:
    """A model from samples with ``value`` and ``secret`` (boolean). Counts cover every sample and
    come back as one row for each pair of characters and label. After a character seen
    rarely, the next one is as likely as anywhere. Without samples nothing is random. Samples with a null are left out."""
    chars = F.split("value", "")
    pairs = samples.where("secret IS NOT NULL").select("secret", F.explode(F.zip_with(chars, F.slice(chars, 2, F.length("value")), lambda a, b: F.concat(a, b))).alias("pair"))
    counts = {(r.secret, r.pair): r.n for r in pairs.where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).groupBy("secret", "pair").agg(F.count("*").alias("n")).collect()}
    logs = {}
    for secret in (True, False):
        after = {b: sum(counts.get((secret, a + b), 0) for a in ALPHABET) + 0.5 for b in ALPHABET}
        total = sum(after.values())
        for a in ALPHABET:
            seen = sum(counts.get((secret, a + b), 0) for b in ALPHABET)
            for b in ALPHABET:
                logs[secret, a, b] = math.log((counts.get((secret, a + b), 0) + 5 * after[b] / total) / (seen + 5))
    ratios = [logs[True, a, b] - logs[False, a, b] for a in ALPHABET for b in ALPHABET]
    return RandomStringModel(tuple(ratios), margin)


def samples(docs: DataFrame) -> DataFrame:
    """Labelled samples from the texts themselves: the secrets of known form, and long tokens
    of ordinary structure (names, paths, slugs, dates, numbers and rules)."""
    found = [F.transform(F.regexp_extract_all("text", F.lit(p), group), lambda v: F.struct(v.alias("value"), F.lit(True).alias("secret"))) for _, p, group, _ in FORMS]
    ordinary = F.transform(F.regexp_extract_all("text", F.lit(ORDINARY), 0), lambda v: F.struct(v.alias("value"), F.lit(False).alias("secret")))
    return texts(docs).select(F.explode(F.concat(*found, ordinary)).alias("s")).select("s.*")


def _with_matches(rows: DataFrame, text: str, kind: str, model: RandomStringModel) -> DataFrame:
    """``rows`` with the matches of one kind (``found``), the texts ``around`` them, and which of them
    count (``counts``). A text without a match is searched once and has nulls for the last two."""
    _, pattern, group, least = next((f for f in FORMS if f[0] == kind), (kind, TOKEN, 0, 0))

    def judge(value: Column) -> Column:
        return F.length(value) >= least if least else model.is_random(value)

    values = F.regexp_extract_all(text, F.lit(pattern), group) if group else F.col("found")
    some = F.size("found") > 0
    return rows.withColumn("found", F.regexp_extract_all(text, F.lit(pattern), 0)).withColumns(
        {"around": F.when(some, F.split(text, pattern, -1)), "counts": F.when(some, F.transform(values, judge))}
    )


def find_secrets(docs: DataFrame, model: RandomStringModel) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``start``, ``rank``, ``end`` and ``kind`` by start and
    then rank (the order of :data:`KINDS`). Positions are code points, the end exclusive.

    Matches of a kind don't overlap; those of different known forms may. A random string counts
    only where no known form has any part of it. A null text is an empty one, without spans;
    repeated rows and rows without an id get their own row each.
    """
    rows = texts(docs).withColumn("spans", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>"))
    for rank, kind in enumerate(KINDS):
        rows = _with_matches(rows, "text", kind, model)
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("list"))
        lengths = F.zip_with("around", "found", lambda a, f: F.struct(F.length(a).alias("a"), F.coalesce(F.length(f), F.lit(0)).alias("f")))
        placed = F.aggregate(
            lengths,
            start,
            lambda s, x: F.struct(
                (s["at"] + x["a"] + x["f"]).alias("at"),
                F.concat(s["list"], F.array(F.struct((s["at"] + x["a"]).alias("start"), (s["at"] + x["a"] + x["f"]).alias("end")))).alias("list"),
            ),
            lambda s: s["list"],
        )
        counted = F.filter(
            F.zip_with(placed, "counts", lambda p, c: F.struct(p["start"].alias("start"), F.lit(rank).alias("rank"), p["end"].alias("end"), F.when(c, F.lit(kind)).alias("kind"))),
            lambda s: s["kind"].isNotNull(),
        )
        if kind == "random":
            counted = F.filter(counted, lambda s: ~F.exists("spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        found = F.when(F.exists("counts", lambda c: c), F.concat("spans", counted)).otherwise(F.col("spans"))
        rows = rows.withColumn("spans", found).drop("around", "found", "counts")
    return rows.select("doc_id", F.array_sort("spans").alias("spans"))


def mask_secrets(docs: DataFrame, model: RandomStringModel, text: str = "text") -> DataFrame:
    """``docs`` with every secret in column ``text`` replaced by :data:`MASK`, one kind after the
    other. Null texts stay null; all other columns and all rows stay."""
    rows = docs.select(F.col(text).alias("masked"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    for kind in KINDS:
        pieces = F.zip_with(
            "around",
            F.zip_with("found", "counts", lambda f, c: F.when(c, F.lit(MASK)).otherwise(f)),
            lambda a, f: F.concat(a, F.coalesce(f, F.lit(""))),
        )
        rows = _with_matches(rows, "masked", kind, model).withColumn("masked", F.when(F.exists("counts", lambda c: c), F.concat_ws("", pieces)).otherwise(F.col("masked")))
    return rows.select(*[F.col("masked").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
