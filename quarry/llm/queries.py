"""Corpus jobs over the tables of a folder: each reads ``documents`` whole, applies one operator, and
reports its result in digests that are cheap to store and compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import clustering, exact_dedup, language_model, line_dedup, minhash, packing, secrets, sentence_pieces, simhash, token_store, toxicity
from quarry.session import new_run_folder
from quarry.sources.tables import read_table


def fold(parts: int) -> Column:
    """A document's fold: it depends on its id alone, so it stays the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every text holds secrets: counts of the known forms, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train(secrets.samples(docs)))
    known = [kind for kind, *_ in secrets.FORMS]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in secrets.KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(known))
    return found.select("doc_id", *counts[:3], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), counts[3])


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of 3-word shingles, and the component of those 3 bits apart or fewer."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=3, distance=3)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of every text, by word frequencies and by the recurrent model, both learnt
    from nine folds in ten."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_model.language_scores(docs, docs.where(fold(10) != 0))
    return found.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document; the largest ``doc_id`` stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), keep="most")


def sentence_piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded to piece ids and decoded again, with whether the round trip was exact."""
    docs = read_table(spark, tables_dir, "documents")
    back = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs))
    return back.select("doc_id", "n_tokens", "ids_crc32", F.sha2("text", 256).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text less the lines that three or more documents hold."""
    found = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"), min_chars=20, min_docs=3)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text written as token ids in binary shards, and read back by key."""
    folder = new_run_folder(spark, "tokens")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), folder)
    return token_store.read_documents(spark, folder)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into training sequences of 1024 tokens that keep the mixture of sources."""
    return packing.pack(read_table(spark, tables_dir, "documents"), length=1024)


def learnt_labels(labels: DataFrame) -> DataFrame:
    """The labels that the toxicity model may learn from: all but one fold in four, which stays unseen."""
    return labels.where(fold(4) != 2).select("doc_id", F.col("toxic").cast("int").alias("label"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every text is toxic, and the verdict at 0.3 and at its language's threshold."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train(docs, learnt_labels(read_table(spark, tables_dir, "labels")))
    found = toxicity.toxicity(docs, model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole vector of ``embeddings`` with the nearest of 40 centroids, after five rounds."""
    return clustering.cluster(read_table(spark, tables_dir, "embeddings"), clusters=40, rounds=5, dimensions=64, scale=256, seed=2)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document among those that have four fifths of their two-word shingles in common."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=2, per_cent=80)
