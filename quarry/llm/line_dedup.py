"""Removal of lines that many documents repeat, against levelled sorted runs of line hashes.

Every batch of documents is joined with the runs of the batches before it, and then adds a run of
its own. When a level holds ``fanout`` runs, they are merged into one run of the next level, so a
batch never meets more than a few runs for each level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import WHITE_SPACE, lower_ascii, texts
from quarry.session import new_run_folder

KEY = ["hash", "check"]


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without white space at its ends, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


class LineRuns:
    """Line hashes seen so far: how many documents hold a line, and the first to bring it.

    A row has the 128 bits of a line's hash, the number of documents it adds, and, in the batch
    that brought the line, the keeper of the line.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout, self.folder = spark, fanout, new_run_folder(spark, "line-runs")
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path, self.written = f"{self.folder}/{self.written}", self.written + 1
        run.select(*KEY, "holders", "keeper").repartition(*KEY).sortWithinPartitions(*KEY).write.parquet(path)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = [self.spark.read.parquet(p) for p in paths]
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(F.sum("holders").alias("holders"), F.max("keeper").alias("keeper"))

    def add(self, batch: DataFrame) -> None:
        """Add a batch with one row for each line and document: ``hash``, ``check``, ``doc_id``.
        A line that no earlier run holds is kept by the largest ``doc_id`` of this batch."""
        lines = batch.groupBy(*KEY).agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
        for path in [p for level in self.levels for p in level]:
            known = self.spark.read.parquet(path).where("keeper IS NOT NULL").select(*KEY, F.lit(True).alias("known"))
            lines = lines.join(known.hint("merge"), KEY, "left").select(*KEY, "holders", F.when(F.col("known").isNull(), F.col("keeper")).alias("keeper"))
        self._write(lines, 0)

    def lines(self) -> DataFrame:
        """``hash``, ``check``, ``holders`` and ``keeper`` of every line seen."""
        return self._merged([p for level in self.levels for p in level])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """``doc_id``, ``kept`` (the text less its repeated lines), ``n_lines`` and ``n_dropped``.

    A line is repeated if its key has ``min_chars`` characters or more and stands in ``min_docs``
    documents or more; it stays only in the document with the largest id, there as often as it
    occurs. Batches go from the largest ids to the smallest, so the first to bring a line keeps it.

    A null or empty text is one empty line. Rows that repeat an id count as one document. Rows
    without an id keep all their lines and count for none. No documents give no rows.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "lines")
    # Rows that share an id may differ in text, so the places of lines belong to both.
    row = ["doc_id", "text_hash"]
    split = texts(docs).withColumns({"lines": F.split("text", "\n"), "text_hash": F.xxhash64("text")})
    line = (
        split.where("doc_id IS NOT NULL")
        .select(*row, F.posexplode("lines").alias("at", "line"))
        .where(F.length("line") >= min_chars)
        .select(*row, "at", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select(*row, "at", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"))
    )
    line.write.parquet(f"{folder}/lines")
    held = spark.read.parquet(f"{folder}/lines")
    share = [i / batches for i in range(1, batches)]
    cuts = docs.agg(F.percentile_approx("doc_id", share, 1000)).first()[0] if share else None
    edges = [None, *sorted(set(cuts or []), reverse=True), None]
    runs = LineRuns(spark)
    for high, low in zip(edges, edges[1:]):
        rows = held if high is None else held.where(F.col("doc_id") <= high)
        rows = rows if low is None else rows.where(F.col("doc_id") > low)
        runs.add(rows.select("doc_id", *KEY).distinct())
    # Written first, so that the join is between two plain shuffles and a very common line is split.
    runs.lines().where(F.col("holders") >= min_docs).select(*KEY, "keeper").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    drops = held.join(repeated, KEY).where("doc_id != keeper").select(*row, "at").distinct().groupBy(*row).agg(F.sort_array(F.collect_list("at")).alias("drops"))
    # The lines that stay are the stretches between those that go.
    stretches = F.zip_with(
        F.concat(F.array(F.lit(-1)), "drops"),
        F.concat("drops", F.array(F.size("lines"))),
        lambda a, b: F.slice("lines", a + 2, b - a - 1),
    )
    return split.join(drops, row, "left").select(
        "doc_id",
        F.when(F.col("drops").isNull(), F.col("text")).otherwise(F.concat_ws("\n", F.flatten(stretches))).alias("kept"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("drops").isNull(), 0).otherwise(F.size("drops")).cast("long").alias("n_dropped"),
    )
