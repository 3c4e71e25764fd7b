"""Removing lines that many documents repeat, with levelled sorted runs of line hashes.

Documents are taken in batches, from the largest doc_id down. The keys of a batch are
anti-joined with the runs written so far: only a key that none of them holds names a document
of the batch as the one that keeps the line. The batch then adds its own sorted run of keys,
with the number of documents that hold them. As soon as ``fan_in`` runs cover equally many
batches, they are merged into one.

Runs are kept on disk, so that the documents of a later call meet the lines of earlier ones.
"""

from __future__ import annotations

import re
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrange.llm.common import WHITE, full_text, same_document, text_key, whole_rows
from nightrange.session import fresh_path
from nightrange.sources.tables import committed, stage

KEY = ["hash", "check"]


class LineRuns:
    """Sorted runs of line keys (hash, check, n_docs, keeper) under ``path``, each for a span of batches.

    Opening a path again continues with its runs. Spans that a merged run covers are no longer read.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, fan_in: int = 3):
        self.spark, self.fan_in = spark, fan_in
        self.path = path or fresh_path(spark, "line-runs")
        #: First and last batch, and folder, of the runs in use.
        self.spans: list[tuple[int, int, str]] = []
        found = [(*map(int, re.search(r"run=(\d+)-(\d+)/", folder).groups()), folder) for folder in committed(spark, f"{self.path}/run=*/*")]
        for first, last, folder in sorted(found, key=lambda s: (s[0], -s[1])):
            if not self.spans or first > self.spans[-1][1]:
                self.spans.append((first, last, folder))

    def _write(self, keys: DataFrame, first: int, last: int) -> None:
        folder = f"{self.path}/run={first:06d}-{last:06d}/{uuid.uuid4().hex}"
        keys.sortWithinPartitions(*KEY).write.parquet(folder)
        self.spans = [s for s in self.spans if s[0] < first] + [(first, last, folder)]

    def add(self, batch: DataFrame) -> None:
        """Add the keys of a batch (hash, check, n_docs, keeper); keys that a run holds already lose their keeper."""
        for _, _, folder in self.spans:
            seen = self.spark.read.parquet(folder).select(*KEY, F.lit(True).alias("seen"))
            batch = batch.join(seen, KEY, "left").withColumn("keeper", F.when(F.col("seen").isNull(), F.col("keeper"))).drop("seen")
        number = self.spans[-1][1] + 1 if self.spans else 0
        self._write(batch, number, number)
        while len(equal := self.spans[-self.fan_in:]) == self.fan_in and len({last - first for first, last, _ in equal}) == 1:
            self._write(self.merged(equal), equal[0][0], equal[-1][1])

    def merged(self, spans: list[tuple[int, int, str]] | None = None) -> DataFrame:
        """All keys once: in how many documents they are, and the one that keeps the line."""
        runs = self.spark.read.parquet(*[folder for _, _, folder in spans or self.spans])
        # Only the run that met a key first has a keeper for it.
        return runs.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.min("keeper").alias("keeper"))


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose key has at least ``min_chars`` characters: its place and the key's two hashes.

    A line's key is the line without white space at its ends and with A-Z in lower case.
    """
    lower = F.translate(full_text(), string.ascii_uppercase, string.ascii_lowercase)
    # The key of the text is settled first: beside the explosion, it would be computed for every line.
    keyed = docs.select("doc_id", text_key(), F.split(lower, "\n").alias("lines"))
    lines = keyed.select("doc_id", "text_key", F.posexplode("lines").alias("line_no", "line"))
    key = F.btrim("line", F.lit(WHITE))
    return (
        lines.select("doc_id", "text_key", "line_no", key.alias("key"))
        .filter(F.char_length("key") >= min_chars)
        .select("doc_id", "text_key", "line_no", F.xxhash64("key").alias("hash"), F.hash("key").alias("check"))
    )


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4, runs: LineRuns | None = None) -> DataFrame:
    """The lines to remove: doc_id, text_key and ``dropped`` (line numbers from 0), only of documents that lose any."""
    lines = long_lines(docs, min_chars)
    ids = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    low, high = ids["low"] or 0, ids["high"] or 0
    width = (high - low) // batches + 1
    # Batch 0 has the largest ids; documents without an id come last.
    batch = F.coalesce(F.floor((F.lit(high) - F.col("doc_id")) / width), F.lit(batches)).cast("int")
    lines = stage(lines.withColumn("batch", batch), "lines")
    runs = runs or LineRuns(docs.sparkSession)
    for number in range(batches + 1):
        holders = lines.filter(F.col("batch") == number).groupBy(*KEY, "doc_id", "text_key").agg(F.lit(1).alias("one"))
        runs.add(holders.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")))
    repeated = stage(runs.merged().filter(F.col("n_docs") >= min_docs), "repeated-lines")
    return (
        lines.join(repeated, KEY)
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("dropped"))
    )


def drop_repeated_lines(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` without the long lines that at least ``min_docs`` documents hold, kept only in the largest doc_id.

    All columns stay; ``text`` has the remaining lines, and n_lines and n_dropped are added
    (replacing columns of those names). Short lines stay. A null or empty text is one empty
    line and becomes the empty text. Rows equal in doc_id and text count as one document and
    lose the same lines; rows without a doc_id keep a line only if no row with one holds it.

    With the ``runs`` of earlier calls, their documents count as well, and a line that one of
    them keeps is not kept again. The ids of such documents must differ from those in ``docs``.
    """
    joined = whole_rows(docs).alias("d").join(repeated_lines(docs, **settings).alias("r"), same_document("d", "r"), "left")
    lines = F.split(full_text("d.text"), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    # The outer function has one element: it splits the text once, not for every line.
    text = F.transform(F.array(F.struct(lines.alias("lines"), kept.alias("kept"))),
                       lambda d: F.array_join(F.transform(d["kept"], lambda i: F.get(d["lines"], i)), "\n"))[0]
    others = [F.col(f"row.{c}") if c != "text" else F.when(F.col("dropped").isNull(), full_text("d.text")).otherwise(text).alias("text")
              for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*others, F.size(lines).cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
