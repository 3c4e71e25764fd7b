"""Finding benchmark passages in documents by greedy string tiling.

A run of ``seed`` words that a document shares with a benchmark text makes the two a
candidate. Greedy string tiling then repeatedly marks the longest match of words that are
unmarked on both sides, found by running Karp-Rabin hashes, until no match of at least
``seed`` words is left. The share of the benchmark text covered by such tiles does not
depend on their order, so passages that were cut up and rearranged are caught as well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrange.llm.common import same_document, text_key, whole_rows
from nightrange.sources.tables import stage

_BASE = np.uint64(0x100000001B3)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words, A-Z in lower case, without ASCII punctuation at their ends."""
    words = [w for w in (x.strip(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~") for x in (text or "").encode("utf-8", "replace").lower().split()) if w]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The Karp-Rabin hash of each run of ``length`` words."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    out = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        out = out * _BASE + words[i:i + len(out)]
    return out


def tile(text: np.ndarray, item: np.ndarray, shortest: int) -> int:
    """How many words of ``item`` greedy string tiling covers with matches of at least ``shortest`` words."""
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)

    def starts(length: int) -> list[tuple[int, int]]:
        """Places where ``length`` unmarked words match."""
        def runs(words: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            hashes = run_hashes(words, length)
            marked = np.cumsum(np.concatenate([[0], ~free]))
            at = np.flatnonzero(marked[length:] == marked[:-length]) if len(hashes) else np.empty(0, int)
            return hashes[at], at

        mine, places = runs(item, free_item)
        theirs, spots = runs(text, free_text)
        hit = np.isin(theirs, mine)
        by_hash = defaultdict(list)
        for h, p in zip(mine.tolist(), places.tolist()):
            by_hash[h].append(p)
        # A text can repeat one run without end; as many places as the item has tiles to lay are enough.
        met: dict[int, int] = defaultdict(int)
        found = []
        for h, s in zip(theirs[hit].tolist(), spots[hit].tolist()):
            if met[h] < len(item):
                met[h] += 1
                found += [(p, s) for p in by_hash[h] if (item[p:p + length] == text[s:s + length]).all()]
        return found

    longest = min(len(text), len(item))
    while longest >= shortest:
        low, high, best = shortest, longest, []
        while low <= high:  # matches of a length imply matches of every shorter one
            middle = (low + high) // 2
            if found := starts(middle):
                low, best, longest = middle + 1, found, middle
            else:
                high = middle - 1
        if not best:
            break
        for p, s in best:
            if free_item[p:p + longest].all() and free_text[s:s + longest].all():
                free_item[p:p + longest] = free_text[s:s + longest] = False
    return int((~free_item).sum())


def _shared_runs(items: DataFrame, seed: int) -> DataFrame:
    """Each item's distinct runs of ``seed`` words, or of all its words where it has fewer: item, words, length, hash and times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item").to_pylist(), batch.column("passage").to_pylist()):
                words = word_hashes(text)
                length = min(seed, len(words))
                if length:
                    hashes, times = np.unique(run_hashes(words, length), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(hashes), v)) for v in (item, len(words), length)] + [pa.array(hashes.view(np.int64)), pa.array(times)],
                        ["item", "words", "length", "hash", "times"])

    return items.mapInArrow(run, "item long, words long, length long, hash long, times long")


def _bitmap(runs: DataFrame) -> np.ndarray:
    """A bit for the first 24 bits of every hash in ``runs``: 2 MB, whatever their number."""
    bits = F.expr("shiftleft(1L, cast(shiftrightunsigned(hash, 40) & 63 as int))")
    words = runs.groupBy(F.shiftrightunsigned("hash", 46).alias("word")).agg(F.bit_or(bits).alias("bits")).toArrow()
    bitmap = np.zeros(1 << 18, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def _known_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """document, length and hash of the distinct runs in ``docs`` that may be among those of the benchmark."""
    lengths = [r[0] for r in runs.select("length").distinct().collect()]  # no more than the words of a seed
    shared = docs.sparkSession.sparkContext.broadcast({n: _bitmap(runs.filter(F.col("length") == n)) for n in lengths})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, text in zip(batch.column("document").to_pylist(), batch.column("text").to_pylist()):
                words = word_hashes(text)
                for length, bitmap in shared.value.items():
                    hashes = run_hashes(words, length)
                    bit = hashes >> np.uint64(40)
                    found = np.unique(hashes[(bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)])
                    if len(found):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), v)) for v in (document, length)] + [pa.array(found.view(np.int64))],
                                                         ["document", "length", "hash"])

    return docs.select("document", "text").mapInArrow(run, "document long, length long, hash long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, seed: int = 5, covered: float = 0.8) -> DataFrame:
    """Benchmark texts that documents contain: doc_id, text_key, item_id, matched_words, item_words and coverage.

    One row per document and benchmark item whose words are covered to at least ``covered``
    by tiles of ``seed`` or more words (an item with fewer words must occur whole). Candidates
    come from a join on hashes of shared runs, and only their texts are brought together.
    Null and empty texts, and items without words, match nothing; rows of ``docs`` that repeat
    an id and its text have their matches once; an empty table on either side gives none.
    """
    items = benchmark.select("item_id", F.col("text").alias("passage")).filter(F.octet_length("passage") > 0).distinct()
    items = stage(items.withColumn("item", F.xxhash64("item_id", "passage")), "benchmark-items")
    runs = stage(_shared_runs(items.select("item", "passage"), seed), "benchmark-runs")
    documents = docs.select("doc_id", text_key(), "text").withColumn("document", F.xxhash64("doc_id", "text_key"))
    # Tiles of a seed's length, the shortest, have the fewest runs for the words they cover.
    enough = F.sum("times") * F.first("length") >= covered * F.first("words")
    pairs = _known_runs(documents, runs).distinct().join(runs, ["length", "hash"]).groupBy("document", "item").agg(
        enough.alias("enough")).filter("enough").drop("enough")
    met = stage(pairs, "leak-candidates").join(items, "item")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, counts, sizes, last = [], [], [], (None, None)
            for row, (text, passage) in enumerate(zip(batch.column("text").to_pylist(), batch.column("passage").to_pylist())):
                if text != last[0]:
                    last = text, word_hashes(text)
                item = word_hashes(passage)
                count = tile(last[1], item, min(seed, len(item)))
                if count >= covered * len(item):
                    rows.append(row)
                    counts.append(count)
                    sizes.append(len(item))
            taken = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(taken) for c in ("doc_id", "text_key", "item_id")] + [pa.array(x, pa.int64()) for x in (counts, sizes)],
                ["doc_id", "text_key", "item_id", "matched_words", "item_words"])

    types = {c: t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))}
    together = documents.join(met, "document").select("doc_id", "text_key", "text", "item_id", "passage")
    found = together.mapInArrow(
        run, f"doc_id {types['doc_id']}, text_key long, item_id {types['item_id']}, matched_words long, item_words long")
    return found.distinct().withColumn("coverage", F.col("matched_words") / F.col("item_words"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without the documents that contain a benchmark text, columns unchanged.

    Documents without words stay, repeated rows go or stay together, and without a benchmark all stay.
    """
    leaks = find_leaks(docs, benchmark, **settings).select("doc_id", "text_key").distinct()
    return whole_rows(docs).alias("d").join(leaks.alias("l"), same_document("d", "l"), "left_anti").select("row.*")
