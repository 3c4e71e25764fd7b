"""Phrases whose words stand together more often than apart, from fingerprints of all runs of words.

Runs are counted by their Rabin-Karp fingerprints: prefix sums of a polynomial over the words'
hashes give the fingerprint of any run in one step. Each row that Spark shuffles has a
fingerprint, a count and a pointer to one occurrence; only frequent phrases are then read from
the text. A second polynomial tells when different phrases share a fingerprint, and those are
counted again by their words.

A frequent phrase has only frequent parts, so longer runs are counted after shorter ones, and
only where a bitmap of fixed size says that their parts may be frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrange.llm.common import full_text, worker_store
from nightrange.sources.tables import stage

LONGEST = 4
#: Marks that end a piece of text; words are runs of anything else but spaces and tabs.
MARKS = b".,;:!?\n\x0b\x0c\r"
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + MARKS + b"\t", bytes(range(97, 123)) + b"." * len(MARKS) + b" ")
_BASE, _CHECK_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def words_of(text: bytes) -> list[bytes]:
    """The words of a text with A-Z in lower case, and a full stop wherever a piece ends."""
    return text.translate(_PLAIN).replace(b".", b" . ").split()


class _Hashes(dict):
    """A hash for each word; 0 for the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = (xxhash.xxh3_64_intdigest(word) | 1) if word != b"." else 0
        return found


class _Polynomial:
    """Fingerprints of all runs in a list of word hashes, by prefix sums modulo 2^64."""

    def __init__(self, base: int, hashes: np.ndarray):
        def powers(of: int) -> np.ndarray:
            factors = np.full(len(hashes) + 1, of, np.uint64)
            factors[0] = 1
            return np.cumprod(factors)

        self.down = powers(pow(base, -1, 1 << 64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(base)[:-1])])

    def runs(self, at: np.ndarray, size: int) -> np.ndarray:
        return (self.sums[at + size] - self.sums[at]) * self.down[at]


class _Block:
    """Some documents as one list of word hashes."""

    def __init__(self, texts: list[bytes], languages: list[str], bits: int):
        known = worker_store("word-hashes").setdefault("all", _Hashes())
        if len(known) > 500_000:
            known.clear()
        lists = []
        for text in texts:
            words = words_of(text + b".")
            lists.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        self.texts = texts
        self.lengths = np.array([len(x) for x in lists])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.hashes = np.concatenate(lists)
        self.document = np.repeat(np.arange(len(texts)), self.lengths)
        self.seeds = np.array([xxhash.xxh3_64_intdigest(x) for x in languages], np.uint64)
        self.ends = np.concatenate([[0], np.cumsum(self.hashes == 0)])
        self.main, self.second = (_Polynomial(b, self.hashes) for b in (_BASE, _CHECK_BASE))
        self.mask = np.uint64((1 << 64) - (1 << (64 - bits)))

    def fingerprints(self, at: np.ndarray, size: int) -> np.ndarray:
        return (self.main.runs(at, size) ^ (self.seeds[self.document[at]] * np.uint64(2 * size + 1))) & self.mask

    def places(self, size: int) -> np.ndarray:
        """Where runs of ``size`` words within one piece start."""
        return np.flatnonzero(self.ends[size:] == self.ends[:-size])

    def counts(self, at: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        """Fingerprint, count, second hash and one place of each distinct run among those that start ``at``."""
        prints, checks = self.fingerprints(at, size), self.second.runs(at, size) >> np.uint64(32)
        order = np.argsort(prints)
        prints, checks = prints[order], checks[order]
        new = np.ones(len(at), bool)
        new[1:] = (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])
        first = np.flatnonzero(new)
        return prints[first], np.diff(np.append(first, len(at))), checks[first], at[order[first]]


def _member(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which fingerprints may be among those of the bitmap."""
    bit = prints >> np.uint64(64 - (len(bitmap) * 64).bit_length() + 1)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bitmap(found: DataFrame, bits: int = 27) -> np.ndarray:
    """A bit for the leading ``bits`` bits of every fingerprint in ``found``: 16 MB, however many there are."""
    bit = F.shiftrightunsigned("fingerprint", 64 - bits)
    words = found.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - bits}) & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def _blocks(batches: Iterator[pa.RecordBatch], bits: int, size: int = 4 << 20) -> Iterator[tuple[_Block, np.ndarray, list[str]]]:
    """Blocks of about ``size`` bytes of text, with the documents' keys and languages."""
    texts, keys, languages, held = [], [], [], 0
    for batch in batches:
        for key, language, text in zip(*(batch.column(c).to_pylist() for c in ("document", "lang", "text"))):
            texts.append(text.encode())
            keys.append(key)
            languages.append(language)
            held += len(texts[-1])
            if held >= size:
                yield _Block(texts, languages, bits), np.array(keys), languages
                texts, keys, languages, held = [], [], [], 0
    if texts:
        yield _Block(texts, languages, bits), np.array(keys), languages


def _read(text: bytes, places: list[tuple[int, int]]) -> list[str]:
    """The phrases of a text at places (number of the first word, number of words)."""
    words = words_of(text + b".")
    return [b" ".join(words[at:at + size]).decode() for at, size in places]


def _count_runs(docs: DataFrame, sizes: tuple[int, ...], bits: int, parts: int = 0, bitmap: np.ndarray | None = None) -> DataFrame:
    """Counts of the runs of ``sizes`` words whose runs of ``parts`` words all are in the bitmap.

    fingerprint, count, low and high (smallest and largest second hash) and a pointer:
    document, place and size.
    """
    seen = docs.sparkSession.sparkContext.broadcast(bitmap) if parts else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, keys, _ in _blocks(batches, bits):
            if parts:
                known = block.places(parts)
                rare = np.ones(len(block.hashes) + 1, np.int64)
                rare[known[_member(seen.value, block.fingerprints(known, parts))]] = 0
                rare = np.concatenate([[0], np.cumsum(rare)])
            for size in sizes:
                at = block.places(size)
                if parts:
                    at = at[rare[at + size - parts + 1] == rare[at]]
                prints, counts, checks, where = block.counts(at, size)
                document = block.document[where]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints.view(np.int64)), pa.array(counts), pa.array(checks.view(np.int64)), pa.array(keys[document]),
                     pa.array((where - block.starts[document]) * 8 + size)],
                    ["fingerprint", "count", "check", "document", "place"])

    rows = docs.mapInArrow(run, "fingerprint long, count long, check long, document long, place long")
    # Tasks have combined what they can: shuffle the rows as they are.
    return rows.repartition("fingerprint").groupBy("fingerprint").agg(
        F.sum("count").alias("count"), F.min("check").alias("low"), F.max("check").alias("high"),
        F.first("document").alias("document"), F.first("place").alias("place"),
    ).withColumn("size", (F.col("place") % 8).cast("int")).withColumn("place", F.floor(F.col("place") / 8))


def _materialise(docs: DataFrame, found: DataFrame) -> DataFrame:
    """lang, phrase, size and count of the found runs, read from the documents they point to."""
    wanted = found.groupBy("document").agg(F.collect_list(F.struct("place", "size", "count")).alias("runs"))
    pointed = docs.join(wanted, "document").dropDuplicates(["document"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text, runs in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "runs"))):
                phrases = _read(text.encode(), [(r["place"], r["size"]) for r in runs])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(runs)), pa.array(phrases), pa.array([r["size"] for r in runs], pa.int32()),
                     pa.array([r["count"] for r in runs], pa.int64())],
                    ["lang", "phrase", "size", "count"])

    return pointed.select("lang", "text", "runs").mapInArrow(run, "lang string, phrase string, size int, count long")


def _count_by_words(docs: DataFrame, shared: DataFrame, bits: int) -> DataFrame:
    """lang, phrase, size and count of all phrases that have one of the ``shared`` fingerprints."""
    seen = docs.sparkSession.sparkContext.broadcast(_bitmap(shared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, languages in _blocks(batches, bits):
            for size in range(1, LONGEST + 1):
                at = block.places(size)
                at = at[_member(seen.value, block.fingerprints(at, size))]
                _, counts, _, where = block.counts(at, size)
                order = np.argsort(where)
                where, counts = where[order], counts[order]
                held = np.searchsorted(block.document[where], np.arange(len(languages) + 1))
                for i, (a, b) in enumerate(zip(held, held[1:])):
                    if a < b:
                        phrases = _read(block.texts[i], [(int(p - block.starts[i]), size) for p in where[a:b]])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([languages[i]] * len(phrases)), pa.array(phrases), pa.array(np.full(b - a, size, np.int32)), pa.array(counts[a:b])],
                            ["lang", "phrase", "size", "count"])

    rows = docs.mapInArrow(run, "lang string, phrase string, size int, count long")
    return rows.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, least: int = 30, bits: int = 64) -> DataFrame:
    """lang, phrase, size (words) and count of all runs of 1 to 4 words met at least ``least`` times in a language.

    Runs lie within a piece of text between punctuation marks or line breaks, and may overlap.
    A null language is ``und``; null texts have no words; repeated rows count each time. An
    empty table gives an empty result. Fingerprints have ``bits`` bits.
    """
    docs = docs.select(F.xxhash64("doc_id", "lang", "text").alias("document"), F.coalesce("lang", F.lit("und")).alias("lang"),
                       full_text().alias("text"))
    found, parts, bitmap = [], 0, None
    for sizes in ((1,), (2,), tuple(range(3, LONGEST + 1))):
        runs = _count_runs(docs, sizes, bits, parts, bitmap)
        found.append(stage(runs.filter(F.col("count") >= least), "frequent-runs"))
        parts, bitmap = sizes[0], _bitmap(found[-1]) if sizes[0] < 3 else None
    found = found[0].unionByName(found[1]).unionByName(found[2])
    phrases = _materialise(docs, found.filter("low = high"))
    shared = found.filter("low <> high")
    if not shared.isEmpty():
        again = _count_by_words(docs, shared, bits).join(phrases.select("lang", "phrase"), ["lang", "phrase"], "left_anti")
        phrases = phrases.unionByName(again.filter(F.col("count") >= least))
    return stage(phrases, "frequent-phrases")


def _wide(column: str) -> Column:
    """A count as a decimal, so that products stay exact."""
    return F.col(column).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, within: int = 80) -> DataFrame:
    """Each language's ``top`` phrases of 2 to 4 words by how seldom their parts stand without each other.

    lang, rank, phrase, a (its count), l and r (counts of its two parts), n (words of the
    language) and score, 2000000 * a / (l + r) rounded down, for the cut between two words
    that scores lowest, the first of several. A phrase is left out if a longer one that holds
    it is met at least ``within`` percent as often.
    """
    phrases = frequent_phrases(docs, least)
    several = phrases.filter("size > 1").withColumn("words", F.split("phrase", " "))

    def part(start: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    cuts = several.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    counts = phrases.select("lang", "phrase", "count")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.withColumnsRenamed({"phrase": side, "count": name}), ["lang", side])
    cuts = cuts.withColumn("wide", 2000000 * _wide("a")).withColumn("score", F.expr("wide div (cast(l as decimal(19,0)) + r)"))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = several.filter("size > 2").withColumn("m", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)))
    longer = inner.select("lang", part(F.col("start"), F.col("m")).alias("phrase"), "count").groupBy("lang", "phrase").agg(
        F.max("count").alias("longer"))
    whole = lowest.join(longer, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * _wide("longer") < within * _wide("a")))

    lang = F.coalesce("lang", F.lit("und")).alias("lang")
    words = docs.groupBy(lang).agg(F.sum(F.regexp_count(full_text(), F.lit(WORD)).cast("long")).alias("n"))
    ranked = whole.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.expr(
        "row_number() over (partition by lang order by score desc, a desc, phrase)")).filter(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
