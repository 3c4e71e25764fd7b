"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

A signature needs only two permutations. The first scatters the shingles over a ring of
2^32 places; the second, shifted by one place per coordinate, ranks them, and the smallest
rank is the coordinate. Documents that agree on a whole band are candidates. Links are
confirmed on the full shingle sets.

Groups of copies may hold thousands of documents, so pairs within a group are not listed.
Texts with equal shingle sets are one node. In each bucket the other nodes are compared
with one leader; buckets that still hold several components are compared further, until
each pair of nodes that shares a bucket is linked, connected through others or refuted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightrange.llm.common import same_document, text_key, whole_rows
from nightrange.llm.graph import components
from nightrange.sources.tables import stage

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words, A-Z in lower case.

    A text with fewer words is one run; one without words gives the empty set.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(width, len(words))
    runs = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        runs = (runs ^ hashes[i:i + len(runs)]) * _ODD
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def _rank(places: np.ndarray) -> np.ndarray:
    """The second permutation: a bijection of the 2^32 places, in place."""
    places ^= places >> np.uint32(16)
    places *= np.uint32(0x85EBCA6B)
    places ^= places >> np.uint32(13)
    places *= np.uint32(0xC2B2AE35)
    places ^= places >> np.uint32(16)
    return places


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One row of ``bands`` keys (int64) for each non-empty set, from ``bands * rows`` circulant coordinates."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    places = ((np.concatenate(sets) * _ODD) >> np.uint64(32)).astype(np.uint32)  # the first permutation
    keys = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band + 1, np.uint64)
        for row in range(rows):
            shifted = places + np.uint32(band * rows + row)
            key = (key ^ np.minimum.reduceat(_rank(shifted), starts)) * _ODD
            key ^= key >> np.uint64(31)
        keys[:, band] = key
    return keys.view(np.int64)


def _measure(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """doc_id, text_key, n_shingles, node (hash of the set, null if empty) and band keys of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):  # small blocks stay in the processor's cache
                part = batch.slice(at, 64)
                sets = [shingle_set(t, width) for t in part.column("text").to_pylist()]
                full = [s for s in sets if len(s)]
                keys = band_keys(full, bands, rows) if full else np.empty(0, np.int64)
                ends = np.cumsum([0] + [bands * bool(len(s)) for s in sets])
                nodes = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(nodes, mask=np.array([len(s) == 0 for s in sets])),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))],
                    ["doc_id", "text_key", "n_shingles", "node", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(), "text").mapInArrow(
        run, f"doc_id {id_type}, text_key long, n_shingles long, node long, bands array<long>")


def _verify(pairs: DataFrame, texts: DataFrame, width: int, percent: int, at_once: int = 200) -> DataFrame:
    """The pairs (node, leader) whose shingle sets are at least ``percent`` alike, as edges (u, v).

    A leader's members are dealt out in lots of about ``at_once``, each with a copy of the
    leader's text, so a popular leader keeps many tasks busy and a task holds one set.
    """
    pairs = stage(pairs, "candidate-pairs")
    lots = pairs.groupBy("leader").agg(F.ceil(F.count("*") / at_once).cast("int").alias("lots"))
    members = (
        pairs.join(lots, "leader").withColumn("lot", F.pmod(F.xxhash64("node"), F.col("lots")).cast("int"))
        .join(texts, "node").select("leader", "lot", "node", "text")
    )
    leaders = (
        lots.withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
        .join(texts.withColumnRenamed("node", "leader"), "leader")
        .select("leader", "lot", F.lit(None).cast("long").alias("node"), "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = np.empty(0, np.uint64)
        for batch in batches:
            links = []
            for leader, node, text in zip(*(batch.column(c).to_pylist() for c in ("leader", "node", "text"))):
                own = shingle_set(text, width)
                if node is None:
                    lead = own
                    continue
                shared = len(np.intersect1d(lead, own, assume_unique=True))
                if 100 * shared >= percent * (len(lead) + len(own) - shared):
                    links.append((leader, node))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["u", "v"])

    dealt = leaders.unionByName(members).repartition("leader", "lot")
    return stage(dealt.sortWithinPartitions("leader", "lot", F.col("node").asc_nulls_first())
                 .mapInArrow(run, "u long, v long"), "verified-links")


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with each one's component and the bucket's largest.

    Buckets of two nodes are left out: their only pair has been compared.
    """
    named = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = named.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("n").alias("n"), F.max_by("component", F.struct("n", "component")).alias("main"))
    return stage(named.join(mixed.filter("kinds > 1 and n > 2").select("key", "main", "n"), "key"), "mixed-buckets")


def _apart_in_small(mixed: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes in one bucket, but in different components, whose sizes allow a link."""
    outside = mixed.filter("component <> main").alias("o")
    return outside.join(mixed.alias("m"), "key").filter(
        (F.col("o.component") != F.col("m.component"))
        & ((F.col("m.component") == F.col("m.main")) | (F.col("o.node") < F.col("m.node")))
        & (100 * F.least("o.n_shingles", "m.n_shingles") >= percent * F.greatest("o.n_shingles", "m.n_shingles"))
    ).select(F.col("m.node").alias("node"), F.col("o.node").alias("leader"))


def _apart_in_large(mixed: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """As ``_apart_in_small``, found through rare shingles, so a large group yields few pairs.

    With the shingles of each node in one order, rarest first, two linked nodes meet at a
    shingle near the start of both, and enough shingles must follow it in each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, text in zip(batch.column("node").to_pylist(), batch.column("text").to_pylist()):
                shingles = shingle_set(text, width).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), node)), pa.array(shingles)], ["node", "shingle"])

    nodes = mixed.groupBy("node").agg(F.first("component").alias("component"), F.first("n_shingles").alias("size"),
                                      F.max(F.col("component") != F.col("main")).alias("outside"))
    held = stage(texts.join(nodes.select("node"), "node").select("node", "text").mapInArrow(run, "node long, shingle long"), "group-shingles")
    held = held.join(held.groupBy("shingle").agg(F.count("*").alias("holders")), "shingle")
    place = F.row_number().over(Window.partitionBy("node").orderBy("holders", "shingle")) - 1
    early = stage(
        held.withColumn("place", place).join(nodes, "node")
        .filter((F.col("holders") > 1) & (100 * F.col("place") <= (100 - percent) * F.col("size"))).drop("holders"), "rare-shingles")
    follow = F.least(F.col("o.size") - F.col("o.place"), F.col("m.size") - F.col("m.place"))
    return early.filter("outside").alias("o").join(early.alias("m"), "shingle").filter(
        (F.col("o.component") != F.col("m.component"))
        & (~F.col("m.outside") | (F.col("o.node") < F.col("m.node")))
        & ((100 + percent) * follow >= percent * (F.col("o.size") + F.col("m.size")))
    ).select(F.col("m.node").alias("node"), F.col("o.node").alias("leader"))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 32, rows: int = 5,
                   listed: int = 20) -> DataFrame:
    """Each document's group of near duplicates: doc_id, text_key, n_shingles, component_id and kept.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` percent. component_id is the smallest doc_id reachable through
    links, and the document with that id is kept; of several texts under it, the one with the
    smallest text_key. With the default bands a pair at 80
    percent is missed about three times in a million, closer pairs far less often. Pairs that
    two rounds with leaders leave open are listed in buckets of up to ``listed`` nodes, and
    found through rare shingles in larger ones.

    Null texts and texts without words have no shingles, are linked with nothing and are
    kept. Rows that repeat a text are linked. Rows without a doc_id take part in links, but
    one text of theirs is kept only where nothing in their group has an id. An empty table gives an empty result.
    """
    sets = stage(_measure(docs, width, bands, rows), "shingle-sets")
    in_band = sets.filter("n_shingles > 0").select("node", "n_shingles", F.explode("bands").alias("key"))
    shared = in_band.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low <> high")
    members = stage(in_band.join(shared.select("key"), "key").distinct(), "buckets")

    # One text for each node that has candidates.
    chosen = (
        sets.join(members.select("node").distinct(), "node")
        .groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("of")).select("node", "of.*")
    )
    texts = stage(
        docs.select("doc_id", text_key(), "text").alias("d").join(chosen.alias("c"), same_document("d", "c"))
        .select("node", "text").dropDuplicates(["node"]), "candidate-texts")

    # The node that shares most buckets lies in the middle of its group: compare the others with it first.
    sizes = members.groupBy("key").agg(F.count("*").alias("n"))
    central = members.join(sizes, "key").groupBy("node").agg(F.sum("n").alias("weight"))
    leaders = members.join(central, "node").groupBy("key").agg(F.max_by("node", F.struct("weight", "node")).alias("leader"))
    first = members.join(leaders, "key").filter("node <> leader").select("node", "leader").distinct()
    links = _verify(first, texts, width, percent)
    labels = components(links)

    # Then each node outside its bucket's largest component with some member of that one.
    mixed = _labelled(members, labels)
    pick = mixed.filter("component = main").groupBy("key").agg(F.min_by("node", F.xxhash64("node", "key")).alias("leader"))
    second = mixed.filter("component <> main").join(pick, "key").select("node", "leader").distinct()
    links = links.unionByName(_verify(second, texts, width, percent))
    labels = components(links)

    # What is still apart is compared across components.
    mixed = _labelled(members, labels)
    small, large = mixed.filter(F.col("n") <= listed), mixed.filter(F.col("n") > listed)
    third = _apart_in_small(small, percent).unionByName(_apart_in_large(large, texts, width, percent)).distinct()
    labels = components(links.unionByName(_verify(third, texts, width, percent)))

    grouped = stage(sets.drop("bands").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")), "groups")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")  # rows without an id come last
    smallest = grouped.filter("component is not null").groupBy("component").agg(F.min(place).alias("first"))
    alone = F.col("component").isNull()
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | place.eqNullSafe(F.col("first"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged.

    Of rows that repeat the kept doc_id and its text, one stays.
    """
    gone = link_documents(docs, **settings).filter("not kept").select("doc_id", "text_key").distinct()
    left = whole_rows(docs).alias("d").join(gone.alias("g"), same_document("d", "g"), "left_anti")
    return left.dropDuplicates(["doc_id", "text_key"]).select("row.*")
