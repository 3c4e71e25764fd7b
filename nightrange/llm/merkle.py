"""A Merkle manifest of a dataset: one root digest that vouches for every document.

The leaves are digests of whole rows. Per source, in order of doc_id, every ``fan_out`` of them
are hashed into one node, and so on up to the source's subroot; the subroots are hashed alike
into the root. The nodes are stored with a link to their parent.

To check documents, a recursive query climbs these links from the bottom. At each step the
climber appends the siblings it passes and hashes its own digest among them, so that it ends
with the root if the document is unchanged. Leaves of one bottom node pass the same siblings
above it and climb in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrange.sources.tables import stage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree that joins the subroots of all sources.
TOP = -1


def row_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and the value, or ``-`` for null."""
    values = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _leaves(docs: DataFrame) -> DataFrame:
    """source, doc_id, digest, n (rows of the source), place among them, and nth among rows with the same doc_id."""
    rows = stage(docs.select("source", "doc_id", row_digest().alias("digest")), "row-digests")
    order = ["source", "doc_id", "digest"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stage(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                    .withColumn("row", F.monotonically_increasing_id()), "ordered-digests")
    part = F.shiftright("row", 33)
    counts = ordered.groupBy("source", part.alias("part")).agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("source").alias("of"), "part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                           F.sum("rows").over(Window.partitionBy("source")).alias("n"))
    placed = ordered.join(starts, F.col("source").eqNullSafe(F.col("of")) & (part == F.col("part"))).select(
        *order, "n", (F.col("before") + F.col("row") - F.col("first")).alias("place"))
    repeated = placed.groupBy(F.col("source").alias("s"), F.col("doc_id").alias("d")).agg(
        F.count("*").alias("copies"), F.min("place").alias("lowest")).filter("copies > 1").drop("copies")
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d"))
    return placed.join(repeated, same, "left").select(
        *order, "n", "place", F.coalesce(F.col("place") - F.col("lowest"), F.lit(0)).alias("nth"))


def _node(tree: Column, level: Column, place: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def _links(level: Column, sources: int, fan_out: int) -> list[Column]:
    """The id of a node (tree, place and n, the nodes of its tree on this level), its parent's and its slot there."""
    step = F.when(F.col("n") > 1, F.col("place")).when((F.col("tree") != TOP) & F.lit(sources > 1), F.col("tree"))
    above = F.col("n") > 1
    parent = _node(F.when(above, F.col("tree")).otherwise(TOP), F.when(above, level + 1).otherwise(1), F.floor(step / fan_out))
    return [_node(F.col("tree"), level, F.col("place")).alias("id"), F.when(step.isNotNull(), parent).alias("parent"),
            (step % fan_out).cast("int").alias("slot")]


def _build(nodes: DataFrame, fan_out: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """All levels above ``nodes`` (tree, place, digest, n), lowest first, and the last node of every tree."""
    levels, ends = [], [nodes.filter("n = 1").select("tree", "digest")]
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        run = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"])
        nodes = stage(
            nodes.filter("n > 1").groupBy("tree", F.floor(F.col("place") / fan_out).alias("place"))
            .agg(F.array_join(run, "").alias("members"), F.ceil(F.first("n") / fan_out).alias("n"))
            .withColumn("digest", F.sha2("members", 256)), "merkle-level")
        levels.append(nodes)
        ends.append(nodes.filter("n = 1").select("tree", "digest"))
        most = -(-most // fan_out)
    return levels, ends


def _union(tables: list[DataFrame]) -> DataFrame:
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    return rows


def write_manifest(docs: DataFrame, path: str, fan_out: int = 16) -> str | None:
    """Write the manifest of ``docs`` to ``path``, a new folder, and return the root digest (None without rows).

    Three tables: ``leaves`` (one row per document), ``nodes`` (id, parent, slot in the parent,
    and the digests of the members) and ``sources`` (subroot and number of rows; one task
    numbers the sources). Null sources and ids come first, and rows that repeat an id follow
    each other by digest. Columns other than the digested fields are not vouched for.
    """
    leaves = stage(_leaves(docs), "leaves")
    sources = leaves.groupBy("source").agg(F.first("n").alias("n")).withColumn(
        "tree", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_first())) - 1)
    sources = stage(sources, "sources")
    count = sources.count()
    trees = sources.select(F.col("source").alias("of"), "tree")
    leaves = leaves.join(trees, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    leaves.write.parquet(f"{path}/leaves")
    levels, ends = _build(docs.sparkSession.read.parquet(f"{path}/leaves").select("tree", "place", "digest", "n"), fan_out)
    subroots = stage(_union(ends), "subroots")
    top, (*_, last) = _build(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("place"), "digest", F.lit(count).alias("n")), fan_out)
    root = last.first()
    sources.join(subroots.withColumnRenamed("digest", "subroot"), "tree").write.parquet(f"{path}/sources")
    nodes = [level.select(*_links(F.lit(i + 1), count, fan_out), "members") for built in (levels, top) for i, level in enumerate(built)]
    empty = docs.sparkSession.createDataFrame(
        [], "id struct<tree:long,level:int,place:long>, parent struct<tree:long,level:int,place:long>, slot int, members string")
    _union([empty, *nodes]).write.parquet(f"{path}/nodes")
    return root and root["digest"]


#: Each round takes all climbers to their parents: ``starts`` and ``nodes`` share the form of node ids.
CLIMB = """
WITH RECURSIVE climb (id, parent, slot, folded, siblings) AS (
    SELECT id, parent, slot, folded, siblings FROM {starts}
    UNION ALL
    SELECT c.id, p.parent, p.slot,
           transform(c.folded, own -> sha2(concat(left(p.members, 64 * c.slot), own, substr(p.members, 64 * c.slot + 65)), 256)),
           concat(c.siblings, unhex(concat(left(p.members, 64 * c.slot), substr(p.members, 64 * c.slot + 65))))
    FROM climb c JOIN {nodes} p ON p.id = c.parent
)
SELECT id, folded, siblings FROM climb WHERE parent IS NULL
"""


def check_documents(docs: DataFrame, path: str, root: str | None, fan_out: int = 16) -> DataFrame:
    """Whether the rows of ``docs`` are those of the manifest at ``path`` that ``root`` vouches for.

    One row per leaf of the manifest: source, doc_id, leaf, subroot, proof_sha256 (digest of
    the siblings on the way to the root), folded_root (computed from the document as it is
    now and those siblings) and verified. A leaf whose document is missing has no folded_root.
    Documents that the manifest lacks are added, with only doc_id, source and verified, which
    is false. Rows with the same source and doc_id are compared in the order of their digests.
    """
    spark = docs.sparkSession
    leaves, sources = spark.read.parquet(f"{path}/leaves"), spark.read.parquet(f"{path}/sources")
    now = _leaves(docs).select(F.col("source").alias("s"), F.col("doc_id").alias("d"), F.col("nth").alias("m"), F.col("digest").alias("found"))
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("nth") == F.col("m"))
    both = stage(leaves.join(now, same, "full"), "compared-leaves")

    members = F.sort_array(F.collect_list(F.struct("place", "digest", "doc_id", "found")))
    runs = (
        both.filter("digest is not null").groupBy("tree", F.floor(F.col("place") / fan_out).alias("place"))
        .agg(F.first("n").alias("leaves"), members.alias("run"))
        .withColumn("members", F.array_join(F.transform("run", lambda x: x["digest"]), ""))
        .withColumn("n", F.ceil(F.col("leaves") / fan_out))
    )

    def others(i: Column, own: Column) -> Column:
        """The digests of the run with ``own`` at place i."""
        return F.concat(F.left("members", 64 * i), own, F.substring("members", 64 * i + 65, F.lit(64 * fan_out)))

    alone = F.col("leaves") == 1  # such a leaf is its source's subroot
    folded = F.when(alone, F.transform("run", lambda x: x["found"])).otherwise(
        F.transform("run", lambda x, i: F.sha2(others(i, x["found"]), 256)))
    starts = stage(runs.select(*_links(F.when(alone, 0).otherwise(1), sources.count(), fan_out), "tree", "run", "members",
                               folded.alias("folded")), "climb-starts")

    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")  # a climber has one row on each level
    try:
        climbed = stage(spark.sql(CLIMB, nodes=spark.read.parquet(f"{path}/nodes"),
                                  starts=starts.select("id", "parent", "slot", "folded", F.unhex(F.lit("")).alias("siblings"))), "climbed")
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", limit)

    rows = (
        starts.drop("folded").join(climbed, "id").join(sources.select("tree", "source", "subroot"), "tree")
        .select("source", "subroot", "members", "siblings", "folded", F.posexplode("run").alias("i", "leaf"))
    )
    proof = F.sha2(F.concat(others(F.col("i"), F.lit("")), F.lower(F.hex("siblings"))), 256)
    folded_root = F.get("folded", F.col("i"))
    known = rows.select("source", "leaf.doc_id", F.col("leaf.digest").alias("leaf"), "subroot", proof.alias("proof_sha256"),
                        folded_root.alias("folded_root"), F.coalesce(folded_root == F.lit(root), F.lit(False)).alias("verified"))
    unknown = both.filter("digest is null").select(F.col("s").alias("source"), F.col("d").alias("doc_id"), F.lit(False).alias("verified"))
    return known.unionByName(unknown, allowMissingColumns=True)
