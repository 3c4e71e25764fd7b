"""Checklist operations: preferred entries, ancestors, keys, parents and sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrange.functions.keys import family_columns, family_matchable
from nightrange.operators.common import broadcast_if_small
from nightrange.schema import COND, SYSTEM_USER_ID


def taxon_ancestors(taxa: DataFrame) -> DataFrame:
    """(id, depth, ancestor_id): depth 0 is the preferred entry of the same meaning
    and list; depths 1 and 2 are its parent and grandparent, kept only when the
    parent entry exists and is preferred."""
    preferred = taxa.filter(F.col("preferred")).select(
        "taxon_list_id", "taxon_meaning_id", F.col("id").alias("pref_id"), "parent_id"
    )
    depth0 = taxa.select("id", "taxon_list_id", "taxon_meaning_id").join(
        preferred, ["taxon_list_id", "taxon_meaning_id"]
    ).select("id", F.col("pref_id").alias("a0"), F.col("parent_id").alias("p0"))
    parents = taxa.filter(F.col("preferred")).select(F.col("id").alias("pid"), F.col("parent_id").alias("pparent"))
    depth1 = depth0.join(parents, depth0.p0 == parents.pid).select("id", "a0", F.col("pid").alias("a1"), "pparent")
    grand = parents.select(F.col("pid").alias("gid"))
    depth2 = depth1.join(grand, depth1.pparent == grand.gid).select("id", F.col("gid").alias("a2"))
    return (
        depth0.select("id", F.lit(0).alias("depth"), F.col("a0").alias("ancestor_id"))
        .unionByName(depth1.select("id", F.lit(1).alias("depth"), F.col("a1").alias("ancestor_id")))
        .unionByName(depth2.select("id", F.lit(2).alias("depth"), F.col("a2").alias("ancestor_id")))
    )


def lineage(taxa: DataFrame) -> DataFrame:
    """One row per entry: ``taxon`` (preferred entry), ``parent``, ``grandparent``.

    Built from three lookups into the (small, broadcast) checklist.
    """
    preferred = taxa.filter(F.col("preferred"))
    pref = broadcast_if_small(preferred.select(
        "taxon_list_id", "taxon_meaning_id", F.col("id").alias("taxon"), F.col("parent_id").alias("_p")))
    base = taxa.select("id", "taxon_list_id", "taxon_meaning_id").join(pref, ["taxon_list_id", "taxon_meaning_id"])
    par = broadcast_if_small(preferred.select(F.col("id").alias("parent"), F.col("parent_id").alias("_gp")))
    base = base.join(par, base._p == par.parent, "left")
    grand = broadcast_if_small(preferred.select(F.col("id").alias("grandparent")))
    base = base.join(grand, base._gp == grand.grandparent, "left")
    return base.select("id", "taxon", "parent", "grandparent")


def fill_taxon_key(df: DataFrame, taxa: DataFrame) -> DataFrame:
    """Fill a NULL ``external_key`` from the checklist entry the row names."""
    keys = broadcast_if_small(taxa.select(F.col("id").alias("_tid"), F.col("external_key").alias("_tkey")))
    return (
        df.join(keys, df.taxa_taxon_list_id == keys._tid, "left")
        .withColumn("external_key", F.coalesce(F.col("external_key"), F.col("_tkey")))
        .drop("_tid", "_tkey")
    )


def with_taxon_key(df: DataFrame, taxa: DataFrame, out: str = "taxon_key") -> DataFrame:
    """Add ``out``: the stored key, else the key of the row's checklist entry."""
    keys = broadcast_if_small(taxa.select(F.col("id").alias("_tid"), F.col("external_key").alias("_tkey")))
    return (
        df.join(keys, df.taxa_taxon_list_id == keys._tid, "left")
        .withColumn(out, F.coalesce(F.col("external_key"), F.col("_tkey")))
        .drop("_tid", "_tkey")
    )


def _with_lineage(nights: DataFrame, taxa: DataFrame) -> DataFrame:
    # At most one lineage row per checklist entry, so the checklist's size bounds it.
    lin = broadcast_if_small(lineage(taxa).withColumnRenamed("id", "_lid"), bound_by=[taxa])
    return nights.join(lin, nights.taxa_taxon_list_id == lin._lid, "left").drop("_lid")


FAMILY_NAMES = ["_f_a", "_f_b"]


def family_rows(nights: DataFrame, taxa: DataFrame) -> DataFrame:
    """Nights with their family key (``_f_*``), ``taxon``, ``parent``, ``grandparent``."""
    base = _with_lineage(nights, taxa).withColumn("_matchable", family_matchable())
    return base.select("*", *family_columns("_f_"))


def child_contributions(rows: DataFrame) -> DataFrame:
    """Per (family, ancestor taxon): the passes of its child and grandchild rows.

    Each row goes to at most two ancestors and is summed map-side first.
    """
    return (
        rows.filter(F.col("_matchable"))
        .select(*[F.col(c).alias("_u" + c) for c in FAMILY_NAMES],
                F.explode(F.array_compact(F.array("parent", "grandparent"))).alias("_anc"), "passes")
        .groupBy(*["_u" + c for c in FAMILY_NAMES], "_anc")
        .agg(F.sum("passes").alias("_child_passes"))
    )


def add_contributions(rows: DataFrame, contrib: DataFrame) -> DataFrame:
    """``passes_summed`` = own passes + contributions addressed to the row's family and taxon."""
    cond = [rows[c] == contrib["_u" + c] for c in FAMILY_NAMES] + [rows["taxon"] == contrib["_anc"],
                                                                   rows["_matchable"]]
    joined = rows.join(contrib, cond, "left")
    out = joined.select(
        *[rows[c] for c in rows.columns],
        (F.col("passes") + F.coalesce(F.col("_child_passes"), F.lit(0))).cast("long").alias("passes_summed"),
    )
    return out.drop(*FAMILY_NAMES, "_matchable", "taxon", "parent", "grandparent")


def sum_taxon_passes(nights: DataFrame, taxa: DataFrame) -> DataFrame:
    """Add ``passes_summed``: own passes plus those of child and grandchild taxa
    in the same family (place, night, conditions, notes and import).

    Each row is sent to at most two ancestors, aggregated once (with map-side
    partial sums) and joined back once; no pairs of rows are formed.
    """
    rows = family_rows(nights, taxa)
    return add_contributions(rows, child_contributions(rows))


# Columns copied from an uploaded night onto the parent rows generated for it.
PARENT_COPY = ["entered_sref", "entered_sref_system", "easting", "northing", "sensitivity",
               "date_start", "day_of_year", *COND, "notes", "import_guid"]


def generate_parent_nights(nights: DataFrame, taxa: DataFrame) -> DataFrame:
    """Zero-count parent and grandparent rows for uploaded nights.

    A row is made for each uploaded night and each ancestor P unless a stored
    night of P's key already sits in the same family. Output rows are distinct.
    """
    keys = broadcast_if_small(taxa.select(F.col("id").alias("_pid"), F.col("external_key").alias("_pkey")))
    src = (
        _with_lineage(nights.filter(~F.col("autogenerated")), taxa)
        .select(*PARENT_COPY, family_matchable().alias("_matchable"), *family_columns("_f_"),
                F.explode(F.array_compact(F.array("parent", "grandparent"))).alias("_p"))
    )
    src = src.join(keys, src._p == keys._pid).drop("_pid")
    existing = (
        nights.filter(family_matchable() & F.col("external_key").isNotNull())
        .select(*family_columns("_e_"), F.col("external_key").alias("_ekey"))
        .distinct()
    )
    cond = [src[c] == existing["_e_" + c[3:]] for c in FAMILY_NAMES] + [src["_pkey"] == existing["_ekey"], src["_matchable"]]
    new = src.join(existing, cond, "left_anti")
    out = new.select(
        F.col("_p").cast("long").alias("taxa_taxon_list_id"),
        F.col("_pkey").alias("external_key"),
        *[F.col(c) for c in PARENT_COPY],
    ).distinct()
    cols = ["taxa_taxon_list_id", "external_key", "entered_sref", "entered_sref_system", "easting",
            "northing", "sensitivity", "date_start", "day_of_year", *COND, "notes", "import_guid"]
    return out.select(
        *cols,
        F.lit(0).cast("long").alias("passes"),
        F.lit(SYSTEM_USER_ID).cast("long").alias("created_by_id"),
        F.lit(True).alias("autogenerated"),
    )


def complete_generated(new: DataFrame, nights: DataFrame | None, created_on=None,
                       types: dict | None = None) -> DataFrame:
    """Generated parent rows in the stored nights layout, with ids, ready to append.

    Rows equal (NULLs equal) to a generated row already stored in ``nights``
    are left out, so appending twice adds nothing even for families that
    cannot match (those without a position or import). Pass ``nights=None``
    (with ``types``) when all generated rows are being rebuilt.
    """
    from nightrange.functions.keys import key_hash
    from nightrange.operators.common import null_safe_join
    from nightrange.sources.tables import night_columns

    stamp = F.current_timestamp().cast("timestamp_ntz") if created_on is None else F.lit(created_on).cast(
        "timestamp_ntz")
    cols = list(new.columns)
    if nights is None:
        fresh = new
    else:
        stored = nights.filter(F.col("autogenerated")).select(*cols)
        fresh = null_safe_join(new, stored, cols, "left_anti")
        types = dict(nights.dtypes)
    full = (
        fresh.withColumn("id", key_hash(cols))
        .withColumn("geom", F.lit(None).cast(types["geom"]))
        .withColumn("occurrence_id", F.lit(None).cast("long"))
        .withColumn("group_id", F.lit(None).cast("long"))
        .withColumn("created_on", stamp)
        .withColumn("updated_on", stamp)
        .withColumn("updated_by_id", F.lit(SYSTEM_USER_ID).cast("long"))
        .withColumn("location_name", F.lit(None).cast("string"))
        .withColumn("method_of_classification", F.lit(None).cast("string"))
        .withColumn("analysis_software_used", F.lit(None).cast("string"))
        .withColumn("site_name", F.lit(None).cast("string"))
    )
    return full.select(*[F.col(c).cast(types[c]).alias(c) for c in night_columns()])
