"""Scanning texts for leaked credentials, with the parts of one credential linked.

Some spans speak for themselves: assignments to a name like ``password``, access
identifiers and long hexadecimal runs. Others are weak candidates: user names, service
endpoints and unlabelled random strings occur in harmless text too. They are reported only
where the parts that complete a credential lie within the same stretch of text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrange.llm.common import full_text
from nightrange.sources.tables import stage

# kind: pattern, fewest characters, group whose length counts, part of a credential.
STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, "secret"),
    "access": (r"AKIA[A-Z0-9]+", 16, 0, "identifier"),
    "hex": (r"[0-9a-f]{32,}", 32, 0, "secret"),
}
WEAK = {
    "user": (r"""(?i:user_?name|user_?id|login|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 3, 1, "identifier"),
    "endpoint": (r"""(?:https?|ftps?|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D"'<>]+""", 8, 0, "endpoint"),
    "blob": (r"[A-Za-z0-9+/]{40,}={0,2}", 40, 0, "secret"),
}
KINDS = STRONG | WEAK


def _found(kind: str) -> Column:
    """Matches of a kind with the length of the text before each one: array of (kind, gap, length, long_enough)."""
    pattern, fewest, group, _ = KINDS[kind]
    text, regex = full_text(), F.lit(pattern)
    counted = F.regexp_extract_all(text, regex, F.lit(group))
    matches = F.arrays_zip(
        F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match"), counted.alias("counted"))
    hits = F.transform(matches, lambda m: F.struct(
        F.lit(kind).alias("kind"), F.char_length(m["gap"]).alias("gap"), F.char_length(m["match"]).alias("length"),
        (F.char_length(m["counted"]) >= fewest).alias("long_enough")))
    return F.when(F.rlike(text, regex), hits)


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``spans``, an array of (start, kind_no, end, kind) in that order.

    Positions are code points, ends exclusive. Strong kinds (assign, access, hex) are always
    reported. A user name needs a secret within ``scope`` characters, a random string an
    identifier or endpoint, and an endpoint both an identifier and a secret. Weak spans that
    overlap a strong one are left out. Null and empty texts, and an empty table, have no
    spans; repeated rows give repeated results.
    """
    found = stage(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.filter(F.array(*[_found(k) for k in KINDS]), lambda hits: hits.isNotNull()).alias("found")), "secret-parts")
    in_text = Window.partitionBy("row", "kind").orderBy("no").rowsBetween(Window.unboundedPreceding, 0)
    parts = (
        found.select("row", F.explode("found").alias("hits"))
        .select("row", F.posexplode("hits").alias("no", "hit")).select("row", "no", "hit.*")
        .withColumn("end", F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(in_text))
        .filter(F.col("long_enough"))
        .select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )
    part_of = F.create_map(*[F.lit(x) for k, v in KINDS.items() for x in (k, v[3])])
    number = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    parts = parts.withColumns({"part": part_of[F.col("kind")], "kind_no": number[F.col("kind")],
                               "strong": F.col("kind").isin(*STRONG)})
    # The interval join: parts lie sorted in their text, and each meets the nearest others before and after it.
    order = Window.partitionBy("row").orderBy("start", "kind_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)

    def near(part: str) -> Column:
        is_part = F.col("part") == part
        return F.coalesce(F.col("start") - F.max(F.when(is_part, F.col("end"))).over(before) <= scope, F.lit(False)) | F.coalesce(
            F.min(F.when(is_part, F.col("start"))).over(after) - F.col("end") <= scope, F.lit(False))

    overlaps = F.coalesce(F.max(F.when(F.col("strong"), F.col("end"))).over(before) > F.col("start"), F.lit(False)) | F.coalesce(
        F.min(F.when(F.col("strong"), F.col("start"))).over(after) < F.col("end"), F.lit(False))
    linked = (
        F.when(F.col("kind") == "user", near("secret"))
        .when(F.col("kind") == "endpoint", near("identifier") & near("secret"))
        .otherwise(near("identifier") | near("endpoint"))
    )
    reported = (
        parts.withColumn("report", F.col("strong") | (linked & ~overlaps)).filter("report")
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind_no", "end", "kind"))).alias("spans"))
    )
    return found.select("row", "doc_id").join(reported, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(reported.schema["spans"].dataType)).alias("spans"))
