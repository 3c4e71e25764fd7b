"""The corpus operators over a folder of stored tables: each job takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrange.llm import decontamination, line_dedup, mixing, near_dedup, phrases, pieces, quality, secret_scan, token_store, top_k, warc
from nightrange.session import fresh_path
from nightrange.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 5, 2 and 1 takes from each document."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.0, max_repeat=3)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their two-word shingles."""
    links = near_dedup.link_documents(read_table(spark, data_dir, "documents"), width=2, percent=80)
    return links.select("doc_id", "n_shingles", "component_id", "kept")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold credentials: counts per strong kind, a digest of those spans, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def only(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[F.size(only(k)).cast("long").alias(f"n_{k}") for k in secret_scan.STRONG],
        F.sha2(F.encode(listed(only(*secret_scan.STRONG)), "UTF-8"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records that the archives hold."""
    path = fresh_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others, on components in 64ths."""
    rows = read_table(spark, data_dir, "embeddings")
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    vectors = rows.filter(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("long")).alias("vector"))
    return top_k.search(vectors, F.col("vec_id") % 20 == 0, k=20)


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and list what the store holds, with a checksum of each document's ids."""
    path = fresh_path(spark, "tokens")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=2)
    return token_store.checksums(token_store.read_tokens(spark, path))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of the documents that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = quality.score_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark texts, in one piece or rearranged."""
    leaks = decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.drop("text_key")


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after removing long lines that at least five documents share."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digest of every document's SentencePiece ids, and a digest of the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(read_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
