"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` applies them to the
documents table; what a stage keeps is written as Parquet and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightrange.llm import decontamination, mixing, near_dedup, quality, token_store
from nightrange.llm.jobs import tokenizer_file
from nightrange.session import fresh_path
from nightrange.sources.tables import read_table, stage


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_quality(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark texts."""
    return decontamination.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share of the words."""
    return mixing.mix_sources(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids and return the store: doc_id, start, n_tokens and tokens."""
    path = fresh_path(spark, "tokens")
    token_store.write_tokens(docs, path, tokenizer_file())
    return token_store.read_tokens(spark, path)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("token ids", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the token store."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
