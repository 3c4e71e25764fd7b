"""Token ids in Parquet: one row per document, in the order of doc_id.

The ids are a list column, dictionary-encoded and compressed; row groups and pages are kept
small enough that their indexes let a reader fetch the ids of a few documents, or only the
metadata of all, without reading the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightrange.llm.common import text_key
from nightrange.llm.encoding import PieceEncoder


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, row_group_bytes: int = 64 << 20,
                 page_rows: int = 1000) -> None:
    """Encode every text of ``docs`` with the tokenizer file and write the ids to ``path``, which must be new.

    Each document ends with ``end_id``; null and empty texts have only that. Documents are
    written in ascending order of doc_id, null first, repeated ids by a hash of their text.
    An empty table writes an empty store.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(tokenizer)
        part, start, end = TaskContext.get().partitionId(), 0, np.uint32(end_id).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 128):
                block = batch.slice(at, 128)
                ids = [x + end for x in encoder.encode([t or "" for t in block.column("text").to_pylist()])]
                ends = np.cumsum([0] + [len(x) // 4 for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(start + ends[:-1]),
                     pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))],
                    ["doc_id", "part", "start_in_part", "n_tokens", "tokens"])
                start += int(ends[-1])

    order = ["doc_id", "text_key"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.select("doc_id", text_key(), "text").repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(run, f"doc_id {id_type}, part int, start_in_part long, n_tokens long, tokens array<int>")
        .write.option("compression", "zstd").option("parquet.enable.dictionary", True)
        .option("parquet.block.size", row_group_bytes).option("parquet.page.row.count.limit", page_rows)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The store as doc_id, start (ids of all documents before), n_tokens and tokens.

    Spark reads only the columns and pages that a query asks for.
    """
    store = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One row for each task that wrote: small at any size.
    return store.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")


def checksums(store: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32: the CRC-32 of a document's ids as little-endian 32-bit integers."""
    import zlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<i4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    id_type = store.schema["doc_id"].dataType.simpleString()
    return store.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
