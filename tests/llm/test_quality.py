import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from rows import documents, odd_rows, stored

from nightrange.llm import jobs, quality


def test_held_out_accuracy(spark, medium_dir):
    labels = {r["doc_id"]: r["quality"] for r in stored(spark, medium_dir, "labels")}
    rows = jobs.score_quality(spark, medium_dir).collect()
    assert len(rows) == len(stored(spark, medium_dir, "documents"))
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1
               and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    held = [(labels[r["doc_id"]], r["predicted"]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([a == b for a, b in held]) >= 0.95


def test_held_out_labels_teach_nothing(spark, small_dir):
    docs, labels = spark.read.parquet(f"{small_dir}/documents.parquet"), spark.read.parquet(f"{small_dir}/labels.parquet")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels.filter("doc_id % 2 = 0")).collect()}
    turned = labels.selectExpr("doc_id", "if(doc_id % 2 = 0, quality, 1 - quality) quality").filter("doc_id % 2 = 0")
    assert scores == {r["doc_id"]: r["score"] for r in quality.score_quality(docs, turned).collect()}


def test_odd_rows_and_missing_labels(spark, medium_dir):
    docs = documents(spark, odd_rows())
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality.score_quality(docs, none).collect()} == {1.0}
    assert quality.keep_quality(docs, none).count() == len(odd_rows())
    labels = spark.createDataFrame([(6, 1), (7, 1), (10, 0), (9, 0), (1, None), (99, 0)], "doc_id long, quality int")
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(docs, labels).collect())
    kept = quality.keep_quality(docs, labels)
    assert kept.columns == docs.columns and kept.filter("doc_id = 10").count() == 0
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_length_alone_rejects_nothing(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    texts = {q: [r["text"] for r in docs.join(labels, "doc_id").filter((F.col("quality") == q) & F.col("text").isNotNull()).orderBy("doc_id").collect()]
             for q in (0, 1)}

    def joined(label, n_words):
        """Texts of one label in random order, then the same with their words in another order, until they hold ``n_words`` words."""
        rng = random.Random(n_words)
        parts, taken, n = rng.sample(texts[label], len(texts[label])), [], 0
        parts += [" ".join(rng.sample(p.split(), len(p.split()))) for p in parts]
        while n < n_words:
            taken.append(parts.pop(0))
            n += len(taken[-1].split())
        return "\n".join(taken)

    clean = [joined(1, n) for n in (20_000, 50_000, 100_000, 200_000)]
    # Made up for the test: junk, and one passage over and over, are no better for being long.
    poor = [joined(0, 20_000), " ".join(joined(1, 1000).split() * 20), " ".join(joined(1, 3000).split() * 20)]
    long = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(clean + poor)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs.select("doc_id", "text").unionByName(long), labels).filter("doc_id < 0").collect()}
    assert [scores[-1 - i] >= 0.7 for i in range(len(scores))] == [True] * len(clean) + [False] * len(poor)
