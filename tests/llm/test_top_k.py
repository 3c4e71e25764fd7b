import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import stored

from nightrange.llm import jobs, top_k


def best(vectors, queries, k):
    """{query: [(vec_id, score)]} by scoring all pairs."""
    out = {}
    for q in queries:
        scored = [(int(np.dot(dict(vectors)[q], v)), i) for i, v in vectors if i != q and len(v) == len(dict(vectors)[q])]
        out[q] = [(i, s) for s, i in sorted(scored, key=lambda x: (-x[0], x[1]))[:k]]
    return {q: v for q, v in out.items() if v}


def gathered(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        assert r["rank"] == len(out.setdefault(r["query_id"], [])) + 1
        out[r["query_id"]].append((r["vec_id"], r["score"]))
    return out


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_all_pairs(spark, folder, request):
    folder = request.getfixturevalue(folder)
    vectors = [(e["vec_id"], np.floor(64 * np.array(e["embedding"], np.float64)).astype(int)) for e in stored(spark, folder, "embeddings")
               if e["embedding"] is not None and all(x is not None and np.isfinite(x) for x in e["embedding"])]
    expected = best(vectors, [i for i, _ in vectors if i % 20 == 0], 20)
    assert gathered(jobs.nearest_vectors(spark, folder).collect()) == expected


def test_ties_lengths_and_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.integers(-2, 3, 3)) for i in range(300)] + [(1000 + i, np.array([i])) for i in range(3)] + [(2000, np.array([], int))]
    rows = [(i, v.tolist()) for i, v in vectors] + [(None, [1, 2, 3]), (3000, None), (3001, [1, None, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_k.search(table, F.col("vec_id") % 10 == 0, k=7, block=40, query_block=9)
    assert gathered(found.collect()) == best(vectors, [i for i, _ in vectors if i % 10 == 0], 7)
    assert top_k.search(table.limit(0), F.lit(True)).count() == 0


def test_search_stops_early():
    """With one outstanding direction the bound falls below the best scores before all rows are met."""
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(0, 3, (5000, 4)), rng.integers(90, 100, (50, 4))]).astype(float)
    places, scores = top_k.threshold_search(np.ones((1, 4)), vectors, 10)[0]
    assert len(places) < 1000 and sorted(scores)[-10:] == sorted(vectors.sum(axis=1))[-10:]


def test_known_scores_skip_blocks():
    """A block that cannot reach a query's known score is left without scoring any vector."""
    rng = np.random.default_rng(3)
    vectors, queries = rng.integers(0, 9, (500, 4)).astype(float), np.array([[1.0, 1, 1, 1], [2, 2, 2, 2]])
    (places, _), (others, scores) = top_k.threshold_search(queries, vectors, 5, least=np.array([40.0, 20.0]))
    assert len(places) == 0 and sorted(scores)[-5:] == sorted((vectors @ queries[1]))[-5:] and len(others) <= 500
