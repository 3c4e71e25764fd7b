"""Exact search for the vectors with the largest inner products, by the threshold algorithm.

In each block of vectors every dimension has a list sorted by value. The lists are read
from the end that favours the query, some rows deeper each time; vectors met are scored in
full. The values at the depth reached bound the score of every vector not yet met, and a
query stops when that bound is below its k-th best score.

The longest vectors are searched first. The k-th score found there holds for all blocks: a
query leaves a block at once if nothing in it can reach that score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightrange.sources.tables import stage


def threshold_search(queries: np.ndarray, vectors: np.ndarray, k: int, first_depth: int = 32,
                     least: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, places and scores of vectors that include its ``k`` best with all ties at the k-th score.

    Queries are handled together: a vector that one of them meets is scored for all. Scores
    below a query's ``least`` are of no interest, and may be missing.
    """
    count, width = vectors.shape
    least = np.full(len(queries), -np.inf) if least is None else least
    if not width or k >= count:
        scores = queries @ vectors.T
        return [(np.arange(count), s) for s in scores]
    order = np.argsort(vectors, axis=0, kind="stable")
    lowest, highest = np.take_along_axis(vectors, order, axis=0), None
    highest = lowest[::-1]
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    open_, met = np.arange(len(queries)), np.zeros(count, bool)
    places: list[np.ndarray] = []
    scores = np.empty((len(queries), 0), vectors.dtype)
    found: list = [(np.empty(0, int), np.empty(0, vectors.dtype))] * len(queries)
    hopeless = up @ highest[0] + down @ lowest[0] < least
    open_, scores = open_[~hopeless], scores[~hopeless]
    depth, at = min(first_depth, count), 0
    while len(open_):
        rows = np.unique(np.concatenate([order[at:depth], order[count - depth:count - at]]))
        rows = rows[~met[rows]]
        met[rows] = True
        places.append(rows)
        scores = np.concatenate([scores, queries[open_] @ vectors[rows].T], axis=1)
        if met.all():
            stop = np.ones(len(open_), bool)
        else:
            bound = up[open_] @ highest[depth - 1] + down[open_] @ lowest[depth - 1]
            stop = least[open_] > bound
            if scores.shape[1] >= k:
                stop |= np.partition(scores, -k, axis=1)[:, -k] > bound
        seen = np.concatenate(places)
        for i in np.flatnonzero(stop):
            found[open_[i]] = (seen, scores[i])
        open_, scores = open_[~stop], scores[~stop]
        at, depth = depth, min(2 * depth, count)
    return found


def search(vectors: DataFrame, is_query: Column, k: int = 20, block: int = 16384, query_block: int = 2048, longest: int = 2048) -> DataFrame:
    """The ``k`` largest inner products of each query with all other rows of ``vectors`` (vec_id, vector of longs).

    Columns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. A
    vector is compared with those of its own length. Null vectors or ids take no part, nor
    do vectors with null components. Rows that repeat a vec_id are candidates of their own,
    but not for a query of that id. A query without other rows has no result. Every block of
    queries meets every block of vectors in a task of its own; a task holds two blocks.
    """
    valid = vectors.filter("vec_id is not null and vector is not null and not exists(vector, x -> x is null)").withColumn(
        "width", F.size("vector"))
    queries = valid.filter(is_query).distinct().withColumn("least", F.lit(None).cast("double"))
    n_blocks, n_query_blocks = valid.count() // block + 1, queries.count() // query_block + 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            q, v = np.array(asked["vector"].tolist()), np.array(held["vector"].tolist())
            # Doubles multiply faster and are exact while no sum can pass 2^53.
            largest = float(max(abs(q).max(initial=0), 1)) * float(max(abs(v).max(initial=0), 1)) * q.shape[1]
            kind = np.float64 if largest < 2**53 else np.int64
            ids = held["vec_id"].to_numpy()
            # One more than k, and repeated rows besides: the query itself may be among the best.
            extra = int(held["vec_id"].value_counts().iloc[0])
            least = asked["least"].fillna(-np.inf).to_numpy(float)
            for query, (places, scores) in zip(asked["vec_id"], threshold_search(q.astype(kind), v.astype(kind), k + extra, least=least)):
                others = ids[places] != query
                names, values = ids[places][others], scores[others]
                if len(values) > k:
                    high = values >= np.partition(values, -k)[-k]
                    names, values = names[high], values[high]
                best = np.lexsort((names, -values))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": names[best], "score": values[best].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})

    def best_in_blocks(asked: DataFrame, held: DataFrame, blocks: int) -> DataFrame:
        keys = ["width", "query_block", "block"]
        pairs = dealt(asked, "query_block", n_query_blocks, "block", blocks).groupBy(*keys).cogroup(
            dealt(held, "block", blocks, "query_block", n_query_blocks).groupBy(*keys))
        return pairs.applyInPandas(run, "query_id long, vec_id long, score long")

    if n_blocks > 1:
        length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        first = stage(valid.orderBy(length.desc(), "vec_id").limit(longest), "longest-vectors")
        known = best_in_blocks(queries, first, 1).groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") == k, F.min("score")).cast("double").alias("least"))
        queries = stage(queries.drop("least").join(known, "vec_id", "left"), "queries")
    best = best_in_blocks(queries, valid, n_blocks)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
