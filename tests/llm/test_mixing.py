from collections import defaultdict

import pytest
from rows import WORDS, documents, odd_rows, stored

from nightrange.llm import jobs, mixing


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share the total by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, open_, rest = {}, set(names), sum(sizes.values())
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if rest * weight[s] / total > most * sizes[s]}
        if not full:
            return out | {s: rest * weight[s] / total for s in open_}
        for s in full:
            out[s] = most * sizes[s]
        open_ -= full
        rest = sum(sizes.values()) - sum(out.values())
    return out


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_mix_meets_targets(spark, folder, request):
    folder = request.getfixturevalue(folder)
    source, size = {}, {}
    for d in stored(spark, folder, "documents"):
        source[d["doc_id"]], size[d["doc_id"]] = d["source"], len(WORDS.findall(d["text"] or ""))
    sizes = defaultdict(int)
    for i, s in source.items():
        sizes[s] += size[i]
    expected, taken, largest = targets(sizes), defaultdict(int), defaultdict(int)
    rows = jobs.mix_sources(spark, folder).collect()
    assert len(rows) == len(source)
    for r in rows:
        s = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], sizes[s])
        assert r["target"] == pytest.approx(expected[s])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[s] += r["taken"]
        largest[s] = max(largest[s], r["size"])
    for s in sizes:  # systematic sampling in order of size is off by at most one largest document
        assert abs(taken[s] - expected[s]) <= largest[s] + 1
    assert sorted(rows) == sorted(jobs.mix_sources(spark, folder).collect())


def test_mixed_corpus_repeats_rows(spark):
    docs = documents(spark, [(i, "w " * 10, "big") for i in range(100)] + [(200 + i, "w " * 10, None) for i in range(10)])
    mixed = mixing.mix_sources(docs, weights=(1, 1))
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts[None] == 30 and abs(counts["big"] - 80) <= 1


def test_odd_and_empty_tables(spark):
    docs = documents(spark, odd_rows())
    assert mixing.plan_mix(docs).count() == len(odd_rows())
    assert mixing.mix_sources(docs).count() > 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
