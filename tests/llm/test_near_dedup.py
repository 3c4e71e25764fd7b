import itertools
import random

import numpy as np
import pytest
from rows import WORDS, documents, odd_rows, stored

from nightrange.llm import jobs, near_dedup
from nightrange.llm.graph import components


def shingles(text, width):
    words = [w.encode().lower() for w in WORDS.findall(text or "")]
    return frozenset(zip(*(words[i:] for i in range(min(width, len(words)))))) if words else frozenset()


def groups(docs, width):
    """component_id of each (doc_id, text) by comparing all pairs."""
    sets = [shingles(t, width) for _, t in docs]
    parent = list(range(len(docs)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(range(len(docs)), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small and 100 * small >= 80 * large:
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (small + large - both):
                parent[find(b)] = find(a)
    ids = {}
    for i, (doc_id, _) in enumerate(docs):
        ids.setdefault(find(i), []).append(doc_id)
    return {(d, t): (len(sets[i]), min((x for x in ids[find(i)] if x is not None), default=None)) for i, (d, t) in enumerate(docs)}


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_groups_match_all_pairs(spark, folder, request):
    folder = request.getfixturevalue(folder)
    docs = [(d["doc_id"], d["text"]) for d in stored(spark, folder, "documents")]
    expected = {k[0]: v for k, v in groups(docs, 2).items()}
    rows = jobs.near_duplicates(spark, folder).collect()
    assert len(rows) == len(docs)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


@pytest.mark.parametrize("listed", [0, 20])
def test_large_group_of_near_copies(spark, listed):
    """Copies that are often too different from each other are still joined through those between them."""
    random.seed(3)
    base = [f"w{i}" for i in range(120)]
    docs = []
    for i in range(400):
        words = base[:]
        for at in random.sample(range(120), random.choice((2, 5, 8, 11))):
            words[at] = f"x{i}-{at}"
        docs.append((1000 - i, " ".join(words)))
    expected = {k[0]: v for k, v in groups(docs, 2).items()}
    rows = near_dedup.link_documents(documents(spark, docs), width=2, listed=listed).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected


def test_odd_rows(spark):
    docs = odd_rows()
    expected = groups(docs, 5)
    rows = near_dedup.link_documents(documents(spark, docs)).collect()
    got = {}
    for r in rows:
        got.setdefault(r["doc_id"], set()).add((r["n_shingles"], r["component_id"]))
    wanted = {}
    for (d, _), v in expected.items():
        wanted.setdefault(d, set()).add(v if v[0] else (0, d))
    assert got == wanted and len(rows) == len(docs)
    kept = near_dedup.drop_near_duplicates(documents(spark, docs))
    assert kept.columns == documents(spark, docs).columns
    assert sorted((r["doc_id"] or 0, len(r["text"] or "")) for r in kept.collect())[-1][0] == 11
    assert kept.filter("doc_id = 6").count() == 1 and kept.filter("doc_id in (7, 8, 12)").count() == 0
    assert near_dedup.link_documents(documents(spark, docs).limit(0)).count() == 0


def test_one_text_stays_without_unique_ids(spark):
    def copies(name):
        """Three near copies of a text."""
        return [" ".join(f"{name}{i}" for i in range(200 + extra)) for extra in range(3)]

    rows = [(None, t) for t in copies("unnamed")] + [(5, t) for t in copies("shared")] + [(None, copies("mixed")[0]), (9, copies("mixed")[1])]
    kept = near_dedup.drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((r["text"].split("0")[0], r["doc_id"]) for r in kept) == [("mixed", 9), ("shared", 5), ("unnamed", None)]


def test_signature_agreement_estimates_similarity():
    random.seed(1)
    a = np.array(random.sample(range(2**60), 1000), np.uint64)
    b = np.concatenate([a[:800], np.array(random.sample(range(2**60), 200), np.uint64)])
    keys = near_dedup.band_keys([np.sort(a), np.sort(b)], 2000, 1)
    assert abs((keys[0] == keys[1]).mean() - 800 / 1200) < 0.05


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40)], "u long, v long")
    assert {r["node"]: r["component"] for r in components(edges).collect()} == {i: 0 for i in range(1, 21)} | {50: 40}
