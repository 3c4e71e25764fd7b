import random

import numpy as np
from rows import documents, odd_rows, stored

from nightrange.llm import decontamination, jobs
from nightrange.llm.decontamination import tile

ITEM = "the quick brown fox jumps over the lazy dog while seven wizards quietly judge my vow of silence near the old mill"


def leaks(spark, docs, items, **settings):
    bench = spark.createDataFrame(items, "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r["coverage"] for r in decontamination.find_leaks(documents(spark, docs), bench, **settings).collect()}


def test_whole_cut_up_and_partial_passages(spark):
    words = ITEM.split()
    half, rest = " ".join(words[:11]), " ".join(words[11:])
    docs = [
        (1, f"Before. {ITEM} After."), (2, f"{rest} and then something else {half}"), (3, f"only {half}"),
        (4, ITEM.upper().replace(" ", ",\n")), (5, " ".join(sorted(words))), (6, f"{half} {half} {half}"), (7, "ten word"), (8, "a Ten, words"),
    ]
    found = leaks(spark, docs, [(1, ITEM), (2, "ten words"), (3, None), (4, ""), (5, "...")])
    assert found == {(1, 1): 1.0, (2, 1): 1.0, (4, 1): 1.0, (8, 2): 1.0}


def plain_tiling(text, item, shortest):
    """Words of ``item`` in tiles, by comparing all places again for each tile."""
    free_text, free_item = [True] * len(text), [True] * len(item)
    while True:
        best = (0, 0, 0)
        for p in range(len(item)):
            for s in range(len(text)):
                n = 0
                while p + n < len(item) and s + n < len(text) and item[p + n] == text[s + n] and free_item[p + n] and free_text[s + n]:
                    n += 1
                best = max(best, (n, -s, -p))
        if best[0] < shortest:
            return free_item.count(False)
        n, s, p = best[0], -best[1], -best[2]
        free_item[p:p + n], free_text[s:s + n] = [False] * n, [False] * n


def test_leaks_equal_plain_tiling(spark):
    """Texts put together from stretches of the items, with words changed here and there."""
    random.seed(8)
    items = [(i, " ".join(f"{i}-{random.randrange(60)}" for _ in range(30))) for i in range(12)] + [(50, "1-1 1-2"), (51, "1-3")]
    docs = []
    for d in range(150):
        words = []
        for _ in range(random.randrange(1, 7)):
            source = random.choice(items[:12])[1].split()
            start = random.randrange(25)
            words += source[start:start + random.randrange(3, 31)]
        docs.append((d, " ".join(w if random.random() > 0.02 else "changed" for w in words)))
    expected = {}
    for d, text in docs:
        for i, item in items:
            t, w = text.split(), item.split()
            count = plain_tiling(t, w, min(5, len(w))) if set(t) & set(w) else 0
            if count >= 0.5 * len(w):
                expected[d, i] = count / len(w)
    assert expected and leaks(spark, docs, items, covered=0.5) == expected


def test_tiles_do_not_overlap():
    a = np.array([1, 2, 3, 4, 5], np.uint64)
    assert tile(a, np.concatenate([a, a]), 3) == 5
    assert tile(np.concatenate([a, a]), a, 3) == 5
    assert tile(np.concatenate([a, a]), np.concatenate([a[2:], a]), 3) == 8
    assert tile(np.ones(1000, np.uint64), np.ones(23, np.uint64), 5) == 23


def test_finds_every_embedded_item(spark, medium_dir):
    items = {b["item_id"]: b["text"] for b in stored(spark, medium_dir, "benchmark")}
    planted = {(d["doc_id"], i) for d in stored(spark, medium_dir, "documents") for i, t in items.items() if t in (d["text"] or "")}
    found = {(r["doc_id"], r["item_id"]) for r in jobs.benchmark_leaks(spark, medium_dir).collect()}
    assert planted and planted == found


def test_odd_and_empty_tables(spark):
    docs, bench = documents(spark, odd_rows()), spark.createDataFrame([(1, "word1 word2 word3 word4 word5 word6")], "item_id long, text string")
    kept = decontamination.drop_leaks(docs, bench)
    assert kept.columns == docs.columns
    assert kept.count() == sum("word1 word2" not in (t or "").lower() for _, t in odd_rows())
    assert decontamination.drop_leaks(docs, bench.limit(0)).count() == len(odd_rows())
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0
