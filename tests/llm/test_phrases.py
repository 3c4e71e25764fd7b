import random
import re
from collections import Counter, defaultdict

import pytest
from rows import documents, odd_rows, stored

from nightrange.llm import jobs, phrases


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def counted(docs):
    """Occurrences of every run of 1 to 4 words, by language."""
    counts = defaultdict(Counter)
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts


def collocations(docs, least=30, top=2000):
    """All rows by plain counting."""
    out = []
    for lang, counts in counted(docs).items():
        words = sum(c for p, c in counts.items() if " " not in p)
        candidates = {tuple(p.split(" ")): c for p, c in counts.items() if " " in p and c >= least}
        inside = Counter()
        for phrase, count in candidates.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    inside[phrase[i:i + size]] = max(inside[phrase[i:i + size]], count)
        scored = []
        for phrase, a in candidates.items():
            if 100 * inside[phrase] >= 80 * a:
                continue
            cuts = [(counts[" ".join(phrase[:k])], counts[" ".join(phrase[k:])]) for k in range(1, len(phrase))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words, -score))
    return sorted(out)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_plain_counting(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = jobs.mine_phrases(spark, folder).collect()
    expected = collocations([(d["lang"], d["text"]) for d in stored(spark, folder, "documents")])
    assert sorted(map(tuple, rows)) == expected and expected


def made_up(spark):
    random.seed(2)
    words = ["Red", "red", "deer", "é", "İ", "of", "the", "a", "b", "c"]
    texts = ["".join(random.choice(words) + random.choice([" ", " ", "  ", "\t", ". ", "\n", "\xa0"]) for _ in range(60)) for _ in range(80)]
    return documents(spark, [(i, t) for i, t in enumerate(texts)] + odd_rows()).selectExpr(
        "doc_id", "text", "if(doc_id % 3 = 0, null, if(doc_id % 3 = 1, 'und', lang)) as lang", "7 as count", "7 as phrase")


@pytest.mark.parametrize("bits", [64, 9])
def test_phrases_that_share_fingerprints(spark, bits):
    """With 9 bits nearly every fingerprint stands for several phrases."""
    docs = made_up(spark)
    rows = phrases.frequent_phrases(docs, least=12, bits=bits).collect()
    expected = {(lang, p): c for lang, counts in counted([(r["lang"], r["text"]) for r in docs.collect()]).items()
                for p, c in counts.items() if c >= 12}
    assert {(r["lang"], r["phrase"]): r["count"] for r in rows} == expected and len(rows) == len(expected)


def test_odd_rows_and_few_places(spark):
    docs = made_up(spark)
    rows = phrases.collocations(docs, least=5, top=7).collect()
    assert sorted(map(tuple, rows)) == collocations([(r["lang"], r["text"]) for r in docs.collect()], 5, 7)
    assert phrases.collocations(docs.limit(0)).count() == 0
