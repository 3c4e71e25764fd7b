import hashlib
import re
import time
from collections import defaultdict

import pytest
from rows import documents, odd_rows, stored

from nightrange.llm import jobs, line_dedup

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE))


def cleaned(docs):
    """Remaining lines of each (doc_id, text), by gathering all holders of every line."""
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc_id, text))
    out = {}
    for doc_id, text in docs:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            of = holders[key(line)]
            if len(key(line)) < 40 or len(of) < 5 or max((d for d, _ in of if d is not None), default=None) == doc_id:
                kept.append(line)
        out[doc_id, text] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_matches_plain_search(spark, folder, request):
    folder = request.getfixturevalue(folder)
    expected = cleaned([(d["doc_id"], d["text"]) for d in stored(spark, folder, "documents")])
    rows = jobs.drop_repeated_lines(spark, folder).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in rows} == {
        d: (n, m, hashlib.sha256(t.encode()).hexdigest()) for (d, _), (n, m, t) in expected.items()}


def test_odd_rows_over_many_batches(spark):
    shared, other = "This line is shared by many pages of one site. " * 2, "\t" + "z" * 40
    docs = odd_rows() + [(100 + i, f"{shared}\n{i}\n  {shared.upper()}\n{other if i % 2 else ''}") for i in range(12)]
    docs += [(None, shared), (500, shared), (500, shared)]
    expected = cleaned(docs)
    for batches in (1, 7):
        got = line_dedup.drop_repeated_lines(documents(spark, docs), batches=batches)
        rows = got.collect()
        assert got.columns == [*documents(spark, docs).columns, "n_lines", "n_dropped"]
        assert sorted(((r["n_lines"], r["n_dropped"], r["text"]) for r in rows)) == sorted(expected[d, t] for d, t in docs)
    assert line_dedup.drop_repeated_lines(documents(spark, docs).limit(0)).count() == 0


def test_no_python_in_the_plan(spark, small_dir):
    plan = jobs.drop_repeated_lines(spark, small_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_later_documents_meet_the_lines_of_earlier_calls(spark, tmp_path):
    shared = "This line is shared by many pages of one site. " * 2
    first = documents(spark, [(i, f"{shared}\n{i}") for i in range(6)])
    later = documents(spark, [(i, f"{i}\n{shared}") for i in range(10, 13)])
    assert line_dedup.drop_repeated_lines(later).agg({"n_dropped": "sum"}).first()[0] == 0
    line_dedup.drop_repeated_lines(first, batches=2, runs=line_dedup.LineRuns(spark, str(tmp_path / "runs"))).count()
    runs = line_dedup.LineRuns(spark, str(tmp_path / "runs"))  # opened again
    rows = line_dedup.drop_repeated_lines(later, runs=runs).collect()
    assert sorted(r["text"] for r in rows) == ["10", "11", "12"]
    assert len(runs.spans) < 8 and runs.merged().filter("n_docs = 9 and keeper = 5").count() == 1


def test_a_long_document_takes_time_in_proportion_to_its_lines(spark):
    lines = [f"A line of its own, with the number {i} in it" for i in range(100_000)]
    shared = lines[::2]
    docs = documents(spark, [(1, "\n".join(lines))] + [(2 + i, "\n".join(shared)) for i in range(4)])
    start = time.monotonic()
    row = line_dedup.drop_repeated_lines(docs).filter("doc_id = 1").first()
    assert row["text"] == "\n".join(lines[1::2]) and row["n_dropped"] == 50_000
    assert time.monotonic() - start < 60
