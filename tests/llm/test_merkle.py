import hashlib

import pytest
from rows import documents, odd_rows

from nightrange.llm import merkle
from nightrange.session import fresh_path


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = [None if row[f] is None else str(row[f]) for f in merkle.FIELDS]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes, at, own, fan_out):
    """The top digest over ``nodes``, the same with ``own`` at place ``at``, and the siblings passed on the way."""
    siblings = ""
    while len(nodes) > 1:
        first = at // fan_out * fan_out
        run = nodes[first:first + fan_out]
        siblings += "".join(run[:at - first] + run[at - first + 1:])
        own = digest("".join(run[:at - first] + [own] + run[at - first + 1:]))
        nodes = [digest("".join(nodes[i:i + fan_out])) for i in range(0, len(nodes), fan_out)]
        at //= fan_out
    return nodes[0], own, siblings


def expected(rows, fan_out, found):
    """What a check of ``rows`` returns by walking up from each leaf, where ``found`` gives a row's digest now."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {s: sorted(by_source[s], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))) for s in names}
    subroots = [climb([leaf(r) for r in ordered[s]], 0, "", fan_out)[0] for s in names]
    out = []
    for place, source in enumerate(names):
        leaves = [leaf(r) for r in ordered[source]]
        for at, row in enumerate(ordered[source]):
            subroot, own, lower = climb(leaves, at, found(row), fan_out)
            root, own, upper = climb(subroots, place, own, fan_out)
            out.append((source, row["doc_id"], leaves[at], subroot, digest(lower + upper), own, own == root))
    return root, out


def key(row):
    return tuple((x is not None, x if x is not None else 0) for x in row)


@pytest.mark.parametrize("fan_out", [2, 16])
def test_climb_equals_a_walk_up_each_leaf(spark, fan_out):
    rows = odd_rows() + [(1000 + i, f"Text {i} {'x' * (i % 7)}", f"s{i % 5}") for i in range(150)]
    rows += [(2000, "The only text of its source", "lone"), (None, "No source either", None)]
    rows += [(3000 + i, f"Tiny source {i}", f"tiny{i}") for i in range(20)]
    docs = documents(spark, rows)
    path = fresh_path(spark, "manifest")
    root = merkle.write_manifest(docs, path, fan_out)

    # Made-up damage: other texts under every ninth id.
    changed = docs.selectExpr(*[c if c != "text" else "if(doc_id % 9 = 0 and doc_id > 100, concat(text, '!'), text) as text" for c in docs.columns])

    def found(row):
        damaged = row["doc_id"] is not None and row["doc_id"] % 9 == 0 and row["doc_id"] > 100
        return leaf(row | {"text": row["text"] + "!"}) if damaged else leaf(row)

    own_root, wanted = expected([r.asDict() for r in docs.collect()], fan_out, found)
    got = merkle.check_documents(changed, path, root, fan_out).collect()
    assert root == own_root
    assert sorted(map(tuple, got), key=key) == sorted(wanted, key=key)
    assert {r["verified"] for r in got} == {True, False}


def test_missing_and_unknown_documents(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(40)])
    path = fresh_path(spark, "manifest")
    root = merkle.write_manifest(docs, path)
    other = docs.filter("doc_id <> 7").unionByName(documents(spark, [(99, "new")]))
    rows = {r["doc_id"]: r for r in merkle.check_documents(other, path, root).collect()}
    assert len(rows) == 41 and {d for d, r in rows.items() if not r["verified"]} == {7, 99}
    assert rows[7]["folded_root"] is None and rows[7]["proof_sha256"] and rows[99]["leaf"] is None


@pytest.mark.parametrize("count", [0, 1])
def test_tables_without_siblings(spark, count):
    docs = documents(spark, [(5, "the only text")]).limit(count)
    path = fresh_path(spark, "manifest")
    root = merkle.write_manifest(docs, path)
    rows = merkle.check_documents(docs, path, root).collect()
    assert len(rows) == count and all(r["leaf"] == r["subroot"] == root and r["verified"] for r in rows)
    assert (root is None) == (count == 0)
