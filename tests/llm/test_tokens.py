import random
import zlib

import numpy as np
import pytest
from rows import documents, odd_rows, stored
from tokenizers import Tokenizer

from nightrange.llm import jobs, token_counts, token_store
from nightrange.llm.encoding import PieceEncoder
from nightrange.sources.tables import stage


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.tokenizer_file())


def plain(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_encode_as_whole_texts(tokenizer):
    random.seed(5)
    encoder = PieceEncoder(jobs.tokenizer_file(), remember=50)
    alphabet = ["a", "The", " ", "  ", "\n", "\t", "'s", "'", "1", "é", " ", " ", "\x1c", ".", "<|endoftext|>", "\U0001f600"]
    texts = ["".join(random.choices(alphabet, k=random.randrange(12))) for _ in range(3000)]
    assert [np.frombuffer(x, np.uint32).tolist() for x in encoder.encode(texts)] == [plain(tokenizer, t) for t in texts]


def test_other_tokenizers_encode_whole_texts():
    path = jobs.tokenizer_file("word_bpe_49k.json")
    text = "Some words,  and MORE words"
    assert np.frombuffer(PieceEncoder(path).encode([text])[0], np.uint32).tolist() == plain(Tokenizer.from_file(path), text)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_store_round_trip(spark, tokenizer, folder, request):
    folder = request.getfixturevalue(folder)
    start, expected = 0, {}
    for d in sorted(stored(spark, folder, "documents"), key=lambda d: d["doc_id"]):
        ids = [*plain(tokenizer, d["text"]), 2]
        expected[d["doc_id"]] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    rows = jobs.store_tokens(spark, folder).collect()
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in rows} == expected


def test_store_of_odd_and_empty_tables(spark, tokenizer, tmp_path):
    docs = documents(spark, odd_rows())
    token_store.write_tokens(docs, f"{tmp_path}/a", jobs.tokenizer_file(), end_id=9)
    rows = sorted(token_store.read_tokens(spark, f"{tmp_path}/a").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] or 0 for r in rows] == sorted(r[0] or 0 for r in odd_rows())
    assert sorted(r["tokens"] for r in rows) == sorted([*plain(tokenizer, t), 9] for _, t in odd_rows())
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    token_store.write_tokens(docs.limit(0), f"{tmp_path}/b", jobs.tokenizer_file())
    assert token_store.read_tokens(spark, f"{tmp_path}/b").count() == 0


def edited(text, edits):
    """The text after edits whose places count in the text before."""
    text, last, out = text or "", 0, []
    for start, end, new in sorted(edits):
        start = min(max(start, last), len(text))
        out += [text[last:start], new]
        last = min(max(start, end), len(text))
    return "".join(out) + text[last:]


def test_edited_trees_count_like_new_texts(tokenizer):
    random.seed(7)
    encoder = PieceEncoder(jobs.tokenizer_file())
    parts = ["a", "bc ", " ", "  ", "\n", "'ll ", "d e f ", "12 ", ". "]
    for _ in range(1500):
        text = "".join(random.choices(parts, k=random.randrange(40)))
        leaves = token_counts.stretches(text, 6)
        assert "".join(leaves) == text
        tree = token_counts.TokenTree.build([len(s) for s in leaves], [len(plain(tokenizer, s)) for s in leaves])
        assert tree.sums[1].tolist() == [len(text), len(plain(tokenizer, text))]
        edits = [(a := random.randrange(50), a + random.choice((0, 0, 1, 5, 30)), "".join(random.choices(parts, k=random.randrange(4))))
                 for _ in range(random.randrange(4))]
        new, _ = token_counts.apply_edits(text, tree, edits, encoder, size=6)
        assert new == edited(text, edits)
        assert tree.sums[1].tolist() == [len(new), len(plain(tokenizer, new))]


def test_recount_documents(spark, tokenizer):
    rows = odd_rows()
    edits = [(6, 10, 40, "new words"), (6, 0, 0, "Start "), (4, 1, 99, None), (2, 0, 5, "filled in"), (77, 0, 1, "no such document"), (1, None, 2, "x")]
    table = spark.createDataFrame(edits, "doc_id long, start int, end int, replacement string")
    by_id = {i: [(a, b, n or "") for d, a, b, n in edits if d == i and a is not None] for i in (1, 2, 4, 6)}
    docs, path = documents(spark, rows), jobs.tokenizer_file()
    got = token_counts.recount_tokens(docs, table, token_counts.count_tokens(docs, path, 50), path, 50).collect()
    assert sorted((r["doc_id"] or 0, r["tokens_before"], r["n_tokens"]) for r in got) == sorted(
        (d or 0, len(plain(tokenizer, t)), len(plain(tokenizer, edited(t, by_id.get(d, []))))) for d, t in rows)
    assert token_counts.recount_tokens(docs.limit(0), table, token_counts.count_tokens(docs, path), path).count() == 0


def test_trees_serve_the_next_edits(spark, tokenizer):
    """Made-up edits in two steps: the trees of the first are all that the second knows."""
    path, text = jobs.tokenizer_file(), " ".join(f"word{i}, and so on" for i in range(500))
    docs = documents(spark, [(1, text), (2, text), (3, None)])
    first = spark.createDataFrame([(1, 50, 60, "x " * 400), (1, 70, 71, ""), (3, 0, 0, "new text")], "doc_id long, start int, end int, replacement string")
    once = stage(token_counts.recount_tokens(docs, first, token_counts.count_tokens(docs, path), path), "once")
    second = spark.createDataFrame([(1, 300, 310, "y"), (2, 5, 6, "z")], "doc_id long, start int, end int, replacement string")
    rows = {r["doc_id"]: r for r in token_counts.recount_tokens(once, second, once, path).collect()}
    assert len(rows) == 3 and rows[3]["text"] == "new text"
    for r in rows.values():
        assert r["n_tokens"] == len(plain(tokenizer, r["text"])) and r["n_chars"] == len(r["text"]) and r["encoded_chars"] < 500


def test_edits_encode_little_of_stored_texts(spark, medium_dir):
    docs, path = spark.read.parquet(f"{medium_dir}/documents.parquet"), jobs.tokenizer_file()
    edits = docs.selectExpr("doc_id", "explode(array(0.2, 0.5, 0.8)) as place", "char_length(text) as size").selectExpr(
        "doc_id", "cast(place * size as int) as start", "cast(place * size as int) + 9 as end", "'other words' as replacement")
    counts = token_counts.recount_tokens(docs, edits, token_counts.count_tokens(docs, path), path)
    total = counts.selectExpr("sum(encoded_chars) as again", "sum(n_chars) as all").first()
    assert 0 < total["again"] < total["all"] / 3
