import hashlib
import random

import numpy as np
import pytest
from rows import documents, odd_rows, stored
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from nightrange.llm import jobs, pieces


@pytest.fixture(scope="module")
def model():
    with open(jobs.tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def with_rules(model, drop_spaces):
    """The model with the character map for compatibility forms in place of its own."""
    changed = ModelProto.FromString(model)
    changed.normalizer_spec.MergeFromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec())
    changed.normalizer_spec.remove_extra_whitespaces = drop_spaces
    return changed.SerializeToString()


def texts():
    random.seed(4)
    parts = ["a", "The", "word", " ", " ", "  ", "\n", "\t", "é", "é", "Å", "ﬁ", "Ａ", "¨", "▁", "\x00", "́",
             "\U0001f600", "一", "①", "\xa0", "　", "<s>", "1", "'s", ".", "\U0001f9ff‍", "각"]
    return ["", " ", "  ", "▁", "a" * 5000, " x" * 3000] + ["".join(random.choices(parts, k=random.randrange(14))) for _ in range(3000)]


@pytest.mark.parametrize("rules", [None, False, True])
def test_ids_and_spans_equal_the_library(model, rules):
    model = model if rules is None else with_rules(model, rules)
    own, library = pieces.PieceModel(model, remember=100), SentencePieceProcessor(model_proto=model)
    for text in texts():
        ids, bounds = own.encode(text)
        expected = library.encode_as_proto(text).pieces
        assert ids.tolist() == [p.id for p in expected], repr(text)
        assert list(zip(bounds, bounds[1:])) == [(p.begin, p.end) for p in expected], repr(text)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_texts(spark, model, folder, request):
    folder = request.getfixturevalue(folder)
    library, expected = SentencePieceProcessor(model_proto=model), {}
    for d in stored(spark, folder, "documents"):
        ids = library.encode(d["text"] or "", add_bos=True, add_eos=True)
        expected[d["doc_id"]] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                 hashlib.sha256(library.decode(ids).encode()).hexdigest())
    rows = jobs.encode_pieces(spark, folder).collect()
    assert {r["doc_id"]: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in rows} == expected


def test_odd_rows(spark):
    docs, path = odd_rows(), jobs.tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(documents(spark, docs), path)
    back = pieces.decode_pieces(encoded, path).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in back) == sorted((d or 0, t or "") for d, t in docs)
    for row in encoded.collect():
        bounds = np.frombuffer(row["bounds"], "<u4").astype(int)
        assert len(bounds) == len(row["ids"]) // 4 + 1 and (np.diff(bounds) >= 0).all()
    bare = pieces.encode_pieces(documents(spark, [(1, None), (2, "a")]), path, ends=False).collect()
    assert sorted(len(r["ids"]) for r in bare) == [0, 4]
    assert pieces.encode_pieces(documents(spark, docs).limit(0), path).count() == 0


def test_other_kinds_of_models_are_refused(model):
    changed = ModelProto.FromString(model)
    changed.pieces[300].type = changed.pieces[300].USER_DEFINED
    with pytest.raises(ValueError):
        pieces.PieceModel(changed.SerializeToString())
