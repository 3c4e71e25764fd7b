"""Encoding texts with a SentencePiece model so that every piece knows its bytes in the original text.

The model's compiled character map rewrites a text from left to right, always by the longest
rule that fits. Each byte of the result remembers where it came from, so the pieces found in
the rewritten text are projected back to byte spans of the text as it was.

Pieces never reach over the start of a word or a line, so words are encoded one by one and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrange.llm.common import text_key, worker_store

SPACE = "▁"  # how models write a space
_WORD = re.compile(" +[^ \n]*|\n[^ \n]*|^[^ \n]+")


class CharacterMap:
    """The rewriting rules of a model, with the source of every byte they produce."""

    def __init__(self, rules: dict[str, str], drop_spaces: bool):
        self.rules = {SPACE: " "} | rules
        self.drop_spaces = drop_spaces
        self.longest = max(map(len, self.rules))
        first = {k for k in self.rules if len(k) == 1}
        pairs = [k for k in self.rules if len(k) > 1]

        def any_of(characters: set[str]) -> str:
            return "[" + "".join(map(re.escape, sorted(characters))) + "]"

        #: Where a rule may start: at a character with a rule of its own, or before a known second one.
        start = any_of(first)
        if pairs:
            start += f"|{any_of({k[0] for k in pairs})}(?={any_of({k[1] for k in pairs})})"
        self.start = re.compile(start)

    def apply(self, text: str) -> tuple[str, np.ndarray | None]:
        """The rewritten text and, for each of its bytes and its end, the byte of ``text`` it stands for.

        No places are given where the text stays as it is.
        """
        found = self.start.search(text)
        if not found and not self.drop_spaces:
            return text, None
        parts, places, done, byte = [], [], 0, 0

        def keep(until: int) -> None:
            nonlocal byte
            part = text[done:until].encode()
            parts.append(part)
            places.append(np.arange(byte, byte + len(part)))
            byte += len(part)

        while found:
            at = found.start()
            source = next((text[at:at + n] for n in range(self.longest, 0, -1) if text[at:at + n] in self.rules), None)
            if source is None:
                found = self.start.search(text, at + 1)
                continue
            keep(at)
            parts.append(self.rules[source].encode())
            places.append(np.full(len(parts[-1]), byte))
            byte += len(source.encode())
            done = at + len(source)
            found = self.start.search(text, done)
        keep(len(text))
        changed, origin = b"".join(parts), np.concatenate([*places, [byte]])
        if self.drop_spaces:  # spaces at the ends and after another space
            blank = np.frombuffer(b" " + changed, np.uint8) == 32
            size = len(changed.rstrip(b" "))
            kept = ~(blank[1:] & blank[:-1])
            kept[size:] = False
            changed, origin = np.frombuffer(changed, np.uint8)[kept].tobytes(), np.append(origin[:-1][kept], origin[size])
        return changed.decode(), origin


class PieceModel:
    """A SentencePiece model file, with its own rewriting and remembered words."""

    def __init__(self, model: bytes, remember: int = 800_000):
        from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.library = SentencePieceProcessor(model_proto=model)
        parts = ModelProto.FromString(model)
        spec = parts.normalizer_spec
        own = any(p.type == p.USER_DEFINED for p in parts.pieces)
        crossing = any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p.piece) for p in parts.pieces)
        if own or crossing or parts.trainer_spec.treat_whitespace_as_suffix or parts.trainer_spec.model_type != parts.trainer_spec.BPE:
            raise ValueError("only BPE models whose pieces hold a space only in front and no line break, without user-defined pieces")
        rules = dict(SentencePieceNormalizer(model_proto=model).decompile()) if spec.precompiled_charsmap else {}
        self.map = CharacterMap(rules, spec.remove_extra_whitespaces)
        self.prefix = int(spec.add_dummy_prefix)
        # The pieces are found in text that is rewritten already.
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self.pieces = SentencePieceProcessor(model_proto=parts.SerializeToString())
        #: Bytes that a piece covers; -1 where that depends on its neighbours, as for bytes of a longer character.
        self.size = [-1 if p.type in (p.UNKNOWN, p.BYTE) and p.piece > "<0x7F>" else 1 if p.type == p.BYTE
                     else len(p.piece.replace(SPACE, " ").encode()) for p in parts.pieces]
        self.remember = remember
        # Keys hold what follows a space, or a line break and what follows it.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def shared(cls, path: str) -> PieceModel:
        """The model of this Python worker for a file, loaded once."""
        loaded = worker_store("piece-models")
        if path not in loaded:
            with open(path, "rb") as file:
                loaded[path] = cls(file.read())
        return loaded[path]

    def _find(self, word: str) -> bytes:
        """Pairs of id and length in bytes for the pieces of a word with its leading spaces or line break."""
        ids = self.pieces.encode_as_ids(word)
        sizes = [self.size[i] for i in ids]
        if -1 in sizes:
            bounds = [0, *(p.end for p in self.pieces.encode_as_proto(word).pieces)]
            sizes = [end - start for start, end in zip(bounds, bounds[1:])]
        return array("I", [x for pair in zip(ids, sizes) for x in pair]).tobytes()

    def _look_up(self, key: str) -> bytes:
        found = self.known.get(key) or self.older.get(key) or self._find(key if key[:1] == "\n" else " " + key)
        self.known[key] = found
        return found

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces and the bounds of their spans: piece i covers bytes bounds[i] to bounds[i + 1]."""
        changed, origin = self.map.apply(text)
        if not changed:
            return np.empty(0, np.uint32), np.zeros(1, np.int64)
        if len(self.known) > self.remember // 2:  # words that texts still use outlast the others
            self.known, self.older = {}, self.known
        if self.prefix and changed[0] not in " \n" and "  " not in changed and " \n" not in changed:
            keys = changed.replace("\n", " \n").split(" ")
            try:
                found = [self.known[k] for k in keys]
            except KeyError:
                found = [self._look_up(k) for k in keys]
        else:
            words = _WORD.findall(" " * self.prefix + changed)
            found = [self._look_up(w[w[0] == " ":]) if w[0] in " \n" else self._find(w) for w in words]
        pairs = np.frombuffer(b"".join(found), np.uint32).reshape(-1, 2)
        bounds = np.concatenate([[0], np.cumsum(pairs[:, 1], dtype=np.int64) - self.prefix])
        bounds = np.maximum(bounds, 0)  # the space put before the text has no bytes
        return pairs[:, 0], bounds if origin is None else origin[bounds]


def encode_pieces(docs: DataFrame, model: str, ends: bool = True) -> DataFrame:
    """The pieces of every text: doc_id, text_key, ids and bounds.

    ``ids`` are those of the SentencePiece library for the ``model`` file, packed as
    little-endian unsigned 32-bit integers, between the model's begin and end ids if ``ends``.
    ``bounds`` are packed alike, one more than ids: the piece at place i covers the original
    text's UTF-8 bytes from bounds[i] to bounds[i + 1] (none for the begin and end ids, and for
    all but the last byte piece of a character). Null texts are encoded as empty ones; repeated
    rows and other columns make no difference. An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel.shared(model)
        first = np.array([pieces.library.bos_id()] * ends, "<u4")
        last = np.array([pieces.library.eos_id()] * ends, "<u4")
        for batch in batches:
            for at in range(0, len(batch), 256):
                block = batch.slice(at, 256)
                ids, bounds = [], []
                for text in block.column("text").to_pylist():
                    found, places = pieces.encode(text or "")
                    ids.append(np.concatenate([first, found, last]).astype("<u4").tobytes())
                    bounds.append(np.concatenate([places[:1][:ends], places, places[-1:][:ends]]).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), block.column("text_key"), pa.array(ids, pa.binary()), pa.array(bounds, pa.binary())],
                    ["doc_id", "text_key", "ids", "bounds"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(), "text").mapInArrow(run, f"doc_id {id_type}, text_key long, ids binary, bounds binary")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (doc_id and packed ids) as doc_id, ids and text, decoded by the SentencePiece library.

    Control ids have no text; null ids give the empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = PieceModel.shared(model).library
        for batch in batches:
            for at in range(0, len(batch), 256):
                block = batch.slice(at, 256)
                lists = [np.frombuffer(x or b"", "<u4").tolist() for x in block.column("ids").to_pylist()]
                texts = library.decode(lists, num_threads=1) if lists else []
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("ids"), pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", F.col("ids").cast("binary")).mapInArrow(run, f"doc_id {id_type}, ids binary, text string")
