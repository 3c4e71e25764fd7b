"""Fast exact encoding of many texts with one tokenizer file."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np

from nightrange.llm.common import worker_store

#: Before a space that stands before a visible character, byte-level tokenizers always start a new
#: piece, whatever surrounds it; so the parts between such places can be encoded one by one.
CUT = re.compile(r" (?=\S)")
_UNSURE = re.compile(r" (?!\S)")
#: Bytes as the characters by which byte-level vocabularies name them.
_NAMES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: b for b in _NAMES} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _NAMES)}


class _Known(dict):
    """Ids by piece; ``find`` gives those of a piece that is not there yet."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__({"": b""})
        self.find = find

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.find(piece)
        return ids


class PieceEncoder:
    """Encodes texts as the tokenizer does, but each distinct piece only once.

    Pieces are remembered for later texts, at most about ``remember`` of them; those that
    texts still use outlast the rest. Tokenizers that look at more than a piece (a normalizer,
    or another way to split), and texts that hold one of the tokenizer's special tokens, are
    encoded whole.
    """

    def __init__(self, path: str, remember: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallel part
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        split = rules.get("pre_tokenizer") or {}
        self.by_piece = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not rules.get("normalizer") and rules["model"]["type"] == "BPE"
        )
        self.special = [t["content"] for t in rules.get("added_tokens") or []]
        self.remember = remember
        self.tokenize = self.tokenizer.model.tokenize
        # Keys hold what follows a space; after a line break, they hold a piece without one.
        self.known, self.older = _Known(self._find), {}

    @classmethod
    def shared(cls, path: str) -> PieceEncoder:
        """The encoder of this Python worker for a file, loaded once."""
        loaded = worker_store("encoders")
        if path not in loaded:
            loaded[path] = cls(path)
        return loaded[path]

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        name = word.encode().decode("latin-1").translate(_BYTES)
        return array("I", [t.id for t in self.tokenize(name)]).tobytes()

    def _find(self, piece: str) -> bytes:
        if piece in self.older:
            return self.older[piece]
        space, body = ("", piece[1:]) if piece[0] == "\n" else (" ", piece)
        # A plain word, perhaps with one mark behind it, needs no splitting.
        word, mark = (body[:-1], body[-1]) if body[-1] in ".,;:!?" else (body, "")
        if word.isalpha() and max(word) < "\u0530":
            ids = mark and self.known.get(piece[:-1]) or self._word(space + word)
            return ids + self._word(mark) if mark else ids
        # A lone line break is a piece of its own. Longer texts without spaces are left whole.
        before, line, after = body.partition("\n")
        if before and after and len(body) < 100 and not (before[-1].isspace() or after[0].isspace()):
            return self.known[piece[:-len(after) - 1]] + self._word(line) + self.known["\n" + after]
        return self._whole([space + body])[0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers."""
        if not self.by_piece:
            return self._whole(texts)
        if len(self.known) > self.remember // 2:
            self.known, self.older = _Known(self._find), self.known
        ids = []
        for text in texts:
            if any(s in text for s in self.special):
                ids += self._whole([text])
                continue
            first, *rest = CUT.split(text) if _UNSURE.search(text) else text.split(" ")
            ids.append(b"".join(map(self.known.__getitem__, ["\n" + first if first else "", *rest])))
        return ids
