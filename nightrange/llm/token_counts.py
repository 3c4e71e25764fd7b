"""Token counts that follow edits without encoding whole texts again.

Each document has a segment tree over short stretches of its text, cut where a tokenizer's
pieces always begin. Every node holds the characters and tokens below it. Edits encode only
the stretches that they touch, with the one before where they reach their border, and update
the sums on the way to the root. Of a tree, its leaves are stored, from which the sums follow;
the trees after some edits are the input for the next ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrange.llm.common import same_document, text_key
from nightrange.llm.encoding import CUT, PieceEncoder


def stretches(text: str, size: int) -> list[str]:
    """The text in stretches of at least ``size`` characters (the last may be shorter)."""
    cuts = [0]
    while (cut := CUT.search(text, cuts[-1] + size)) is not None:
        cuts.append(cut.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class TokenTree:
    """A binary tree in one array: the root at 1, the children of i at 2i and 2i + 1; columns chars and tokens."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.leaves = len(sums) // 2

    @classmethod
    def build(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        leaves = 1 << (len(chars) - 1).bit_length()
        sums = np.zeros((2 * leaves, 2), np.int64)
        sums[leaves:leaves + len(chars)] = np.column_stack([chars, tokens])
        while leaves > 1:
            sums[leaves // 2:leaves] = sums[leaves:2 * leaves:2] + sums[leaves + 1:2 * leaves:2]
            leaves //= 2
        return cls(sums)

    def find(self, place: int) -> tuple[int, int]:
        """The stretch that holds the character at ``place`` (the last one at the end), and where it starts."""
        node, start = 1, 0
        place = min(place, int(self.sums[1, 0]) - 1)
        while node < self.leaves:
            node *= 2
            if place >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.leaves, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.leaves
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def replace(self, first: int, last: int, chars: list[int], tokens: list[int]) -> None:
        """Put new stretches in the place of those from ``first`` to ``last``."""
        spare = last - first + 1 - len(chars)
        if spare < 0:  # more than there is room for: deal all leaves anew
            old = self.used()
            new = np.concatenate([old[:first], np.column_stack([chars, tokens]), old[last + 1:]])
            self.__init__(self.build(*new.T).sums)
            return
        for leaf, size, count in zip(range(first, last + 1), [*chars, *[0] * spare], [*tokens, *[0] * spare]):
            self.put(leaf, size, count)

    def used(self) -> np.ndarray:
        """Characters and tokens of the leaves up to the last one in use."""
        leaves = self.sums[self.leaves:]
        return leaves[:max(np.flatnonzero(leaves[:, 0]).max(initial=0) + 1, 1)]


def apply_edits(text: str, tree: TokenTree, edits: list[tuple[int, int, str]], encoder: PieceEncoder, size: int = 150) -> tuple[str, int]:
    """Apply edits (start, end, replacement) to the text and its tree; the new text and the characters encoded.

    Places count in the text before all edits. Ends beyond the text are cut off, and of
    overlapping edits the later one starts where the earlier one ends. Edits that touch the
    same stretch are encoded together.
    """
    length, done, groups = len(text), 0, []
    for start, end, new in sorted(edits):
        start = min(max(start, done), length)
        done = end = min(max(start, end), length)
        first = begin = last = after = 0
        if text:
            first, begin = tree.find(start)
            if start < begin + 2 and begin:  # the cut at the border depends on two characters
                first, begin = tree.find(begin - 1)
            last, at = tree.find(max(end - 1, start))
            after = at + int(tree.sums[tree.leaves + last, 0])
        if groups and first <= groups[-1][1]:
            first, before, begin, _, own = groups.pop()
            groups.append((first, max(last, before), begin, after, [*own, (start, end, new)]))
        else:
            groups.append((first, last, begin, after, [(start, end, new)]))
    parts, at, encoded = [], length, 0
    for first, last, begin, after, own in reversed(groups):  # from the back, so earlier places stay valid
        changed, place = [], begin
        for start, end, new in own:
            changed += [text[place:start], new]
            place = end
        changed = "".join([*changed, text[place:after]])
        pieces = stretches(changed, size)
        tree.replace(first, last, [len(p) for p in pieces], [len(x) // 4 for x in encoder.encode(pieces)])
        parts += [text[after:at], changed]
        at = begin
        encoded += len(changed)
    return "".join([text[:at], *reversed(parts)]), encoded


def _leaves(trees: list[np.ndarray]) -> list[pa.Array]:
    """The columns ``chars`` and ``tokens`` for the leaves of each tree."""
    return [pa.array([t[:, i].astype(np.int32) for t in trees], pa.list_(pa.int32())) for i in (0, 1)]


def count_tokens(docs: DataFrame, tokenizer: str, size: int = 150) -> DataFrame:
    """doc_id, text_key, n_tokens and the tree (leaves ``chars`` and ``tokens``) of every row of ``docs``.

    Null and empty texts have 0 tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 128):
                block = batch.slice(at, 128)
                parts = [stretches(t or "", size) for t in block.column("text").to_pylist()]
                counts = iter([len(x) // 4 for x in encoder.encode([s for p in parts for s in p])])
                trees = [np.array([(len(s), next(counts)) for s in p]) for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), block.column("text_key"), pa.array([int(t[:, 1].sum()) for t in trees], pa.int64()), *_leaves(trees)],
                    ["doc_id", "text_key", "n_tokens", "chars", "tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(), "text").mapInArrow(
        run, f"doc_id {id_type}, text_key long, n_tokens long, chars array<int>, tokens array<int>")


def recount_tokens(docs: DataFrame, edits: DataFrame, trees: DataFrame, tokenizer: str, size: int = 150) -> DataFrame:
    """Apply ``edits`` (doc_id, start, end, replacement) to ``docs`` and count their tokens anew from stored trees.

    ``trees`` are those of ``count_tokens`` or of an earlier call; documents without one are
    left out. One row per row of ``docs``: doc_id, text (after the edits), tokens_before,
    n_tokens, n_chars, n_edits, encoded_chars (characters encoded again), and text_key, chars
    and tokens, the tree to store. Edits of unknown documents have no effect, a null
    replacement deletes, and edits with a null place are left out. All rows of a repeated
    doc_id get its edits. Null texts are edited as empty ones.
    """
    changes = edits.filter("doc_id is not null and start is not null and end is not null").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", F.coalesce("replacement", F.lit("")).alias("replacement"))).alias("edits"))
    known = trees.select("doc_id", "text_key", "chars", "tokens").dropDuplicates(["doc_id", "text_key"]).join(changes, "doc_id", "left")
    joined = docs.select("doc_id", text_key(), "text").alias("d").join(known.alias("k"), same_document("d", "k")).select(
        "d.doc_id", "text", "chars", "tokens", "edits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.shared(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 128):
                block, texts, figures, leaves = batch.slice(at, 128), [], [], []
                for text, chars, tokens, edits in zip(*(block.column(c).to_pylist() for c in ("text", "chars", "tokens", "edits"))):
                    encoded = 0
                    before = sum(tokens)
                    tree = np.column_stack([chars, tokens])
                    if edits:
                        whole = TokenTree.build(chars, tokens)
                        text, encoded = apply_edits(text or "", whole, [(e["start"], e["end"], e["replacement"]) for e in edits], encoder, size)
                        tree = whole.used()
                    texts.append(text)
                    leaves.append(tree)
                    figures.append((before, int(tree[:, 1].sum()), int(tree[:, 0].sum()), len(edits or []), encoded))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(texts, pa.string()), *(pa.array([f[i] for f in figures], pa.int64()) for i in range(5)), *_leaves(leaves)],
                    ["doc_id", "text", "tokens_before", "n_tokens", "n_chars", "n_edits", "encoded_chars", "chars", "tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = joined.mapInArrow(run, f"doc_id {id_type}, text string, tokens_before long, n_tokens long, n_chars long, n_edits long, "
                                     "encoded_chars long, chars array<int>, tokens array<int>")
    return counted.withColumn("text_key", text_key())
