"""Small tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import re

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, part int, hash long, text_key int, _copy int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, source), with extra columns whose names operators also use."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", None, 7, 7, 7, 7, 7) for r in rows]
    return spark.createDataFrame(full, DOCS)


def stored(spark, folder, table):
    """A stored table as a list of dicts."""
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{table}.parquet").toLocalIterator()]


def odd_rows():
    """Nulls, empty and long texts, repeated rows and ids, and white space that is not ASCII."""
    prose = " ".join(f"word{i}" for i in range(60))
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "One"), (6, prose), (6, prose), (7, prose + " more"), (8, prose.upper()),
        (None, prose), (None, None), (9, "a b  c  d\r\n\n e "), (9, "another text under the same id"), (10, "x " * 30_000),
        (11, "ÄÖÜ <|endoftext|> \U0001f600 it's  we'll\n\n\n  end   "), (12, prose.replace("word30", "changed")),
    ]
