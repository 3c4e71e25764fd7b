"""Small pieces shared by the corpus operators."""

from __future__ import annotations

import sys
import types

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE = " \t\n\x0b\x0c\r"


def full_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def text_key(column: str = "text") -> Column:
    """A hash that tells apart rows which share a doc_id but not their text (null is a text of its own)."""
    return F.xxhash64(F.col(column).isNull(), F.col(column)).alias("text_key")


def whole_rows(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``, whatever their names), doc_id, text_key and text."""
    return docs.select(F.struct("*").alias("row"), "doc_id", text_key(), "text")


def same_document(left: str, right: str) -> Column:
    """Join condition on doc_id (null equals null) and text_key of two aliased tables."""
    return F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id")) & (
        F.col(f"{left}.text_key") == F.col(f"{right}.text_key"))


def worker_store(name: str) -> dict:
    """A dict that lives as long as the Python worker, so later tasks reuse loaded files and caches."""
    home = sys.modules.setdefault("_nightrange_worker", types.ModuleType("_nightrange_worker"))
    return home.__dict__.setdefault(name, {})
