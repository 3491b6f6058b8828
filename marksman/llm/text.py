"""Text helpers shared by the operators."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: every ASCII character but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Words in lower-cased UTF-8, where every byte beyond ASCII belongs to a word.
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")


#: Texts that a task works on at once.
SLICE_ROWS = 500


def in_slices(batches: Iterator, rows: int = SLICE_ROWS) -> Iterator:
    """Arrow batches or arrays cut to ``rows`` rows, so that what a task derives from them stays small.

    Workers outlive their tasks, so memory that Arrow keeps for reuse is given back after each batch.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def whole_text(name: str = "text") -> Column:
    """The text column, null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of each text, in order: what stands between gaps."""
    return F.array_remove(F.split(text, f"{GAP}+"), "")


def words_of(text: bytes) -> list[bytes]:
    """The words of UTF-8 text, A-Z lower-cased (``bytes.lower`` changes only those)."""
    return WORD_BYTES.findall(text.lower())
