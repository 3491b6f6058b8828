"""Byte-level BPE encoding and decoding with a rank file.

A rank file has one token a line: its bytes in base 64 and its id.  The driver
reads the file (its size is that of a vocabulary, whatever the corpus) and the
tasks build the encoder from it once per Python worker.

Long texts are cut before they are encoded, always before a space that follows
a visible character: no match of the split pattern runs across such a place,
so the ids equal those of the whole text and a piece needs little memory.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from pyspark.sql import Column
from pyspark.sql import functions as F

from marksman.llm.text import in_slices

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts are cut into pieces of about this many characters.
PIECE_CHARS = 50_000


def read_rank_file(path: str) -> bytes:
    """The rank file's content, to hand to ``encode`` and ``decode``."""
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=4)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` where no match of the split pattern can run across.

    A text without such a place stays whole.
    """
    start, probe = 0, size
    while probe < len(text):
        cut = text.find(" ", probe)
        if cut < 0:
            break
        if text[cut - 1].isspace():
            probe = cut + 1
            continue
        yield text[start:cut]
        start, probe = cut, cut + size
    yield text[start:]


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.empty(0, np.int32)]).astype(np.int32))


def _ids(texts: pa.Array, encoding: tiktoken.Encoding) -> pa.ListArray:
    return _lists([
        np.array([i for piece in safe_pieces(t.as_py() or "") for i in encoding.encode_ordinary(piece)], np.int32)
        for t in texts
    ])


def _bytes(lists: pa.ListArray, encoding: tiktoken.Encoding) -> pa.Array:
    return pa.array(
        [encoding.decode_bytes(x.values.to_numpy().tolist()) if x.is_valid else b"" for x in lists], pa.binary()
    )


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids of each text (``array<int>``); null and empty texts have none.

    Strings that look like special tokens are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            yield _ids(texts, _encoding(rank_file))

    return ids_of(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The raw bytes that each list of token ids stands for; null gives none.

    They are bytes because a cut list of ids can end inside a character.
    """

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in in_slices(batches):
            yield _bytes(lists, _encoding(rank_file))

    return bytes_of(ids)


def round_trip(text: Column, rank_file: bytes) -> Column:
    """A struct of each text's ``ids``, as ``encode`` gives them, and the ``decoded``
    bytes, as ``decode`` gives them, from one pass through one worker."""

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            ids = _ids(texts, _encoding(rank_file))
            yield pa.StructArray.from_arrays([ids, _bytes(ids, _encoding(rank_file))], ["ids", "decoded"])

    return there_and_back(text)
