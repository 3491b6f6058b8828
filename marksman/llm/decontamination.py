"""Find benchmark passages in training documents with suffix arrays.

The training side is sharded as Spark deals it: up to ``SHARD_ROWS`` documents
are a shard with a suffix array of its own, over words.  Every suffix of every
benchmark item that starts a window is searched in it by bisection; the range it
finds gives all places of the window at once.  Windows at consecutive places join
as long as the item holds the whole stretch, which gives the longest verbatim matches.

Only suffixes that can match are sorted: a window's words all occur in the
benchmark, so a place followed by too few such words is left out.

The benchmark is the stated query side.  It is read in blocks of ``BLOCK_BYTES``; the
driver and each task hold one block's windows, and a block's matches are written before
the next is read.  Matches are stored once per text, however many documents share it.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksman.llm.text import in_slices, whole_text, words, words_of
from marksman.operators.scale import new_run_dir

#: Benchmark text searched in one block.
BLOCK_BYTES = 4 << 20

#: Documents in a shard, at most.
SHARD_ROWS = 2_000

_MATCHES = "text_key string, passages array<struct<item_id:string,start:int,n_words:int>>"
_PASSAGES_ARROW = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("n_words", pa.int32())]))


class Windows:
    """The distinct windows of a block of items, as keys that sort like suffixes.

    A word is a number of two or four bytes, most significant first; 0 stands
    for any word the items lack.  A window shorter than the others is searched
    as a prefix: from its words followed by zeros to its words followed by ones.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window = window
        self.word_ids: dict[bytes, int] = {}
        self.item_ids: list[str | None] = []
        item_words: list[tuple[int, ...]] = []
        owners: dict[tuple[int, ...], dict[int, int]] = defaultdict(dict)
        for item, (item_id, text) in enumerate(dict.fromkeys(items)):
            ids = tuple(self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words_of(text))
            self.item_ids.append(item_id)
            item_words.append(ids)
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[ids[start : start + window]].setdefault(item, start)
        #: Per window its items, each with the window's first place there.
        self.owners = [list(found.items()) for found in owners.values()]
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.kind = np.dtype(">u2" if len(self.word_ids) < 0xFFFF else ">u4")
        self.items = [np.array(ids, self.kind).tobytes() for ids in item_words]
        low = np.zeros((len(owners), window), self.kind)
        high = np.full((len(owners), window), np.iinfo(self.kind).max, self.kind)
        for row, ids in enumerate(owners):
            low[row, : len(ids)] = high[row, : len(ids)] = ids
        self.low, self.high = self.keys(low), self.keys(high)

    def keys(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows).view(f"S{self.window * self.kind.itemsize}").ravel()


def suffix_array(words: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` where a window can start, sorted by what follows, and their keys.

    ``words`` ends with a window of zeros.
    """
    n = len(words) - windows.window
    unknown = np.flatnonzero(words == 0)
    places = np.arange(n)
    run = unknown[np.searchsorted(unknown, places)] - places
    places = places[run >= windows.lengths.min()]
    keys = windows.keys(np.lib.stride_tricks.sliding_window_view(words, windows.window)[places])
    order = np.argsort(keys, kind="stable")
    return places[order], keys[order]


def find_windows(words: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """All (place, window) pairs in ``words``."""
    places, keys = suffix_array(words, windows)
    low, high = np.searchsorted(keys, windows.low, "left"), np.searchsorted(keys, windows.high, "right")
    count = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(count)), count)
    rank = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    return places[rank], which


def place_in(item: bytes, stretch: bytes, width: int, first: int) -> int:
    """First place of ``stretch`` in ``item`` from ``first`` on, or -1; words take ``width`` bytes."""
    at = item.find(stretch, first * width)
    while at >= 0 and at % width:
        at = item.find(stretch, at + 1)
    return at // width


def verbatim_stretches(found: list[tuple[int, int]], n: int, text: bytes, item: bytes, width: int) -> list[tuple[int, int]]:
    """Longest stretches of ``text``, as (start, end), that stand word for word in ``item``.

    ``found`` lists the item's windows of ``n`` words by their place in the text, each with its
    first place in the item.  Stretches may overlap, where the item's parts stand in another order.
    """
    out: list[tuple[int, int]] = []
    start = end = at = -1
    for place, item_place in found:
        if place + n == end + 1:
            follows = (at + end - start) * width
            if item[follows : follows + width] != text[end * width : (end + 1) * width]:
                at = place_in(item, text[start * width : (end + 1) * width], width, at + 1)
            if at >= 0:
                end += 1
                out[-1] = (start, end)
                continue
        start, end, at = place, place + n, item_place
        out.append((start, end))
    return out


def search_shard(texts: list[bytes], windows: Windows) -> dict[int, list[dict]]:
    """The passages of the windows' items in each text that has any, by the text's number."""
    if not len(windows.lengths):
        return {}
    get, gap = windows.word_ids.get, [0]
    per_text = [np.fromiter(itertools.chain(map(get, words_of(t), itertools.repeat(0)), gap), np.uint32) for t in texts]
    sizes = np.array([len(w) for w in per_text])
    words = np.concatenate([*per_text, np.zeros(windows.window, np.uint32)]).astype(windows.kind)
    starts = np.cumsum(sizes) - sizes

    places, which = find_windows(words, windows)
    order = np.argsort(places, kind="stable")
    places, which = places[order], which[order]
    text_no = np.searchsorted(starts, places, "right") - 1
    found: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
    for text, place, window in zip(text_no.tolist(), (places - starts[text_no]).tolist(), which.tolist()):
        for item, item_place in windows.owners[window]:
            found[text][item].append((place, item_place))

    out: dict[int, list[dict]] = {}
    width = windows.kind.itemsize
    for text, items in found.items():
        own = words[starts[text] : starts[text] + sizes[text]].tobytes()
        out[text] = [
            {"item_id": windows.item_ids[item], "start": a, "n_words": b - a}
            for item, at in items.items()
            for a, b in verbatim_stretches(at, min(windows.window, len(windows.items[item]) // width), own, windows.items[item], width)
        ]
    return out


def benchmark_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items' ids and texts in blocks of about ``block_bytes``, at least one."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), whole_text().cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(r["item_id"], bytes(r["text"])) for r in part.collect()]


def _search(windows: Windows):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in in_slices(batches, SHARD_ROWS):
            found = search_shard(shard.column("text").to_pylist(), windows)
            yield pa.RecordBatch.from_arrays(
                [shard.column("text_key").take(pa.array(list(found), pa.int64())), pa.array(list(found.values()), _PASSAGES_ARROW)],
                ["text_key", "passages"],
            )

    return search


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """What each document shares with ``items`` (``item_id``, ``text``), one row per row of ``docs``:

    * ``doc_id``,
    * ``n_words``: its words; null and empty texts have none,
    * ``n_hit``: words inside any occurrence of a window, a window being
      ``window`` consecutive words of an item or all words of a shorter one,
    * ``passages``: the longest stretches that stand word for word in an item
      (``item_id``, ``start``, ``n_words``); the id is null for items without one.

    Items without words match nothing; repeated items count once.  Columns beside ``doc_id``
    and ``text`` play no part.
    """
    spark, run_dir = docs.sparkSession, new_run_dir(docs.sparkSession, "benchmark_passages")
    key = F.sha2(whole_text().cast("binary"), 256).alias("text_key")
    texts = docs.select(key, whole_text().cast("binary").alias("text"))
    for number, block in enumerate(benchmark_blocks(items, block_bytes)):
        matches = texts.mapInArrow(_search(Windows(block, window)), _MATCHES)
        matches.dropDuplicates(["text_key"]).write.parquet(f"{run_dir}/block={number}")

    found = spark.read.parquet(run_dir).groupBy("text_key").agg(F.flatten(F.collect_list("passages")).alias("passages"))
    passages = F.coalesce("passages", F.array().cast("array<struct<item_id:string,start:int,n_words:int>>"))
    # words covered so far and where the cover ends, over passages by start
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p["start"].alias("a"), (p["start"] + p["n_words"]).alias("b"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda so_far, s: F.struct(
            (so_far["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(s["a"], so_far["end"]))).alias("n"),
            F.greatest(so_far["end"], s["b"]).alias("end"),
        ),
    )
    return (
        docs.select("doc_id", F.size(words(whole_text())).cast("long").alias("n_words"), key)
        .join(found, "text_key", "left")
        .select("doc_id", "n_words", covered["n"].alias("n_hit"), passages.alias("passages"))
    )
