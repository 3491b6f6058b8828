"""Find phrases whose words stand together far more often than apart.

Counts are kept as sorted streams, as for estimating a language model from disk.

1. Every word opens a window of up to ``max_words`` words of its piece of text.
   Equal windows of a slice of texts are merged before they travel.
2. **Prefix order.**  Range-partitioned and sorted, windows with the same first words
   follow each other, so one pass over the stream adds up the counts of windows, of
   all shorter phrases and of the language.  A phrase at the end of a batch may go on
   in the next; its parts are added afterwards.  Other phrases below the least count
   are left behind here.
3. Each phrase is cut after each of its words.  Sort-merge joins walk the cuts in the
   order of their first parts, then of their rests (**suffix order**), in lockstep with
   the counts.  The same rows show how often a phrase extends its parts.

Texts are read twice, as Spark samples the windows to range-partition them.  In the
joins, a part that many phrases share is spread over ``_SALTS`` tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marksman.llm.text import in_slices, whole_text
from marksman.operators.scale import materialize, new_run_dir

UNKNOWN_LANGUAGE = "und"

#: A byte that no UTF-8 text has.
_END = b"\xff"
_END_TEXT, _SPACE, _NOTHING = (pa.scalar(x, pa.binary()) for x in (_END, b" ", b""))

#: Characters between two pieces of text become ends.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_TO_ENDS = bytes.maketrans(_BREAKS, _END * len(_BREAKS))

#: Bytes of text whose equal windows are merged before they travel.
_SLICE_BYTES = 16 << 20

#: Windows that a task hands on at once.
_ROWS = 50_000

_SALTS = 16


def distinct_windows(lang: str, texts: list[bytes], max_words: int) -> tuple[pa.Array, np.ndarray]:
    """The distinct windows of lower-cased texts and how often each occurs.

    A window is written as its language and words with ``_END`` between them;
    where its piece of text stops short, words are empty.
    """
    tokens = _END.join([*texts, b""]).translate(_TO_ENDS).replace(_END, b" \xff ").split()
    words = sorted({*tokens})
    numbers, end = dict(zip(words, range(len(words)))), len(words) - 1
    own = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))

    at = np.flatnonzero(own != end)
    columns, windows = [own[at]], own[at]
    for ahead in range(1, max_words):
        # the last token is an end, so no window reaches beyond it
        columns.append(np.where(columns[-1] == end, end, own[np.minimum(at + ahead, len(own) - 1)]))
        windows = np.unique(windows * len(words) + columns[-1], return_inverse=True)[1]
    _, first, counts = np.unique(windows, return_index=True, return_counts=True)
    names = pa.array([*words[:-1], b""], pa.binary())
    parts = [names.take(pa.array(column[first])) for column in columns]
    return pc.binary_join_element_wise(pa.scalar(lang.encode(), pa.binary()), *parts, _END_TEXT), counts


def _windows_of(max_words: int):
    def merged(texts: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, some in texts.items():
            windows, counts = distinct_windows(lang, some, max_words)
            yield from in_slices([pa.RecordBatch.from_arrays([windows, pa.array(counts, pa.int64())], ["window", "n"])], _ROWS)

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                texts[lang].append(text.as_py().lower())
                size += len(texts[lang][-1])
                if size >= _SLICE_BYTES:
                    yield from merged(texts)
                    texts, size = defaultdict(list), 0
        yield from merged(texts)

    return windows_of


def _phrases_in(max_words: int, min_count: int):
    """Counts of all phrases that open the windows of a sorted stream, the empty one included."""

    def phrases_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            n = batch.column("n").to_numpy()
            parts = pc.split_pattern(batch.column("window"), _END).flatten()
            columns = [parts.take(pa.array(np.arange(k, len(parts), max_words + 1))) for k in range(max_words + 1)]
            changes = np.zeros(len(n) - 1, bool)
            for k, column in enumerate(columns):
                changes |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
                starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
                counts = np.add.reduceat(n, starts)
                stays = counts >= min_count
                stays[[0, -1]] = True  # these may go on in another batch
                stays &= pc.not_equal(column, _NOTHING).to_numpy(zero_copy_only=False)[starts]
                rows = pa.array(starts[stays])
                words = [c.take(rows) for c in columns[: k + 1]]
                phrase = pc.binary_join_element_wise(*words[1:], _SPACE) if k else pa.array([b""] * len(rows), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [words[0].cast(pa.string()), phrase.cast(pa.string()), pa.array([k] * len(rows), pa.int32()), pa.array(counts[stays])],
                    ["lang", "phrase", "n_words", "n"],
                )

    return phrases_in


def phrase_counts(docs: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``n`` of every phrase of up to ``max_words``
    words that occurs ``min_count`` times or more; the empty phrase counts a language's words."""
    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), whole_text().cast("binary").alias("text"))
    windows = rows.mapInArrow(_windows_of(max_words), "window binary, n bigint")
    stream = windows.repartitionByRange("window").sortWithinPartitions("window")
    found = stream.mapInArrow(_phrases_in(max_words, min_count), "lang string, phrase string, n_words int, n bigint")
    return found.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _with_count(cuts: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """``cuts`` with the count of one of their parts, by a merge of both in the order of that part."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt")
    known = counts.where("n_words > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name), salts)
    salted = cuts.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(_SALTS)).cast("int"))
    return salted.join(known.hint("merge"), ["lang", part, "salt"]).drop("salt")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``max_words`` words: ``lang``, ``rank``,
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two parts, the
    language's words ``n`` and ``score``, all counts ``bigint``.

    * Words stand between spaces and tabs; a phrase does not cross ``. , ; : ! ?`` or
      the end of a line.  A-Z are lower-cased.
    * ``score`` is a million times a * a / (l * r), rounded down, at the cut that
      makes it lowest (the first of several).
    * A phrase goes if one longer phrase that contains it has ``absorbed_percent`` in a
      hundred of its occurrences or more.
    * Ties in score go to the more frequent phrase, then in byte order.

    Null texts count as empty, a null ``lang`` as ``und``.  Repeated rows count each time.
    """
    run_dir = new_run_dir(docs.sparkSession, "collocations")
    counts = materialize(phrase_counts(docs, max_words, min_count), f"{run_dir}/counts")

    words = F.split("phrase", " ")
    cuts = (
        counts.where("n_words > 1")
        .select("lang", "phrase", "n_words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
        .withColumn("first", F.array_join(F.slice(words, 1, F.col("k")), " "))
        .withColumn("rest", F.array_join(F.slice(words, F.col("k") + 1, F.col("n_words") - F.col("k")), " "))
    )
    cuts = materialize(_with_count(_with_count(cuts, counts, "first", "l"), counts, "rest", "r"), f"{run_dir}/cuts")

    # a phrase inside a much longer one is also inside one that has a word more, at least as frequent
    shorter = F.array(
        F.when((F.col("k") == F.col("n_words") - 1) & (100 * F.col("a") >= absorbed_percent * F.col("l")), F.col("first")),
        F.when((F.col("k") == 1) & (100 * F.col("a") >= absorbed_percent * F.col("r")), F.col("rest")),
    )
    absorbed = cuts.where("n_words > 2").select("lang", F.explode(F.array_compact(shorter)).alias("phrase")).distinct()

    # decimals of 38 digits hold the products of counts up to 10^16
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alr"}
    scored = cuts.withColumn("above", exact["a"] * exact["a"] * F.lit(1_000_000)).withColumn("below", exact["l"] * exact["r"])
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = (
        scored.groupBy("lang", "phrase", "a").agg(lowest)
        .join(absorbed, ["lang", "phrase"], "left_anti")
        .select("lang", "phrase", "a", "cut.*")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
    )
    totals = counts.where("n_words = 0").select("lang", "n")
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
