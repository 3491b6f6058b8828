"""Drop lines that many documents repeat, keeping each once.

Lines are compared by key: stripped of white space at both ends, A-Z
lower-cased.  Only 128-bit hashes of keys are sorted; the texts stay where they
are and get back a bitmap of the lines to drop.

1. Each line long enough gives its key's hash, document and position, written once.
2. These are range-partitioned by hash and document, so a key that fills a third of
   the documents spans many partitions.  Each partition gathers its stretch by key and
   document and passes on one row per key: the first document (that with the largest
   id) and the number of documents.
3. Documents other than a key's first lose the key's lines.  Their positions
   become a sparse bitmap per document: 64 lines a word, untouched words left
   out.

Repeated keys and bitmaps go to every task where they are counted few, so neither a
common line's occurrences nor texts move; beyond that they are joined by a shuffle.
Everything is a DataFrame expression; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksman.llm.text import lower_ascii, whole_text
from marksman.operators.scale import broadcast_if_small, materialize, new_run_dir

#: White space stripped from both ends of a line.
_BLANK = " \t\n\x0b\x0c\r"

#: What one SQL statement says the result is, for keys of 20 characters in 3 documents.
REPEATED_LINES_SQL = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS pos FROM texts),
keyed AS (
  SELECT *, translate(trim(line, E' \t\n\x0b\x0c\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM numbered
),
repeated AS (
  SELECT key, max(doc_id) AS first_doc FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
marked AS (
  SELECT k.*, coalesce(k.doc_id <> r.first_doc, FALSE) AS dropped FROM keyed k LEFT JOIN repeated r USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """The hash, in two halves, document and position of every line whose key has ``min_chars`` characters or more."""
    line = F.btrim(F.col("line"), F.lit(_BLANK))
    key = lower_ascii(line)
    return (
        docs.select("doc_id", F.posexplode(_lines(whole_text())).alias("pos", "line"))
        .where(F.char_length(line) >= min_chars)
        .select("doc_id", "pos", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("key"), key).alias("h2"))
    )


def drop_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id`` and ``dropped``, a map from word number to 64 bits, for each
    document that loses lines: line ``64 * w + b`` goes if bit ``b`` of word ``w`` is set.

    A key of at least ``min_chars`` characters found in at least ``min_docs``
    documents stays in the document with the largest ``doc_id``, all its lines
    there included, and loses its lines elsewhere.
    """
    run_dir = new_run_dir(docs.sparkSession, "line_dedup")
    occurrences = materialize(_occurrences(docs, min_chars), f"{run_dir}/occurrences")
    # grouping by the columns of the ranges needs no further shuffle
    held = materialize(
        occurrences.repartitionByRange("h1", "h2", F.desc("doc_id")).groupBy("h1", "h2", "doc_id").agg(F.collect_list("pos").alias("places")),
        f"{run_dir}/held",
    )
    repeated = held.groupBy("h1", "h2").agg(F.max("doc_id").alias("first_doc"), F.count("*").alias("n_docs")).where(F.col("n_docs") >= min_docs)
    repeated = materialize(repeated, f"{run_dir}/repeated")
    word, bit = F.shiftright("pos", 6), F.expr("shiftleft(1L, pos & 63)")
    bitmaps = (
        held.join(broadcast_if_small(repeated), ["h1", "h2"])
        .where(F.col("doc_id") != F.col("first_doc"))
        .select("doc_id", F.explode("places").alias("pos"))
        .groupBy("doc_id", word.alias("word")).agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )
    return materialize(bitmaps, f"{run_dir}/bitmaps")


def kept_lines(text: Column, dropped: Column) -> Column:
    """The lines of ``text`` whose bit in ``dropped`` is not set; a null bitmap keeps all."""
    def stays(_line: Column, pos: Column) -> Column:
        bits = F.coalesce(F.try_element_at(dropped, F.shiftright(pos, 6)), F.lit(0))
        return F.getbit(bits, pos.bitwiseAND(63)) == 0

    return F.when(dropped.isNull(), _lines(text)).otherwise(F.filter(_lines(text), stays))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id``, ``text`` without the repeated lines, ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line.  ``doc_id`` names a document; rows
    that repeat it are taken as parts of the same one, cleaned alike.
    """
    bitmaps = drop_bitmaps(docs, min_chars, min_docs)
    text = whole_text()
    return (
        docs.select("doc_id", text.alias("text"))
        .join(broadcast_if_small(bitmaps), "doc_id", "left")
        .select("doc_id", F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
                kept_lines(F.col("text"), F.col("dropped")).alias("kept"))
        .select("doc_id", F.array_join("kept", "\n").alias("text"), "n_lines",
                (F.col("n_lines") - F.size("kept")).alias("n_dropped"))
    )
