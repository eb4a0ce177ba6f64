"""Line deduplication: drop boilerplate lines that many documents share.

Line hashes are range-partitioned together with the document they stand in, so one line found in a third of
all documents spreads over many tasks; inside a task they are sorted by document and position, and only the
first occurrence in each document counts. What comes back to the texts is one compressed bitmap per document
(64 lines to a word, no entry for a document that loses nothing), never the lines themselves. Everything runs
on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotacast.llm.text import ASCII_SPACE, ascii_lower, stored

VERY_COMMON = 1000

_LINE = ("hash_a", "hash_b")
_DOCUMENT = ("doc_id", "text_hash")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def shared_line_bitmaps(documents: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """One row per document that loses lines: doc_id, text_hash, keep (array of 64-bit words, bit i of word w
    set when line 64 * w + i stays).

    Two lines are the same when their keys are: white space stripped at both ends, A-Z in lower case. Keys
    shorter than ``min_length`` characters never count. A document is a doc_id with its text; repeated rows
    are one document. Keys are compared by 128 bits of hash.
    """
    hashed = (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))))
        .withColumn("key", _line_key(F.col("col")))
        .where(F.length("key") >= min_length)
        .select(*_DOCUMENT, "pos", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"))
    )
    lines = stored(hashed, "line-hashes")
    in_document = Window.partitionBy(*_LINE, *_DOCUMENT).orderBy("pos")
    occurrences = lines.repartitionByRange(*_LINE, *_DOCUMENT).withColumn("nth", F.row_number().over(in_document))
    shared = stored(
        occurrences.groupBy(*_LINE).agg(F.count_if(F.col("nth") == 1).alias("documents"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("documents") >= min_documents),
        "shared-lines",
    )
    # At most VERY_COMMON lines can hold that share of all rows each. They are sent to the lines where those are;
    # the others meet by hash, and none of them fills a task.
    very_common = F.col("rows") > lines.count() / VERY_COMMON
    common = F.broadcast(shared.where(very_common).select(*_LINE))
    others = lines.join(common, list(_LINE), "left_anti").join(shared.where(~very_common), list(_LINE), "left_semi")
    dropped = lines.join(common, list(_LINE), "left_semi").unionByName(others)
    word = F.floor(F.col("pos") / 64).cast("int")
    bit = F.expr("shiftleft(1L, pos % 64)")
    words = dropped.groupBy(*_DOCUMENT, word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    sparse = words.groupBy(*_DOCUMENT).agg(
        F.max("word").alias("last"), F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")
    )
    keep = F.transform(
        F.sequence(F.lit(0), F.col("last")),
        lambda w: F.bitwise_not(F.coalesce(F.try_element_at("dropped", w), F.lit(0).cast("long"))),
    )
    return sparse.select(*_DOCUMENT, keep.alias("keep"))


def drop_shared_lines(documents: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """Every document without the lines whose key stands in at least ``min_documents`` documents.

    Returns doc_id, n_lines (before dropping), n_dropped and text (the other lines joined by a line feed), one
    row per input row. A missing or empty text is one empty line and stays empty text.
    """
    bitmaps = shared_line_bitmaps(documents, min_documents, min_length).withColumnsRenamed(
        {"doc_id": "of_doc", "text_hash": "of_text"}
    )
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    matched = texts.join(
        bitmaps, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")), "left"
    )

    def stays(_line: Column, i: Column) -> Column:
        bits = F.coalesce(F.get("keep", F.floor(i / 64).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(bits, i % 64) == 1

    lines = _lines(F.col("text"))
    kept = matched.select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"), F.filter(lines, stays).alias("kept")
    )
    return kept.select(
        "doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"),
    )
