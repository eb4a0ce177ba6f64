"""Exact deduplication by Grace hashing: keep one document of every group of equal texts.

1. Each input task drops the copies it sees itself: it links every row to the first row with equal content in
   a table of bounded size. A text copied into a third of all rows shrinks to a few rows per task.
2. Only those first rows are shuffled, by a hash of their content. A task fills an open-addressing table that
   compares complete contents. Once the table is full, rows not in it go to spill files by the next bits of
   their hash, and each file is then read the same way, so every bucket ends up fitting.
3. Small rows (ids and lengths) carry the groups back to all documents over the links, whose groups are small.

The spill files belong to one task, like Spark's own spills: no other task reads them, they go when the task
ends, and a lost task writes its own again.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quotacast.llm.text import ASCII_SPACE, stored

# Content bytes one table may hold, and the number of spill files a full table spreads its other rows over.
TABLE_BYTES = 128 << 20
FANOUT_BITS = 4


class ContentTable:
    """Open-addressing hash table from complete contents to the id of the row that brought them first."""

    def __init__(self) -> None:
        self._slots = [-1] * 1024
        self._entries: list[tuple[int, bytes, int]] = []
        self.n_bytes = 0

    def _slot(self, key: int, content: bytes | None) -> int:
        """The slot of ``content``, or the free slot where it belongs."""
        slots, entries, mask = self._slots, self._entries, len(self._slots) - 1
        at = key & mask
        while slots[at] >= 0:
            entry = entries[slots[at]]
            if entry[0] == key and content is not None and entry[1] == content:
                break
            at = (at + 1) & mask
        return at

    def find(self, key: int, content: bytes) -> int | None:
        """The id stored for ``content``, or None."""
        held = self._slots[self._slot(key, content)]
        return None if held < 0 else self._entries[held][2]

    def add(self, key: int, content: bytes, row: int) -> None:
        """Store new content; it must not be in the table."""
        if 2 * len(self._entries) >= len(self._slots):
            self._slots = [-1] * (4 * len(self._slots))
            for i, entry in enumerate(self._entries):
                self._slots[self._slot(entry[0], None)] = i
        self._slots[self._slot(key, content)] = len(self._entries)
        self._entries.append((key, content, row))
        self.n_bytes += len(content) + 64


def _link_copies(batches: Iterable[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    """Add ``link``: the row id of an earlier row of this task with equal content, or the row's own id."""
    table = ContentTable()
    spaces = ASCII_SPACE.encode()
    for batch in batches:
        links = []
        texts = batch.column("text").cast(pa.large_binary())
        for row, text in zip(batch.column("row_id").to_pylist(), texts):
            content = (text.as_py() or b"").translate(None, spaces)
            key = hash(content)
            link = table.find(key, content)
            if link is None:
                if table.n_bytes > table_bytes:
                    table = ContentTable()
                table.add(key, content, row)
                link = row
            links.append(link)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(links, pa.int64())], [*batch.schema.names, "link"])


def _group_contents(
    batches: Iterable[pa.RecordBatch], table_bytes: int, spill_dir: str, level: int = 0
) -> Iterator[pa.RecordBatch]:
    """Give every (link, key, content) row the link of the first row with equal content, as ``same_as``."""
    table, files, writers = ContentTable(), {}, {}
    for batch in batches:
        links, same_as, spilled = [], [], {}
        keys = batch.column("key").to_pylist()
        for i, (link, content) in enumerate(zip(batch.column("link").to_pylist(), batch.column("content"))):
            content = content.as_py()
            first = table.find(keys[i], content)
            if first is None and table.n_bytes > table_bytes:
                bucket = (keys[i] >> (FANOUT_BITS * level)) & ((1 << FANOUT_BITS) - 1)
                spilled.setdefault(bucket, []).append(i)
                continue
            if first is None:
                table.add(keys[i], content, link)
                first = link
            links.append(link)
            same_as.append(first)
        for bucket, rows in spilled.items():
            if bucket not in writers:
                files[bucket] = os.path.join(spill_dir, f"{level}-{bucket}")
                writers[bucket] = pa.ipc.new_stream(files[bucket], batch.schema)
            writers[bucket].write_batch(batch.take(pa.array(rows)))
        yield pa.RecordBatch.from_arrays([pa.array(links, pa.int64()), pa.array(same_as, pa.int64())], ["link", "same_as"])
    del table
    for writer in writers.values():
        writer.close()
    for path in files.values():
        with pa.OSFile(path) as source:
            yield from _group_contents(pa.ipc.open_stream(source), table_bytes, spill_dir, level + 1)
        os.remove(path)


def _grace(batches: Iterable[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    with tempfile.TemporaryDirectory(prefix="grace-") as spill_dir:
        yield from _group_contents(batches, table_bytes, spill_dir)


def content_of(text: Column) -> Column:
    """The part of a text that counts for equality: all characters but white space."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_SPACE, "")


def equal_text_groups(
    documents: DataFrame, table_bytes: int = TABLE_BYTES, whole_rows: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Find the documents whose texts are equal when white space ``[\\x20\\x09-\\x0D]`` is deleted.

    Returns the documents as stored once (doc_id, text, row_id, link and, for ``whole_rows``, the struct
    document with all input columns), and one row per link: link, keep_id, keep_row (the row_id that stays)
    and group_size. The row with the most characters stays, then the smallest
    doc_id (missing ids last), then the first row; a missing text counts as empty.
    """
    columns = ["doc_id", "text", *([F.struct("*").alias("document")] if whole_rows else [])]
    numbered = documents.select(*columns, F.monotonically_increasing_id().alias("row_id"))
    schema = StructType([*numbered.schema.fields, StructField("link", LongType())])
    linked = stored(numbered.mapInArrow(partial(_link_copies, table_bytes=table_bytes), schema), "exact-dedup")
    firsts = (
        linked.where("row_id = link")
        .select("link", content_of(F.col("text")).alias("content"))
        .select("link", F.xxhash64("content").alias("key"), F.col("content").cast("binary").alias("content"))
    )
    same = firsts.repartition("key").mapInArrow(partial(_grace, table_bytes=table_bytes), "link long, same_as long")
    rank = F.struct(
        F.coalesce(F.length("text"), F.lit(0)).alias("n"), F.col("doc_id").isNotNull().alias("known"),
        (-F.col("doc_id")).alias("smaller"), (-F.col("row_id")).alias("earlier"),
    )
    local = linked.groupBy("link").agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("copies"))
    of_group = Window.partitionBy("same_as")
    groups = local.join(same, "link").select(
        "link", F.max("best").over(of_group).alias("best"), F.sum("copies").over(of_group).alias("group_size")
    )
    return linked, groups.select(
        "link", (-F.col("best.smaller")).alias("keep_id"), (-F.col("best.earlier")).alias("keep_row"), "group_size"
    )


def drop_equal_texts(documents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The documents, all columns kept, without those whose text equals that of a document that stays."""
    linked, groups = equal_text_groups(documents, table_bytes, whole_rows=True)
    stay = groups.select(F.col("keep_row").alias("row_id")).distinct()
    return linked.join(stay, "row_id", "left_semi").select("document.*")
