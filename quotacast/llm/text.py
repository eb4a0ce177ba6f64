"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast.session import work_dir

# The characters [\x20\x09-\x0D]; ``bytes.split()`` without arguments splits at the same set.
ASCII_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, crc32 of its id as text modulo ``folds``; -1 for a missing id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % F.lit(folds), F.lit(-1))


def stored(df: DataFrame, name: str, **options: int) -> DataFrame:
    """``df`` written once as Parquet to the session's shared work folder and read back.

    Later steps read the same rows however often they run, also after the loss of an executor. ``options`` are
    those of Spark's Parquet writer.
    """
    path = work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, max_bytes: int = 4 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """The batch's texts as UTF-8 (missing ones empty) in runs of about ``max_bytes``, with each run's first row."""
    start, run, size = 0, [], 0
    for i, text in enumerate(batch.column("text").cast(pa.large_binary())):
        run.append(text.as_py() or b"")
        size += len(run[-1])
        if size >= max_bytes:
            yield start, run
            start, run, size = i + 1, [], 0
    if run:
        yield start, run
