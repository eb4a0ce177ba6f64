"""Token counts of whole documents, for sizing batches and training budgets before anything is encoded for good.

Texts are cut where no token can cross, each distinct piece is encoded by the ``tokenizers`` library in batches of
about equal size in bytes, and only the numbers of tokens leave the task. The counts equal those of encoding
every text in one go.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotacast.functions.text import WHITE_SPACE
from quotacast.llm.text import text_slices

# Bytes encoded in one call, and bytes of distinct pieces a task remembers before it starts afresh.
BATCH_BYTES = 1 << 18
CACHE_BYTES = 64 << 20
# Characters after which a piece without white space is cut at the next safe place.
LONG_PIECE = 1 << 16

# White space to the library: Python's, less the four separators 0x1C-0x1F.
_SPACE = "".join(c for c in WHITE_SPACE if not "\x1c" <= c <= "\x1f")


class TokenCounter:
    """Counts the tokens of texts under a byte-level vocabulary, given as the text of a ``tokenizers`` JSON file."""

    def __init__(self, spec: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        content = json.loads(spec)
        self._library = Tokenizer.from_str(spec)
        self._library.no_truncation()
        self._library.no_padding()
        before, added = content["pre_tokenizer"] or {}, content["added_tokens"]
        if content["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
            raise ValueError("only byte-level vocabularies without a normalizer can be counted piece by piece")
        special = "".join(t["content"] for t in added)
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added) or set(special) & set(_SPACE):
            raise ValueError("special tokens must not reach into the white space around them")
        # No token holds white space after anything else, so a text may be cut before every run of white space.
        self._pieces = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
        # Nor does a token hold a letter and then something that is none. Special tokens may, so their own
        # characters don't count.
        self._cut = regex.compile(rf"(?<=\p{{L}})[^\p{{L}}{regex.escape(special, special_only=False)}]")
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._bytes = 0

    def _split(self, text: str) -> list[str]:
        """The text in pieces that no token crosses."""
        pieces = self._pieces.findall(text)
        if len(text) <= LONG_PIECE or max(map(len, pieces)) <= LONG_PIECE:
            return pieces
        return [part for piece in pieces for part in self._split_long(piece)]

    def _split_long(self, piece: str) -> Iterator[str]:
        start = 0
        while cut := self._cut.search(piece, start + LONG_PIECE):
            yield piece[start : cut.start()]
            start = cut.start()
        yield piece[start:]

    def _encode(self, pieces: list[str]) -> None:
        """Remember the number of tokens of each piece, encoding about ``BATCH_BYTES`` at a time."""
        ends = np.cumsum([len(p.encode()) for p in pieces])
        for batch in np.split(np.arange(len(pieces)), np.flatnonzero(np.diff(ends // BATCH_BYTES)) + 1):
            texts = [pieces[i] for i in batch]
            encoded = self._library.encode_batch_fast(texts, add_special_tokens=False)
            self._known.update(zip(texts, map(len, encoded)))
        self._bytes += int(ends[-1])

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Number of tokens of each UTF-8 text."""
        if self._bytes > CACHE_BYTES:
            self._forget()
        pieces = [self._split(t.decode()) for t in texts]
        if new := [p for p in dict.fromkeys(chain.from_iterable(pieces)) if p not in self._known]:
            self._encode(new)
        sizes = np.cumsum([len(p) for p in pieces])
        counts = np.fromiter(map(self._known.__getitem__, chain.from_iterable(pieces)), np.int64, sizes[-1])
        return np.diff(np.r_[0, np.cumsum(counts)][np.r_[0, sizes]])


@lru_cache(maxsize=2)
def _counter(spec: str) -> TokenCounter:
    return TokenCounter(spec)


def count_tokens(documents: DataFrame, spec: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text; ``spec`` is the vocabulary's JSON text.

    A missing or empty text has no bytes and no tokens. Nothing is added at the ends; strings of special tokens
    inside a text count as those tokens. Repeated rows stay, and other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(spec)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counter = _counter(shared.value)
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.empty(0, np.int64), *(counter.count(t) for _, t in text_slices(rows))]))

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return documents.select("doc_id", n_bytes.alias("n_bytes"), n_tokens("text").alias("n_tokens"))
