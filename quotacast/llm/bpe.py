"""Byte-pair encoding and decoding of whole documents with a public vocabulary.

A task splits texts into words and encodes each distinct word once. Many words are merged together: their
symbols lie in one flat array, and every round finds each word's lowest-ranked pair by binary search over the
sorted pair keys and merges it everywhere in that word. The result equals that of the ``tokenizers`` library
for vocabularies with an end-of-word suffix, lower case and dropped white space.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quotacast.llm.text import text_slices

# Distinct words a task remembers before it starts afresh.
CACHE_WORDS = 500_000
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def _byte_symbols() -> list[str]:
    """The visible character that stands for each byte: printable Latin-1 as it is, others from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (chr(0x100 + i) for i in range(256))
    return [chr(b) if b in shown else next(hidden) for b in range(256)]


class WordBpe:
    """A BPE vocabulary with an end-of-word suffix, read from the text of a ``tokenizers`` JSON file."""

    def __init__(self, spec: str) -> None:
        content = json.loads(spec)
        model = content["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        symbols = _byte_symbols()
        self._inner = np.array([vocab[s] for s in symbols], np.int64)
        self._final = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self._forget()

    def _pair_ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each given place; the number of merges where none can be made."""
        after = np.minimum(at + 1, len(ids) - 1)
        keys = (ids[at] << 32) | ids[after]
        found = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        merges = (self._keys[found] == keys) & (word[at] == word[after]) & (after > at)
        return np.where(merges, self._ranks[found], len(self._ranks))

    def _merge_all(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one flat array, and the number of ids of each word."""
        lengths = np.array([len(w) for w in words], np.int64)
        flat = np.frombuffer(b"".join(words), np.uint8)
        ids, word = self._inner[flat], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        ids[ends] = self._final[flat[ends]]
        done_ids, done_word = [], []
        rank = self._pair_ranks(ids, word, np.arange(len(ids)))
        none = len(self._ranks)
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(ids)]))
            finished = lowest == none
            if finished.any():
                done_ids.append(ids[finished])
                done_word.append(word[finished])
            at = np.flatnonzero((rank == lowest) & ~finished)
            # In a run of overlapping pairs (aaaa) only every second one merges, counted from the left.
            if len(at) > 1:
                nth = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) > 1], nth, 0))
                at = at[(nth - run) % 2 == 0]
            ids[at] = self._merged[rank[at]]
            # Only pairs that begin or end with a merged symbol get a new rank.
            stale, stays = np.zeros(len(ids), bool), ~finished
            stale[at] = stale[np.maximum(at - 1, 0)] = True
            stays[at + 1] = False
            # The symbol before a merged one may itself be swallowed; the one it went into is then stale already.
            ids, word, rank, stale = ids[stays], word[stays], rank[stays], stale[stays]
            changed = np.flatnonzero(stale)
            rank[changed] = self._pair_ranks(ids, word, changed)
        if not done_ids:
            return np.empty(0, np.int64), lengths
        flat_ids, flat_word = np.concatenate(done_ids), np.concatenate(done_word)
        return flat_ids[np.argsort(flat_word, kind="stable")], np.bincount(flat_word, minlength=len(words))

    def _pieces(self, chunk: str) -> list[int | bytes]:
        """Special token ids and byte words of a text without white space."""
        out: list[int | bytes] = []
        for part in self._special.split(chunk) if self._special else [chunk]:
            if part in self.special:
                out.append(self.special[part])
            else:
                # Lower case is taken letter by letter: a final sigma is a sigma.
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += [w.encode() for w in _WORDS.findall(lower)]
        return out

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts without white space in one flat array, and the number of ids of each."""
        pieces = [self._pieces(c) for c in chunks]
        flat = [p for ps in pieces for p in ps]
        special = np.array([isinstance(p, int) for p in flat], bool)
        merged, counts = self._merge_all([p for p in flat if isinstance(p, bytes)])
        sizes = np.ones(len(flat), np.int64)
        sizes[~special] = counts
        ids, single = np.empty(sizes.sum(), np.int32), np.repeat(special, sizes)
        ids[~single], ids[single] = merged, [p for p in flat if isinstance(p, int)]
        chunk = np.repeat(np.arange(len(chunks)), [len(ps) for ps in pieces])
        return ids, np.bincount(chunk, sizes, len(chunks)).astype(np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all UTF-8 texts in one flat array, and the number of ids of each. Distinct words are encoded
        once and remembered for later calls."""
        words = [text.split() for text in texts]
        flat = [w for ws in words for w in ws]
        distinct = dict.fromkeys(flat)
        if len(self._known) > CACHE_WORDS:
            self._forget()
        if new := [w for w in distinct if w not in self._known]:
            ids, sizes = self.encode_chunks([w.decode() for w in new])
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._starts = np.r_[self._starts, len(self._ids) + np.cumsum(sizes) - sizes]
            self._sizes, self._ids = np.r_[self._sizes, sizes], np.r_[self._ids, ids]
        word = np.fromiter(map(self._known.__getitem__, flat), np.int64, len(flat))
        sizes = self._sizes[word]
        ends = np.cumsum(sizes)
        ids = self._ids[np.arange(sizes.sum()) + np.repeat(self._starts[word] - ends + sizes, sizes)]
        return ids, np.diff(np.r_[0, ends][np.cumsum([0, *map(len, words)])])

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._starts, self._sizes, self._ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts joined by blanks, ids outside the vocabulary left out."""
        return " ".join(filter(None, map(self.tokens.get, ids.tolist())))


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, read where the job starts; tasks get it from there."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def _vocabulary(spec: str) -> WordBpe:
    return WordBpe(spec)


def _encode(batches: Iterable[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    bpe = _vocabulary(spec.value)
    for batch in batches:
        for start, texts in text_slices(batch):
            ids, sizes = bpe.encode(texts)
            rows = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), rows], ["doc_id", "ids"])


def encode_documents(documents: DataFrame, spec: str) -> DataFrame:
    """doc_id and ids (array of token ids) of every whole text; ``spec`` is the vocabulary's JSON text.

    A missing or empty text has no ids. Strings of special tokens in a text become those tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(spec)
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(partial(_encode, spec=shared), f"doc_id {doc_id}, ids array<int>")


def _decode(batches: Iterable[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    bpe = _vocabulary(spec.value)
    for batch in batches:
        column = batch.column("ids")
        ids, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().fill_null(0).to_numpy())
        for start in range(0, len(batch), 256):
            stops = ends[start : start + 256]
            starts = np.r_[ends[start - 1] if start else 0, stops[:-1]]
            rows = [ids[a:b] for a, b in zip(starts, stops)]
            texts = pa.array([bpe.decode(row) for row in rows], pa.string())
            packed = pa.array([row.astype("<u4").tobytes() for row in rows], pa.binary())
            part = batch.slice(start, 256)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("ids"), packed, texts], ["doc_id", "ids", "id_bytes", "text"]
            )


def decode_documents(encoded: DataFrame, spec: str) -> DataFrame:
    """doc_id, ids, id_bytes (little-endian unsigned 32-bit integers) and the decoded text of every row of
    ``encode_documents``; no ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)
    doc_id = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode, spec=shared), f"doc_id {doc_id}, ids array<int>, id_bytes binary, text string"
    )

