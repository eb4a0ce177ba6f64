"""Benchmark decontamination: find documents that repeat benchmark items, also with single words replaced.

Test items are hashed under fixed masks that look at five words and ignore the others, so a replaced word at
an ignored place does no harm. A document's words are hashed under the same masks; where hashes meet, the two
texts are laid side by side and the words around the hit are compared. Two masks find every stretch of twelve
words with up to two replaced ones. A shorter item has to match as a whole; it is cut into one part more than
it may have replaced words, so one part is always intact, and each part is hashed with all its words.

Benchmark items are sent to the tasks in blocks of bounded size, each block against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places of the compared words under each mask.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
# An overlap is this many words in a row (or a whole shorter item) of which this share is equal.
OVERLAP_WORDS, OVERLAP_SHARE = 12, 0.8
# Characters of benchmark text sent to the tasks at once.
BLOCK_CHARS = 8_000_000
# Hits laid side by side at once, so texts and items that repeat one word stay within memory.
HITS_AT_ONCE = 1 << 20

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _PUNCTUATION, b"abcdefghijklmnopqrstuvwxyz" + b" " * len(_PUNCTUATION))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, A-Z in lower case, ASCII punctuation and white space left out."""
    return text.translate(_FOLD).split()


def _masked(ids: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Places where every compared word is known, and the hash of those words."""
    n = len(ids) - mask[-1]
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    known = np.ones(n, bool)
    for at in mask:
        known &= ids[at : at + n] >= 0
    places = np.flatnonzero(known)
    keys = np.zeros(len(places), np.uint64)
    for at in mask:
        keys = (keys ^ ids[places + at].astype(np.uint64)) * _MULTIPLIER
        keys ^= keys >> np.uint64(29)
    return places, keys


@dataclass
class SeedIndex:
    """Masked hashes of a block of benchmark items and the items' words as numbers."""

    item_ids: list[int | None]
    vocabulary: dict[bytes, int]
    ids: np.ndarray
    bounds: np.ndarray
    seeds: list[tuple[tuple[int, ...], np.ndarray, np.ndarray]]  # mask, sorted hashes and their places

    @classmethod
    def of(cls, items: list[tuple[int | None, bytes]]) -> SeedIndex:
        texts = [words_of(text) for _, text in items]
        vocabulary: dict[bytes, int] = {}
        ids = np.array([vocabulary.setdefault(w, len(vocabulary)) for ws in texts for w in ws], np.int64)
        bounds = np.cumsum([0, *map(len, texts)])
        item = np.repeat(np.arange(len(texts)), np.diff(bounds))
        short = np.diff(bounds) < OVERLAP_WORDS
        parts: dict[tuple[int, ...], list[int]] = {}
        for start, n in zip(bounds[:-1][short].tolist(), np.diff(bounds)[short].tolist()):
            replaced = n - math.ceil(OVERLAP_SHARE * n)
            for part in np.array_split(np.arange(n), replaced + 1) if n else ():
                parts.setdefault(tuple(range(len(part))), []).append(start + int(part[0]))
        seeds = []
        for mask, starts in [*((mask, None) for mask in MASKS), *parts.items()]:
            places, keys = _masked(ids, mask)
            if starts:
                wanted = np.isin(places, starts)
            else:
                wanted = (item[places] == item[places + mask[-1]]) & ~short[item[places]]
            order = np.argsort(keys[wanted], kind="stable")
            seeds.append((mask, keys[wanted][order], places[wanted][order]))
        return cls([i for i, _ in items], vocabulary, ids, bounds, seeds)

    def _alignments(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        """(item, shift) of every hit, each pair once in a step of about ``HITS_AT_ONCE`` hits; a place of the
        text is the item's place plus the shift."""
        width = len(ids) + len(self.ids) + 1
        for mask, keys, places in self.seeds:
            at, found = _masked(ids, mask)
            first = np.searchsorted(keys, found, "left")
            counts = np.searchsorted(keys, found, "right") - first
            hit = np.flatnonzero(counts)
            steps = np.cumsum(counts[hit]) // HITS_AT_ONCE
            for part in np.split(hit, np.flatnonzero(np.diff(steps)) + 1) if len(hit) else ():
                n = counts[part]
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                there = places[np.repeat(first[part], n) + nth]
                item = np.searchsorted(self.bounds, there, "right") - 1
                pairs = np.unique(item * width + np.repeat(at[part], n) - there + len(self.ids))
                yield np.stack([pairs // width, pairs % width - len(self.ids)], axis=1)

    def overlaps(self, text: bytes) -> list[tuple[int, int]]:
        """(item, equal words of the best stretch) for every benchmark item the text overlaps."""
        known = self.vocabulary
        ids = np.array([known.get(w, -1) for w in words_of(text)], np.int64)
        best: dict[int, int] = {}
        for item, shift in (pair for pairs in self._alignments(ids) for pair in pairs):
            start, end = max(self.bounds[item], -shift), min(self.bounds[item + 1], len(ids) - shift)
            if end - start <= best.get(int(item), 0):
                continue  # cannot hold more equal words than an alignment found before
            equal = self.ids[start:end] == ids[start + shift : end + shift]
            span = min(OVERLAP_WORDS, self.bounds[item + 1] - self.bounds[item])
            if len(equal) >= span:
                sums = np.r_[0, np.cumsum(equal)]
                if (sums[span:] - sums[:-span]).max() >= OVERLAP_SHARE * span:
                    best[int(item)] = max(best.get(int(item), 0), int(sums[-1]))
        return sorted(best.items())


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark as broadcast seed indexes of about ``BLOCK_CHARS`` characters each. Missing texts
    count as empty, and items without words are never found."""
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + chars // BLOCK_CHARS
    for block in range(n_blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        items = [(r.item_id, (r.text or "").encode()) for r in part.select("item_id", "text").distinct().sort("item_id", "text").collect()]
        yield benchmark.sparkSession.sparkContext.broadcast(SeedIndex.of(items))


def benchmark_overlaps(text: Column, block: Broadcast) -> Column:
    """For a text column, an array of item_id and matched_words, one entry per overlapped item of the block."""

    @F.arrow_udf("array<struct<item_id: bigint, matched_words: int>>")
    def overlaps(texts: pa.Array) -> pa.Array:
        index = block.value
        rows = [
            [{"item_id": index.item_ids[i], "matched_words": n} for i, n in index.overlaps(t.as_py() or b"")]
            for t in texts.cast(pa.large_binary())
        ]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("matched_words", pa.int32())])))

    return overlaps(text)


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and matched_words for every document that overlaps a benchmark item."""
    documents = documents.select("doc_id", "text")
    found = [
        documents.select("doc_id", F.inline(benchmark_overlaps(F.col("text"), block)))
        for block in benchmark_blocks(benchmark)
    ]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that overlap no benchmark item."""
    for block in benchmark_blocks(benchmark):
        documents = documents.where(F.size(benchmark_overlaps(F.col("text"), block)) == 0)
    return documents
