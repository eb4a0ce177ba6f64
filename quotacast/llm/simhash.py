"""SimHash near-duplicate detection by a self-join over binary tries.

Equal fingerprints collapse first. Two fingerprints within d bits agree on at least one of d + 1 blocks of
bits, so fingerprints meet in one task per shared block. Where too many share one, the same holds for the rest of
their bits: they are dealt out again by blocks of those. In a task they form a binary trie, held as a sorted
array whose nodes are ranges: the join walks pairs of nodes together from the top bit down, counts the bits in
which the two sides differ, and drops a pair as soon as the count exceeds the budget. A task reports only links that
connect something new, at most one per fingerprint, and the groups grow together across tasks afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast.llm.components import connected_components
from quotacast.llm.text import stored

_BLOCK_ROWS = 1 << 16  # shingle hashes counted at once
_PAIRS = 1 << 20  # node pairs widened at once
CROWDED = 200_000  # more fingerprints than this that share a block are dealt out again


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text: bit i is set when more than half of the shingle hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _BLOCK_ROWS):
        part = hashes[start : start + _BLOCK_ROWS].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed long. Shingles are runs of ``shingle_words`` words, A-Z in lower
    case; a shorter text is one shingle, a missing or empty one has fingerprint 0."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = [simhash(t.as_py() or b"", shingle_words) for t in texts.cast(pa.large_binary())]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return of(text)


class _Forest:
    """Which rows are connected so far; every row points to the first row of its tree."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (jumped := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = jumped


def join_tries(prints: np.ndarray, starts: np.ndarray, budget: int) -> np.ndarray:
    """Connect the fingerprints of each trie that differ in at most ``budget`` bits.

    ``prints`` (uint64) holds one sorted run of distinct fingerprints per trie, beginning at ``starts``.
    Returns for every row the first row of its connected group.
    """
    forest = _Forest(len(prints))
    ends = np.r_[starts[1:], len(prints)]
    several = ends - starts > 1
    lo, hi = starts[several], ends[several]
    todo = [(0, np.stack([lo, hi, lo, hi, np.zeros(len(lo), np.int64)]))]
    ones_before: dict[int, np.ndarray] = {}
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > _PAIRS:
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a_lo, a_hi, b_lo, b_hi, differing = pairs
        single = (a_hi - a_lo == 1) & (b_hi - b_lo == 1)
        if single.any():
            a, b = a_lo[single], b_lo[single]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= budget
            forest.link(a[near], b[near])
            a_lo, a_hi, b_lo, b_hi, differing = pairs[:, ~single]
        if not len(a_lo):
            continue
        if depth not in ones_before:
            bit = (prints >> np.uint64(63 - depth)) & np.uint64(1)
            ones_before[depth] = np.r_[0, np.cumsum(bit.astype(np.int64))]
        ones = ones_before[depth]
        a_mid, b_mid = a_hi - (ones[a_hi] - ones[a_lo]), b_hi - (ones[b_hi] - ones[b_lo])
        other = a_lo != b_lo
        wider = [
            np.stack([a_lo, a_mid, b_lo, b_mid, differing]),
            np.stack([a_mid, a_hi, b_mid, b_hi, differing]),
            np.stack([a_lo, a_mid, b_mid, b_hi, differing + 1]),
            np.stack([a_mid, a_hi, b_lo, b_mid, differing + 1])[:, other],
        ]
        pairs = np.concatenate(wider, axis=1)
        alone = (pairs[0] == pairs[2]) & (pairs[1] - pairs[0] == 1)
        keep = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= budget) & ~alone
        todo.append((depth + 1, pairs[:, keep]))
    return forest.root


def _links(batches: Iterable[pa.RecordBatch], budget: int) -> Iterator[pa.RecordBatch]:
    """Links within each block value; rows come sorted by block, value and fingerprint."""

    def joined(table: pa.Table) -> pa.RecordBatch:
        block, value, prints = (table.column(c).to_numpy() for c in ("block", "value", "fingerprint"))
        starts = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (value[1:] != value[:-1])])
        # Signed order puts fingerprints with the top bit first; turning that bit makes the order unsigned.
        root = join_tries(prints.view(np.uint64) ^ np.uint64(1 << 63), starts, budget)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        block, value = batch.column("block").to_numpy(), batch.column("value").to_numpy()
        # Rows before the last trie of this batch are complete; the last one may go on in the next batch.
        last = int(np.argmax((block == block[-1]) & (value == value[-1])))
        before = held[-1].slice(len(held[-1]) - 1) if held else None
        goes_on = before and (before.column("block")[0].as_py(), before.column("value")[0].as_py()) == (block[0], value[0])
        if last or not goes_on:
            if done := [*held, *([batch.slice(0, last)] if last else [])]:
                yield joined(pa.Table.from_batches(done))
            held = []
        held.append(batch.slice(last))
    if held:
        yield joined(pa.Table.from_batches(held))


def _finer_blocks(block: int, parts: int) -> list[int]:
    """A block of bits (set in ``block``) with each of ``parts`` equal shares of the other bits added."""
    others = [i for i in range(64) if not block >> i & 1]
    return [block | sum(1 << int(i) for i in share) for share in np.array_split(others, parts) if len(share)]


def _by_shared_block(prints: DataFrame, parts: int) -> DataFrame:
    """Fingerprints with each block of bits, and its value, under which they have to meet. No value is left
    with more than ``CROWDED`` fingerprints; only whether there are such values is known to the driver."""
    signed = lambda block: F.lit(block - (1 << 64) if block >> 63 else block).cast("long")
    blocks, done = [0], []
    rows = prints.select("fingerprint", signed(0).alias("block"))
    while True:
        finer = {block: _finer_blocks(block, parts) for block in blocks}
        next_blocks = F.create_map(*(c for block, more in finer.items() for c in (signed(block), F.array(*map(signed, more)))))
        dealt = rows.select("fingerprint", F.explode(F.element_at(next_blocks, F.col("block"))).alias("block"))
        dealt = dealt.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("block")))
        crowded = dealt.groupBy("block", "value").count().where(F.col("count") > CROWDED).select("block", "value").checkpoint()
        blocks = sorted({more for found in finer.values() for more in found})
        if crowded.isEmpty() or (1 << 64) - 1 in blocks:
            return reduce(DataFrame.unionByName, [*done, dealt])
        # One row for each ``CROWDED`` fingerprints at most, so these fit every task.
        crowded = F.broadcast(crowded)
        done.append(dealt.join(crowded, ["block", "value"], "left_anti").select("fingerprint", "block", "value"))
        rows = dealt.join(crowded, ["block", "value"], "left_semi").select("fingerprint", "block")


def near_duplicate_groups(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others, by at most ``max_distance`` bits.

    ``prints`` has doc_id and fingerprint. Returns both and component_id, the smallest doc_id of the group.
    Documents with a missing id join their group but never name it.
    """
    prints = prints.select("doc_id", "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    links = (
        _by_shared_block(distinct, max_distance + 1)
        .repartition("block", "value")
        .sortWithinPartitions("block", "value", "fingerprint")
        .mapInArrow(partial(_links, budget=max_distance), "a long, b long")
    )
    roots = connected_components(links)
    named = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    names = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return prints.join(named.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each near-duplicate group, all columns kept: the one with the smallest doc_id (missing
    ids last, then the first row)."""
    rows = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row_id"), "doc_id",
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"), F.struct("*").alias("document"),
        ),
        "near-duplicates",
    )
    groups = near_duplicate_groups(rows.select(F.col("row_id").alias("doc_id"), "fingerprint"), max_distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    stay = (
        groups.withColumnRenamed("doc_id", "row_id").join(rows.select("row_id", "doc_id"), "row_id")
        .groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_id")
    )
    return rows.join(stay, "row_id", "left_semi").select("document.*")
