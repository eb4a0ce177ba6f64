"""URL filters as Bloom filter cascades: exact allow and block decisions without joining pages with rules.

A Bloom filter over the listed keys also accepts some other keys. Because every key that the corpus can ask
for is known, those false positives can be found and put into a second filter, its false positives (listed
keys) into a third, and so on until a level has none. A key belongs to the list when the first level that
refuses it has an odd number (counted from 0). The first filter takes some bits per listed key, the others much less.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotacast.llm.text import ascii_lower

# All filters of a cascade together are sent to every task, so their size is checked against this.
MAX_FILTER_BYTES = 256 << 20
_BUCKET_BITS = 8 * 4096  # bits in one value of Spark's bitmap_construct_agg


@dataclass(frozen=True)
class BloomFilter:
    """``n_hashes`` bits per key, packed eight to a byte."""

    bits: np.ndarray
    n_hashes: int
    seed: int

    def accepts(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which keys, given by two hashes each, have all their bits set."""
        n_bits, found = 8 * len(self.bits), np.ones(len(a), bool)
        for i in range(self.n_hashes):
            at = (a + (i + self.seed) * b) & (n_bits - 1)
            found &= (self.bits[at >> 3] >> (at & 7)) & 1 == 1
        return found


@dataclass(frozen=True)
class Cascade:
    """Exact set membership for every key of the universe that the cascade was built over."""

    levels: tuple[BloomFilter, ...]

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each key, given by its two hashes, is listed."""
        refused = np.full(len(a), len(self.levels))
        open_keys = np.arange(len(a))
        for depth, level in enumerate(self.levels):
            accepted = level.accepts(a[open_keys], b[open_keys])
            refused[open_keys[~accepted]] = depth
            open_keys = open_keys[accepted]
        return refused % 2 == 1


def _filter_over(keys: DataFrame, n_keys: int, bits_per_key: float, seed: int, room: int) -> BloomFilter:
    n_bits = 1 << max(15, math.ceil(math.log2(max(1, n_keys) * bits_per_key)))
    if n_bits // 8 > room:
        raise ValueError(f"the cascade needs more than {MAX_FILTER_BYTES} bytes; split the list by host")
    n_hashes = max(1, round(0.7 * bits_per_key))
    at = F.explode(F.array(*(F.expr(f"(a + {i + seed} * b) & {n_bits - 1}") for i in range(n_hashes)))).alias("at")
    chunks = (
        keys.select(at)
        .groupBy(F.expr("at div 32768").alias("chunk"))
        .agg(F.bitmap_construct_agg(F.expr("cast(at % 32768 as bigint)")).alias("bits"))
    )
    bits = np.zeros(n_bits // 8, np.uint8)
    for chunk, part in chunks.toLocalIterator():
        bits[chunk * _BUCKET_BITS // 8 : (chunk + 1) * _BUCKET_BITS // 8] = np.frombuffer(part, np.uint8)
    return BloomFilter(bits, n_hashes, seed)


def _accepted(keys: DataFrame, level: BloomFilter) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(level)

    @F.arrow_udf("boolean")
    def accepts(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(shared.value.accepts(a.to_numpy(zero_copy_only=False), b.to_numpy(zero_copy_only=False)))

    return keys.where(accepts("a", "b")).checkpoint()


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the ``listed`` keys from all others in ``universe``; both have a column ``key``.

    Listed keys outside the universe are never asked for and are left out. Repeated and missing keys are
    ignored. The hashes are 126 bits long; two keys sharing all of them are taken for one.
    """
    hashes = (F.expr("xxhash64(key) & 4611686018427387903").alias("a"), F.expr("xxhash64(1, key) & 2147483647 | 1").alias("b"))
    wanted = listed.where("key IS NOT NULL").select(*hashes).distinct()
    asked = universe.where("key IS NOT NULL").select(*hashes).distinct().checkpoint()
    inside, outside = asked.join(wanted, ["a", "b"], "left_semi"), asked.join(wanted, ["a", "b"], "left_anti")
    levels: list[BloomFilter] = []
    n_keys, room = inside.count(), MAX_FILTER_BYTES
    ratio = outside.count() / max(1, n_keys)
    while n_keys:
        # The first level leaves about as many false positives as listed keys; the others halve what is left.
        per_key = max(2.0, 1.44 * math.log2(max(2.0, ratio))) if not levels else 1.44
        level = _filter_over(inside, n_keys, per_key, 2 * len(levels) + 1, room)
        levels.append(level)
        room -= len(level.bits)
        inside, outside = _accepted(outside, level), inside
        n_keys = inside.count()
    return Cascade(tuple(levels))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for a missing URL or one without ``://``."""
    rest = F.coalesce(_after_scheme(url), F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def _n_labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _candidates(host: Column, path: Column, label_counts: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Every rule text that could fit a URL, longest first: each parent domain with each path prefix, as far as
    rules have that many labels and that long a path. A very long host thus gives no more texts than others."""
    domains = F.array(*(F.when(_n_labels(host) >= n, F.substring_index(host, ".", -n)) for n in label_counts))
    prefixes = F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths))
    keys = F.flatten(
        F.transform(F.filter(domains, F.isnotnull), lambda d: F.transform(F.filter(prefixes, F.isnotnull), lambda p: F.concat(d, p)))
    )
    return F.reverse(F.array_sort(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key")))))["key"]


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge every page by the longest rule that fits its URL.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits its host and all subdomains when
    the URL's path starts with the rule's path. A URL that no rule fits is allowed, with a missing rule; a
    rule listed with both verdicts blocks. Returns page_id, host, path, rule and verdict, one row per page;
    repeated pages are judged each, and further columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.select(
        F.concat("host", "path").alias("key"), _n_labels(F.col("host")).alias("labels"), F.length("path").alias("length"), "verdict"
    ).where("key IS NOT NULL")
    shapes = rules.agg(F.sort_array(F.collect_set("labels")), F.sort_array(F.collect_set("length"))).first()
    asked = pages.withColumn("keys", _candidates(F.col("host"), F.col("path"), *shapes) if shapes[0] else F.expr("array('')"))
    universe = asked.select(F.explode("keys").alias("key")).distinct()
    blocked = rules.where("verdict = 'block'").select("key")
    allowed = rules.where("verdict <> 'block'").select("key")
    cascades = pages.sparkSession.sparkContext.broadcast(
        (build_cascade(blocked, universe), build_cascade(allowed, universe))
    )

    @F.arrow_udf("struct<at: int, blocks: boolean>")
    def first_listed(a: pa.Array, b: pa.Array) -> pa.Array:
        """Position (from 1) of the first listed key of each row, 0 if none, and whether it blocks."""
        sizes = a.value_lengths().to_numpy(zero_copy_only=False)
        flat_a, flat_b = a.flatten().to_numpy(zero_copy_only=False), b.flatten().to_numpy(zero_copy_only=False)
        blocks, allows = (cascade.contains(flat_a, flat_b) for cascade in cascades.value)
        row = np.repeat(np.arange(len(sizes)), sizes)
        hits = np.flatnonzero(blocks | allows)
        rows, first = np.unique(row[hits], return_index=True)
        at, is_block = np.zeros(len(sizes), np.int32), np.zeros(len(sizes), bool)
        at[rows] = hits[first] - (np.cumsum(sizes) - sizes)[rows] + 1
        is_block[rows] = blocks[hits[first]]
        return pa.StructArray.from_arrays([pa.array(at), pa.array(is_block)], ["at", "blocks"])

    def hashed(expression: str) -> Column:
        return F.expr(f"transform(keys, key -> {expression})")

    found = asked.withColumn(
        "found", first_listed(hashed("xxhash64(key) & 4611686018427387903"), hashed("xxhash64(1, key) & 2147483647 | 1"))
    )
    return found.select(
        "page_id", "host", "path", F.when(F.col("found.at") > 0, F.get("keys", F.col("found.at") - 1)).alias("rule"),
        F.when(F.col("found.blocks"), "block").otherwise("allow").alias("verdict"),
    )
