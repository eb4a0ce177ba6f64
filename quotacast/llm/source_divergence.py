"""How the sources of one language differ in the words they use.

Every group of documents (a language and a source) has a smoothed share of each term, also of terms it lacks, so
two groups differ in all terms of their language. Most of those differences are between two terms that both
lack, or that one of them lacks, and follow from the groups' baselines alone. Only terms that both groups hold
need their own look, and they are found as a sparse matrix product is: a group walks through its terms, and every
term's list of holders adds to one dense row with a place per peer. Pairs of postings never leave a task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotacast.llm.text import ascii_lower, stored

# Shares are whole numbers, this many to one.
SCALE = 1_000_000_000
# Distinct terms a task counts before it hands them on, bytes of a text split at once, postings in one block of
# terms, and differences computed at once.
TASK_TERMS = 1_000_000
RUN_BYTES = 4 << 20
BLOCK_POSTINGS = 100_000
_CELLS = 1 << 22

# Every ASCII character but letters separates terms; letters count in lower case.
_FOLD = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def _runs(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a few megabytes at a time."""
    text = text.translate(_FOLD)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + RUN_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per group and term; each group also gets one row without a term."""
    uses: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)
    held = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            holders = documents[lang, source]
            n = len(terms) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                    pa.array([None, *terms], pa.binary()).cast(pa.string()), pa.array([0, *terms.values()], pa.int64()),
                    pa.array([0, *map(holders.__getitem__, terms)], pa.int64()),
                ],
                ["lang", "source", "term", "uses", "documents"],
            )
        uses.clear()
        documents.clear()

    for batch in batches:
        groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for group, text in zip(groups, batch.column("text").cast(pa.large_binary())):
            counts, seen = uses[group], set()
            held -= len(counts)
            for terms in _runs(text.as_py() or b""):
                counts.update(terms)
                seen.update(terms)
            documents[group].update(seen)
            held += len(counts)
            if held > TASK_TERMS:
                yield from rows()
                held = 0
    yield from rows()


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, uses and documents (how many hold the term), one row per group and term, and one row
    with a missing term per group. A missing text, lang or source is an empty one."""
    groups = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    counted = documents.select(*groups, "text").mapInArrow(_count, "lang string, source string, term string, uses long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def _share(uses: Column, all_uses: Column, terms: Column) -> Column:
    """Smoothed share of a term: 1 + floor(SCALE * (uses + 2) / (all uses + 2 * terms)), exact for any counts."""
    scaled = (uses + 2).cast("decimal(19,0)") * F.lit(SCALE)
    total = (all_uses + 2 * terms).cast("decimal(19,0)")
    return F.lit(1).cast("long") + F.call_function("div", scaled, total)


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pair_rows(peers: pa.Table, postings: pa.Table) -> np.ndarray:
    """Differences of every two groups, summed over one block of terms.

    ``peers`` has the groups' baselines (the share of a term a group lacks); ``postings`` the shares of the terms
    that groups hold.
    """
    base = peers.column("base").to_numpy()
    n = len(base)
    place = {s: i for i, s in enumerate(peers.column("source").to_pylist())}
    source = np.array([place[s] for s in postings.column("source").to_pylist()], np.int64)
    terms = postings.column("term").combine_chunks().dictionary_encode()
    term, n_terms = terms.indices.to_numpy(), len(terms.dictionary)
    share = postings.column("share").to_numpy()
    # Term-major index: the holders of term t stand from starts[t] to starts[t + 1].
    by_term = np.lexsort((source, term))
    holder, held = source[by_term], share[by_term]
    starts = np.searchsorted(term[by_term], np.arange(n_terms + 1))
    by_source = np.lexsort((term, source))
    row_starts = np.searchsorted(source[by_source], np.arange(n + 1))

    # What a group's terms add against a peer that lacks them, over the baselines' own difference. Many terms of a
    # group have the same share.
    alone = np.zeros((n, n), np.int64)
    for i in range(n):
        values, times = np.unique(share[by_source[row_starts[i] : row_starts[i + 1]]], return_counts=True)
        step = max(1, _CELLS // n)
        for at in range(0, len(values), step):
            extra = _difference(values[at : at + step, None], base) - _difference(base[i], base)
            alone[i] += times[at : at + step] @ extra

    out = np.empty((n, n), np.int64)
    for i in range(n):
        row = n_terms * _difference(base[i], base) + alone[i] + alone[:, i]
        own = by_source[row_starts[i] : row_starts[i + 1]]
        step = max(1, _CELLS // n)
        for at in range(0, len(own), step):
            mine = own[at : at + step]
            first, sizes = starts[term[mine]], np.diff(starts)[term[mine]]
            # Places of all holders of all these terms, one list after another.
            ends = np.cumsum(sizes)
            places = np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)
            peer, q, p = holder[places], held[places], np.repeat(share[mine], sizes)
            both = _difference(p, q) - _difference(p, base[peer]) - _difference(base[i], q) + _difference(base[i], base[peer])
            np.add.at(row, peer, both)
        out[i] = row
    return out


def _pairs(postings: pa.Table, peers: pa.Table) -> pa.Table:
    """One row per ordered pair of groups with its difference over this block of terms."""
    n = len(peers)
    sums = _pair_rows(peers, postings) if len(postings) else np.zeros((n, n), np.int64)
    a, b = np.nonzero(~np.eye(n, dtype=bool))
    source, lang = peers.column("source").combine_chunks(), peers.column("lang").combine_chunks()
    return pa.table({"lang": lang.take(pa.array(a)), "source": source.take(pa.array(a)), "item": source.take(pa.array(b)), "value": sums[a, b]})


def source_divergence(documents: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Which sources of a language differ most, and which terms set a source apart: lang, source, part, item,
    value and rank (from 1, largest value first, then by item).

    Terms are runs of letters, A-Z in lower case; everything beyond ASCII counts as a letter. A language keeps
    the terms that at least ``min_documents`` of its documents hold. Part ``pair`` has one row per other source of
    the language, with (p - q)^2 / (p + q) summed over all kept terms. Part ``term`` has the ``top_terms`` terms
    that the source uses more than its language does. All numbers are whole. A source without terms takes part
    like any other; repeated rows are documents of their own; an empty table gives no rows.
    """
    counts = stored(term_counts(documents), "term-counts")
    # One row per term with all its holders, of which there are no more than sources.
    index = (
        counts.where("term IS NOT NULL").groupBy("lang", "term")
        .agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "uses")).alias("holders"))
        .where(F.col("documents") >= min_documents).drop("documents")
    )
    index = stored(index, "term-index")
    langs = index.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_uses").alias("all_lang_uses"))
    held = index.select("lang", "term", "lang_uses", F.inline("holders"))
    sizes = held.groupBy("lang", "source").agg(F.sum("uses").alias("all_uses"))
    groups = (
        counts.where("term IS NULL").select("lang", "source").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("all_uses", "terms", "all_lang_uses")])
    )
    groups = stored(groups, "source-sizes")
    postings = stored(
        held.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", _share(F.col("uses"), F.col("all_uses"), F.col("terms")).alias("share"),
            _share(F.col("lang_uses"), F.col("all_lang_uses"), F.col("terms")).alias("lang_share"),
        ),
        "term-shares",
    )

    blocks = postings.count() // BLOCK_POSTINGS + 1
    in_block = postings.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    in_block = in_block.select("lang", "block", "source", "term", "share")
    # The share of a term that a group lacks; a language that keeps no term needs none.
    lacking = _share(F.lit(0), F.col("all_uses"), F.greatest("terms", F.lit(1)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    peers = groups.select("lang", "source", lacking.alias("base"), every_block.alias("block"))
    pairs = (
        in_block.groupBy("lang", "block").cogroup(peers.groupBy("lang", "block"))
        .applyInArrow(_pairs, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    p, q = F.col("share"), F.col("lang_share")
    apart = F.call_function("div", (p - q) * (p - q), p + q)
    terms = postings.where(p > q).select("lang", "source", F.col("term").alias("item"), apart.alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))
