"""Suffix-array deduplication: remove passages that documents with smaller ids already hold.

Only places that can match are indexed. Every run of ``MATCH_BYTES`` bytes is filed under the smallest hash of the
short strings inside it, so equal passages have equal keys wherever they stand, and neighbouring places mostly
share one key and form one piece of text.

1. Documents are dealt into chunks once; every step works on these chunks.
2. Each chunk reports its keys, and learns which of them other chunks have too.
3. Pieces under shared keys meet in one task per group of keys. There a family of sorted suffix arrays is built
   in the order of document ids: a new batch is scanned against the levels so far, marked where it matches,
   and joins them; levels of equal size merge, so their number stays logarithmic.
4. The matched places go back to the chunks, where the bytes they cover are cut out.

A passage in very many documents leaves each chunk only once. The pieces at its two ends differ from document to
document, though, as they run into other text. Where a key gathers too many places for one task, its strings are
dealt out by their own hashes instead: equal strings still meet, and no task gets more than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATCH_BYTES = 50
CHUNK_BYTES = 6 << 20
CROWDED_PLACES = 1 << 17  # places under one key that still go to one task
_KEY_BYTES = 24  # shorter strings recur by chance in large corpora, longer ones make more and smaller pieces
_UNIT = 64  # places are reported in units, rounded up
_BATCH = 1 << 16  # suffixes in a new level
_LAST = np.iinfo(np.int64).max  # a missing doc_id comes after all others

_RANDOM = np.random.default_rng(11)
_BYTE_HASH = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RANDOM.integers(1, 2**63, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class SuffixFamily:
    """Sorted suffixes (cut at the match length) of all text added so far, in levels of growing size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Add a batch and tell which of its suffixes a document with a smaller id holds. Documents must come
        in the order of their ids, within a batch and from one batch to the next."""
        level, place = self._sorted(suffixes, docs)
        matched = level[1][place] < docs
        for strings, first_docs in self.levels:
            at = np.minimum(np.searchsorted(strings, suffixes), len(strings) - 1)
            matched |= (strings[at] == suffixes) & (first_docs[at] < docs)
        self.levels.append(level)
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, docs_a), (b, docs_b) = self.levels[-2:]
            self.levels[-2:] = [self._sorted(np.concatenate([a, b]), np.concatenate([docs_a, docs_b]))[0]]
        return matched

    @staticmethod
    def _sorted(suffixes: np.ndarray, docs: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """The distinct suffixes in order with the first document of each, and the place of every suffix."""
        order = np.argsort(suffixes, kind="stable")
        ordered = suffixes[order]
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        return (ordered[new], docs[order][new]), place


def _slide_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    n, out = 1, values
    while 2 * n <= width:
        out = np.minimum(out[:-n], out[n:])
        n *= 2
    return np.minimum(out[: len(values) - width + 1], out[width - n : len(values) - n + 1])


def pieces(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts, given one after another with their ends, into runs of places with the same key: keys, first
    place and number of places of each run. A place is the start of a stretch of ``MATCH_BYTES`` in one text."""
    if len(text) < MATCH_BYTES:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes, n = _BYTE_HASH[text], 1
    for factor in _FACTORS[:3]:  # hashes of 2, 4 and 8 bytes
        hashes = hashes[:-n] * factor + hashes[n:]
        n *= 2
    hashes = (hashes[: -2 * n] * _FACTORS[3] + hashes[n:-n]) * _FACTORS[3] + hashes[2 * n :]  # of 24 bytes
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    keys = _slide_min(hashes | np.uint64(1), MATCH_BYTES - _KEY_BYTES + 1)
    for end in ends[:-1]:
        keys[max(0, end - MATCH_BYTES + 1) : end] = 0
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    real = keys[starts] > 0
    return keys[starts[real]], starts[real], sizes[real]


def _chunk(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """A chunk's text as one array, the end and id of each document, and the ids as they came. Documents are
    put in the order of id and text, so each step sees the same places."""
    ids = table.column("doc_id").combine_chunks()
    docs = ids.cast(pa.int64()).fill_null(_LAST).to_numpy(zero_copy_only=False)
    texts = [t.as_py() or b"" for t in table.column("text").combine_chunks().cast(pa.large_binary())]
    order = sorted(range(len(texts)), key=lambda i: (docs[i], texts[i]))
    texts = [texts[i] for i in order]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([*map(len, texts)]), docs[order], ids.take(pa.array(order))


def _by_group(keys: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[int, slice]]]:
    """Order keys by group and key; each group present with its slice of that order."""
    groups = ((keys >> np.uint64(8)) % np.uint64(n_groups)).astype(np.int64)
    order = np.lexsort((keys, groups))
    starts = np.flatnonzero(np.r_[True, np.diff(groups[order]) != 0]) if len(keys) else np.empty(0, np.int64)
    bounds = zip(starts.tolist(), [*starts[1:].tolist(), len(keys)])
    return order, groups, ((int(groups[order[a]]), slice(a, b)) for a, b in bounds)


_KEYS = pa.schema([("chunk", pa.int64()), ("key_group", pa.int64()), ("keys", pa.binary()), ("units", pa.binary())])
_SHARED = pa.schema([("chunk", pa.int64()), ("key_group", pa.int64()), ("shared", pa.binary()), ("crowded", pa.binary())])
_PIECES = pa.schema(
    [("chunk", pa.int64()), ("key_group", pa.int64()), ("keys", pa.binary()), ("docs", pa.binary()), ("starts", pa.binary()),
     ("sizes", pa.binary()), ("text_bytes", pa.int64()), ("text", pa.binary()), ("matched", pa.binary())]
)
_MATCHED = pa.schema([("chunk", pa.int64()), ("matched", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'long'}" for f in schema)


def _report_keys(key: tuple, table: pa.Table, n_groups: int) -> pa.Table:
    text, ends, _, _ = _chunk(table)
    keys, _, sizes = pieces(text, ends)
    keys, number = np.unique(keys, return_inverse=True)
    units = np.minimum(-(-np.bincount(number, sizes, len(keys)) // _UNIT), 255).astype(np.uint8)
    order, _, groups = _by_group(keys, n_groups)
    rows = [{"chunk": key[0].as_py(), "key_group": g, "keys": keys[order[part]].tobytes(), "units": units[order[part]].tobytes()} for g, part in groups]
    return pa.Table.from_pylist(rows, _KEYS)


def _find_shared(key: tuple, table: pa.Table, crowded_places: int) -> pa.Table:
    """For each chunk's keys, a bit for those that another chunk has too, and one for those with more than
    ``crowded_places`` places in all chunks."""
    own = [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]
    keys, number, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    units = np.concatenate([np.frombuffer(u.as_py(), np.uint8) for u in table.column("units")])
    places = np.bincount(number, units, len(keys)) * _UNIT
    marks = [
        pa.array([np.packbits(np.isin(k, marked, assume_unique=True)).tobytes() for k in own], pa.binary())
        for marked in (keys[counts > 1], keys[places > crowded_places])
    ]
    return pa.table([table.column("chunk"), table.column("key_group"), *marks], schema=_SHARED)


def _send_strings(raw: bytes, runs: Iterator[tuple[int, int, int, bool]], matched: list[int], n_groups: int) -> Iterator[dict]:
    """The strings at each place of ``runs`` (first place, number of places, document, whether another chunk has
    the key), by their own hashes: each string once, with the chunk's first document that has it and its places there. Places
    in later documents are added to ``matched``."""
    held: dict[bytes, tuple[int, list[int]]] = {}
    sent: dict[int, list[bytes]] = {}
    for start, size, doc, elsewhere in runs:
        for place in range(start, start + size):
            string = raw[place : place + MATCH_BYTES]
            if string not in held:
                held[string] = doc, []
                if elsewhere:
                    sent.setdefault(xxhash.xxh64_intdigest(string) % n_groups, []).append(string)
            owner, places = held[string]
            if owner == doc:
                places.append(place)
            elif matched and matched[-2] + matched[-1] == place:
                matched[-1] += 1
            else:
                matched += (place, 1)
    for group, strings in sent.items():
        docs, places = zip(*map(held.__getitem__, strings))
        yield {
            "key_group": group, "docs": np.array(docs, np.int64).tobytes(), "starts": np.concatenate(places).astype(np.int64).tobytes(),
            "sizes": np.array([*map(len, places)], np.int64).tobytes(), "text_bytes": MATCH_BYTES * len(strings),
            "text": pa.compress(b"".join(strings), "zstd", asbytes=True),
        }


def _match_strings(rows: list[dict]) -> Iterator[dict]:
    """The places of each string that a document with a smaller id holds as well."""
    first: dict[bytes, int] = {}
    held = []
    for row in rows:
        text, docs = pa.decompress(row["text"], row["text_bytes"], "zstd", asbytes=True), np.frombuffer(row["docs"], np.int64)
        strings = [text[i : i + MATCH_BYTES] for i in range(0, len(text), MATCH_BYTES)]
        for string, doc in zip(strings, docs.tolist()):
            first[string] = min(first.get(string, doc), doc)
        held.append((row, strings, docs))
    for row, strings, docs in held:
        late = np.fromiter(map(first.__getitem__, strings), np.int64, len(strings)) < docs
        places = np.frombuffer(row["starts"], np.int64)[np.repeat(late, np.frombuffer(row["sizes"], np.int64))]
        if len(places):
            yield {"chunk": row["chunk"], "matched": np.stack([places, np.ones_like(places)], axis=1).tobytes()}


def _send_pieces(key: tuple, table: pa.Table, shared: pa.Table, n_groups: int) -> pa.Table:
    """The pieces under shared keys, each content once with the chunk's first document that has it; other
    documents of the chunk lose it right away. Under crowded keys the strings go out one by one."""
    if not len(table):
        return _PIECES.empty_table()
    text, ends, docs, _ = _chunk(table)
    keys, starts, sizes = pieces(text, ends)
    owner = np.searchsorted(ends, starts, "right")
    distinct, number = np.unique(keys, return_inverse=True)
    order, _, groups = _by_group(distinct, n_groups)
    bits = {r["key_group"]: [np.frombuffer(r[name], np.uint8) for name in ("shared", "crowded")] for r in shared.to_pylist()}
    elsewhere, crowded = np.zeros((2, len(distinct)), bool)
    for group, part in groups:
        for marks, packed in zip((elsewhere, crowded), bits[group]):
            marks[order[part]] = np.unpackbits(packed, count=part.stop - part.start).astype(bool)
    low, high = np.full(len(distinct), len(docs)), np.full(len(distinct), -1)
    np.minimum.at(low, number, owner)
    np.maximum.at(high, number, owner)
    chosen = np.flatnonzero((elsewhere | (low < high))[number])
    raw, first, sent, matched = text.tobytes(), {}, [], []
    for i, start, size, doc in zip(chosen.tolist(), starts[chosen].tolist(), sizes[chosen].tolist(), docs[owner[chosen]].tolist()):
        if first.setdefault(raw[start : start + size + MATCH_BYTES - 1], doc) < doc:
            matched += (start, size)
        else:
            sent.append(i)
    sent = np.array(sent, np.int64)
    apart = sent[crowded[number[sent]]]
    sent = sent[~crowded[number[sent]]]
    runs = zip(starts[apart].tolist(), sizes[apart].tolist(), docs[owner[apart]].tolist(), elsewhere[number[apart]].tolist())
    strings = [{"chunk": key[0].as_py(), **row} for row in _send_strings(raw, runs, matched, n_groups)]
    order, _, groups = _by_group(keys[sent], n_groups)
    rows = [*strings, {"chunk": key[0].as_py(), "key_group": key[0].as_py() % n_groups, "matched": np.array(matched, np.int64).tobytes()}]
    for group, part in groups:
        at = sent[order[part]]
        content = b"".join([raw[s : s + n + MATCH_BYTES - 1] for s, n in zip(starts[at].tolist(), sizes[at].tolist())])
        rows.append({
            "chunk": key[0].as_py(), "key_group": group, "keys": keys[at].tobytes(), "docs": docs[owner[at]].tobytes(),
            "starts": starts[at].astype(np.int64).tobytes(), "sizes": sizes[at].astype(np.int64).tobytes(),
            "text_bytes": len(content), "text": pa.compress(content, "zstd", asbytes=True),
        })
    return pa.Table.from_pylist(rows, _PIECES)


def _match_pieces(key: tuple, table: pa.Table) -> pa.Table:
    """Find the places of each piece that a document with a smaller id holds as well."""
    rows = [r for r in table.to_pylist() if r["keys"]]
    out = [{"chunk": r["chunk"], "matched": r["matched"]} for r in table.select(["chunk", "matched"]).to_pylist() if r["matched"]]
    out += _match_strings([r for r in table.to_pylist() if r["text"] and not r["keys"]])
    if not rows:
        return pa.Table.from_pylist(out, _MATCHED)
    joined = lambda name, kind=np.int64: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
    keys, docs, starts, sizes = joined("keys", np.uint64), joined("docs"), joined("starts"), joined("sizes")
    chunk = np.repeat([r["chunk"] for r in rows], [len(r["keys"]) // 8 for r in rows])
    text = b"".join(pa.decompress(r["text"], r["text_bytes"], "zstd", asbytes=True) for r in rows)
    offsets = np.cumsum(sizes + MATCH_BYTES - 1) - (sizes + MATCH_BYTES - 1)
    order = np.argsort(docs, kind="stable")
    found: list[tuple[int, int, int]] = []
    first: dict[bytes, int] = {}
    partly, kinds = [], {}
    for i, at, size, doc, k in zip(order.tolist(), offsets[order].tolist(), sizes[order].tolist(), docs[order].tolist(), keys[order].tolist()):
        content = text[at : at + size + MATCH_BYTES - 1]
        before = first.setdefault(content, doc)
        if before < doc:
            found.append((i, 0, size))
        else:
            partly.append(i)
            if kinds.setdefault(k, content) != content:
                kinds[k] = b""  # several different pieces have this key
    # Pieces whose key stands for one content only have no other piece to match.
    partly = np.array([i for i in partly if kinds[int(keys[i])] == b""], np.int64)
    family, windows = SuffixFamily(), np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), MATCH_BYTES)
    ends = np.cumsum(sizes[partly])
    cuts = [0, *np.unique(np.searchsorted(ends, np.arange(_BATCH, ends[-1], _BATCH)) + 1).tolist(), len(partly)] if len(partly) else []
    for a, b in zip(cuts, cuts[1:]):
        if a == b:
            continue
        batch = partly[a:b]
        piece = np.repeat(np.arange(len(batch)), sizes[batch])
        within = np.arange(len(piece)) - np.repeat(np.cumsum(sizes[batch]) - sizes[batch], sizes[batch])
        suffixes = np.ascontiguousarray(windows[offsets[batch][piece] + within]).view(f"S{MATCH_BYTES}").ravel()
        hit = family.add(suffixes, docs[batch][piece])
        opens = hit & np.r_[True, ~hit[:-1] | (piece[1:] != piece[:-1])]
        closes = hit & np.r_[~hit[1:] | (piece[1:] != piece[:-1]), True]
        for s, e in zip(np.flatnonzero(opens), np.flatnonzero(closes)):
            found.append((int(batch[piece[s]]), int(within[s]), int(within[e] - within[s] + 1)))
    if found:
        piece, within, size = np.array(found, np.int64).T
        places = np.stack([starts[piece] + within, size], axis=1)
        by_chunk = np.argsort(chunk[piece], kind="stable")
        of, first_row = np.unique(chunk[piece][by_chunk], return_index=True)
        for c, part in zip(of.tolist(), np.split(places[by_chunk], first_row[1:])):
            out.append({"chunk": c, "matched": part.tobytes()})
    return pa.Table.from_pylist(out, _MATCHED)


def _cut(key: tuple, table: pa.Table, matches: pa.Table, schema: pa.Schema) -> pa.Table:
    """Remove every byte that a matched place covers."""
    if not len(table):
        return schema.empty_table()
    text, ends, _, ids = _chunk(table)
    places = np.frombuffer(b"".join(m.as_py() for m in matches.column("matched")), np.int64).reshape(-1, 2)
    edges = np.zeros(len(text) + 1, np.int32)
    np.add.at(edges, places[:, 0], 1)
    np.add.at(edges, places[:, 0] + places[:, 1] + MATCH_BYTES - 1, -1)
    gone = np.cumsum(edges[:-1]) > 0
    rows = []
    for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
        lost = gone[start:end]
        removed = int(lost.sum())
        spans = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum()) if removed else 0
        rows.append((end - start, removed, spans, text[start:end][~lost].tobytes() if removed else text[start:end].tobytes()))
    n_bytes, n_removed, n_spans, kept = zip(*rows)
    return pa.table([ids, pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())], schema=schema)


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document without the bytes covered by a ``MATCH_BYTES`` long string that also stands in a document
    with a smaller doc_id.

    Texts are UTF-8 bytes, missing ones empty; strings are judged on the input, and overlaps count. Returns
    doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the remaining bytes, which may start or end
    inside a character). Missing ids come last; rows with equal ids take nothing from each other.
    """
    documents = documents.select("doc_id", "text")
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = 1 + n_bytes // CHUNK_BYTES
    chunks = documents.select(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n_chunks)).alias("chunk"), "doc_id", "text")
    own = lambda: chunks.groupBy("chunk")
    keys = own().applyInArrow(lambda key, table: _report_keys(key, table, n_chunks), _ddl(_KEYS))
    crowded_places = CROWDED_PLACES
    shared = keys.groupBy("key_group").applyInArrow(lambda key, table: _find_shared(key, table, crowded_places), _ddl(_SHARED))
    sent = own().cogroup(shared.groupBy("chunk")).applyInArrow(lambda key, table, marks: _send_pieces(key, table, marks, n_chunks), _ddl(_PIECES))
    matched = sent.groupBy("key_group").applyInArrow(_match_pieces, _ddl(_MATCHED))
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    kinds = pa.schema([("doc_id", pa.int64() if doc_id == "bigint" else pa.int32()), *((n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())])
    return own().cogroup(matched.groupBy("chunk")).applyInArrow(
        lambda key, table, places: _cut(key, table, places, kinds), f"doc_id {doc_id}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
