"""Language-model scores from a probabilistic suffix tree over words.

The tree's nodes are contexts: the last word, the last two, and so on up to the depth it is trained with. A context stays in the tree only if its
next-word distribution, tested on occurrences left out in turn, diverges from that of its shorter suffix. A text is
scored word by word in the state of the longest context that stayed; each state mixes its own next-word counts
with the probabilities of its shorter suffix, down to the plain word counts.

The tree grows with the corpus and is never held in one place. Every run of words (a word, or a context with its
next word) is known by a 64-bit key. Texts are numbered once in slices, and contexts grow by one word at a time. At
each length the slices send what they know about their distinct keys (occurrences, then how many different next words
a context has, then what it gains in the test) to groups of keys, which add it up and send the totals back. A
frequent context is no burden to any group, since a slice sends it once. No count is too small to be kept: only a
context seen once, which cannot pass the test, is not made longer, since longer ones are seen once as well.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quotacast.llm.text import stored, text_slices

MAX_DEPTH = 2
SLICE_BYTES = 6 << 20  # text numbered together
GROUP_BYTES = 8 << 20  # training text for each group of keys
FINISHED_IN = 3  # batches of slices
SLICES_PER_FILE = 8  # Parquet holds the rows of a file in memory until there are 100

END = b" "  # stands for the end of a text; no word contains a blank
_ADDED = 0.1
_END_KEY = np.uint64(xxhash.xxh64_intdigest(END))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
# Amounts are added up as whole numbers of these parts, so that totals do not depend on the order of the slices.
_TYPE_PARTS, _GAIN_PARTS = 2.0**20, 2.0**30
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SENT = "slice long, key_group long, kind long, keys binary, amounts binary"
_TOTALS = "slice long, key_group long, kind long, step long, totals binary, n_keys long"
_TABLE = "key_group long, keys binary, n binary, weight binary"
_ANSWERED = "slice long, key_group long, n binary, weight binary"


def _number_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in slices: hashes of the distinct words, and every text as word numbers with END after it."""
    texts: list[bytes] = []
    ids: list[pa.Array] = []
    first = size = 0

    def flush() -> pa.RecordBatch:
        found = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_binary()).view(pa.large_string())))
        words = found.flatten()
        real = pc.greater(pc.binary_length(words), 0)  # blanks around a text leave empty words
        ends = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))][found.offsets.to_numpy()]
        coded = words.filter(real).dictionary_encode()
        distinct = [*coded.dictionary.view(pa.large_binary()).to_pylist(), END]
        codes = np.insert(coded.indices.to_numpy(), ends[1:], len(distinct) - 1).astype(np.int32)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
        doc_ids = pa.concat_arrays(ids)
        columns = [pa.array([first]), pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids), pa.array([len(codes)])]
        columns += [pa.array([_pack(x)], pa.binary()) for x in (np.diff(ends) + 1, hashes, codes)]
        return pa.RecordBatch.from_arrays(columns, ["slice", "doc_ids", "n_tokens", "sizes", "words", "codes"])

    for batch in batches:
        for start, part in text_slices(batch, SLICE_BYTES):
            if not texts:
                first = batch.column("row_id")[start].as_py()
            texts += part
            ids.append(batch.column("doc_id").slice(start, len(part)))
            size += sum(map(len, part))
            if size >= SLICE_BYTES:
                yield flush()
                texts, ids, size = [], [], 0
    if texts:
        yield flush()


def _stored(df: DataFrame, name: str, **options: int) -> DataFrame:
    """``df`` stored, and the shuffle files that led to it freed at once instead of when the session ends."""
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return stored(df, name, **options)
    finally:
        conf.set(_FREE_SHUFFLES, before)


def _slices(documents: DataFrame) -> DataFrame:
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    numbered = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row_id"))
    columns = f"slice long, doc_ids array<{doc_id}>, n_tokens long, sizes binary, words binary, codes binary"
    return _stored(numbered.mapInArrow(_number_texts, columns), "word-slices", maxRecordsPerFile=SLICES_PER_FILE)


def _pack(values: np.ndarray) -> bytes:
    """Numbers byte by byte: all first bytes, then all second ones, compressed, after their length. Keys, which come
    in order, are replaced by their distances."""
    values = np.diff(values, prepend=np.uint64(0)) if values.dtype == np.uint64 else values
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[8:], size, codec="zstd", asbytes=True), np.uint8).reshape(width, size // width)
    values = np.ascontiguousarray(planes.T).view(kind).ravel()
    return np.cumsum(values, dtype=np.uint64) if kind is np.uint64 else values


def _joined(packed: Iterable[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(_unpack(p, kind) for p in packed)])


def _rows(rows: list[dict], ddl: str) -> pa.Table:
    fields = [f.split() for f in ddl.split(", ")]
    return pa.Table.from_pylist(rows, pa.schema([(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in fields]))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, one place of each, and the number of every key among them."""
    # Sorting the keys' upper bits with the places below them is several times faster than sorting places by key.
    bits = np.uint64(len(keys).bit_length())
    order = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    order = (order & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():  # different keys with the same upper bits
        order = np.argsort(keys)
        ordered = keys[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]][: len(keys)]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], order[new], number


def _longer(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The keys of contexts with their next words."""
    mixed = contexts * _FACTORS[0] + words
    mixed ^= mixed >> np.uint64(32)
    mixed *= _FACTORS[1]
    mixed ^= mixed >> np.uint64(29)
    return mixed * _FACTORS[0]


def _by_group(keys: np.ndarray, n_groups: int) -> Iterator[tuple[int, slice]]:
    """Each group of keys present, with its part of the ordered keys."""
    edges = np.array([(g << 64) // n_groups for g in range(1, n_groups)], np.uint64)
    bounds = np.r_[0, np.searchsorted(keys, edges), len(keys)]
    return ((int(g), slice(bounds[g], bounds[g + 1])) for g in np.flatnonzero(np.diff(bounds)))


@dataclass
class _Learned:
    """What a slice of training text knows in the end: each word's probabilities, and its part of the tree."""

    known: np.ndarray
    base: np.ndarray
    score: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # keys, occurrences, weight of the shorter suffix


@dataclass
class _Level:
    """The contexts of one length in a slice, where they were seen more than once: their places, and by number the
    context before each place and the context with its next word."""

    places: np.ndarray
    context: np.ndarray
    number: np.ndarray
    longer: np.ndarray  # keys of contexts with their next words
    used: np.ndarray  # numbers of the contexts
    n: np.ndarray | None = None  # occurrences of contexts with their next words
    weight: np.ndarray | None = None  # of the shorter suffix, by context
    tested: np.ndarray | None = None  # numbers of contexts that may pass
    kept: np.ndarray | None = None


def _learn(part: dict, depth: int, n_tokens: int, n_words: int) -> Generator[dict[int, tuple], dict[int, np.ndarray], _Learned]:
    """Grow the contexts of a slice. Yields distinct keys with amounts, and is sent their totals over all slices:
    occurrences (0) of the next length, together with different next words (1) of contexts one word shorter and what
    those two words shorter gain (2), of which it learns only whether it is enough. With the occurrences it learns
    which of the keys it has to file in the tree (3)."""
    hashes, codes, sizes = _unpack(part["words"], np.uint64), _unpack(part["codes"], np.int32), _unpack(part["sizes"], np.int64)
    first, _, rank = _distinct(hashes)
    at = rank[codes]  # number of the run of words that ends at each place
    words, starts = hashes[codes], np.cumsum(sizes) - sizes
    totals = yield {0: (first, np.bincount(at, minlength=len(first)))}
    counts, filed = totals[0], [totals[3]]
    known = counts[at]
    base = (known + _ADDED) / (n_tokens + _ADDED * (n_words + 1))
    others = (known - 1 + _ADDED) / (n_tokens - 1 + _ADDED * (n_words + 1))  # judged by all other occurrences
    keys, n, levels = [first], [counts], []
    for d in range(1, depth + 3 if depth else 1):
        asked = {}
        if d <= depth:
            before = np.r_[-1, at[:-1]]
            before[starts] = np.searchsorted(first, _END_KEY) if d == 1 else -1
            places = np.flatnonzero((before >= 0) & (n[-1][before] > 1)) if len(n[-1]) else np.empty(0, np.int64)
            context = before[places]
            longer, _, number = _distinct(_longer(keys[-1][context], words[places]))
            used = np.flatnonzero(np.bincount(context, minlength=len(keys[-1])))
            levels.append(_Level(places, context, number, longer, used))
            asked[0] = longer, np.bincount(number, minlength=len(longer))
            at = np.full(len(at), -1)
            at[places] = number
        if 1 <= d - 1 <= depth:
            # Each next word adds 1 to the different ones, in as many parts as it occurs.
            level, own = levels[d - 2], keys[d - 2]
            types = np.bincount(level.context, 1 / level.n[level.number], len(own))
            asked[1] = own[level.used], np.rint(types[level.used] * _TYPE_PARTS)
        if 1 <= d - 2 <= depth:
            level, own, seen = levels[d - 3], keys[d - 3], n[d - 3]
            mass, shorter = level.weight[level.context], others[level.places]
            judged = (level.n[level.number] - 1 + mass * shorter) / (seen[level.context] - 1 + mass)
            others[level.places] = judged
            # Every occurrence bears its share of the log of their number, which the gain has to exceed.
            share = np.log(np.maximum(seen, 1)) / np.maximum(seen, 1)
            gain = np.bincount(level.context, np.log(judged / shorter) - share[level.context], len(own))
            asked[2] = own[level.tested], np.rint(gain[level.tested] * _GAIN_PARTS)
        totals = yield asked
        if 0 in totals:
            levels[-1].n = totals[0]
            keys.append(levels[-1].longer)
            n.append(totals[0])
            filed.append(totals[3])
        if 1 in totals:
            # The more different next words there are, the more new ones will come. Where none came twice, every
            # occurrence is a loss.
            level, seen = levels[d - 2], n[d - 2]
            level.weight = np.zeros(len(seen))
            level.weight[level.used] = 1 + totals[1]
            level.tested = level.used[totals[1] < seen[level.used]]
        if 2 in totals:
            level, seen = levels[d - 3], n[d - 3]
            level.kept = np.zeros(len(seen), bool)
            level.kept[level.tested] = totals[2] > 0
    score, tree, wanted = base.copy(), [], np.ones(len(first), bool)
    for level, own, seen, here_filed in zip(levels, keys, n, filed):
        weight = np.where(level.kept, level.weight, 0)
        here = np.flatnonzero(level.kept[level.context])
        places, context, number = level.places[here], level.context[here], level.number[here]
        score[places] = (level.n[number] + weight[context] * score[places]) / (seen[context] + weight[context])
        wanted = (wanted | level.kept) & here_filed
        tree.append((own[wanted], seen[wanted], weight[wanted]))
        wanted = np.zeros(len(level.longer), bool)
        wanted[number] = True
    wanted &= filed[-1]
    tree.append((keys[-1][wanted], n[-1][wanted], np.zeros(wanted.sum())))
    return _Learned(known, base, score, tree)


def _resume(part: dict, totals: pa.Table, step: int, sizes: tuple) -> dict[int, tuple] | _Learned:
    """Grow a slice's contexts with the totals of all steps before ``step``: the next amounts, or what was learned."""
    rows = totals.sort_by("key_group").to_pylist()
    growing = _learn(part, *sizes)
    try:
        asked = next(growing)
        for done in range(step):
            own = [r for r in rows if r["step"] == done]
            totals_of = {kind: _joined((r["totals"] for r in own if r["kind"] == kind), np.int64) for kind in asked}
            if 0 in asked:
                totals_of |= {0: (totals_of[0] >> 1) + asked[0][1].astype(float), 3: totals_of[0] & 1 == 0}
            asked = growing.send(totals_of)
    except StopIteration as end:
        return end.value
    return asked


def _send_amounts(key: tuple, table: pa.Table, totals: pa.Table, step: int, sizes: tuple, n_groups: int) -> pa.Table:
    out = []
    for part in table.to_pylist():
        for kind, (keys, amounts) in _resume(part, totals, step, sizes).items():
            amounts, row = amounts.astype(np.int64), {"slice": part["slice"], "kind": kind}
            out += [row | {"key_group": g, "keys": _pack(keys[at]), "amounts": _pack(amounts[at])} for g, at in _by_group(keys, n_groups)]
    return _rows(out, _SENT)


def _add_up(key: tuple, table: pa.Table, step: int) -> pa.Table:
    """The totals of a group's keys, for each slice in the order of the keys it sent. Occurrences are those in other
    slices, mostly 0, doubled and with 1 added for all slices but one, which will file the key; of the gains only
    whether they are positive matters."""
    sent = [_unpack(p.as_py(), np.uint64) for p in table.column("keys")]
    distinct, place, number = _distinct(np.concatenate(sent))
    filed_elsewhere = np.ones(len(number), np.int64)
    filed_elsewhere[place] = 0
    amounts, kind = _joined((p.as_py() for p in table.column("amounts")), np.int64), key[1].as_py()
    totals = np.bincount(number, amounts)
    found = (2 * (totals[number] - amounts) + filed_elsewhere, np.rint(totals / _TYPE_PARTS)[number], (totals > 0)[number])[kind].astype(np.int64)
    parts = np.split(found, np.cumsum([len(x) for x in sent])[:-1])
    row = {"key_group": key[0].as_py(), "kind": kind, "step": step, "n_keys": 0}
    out = [row | {"slice": s, "totals": _pack(x)} for s, x in zip(table.column("slice").to_pylist(), parts)]
    out[0]["n_keys"] = len(distinct)
    return _rows(out, _TOTALS)


def _finish(key: tuple, table: pa.Table, totals: pa.Table, step: int, sizes: tuple, n_groups: int, schema: pa.Schema) -> pa.Table:
    """A slice's part of the tree by group of keys, and in a row of its own the scores of its texts."""
    out = []
    for i, part in enumerate(table.drop_columns("doc_ids").to_pylist()):
        learned = _resume(part, totals, step, sizes)
        scores = _text_scores(table.column("doc_ids")[i].values, _unpack(part["sizes"], np.int64), learned.known, learned.base, learned.score)
        texts = pa.StructArray.from_arrays(scores, fields=list(schema.field("texts").type.value_type))
        rows = [
            {"key_group": g, "keys": _pack(keys[at]), "n": _pack(n[at].astype(np.int64)), "weight": _pack(weight[at].astype(np.int64))}
            for keys, n, weight in learned.levels for g, at in _by_group(keys, n_groups)
        ]
        tree = _rows(rows, _TABLE)
        out.append(tree.append_column(schema.field("texts"), pa.nulls(len(tree), schema.field("texts").type)))
        empty = [pa.nulls(1, f.type) for f in tree.schema]
        out.append(pa.table([*empty, pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts).cast(schema.field("texts").type)], schema=schema))
    return pa.concat_tables([schema.empty_table(), *out])


def _text_scores(doc_ids: pa.Array, sizes: np.ndarray, known: np.ndarray, base: np.ndarray, score: np.ndarray) -> list[pa.Array]:
    total = lambda values: pa.array(np.add.reduceat(values, np.cumsum(sizes) - sizes))
    return [doc_ids, pa.array(sizes), total((known > 0).astype(np.int64)), total(np.log10(base)), total(np.log10(score))]


def _score_columns(documents: DataFrame) -> tuple[str, list[pa.Field]]:
    doc_id = documents.schema["doc_id"].dataType
    fields = [pa.field("doc_id", to_arrow_type(doc_id)), *(pa.field(c, pa.int64()) for c in ("n_tokens", "n_known")), *(pa.field(c, pa.float64()) for c in ("base_score", "score"))]
    return f"doc_id {doc_id.simpleString()}, n_tokens long, n_known long, base_score double, score double", fields


@dataclass(frozen=True)
class LanguageModel:
    """The stored suffix tree with the counts of all words, and the scores of the texts it was learned from."""

    table: DataFrame
    training_scores: DataFrame
    depth: int
    n_groups: int
    train_tokens: int
    distinct_tokens: int


def train(documents: DataFrame, max_depth: int = MAX_DEPTH) -> LanguageModel:
    """Learn word counts and the suffix tree from every whole text of ``documents``.

    The model's ``training_scores`` are what ``score_documents`` gives for the same texts, without looking up again.
    """
    n_groups = 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES
    slices = _slices(documents)
    n_tokens, n_words = slices.agg(F.sum("n_tokens")).first()[0] or 0, 0
    totals = [documents.sparkSession.createDataFrame([], _TOTALS)]

    def resumed(parts: DataFrame, so_far: DataFrame, function: Callable[..., pa.Table], columns: str, **more: object) -> DataFrame:
        given = partial(function, step=len(totals) - 1, sizes=(max_depth, n_tokens, n_words), n_groups=n_groups, **more)
        return parts.groupBy("slice").cogroup(so_far.groupBy("slice")).applyInArrow(lambda key, rows, found: given(key, rows, found), columns)

    for step in range(3 + max_depth if max_depth else 1):
        sent = resumed(slices.drop("doc_ids"), reduce(DataFrame.unionByName, totals), _send_amounts, _SENT)
        added = sent.groupBy("key_group", "kind").applyInArrow(lambda key, rows: _add_up(key, rows, step), _TOTALS)
        totals.append(_stored(added, "key-totals"))
        if step == 0:
            n_words = totals[-1].agg(F.sum("n_keys")).first()[0] or 0
    columns, fields = _score_columns(documents)
    schema = pa.schema([*_rows([], _TABLE).schema, pa.field("texts", pa.list_(pa.struct(fields)))])
    struct = ", ".join(c.replace(" ", ": ", 1) for c in columns.split(", "))
    columns, so_far, learned = f"{_TABLE}, texts array<struct<{struct}>>", reduce(DataFrame.unionByName, totals), []
    for batch in range(FINISHED_IN):  # one after the other, since each moves its slices with all their totals
        mine = F.pmod(F.xxhash64("slice"), F.lit(FINISHED_IN)) == batch
        learned.append(_stored(resumed(slices.where(mine), so_far.where(mine), _finish, columns, schema=schema), "suffix-tree"))
    learned = reduce(DataFrame.unionByName, learned)
    tree, scores = learned.where("key_group IS NOT NULL").drop("texts"), learned.where("key_group IS NULL").selectExpr("inline(texts)")
    return LanguageModel(tree, scores, max_depth, n_groups, n_tokens, n_words)


def _all_keys(part: dict, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each depth and place of a slice, the key of the word with that many words before it, and the key of
    those words alone; 0 where the text has fewer. The word before a text's first one is END."""
    words = _unpack(part["words"], np.uint64)[_unpack(part["codes"], np.int32)]
    sizes = _unpack(part["sizes"], np.int64)
    starts = np.cumsum(sizes) - sizes
    keys, contexts = np.zeros((2, depth + 1, len(words)), np.uint64)
    keys[0] = words
    for d in range(1, depth + 1):
        contexts[d, 1:] = keys[d - 1, :-1]
        contexts[d, starts] = _END_KEY if d == 1 else 0
        keys[d] = np.where(contexts[d] > 0, _longer(contexts[d], words), 0)
    return keys, contexts


def _ask(batches: Iterable[pa.RecordBatch], depth: int, n_groups: int) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each slice by group."""
    for batch in batches:
        for i in range(len(batch)):
            part = batch.slice(i, 1).to_pylist()[0]
            keys = _distinct(_all_keys(part, depth)[0].ravel())[0]
            rows = [{"slice": part["slice"], "key_group": g, "keys": _pack(keys[at])} for g, at in _by_group(keys, n_groups)]
            yield from _rows(rows, "slice long, key_group long, keys binary").to_batches()


def _answer(key: tuple, table: pa.Table, asked: pa.Table) -> pa.Table:
    """For the keys asked for: how often each occurs, and what its shorter suffix weighs against it as a context."""
    keys, place, _ = _distinct(_joined((p.as_py() for p in table.column("keys")), np.uint64))
    n, weight = (_joined((p.as_py() for p in table.column(name)), np.int64)[place] for name in ("n", "weight"))
    keys, n, weight = np.r_[keys, np.uint64(0)], np.r_[n, 0], np.r_[weight, 0]  # the last one stands for keys not found
    out = []
    for ask in asked.to_pylist():
        wanted = _unpack(ask["keys"], np.uint64)
        at = np.searchsorted(keys[:-1], wanted)
        at[keys[at] != wanted] = len(keys) - 1
        out.append({"slice": ask["slice"], "key_group": ask["key_group"], "n": _pack(n[at]), "weight": _pack(weight[at])})
    return _rows(out, _ANSWERED)


def _score_texts(key: tuple, table: pa.Table, answers: pa.Table, depth: int, n_tokens: int, n_words: int, schema: pa.Schema) -> pa.Table:
    out, rows = [schema.empty_table()], answers.sort_by("key_group").to_pylist()
    n, weight = (_joined((r[name] for r in rows), np.int64) for name in ("n", "weight"))
    for i, part in enumerate(table.drop_columns("doc_ids").to_pylist()):
        keys, contexts = _all_keys(part, depth)
        distinct, _, number = _distinct(keys.ravel())
        number = number.reshape(keys.shape)
        known = n[number[0]]
        base = (known + _ADDED) / (n_tokens + _ADDED * (n_words + 1))
        score = base
        for d in range(1, depth + 1):
            # A context is the key one place before; the one before a text's first word is the text's END.
            before = np.r_[0, number[d - 1, :-1]]
            before[contexts[d] == _END_KEY] = np.searchsorted(distinct, _END_KEY)
            mass = np.where(contexts[d] > 0, weight[before], 0)
            score = np.where(mass > 0, (n[number[d]] + mass * score) / np.where(mass > 0, n[before] + mass, 1), score)
        out.append(pa.table(_text_scores(table.column("doc_ids")[i].values, _unpack(part["sizes"], np.int64), known, base, score), schema=schema))
    return pa.concat_tables(out)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """log10 probability of every whole text: doc_id, n_tokens, n_known, base_score and score.

    Words are runs of characters other than ``[\\x20\\x09-\\x0D]``, A-Z in lower case; the end of a text counts as one
    more. ``base_score`` uses the words' counts alone, each with 0.1 added; ``score`` uses the suffix tree. An
    empty or missing text is its end alone.
    """
    slices = _slices(documents)
    depth, n_groups, n_tokens, n_words = model.depth, model.n_groups, model.train_tokens, model.distinct_tokens
    asked = slices.drop("doc_ids").mapInArrow(partial(_ask, depth=depth, n_groups=n_groups), "slice long, key_group long, keys binary")
    answers = model.table.groupBy("key_group").cogroup(asked.groupBy("key_group")).applyInArrow(lambda key, rows, asks: _answer(key, rows, asks), _ANSWERED)
    columns, fields = _score_columns(documents)
    return slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        lambda key, rows, found: _score_texts(key, rows, found, depth, n_tokens, n_words, pa.schema(fields)), columns
    )
