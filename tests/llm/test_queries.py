"""Every column of the document reports against plain Python over whole small tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

from quotacast.llm import queries

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PASSAGE = 50


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(11)
    line = lambda n: " ".join(rng.choice(["River", "stone", "été", "x", "42", "日本", "Old"]) + str(rng.randint(0, 40)) for _ in range(n))
    common, passage = line(5), line(15)
    texts: list[str | None] = [None, "", " \t\n", "a", "ab" * 60, "\n\n\n", "ß" * 40 + passage]
    for i in range(45):
        lines = [line(rng.randint(1, 14)) for _ in range(rng.randint(1, 4))]
        if i % 4 == 0:
            lines.insert(0, f"\t{common.upper() if i % 8 else common} ")
        if i % 5 == 0:
            lines[-1] += " " + passage + str(i)
        texts.append("\n".join(lines))
    texts += [texts[9] + " ", texts[9].replace(" ", "  "), texts[10] + " more", "ab" * 50]
    ids = rng.sample(range(-50, 1000), len(texts))
    return dict(zip(ids, texts))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    # The last column's name is one that the operators use inside.
    rows = [(i, t, "en", 7) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, row_id long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(len(t or "") > 60)) for i, t in texts.items()]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def found(df, *columns) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def words(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").translate(LOWER).encode().split()]


def test_shared_lines(spark, root, texts):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")} if k)
    expected = Counter()
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if holders[key(x)] < 10]
        expected[i, len(lines), len(lines) - len(kept), sha256("\n".join(kept))] += 1
    assert sum(n for _, _, n, _ in expected) >= 10
    assert found(queries.shared_lines(spark, root), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_repeated_passages(spark, root, texts):
    seen, expected = set(), Counter()
    for i in sorted(texts):
        content = (texts[i] or "").encode()
        strings = [content[k : k + PASSAGE] for k in range(len(content) - PASSAGE + 1)]
        gone = bytearray(len(content))
        for k, string in enumerate(strings):
            if string in seen:
                gone[k : k + PASSAGE] = b"\1" * PASSAGE
        seen.update(strings)
        kept = bytes(c for c, g in zip(content, gone) if not g)
        expected[i, len(content), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), sha256(kept)] += 1
    assert sum(spans for *_, spans, _ in expected) > 8
    got = queries.repeated_passages(spark, root)
    assert found(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_equal_texts(spark, root, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups["".join(c for c in text or "" if c not in SPACE)].append((-len(text or ""), i))
    expected = Counter((i, min(g)[1], len(g), i == min(g)[1], sha256(content)) for content, g in groups.items() for _, i in g)
    assert found(queries.equal_texts(spark, root), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_near_duplicates(spark, root, texts):
    def fingerprint(text: str | None) -> int:
        parts = words(text)
        shingles = [" ".join(parts[k : k + 3]) for k in range(max(1, len(parts) - 2))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:  # smallest id within reach, one link further each time
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    expected = Counter((i, f"{p:016x}", group[i]) for i, p in prints.items())
    assert len(set(group.values())) < len(group) - 3
    assert found(queries.near_duplicates(spark, root), "doc_id", "fingerprint", "component_id") == expected


def test_token_round_trip(spark, root, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = Counter()
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        expected[i, len(ids), sha256(packed), sha256(tokenizer.decode(ids, skip_special_tokens=False))] += 1
    assert found(queries.token_round_trip(spark, root), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_language_model_scores(spark, root, texts):
    line = {i: [*words(t), None] for i, t in texts.items()}  # None ends a text
    counts = Counter(w for i, ws in line.items() if fold(i, 10) for w in ws)
    total = counts.total()
    got = {r.doc_id: r for r in queries.language_model_scores(spark, root).collect()}
    assert got.keys() == texts.keys()
    for i, ws in line.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        row = got[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (fold(i, 10) == 0, len(ws), sum(counts[w] > 0 for w in ws), total)
        assert abs(row.base_score - base) < 1e-6 and row.score < 0


def test_quality_scores(spark, root, texts):
    rows = queries.quality_scores(spark, root).collect()
    assert Counter((r.doc_id, r.held_out) for r in rows) == Counter((i, fold(i, 3) == 1) for i in texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
