"""Token counts, source differences and whitened embeddings against plain computations over small, odd tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotacast.llm import bpe, queries, source_divergence, token_counts, whitening


@pytest.fixture
def root(tmp_path, spark):
    """A folder of tables to which a test adds its own rows."""

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_token_counts_equal_the_tokenizers_library(spark, root, rows, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_VOCABULARY)
    library = Tokenizer.from_file(path)
    texts = [(r[0], r[1]) for r in rows] + [(5000, "a b" * 600), (5001, "<|endoftext|> a  <|endoftext|>\n\n b")]
    got = queries.document_token_counts(spark, root("documents", texts, "doc_id long, text string"))
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    expected = Counter()
    for doc_id, text in texts:
        n = len(library.encode(text or "", add_special_tokens=False))
        expected[doc_id, len((text or "").encode()), n, n > 1024] += 1
    assert Counter(map(tuple, got.collect())) == expected
    assert len({over for *_, over in expected}) == 2

    # Made-up texts: pieces of special tokens, blanks of all kinds, separators that only look like blanks.
    monkeypatch.setattr(token_counts, "LONG_PIECE", 5)
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 100)
    counter = token_counts.TokenCounter(bpe.read_vocabulary(path))
    rng = random.Random(3)
    parts = ["<|endoftext|>", "<|end", "text|>", "aaaa", "ΑΣ", "é", " ", " ", "\x85", "\x1c", "it's", "'s", "'", "123", "٣", "!!!", "한국語", "🙂", " ", "  ", "\n", "\n\n", "don’t", "​", "᠎", "\t", "-", "|"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(5000)]
    want = [len(library.encode(t, add_special_tokens=False)) for t in mixed]
    assert counter.count([t.encode() for t in mixed]).tolist() == want


def test_token_counts_of_nothing(no_documents):
    spec = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_VOCABULARY))
    assert token_counts.count_tokens(no_documents, spec).isEmpty()


def plain_divergence(rows, min_documents, top):
    """The same report with dictionaries and exact fractions; rows are (lang, source, text)."""
    uses, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang].add(source)
        uses[lang, source].update(terms)
        uses[lang, None].update(terms)
        holders[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= min_documents]
        share = {}
        for source in [*sources, None]:
            count = uses[lang, source]
            n = sum(count[t] for t in kept)
            share[source] = {t: 1 + int(Fraction(1_000_000_000 * (count[t] + 2), n + 2 * len(kept))) for t in kept}
        apart = lambda a, b, t: (share[a][t] - share[b][t]) ** 2 // (share[a][t] + share[b][t])
        for source in sources:
            pairs = [(other, sum(apart(source, other, t) for t in kept)) for other in sources - {source}]
            terms = [(t, apart(source, None, t)) for t in kept if uses[lang, source][t] and share[source][t] > share[None][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out |= {(lang, source, part, item, value, at + 1) for at, (item, value) in enumerate(items) if part == "pair" or at < top}
    return out


def test_source_divergence_matches_plain_counting(spark, root, monkeypatch):
    rng = random.Random(8)
    words = ["alpha", "Beta", "GAMMA", "été", "日本語", "x", "İ", "wörter", " ", *(f"w{chr(97 + i)}" for i in range(20))]
    texts = []
    for i in range(400):
        source = rng.choice(["web", "books", "web", "news", None, "", "ünder"])
        own = words[len(source or "") :: 2] if rng.random() < 0.7 else words
        text = rng.choice([" ", "\n", "-", "3"]).join(rng.choices(own, k=rng.randint(0, 40)))
        texts.append((i, text, rng.choice(["en", "en", "de", None]), source))
    texts += [(900, None, "en", "silent"), (901, "", "xx", "only"), (902, "?!", "yy", "a"), (903, "rare", "yy", "b"), (904, "z" * 50_000 + " alpha" * 9000, "en", "web")]
    texts += [texts[0], texts[0]]
    folder = root("documents", texts, "doc_id long, text string, lang string, source string")
    expected = plain_divergence([(t[2], t[3], t[1]) for t in texts], 10, 10)
    rows = queries.diverging_sources(spark, folder).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert ("yy", "a", "pair", "b", 0, 1) in expected and any(r[2] == "term" for r in expected)

    # Many small blocks and runs add up to the same.
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", 7)
    monkeypatch.setattr(source_divergence, "_CELLS", 9)
    again = source_divergence.source_divergence(spark.read.parquet(f"{folder}/documents.parquet").withColumn("term", F.lit(1)))
    assert {tuple(r) for r in again.collect()} == expected


def test_terms_of_a_task_are_handed_on_in_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(source_divergence, "TASK_TERMS", 3)
    monkeypatch.setattr(source_divergence, "RUN_BYTES", 4)
    batch = pa.RecordBatch.from_pydict({"lang": ["a", "a", "b"], "source": ["s"] * 3, "text": ["One two three two four", "two five", None]})
    uses, documents, groups = Counter(), Counter(), set()
    for part in source_divergence._count([batch]):
        for row in part.to_pylist():
            groups.add((row["lang"], row["source"]))
            if row["term"] is not None:
                uses[row["term"]] += row["uses"]
                documents[row["term"]] += row["documents"]
    assert uses == {"one": 1, "two": 3, "three": 1, "four": 1, "five": 1}
    assert documents == {"one": 1, "two": 2, "three": 1, "four": 1, "five": 1}
    assert groups == {("a", "s"), ("b", "s")}


def test_source_divergence_of_nothing(spark):
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(none).isEmpty()


def test_whitened_embeddings_match_a_plain_decomposition(spark, root):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(0.1, 1, 12) + rng.normal(size=12)).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] + [0.0] * 11, [float("inf")] * 12, [1.0, 2.0], [1e30] * 12]
    rows = [(i, v, 7) for i, v in enumerate([*vectors, *vectors[:40], *odd])]
    got = queries.whitened_embeddings(spark, root("embeddings", rows, "vec_id long, embedding array<float>, deviation int"))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert [f.dataType.simpleString() for f in got.schema] == ["bigint", "int", "bigint", "bigint", "double", "double", "double"]

    x = np.floor(256 * np.array(vectors, np.float64)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    found = defaultdict(dict)
    for r in got.collect():
        found[r.component][r.vec_id] = r
    assert sorted(found) == [1, 2, 3, 4]
    for component, of in found.items():
        assert sorted(of) == list(range(340))
        plain = (x - sums / n) @ directions[:, -component] / np.sqrt(values[-component])
        mine = np.array([of[i].whitened for i in range(300)])
        assert np.allclose(mine, plain * np.sign(mine @ plain), atol=1e-9)
        for i in range(340):
            assert of[i].n == n and of[i].deviation == int(((n * x[i % 300] - sums) ** 2).sum())
            assert of[i].explained == pytest.approx(values[-component] / values.sum(), rel=1e-9)
            assert of[i].identity_error < 1e-9


@pytest.mark.parametrize(
    "rows, components",
    [([], 0), ([(1, None)], 0), ([(1, [1.0, 2.0])] * 5, 0), ([(1, [1.0, 2.0]), (2, [1.5, 2.0])], 1), ([(1, [-1e16]), (2, [3.0])], 1)],
)
def test_directions_without_variance_are_no_components(spark, root, rows, components):
    got = queries.whitened_embeddings(spark, root("embeddings", rows, "vec_id long, embedding array<double>")).collect()
    assert {r.component for r in got} == set(range(1, components + 1)) and len(got) == components * len(rows)


@pytest.mark.parametrize(
    "spectrum",
    [1 + 0.001 * np.arange(40), np.r_[np.ones(6), np.full(30, 0.5)], np.r_[5.0, 3.0, np.zeros(30)], 2.0 ** -np.arange(40), np.ones(20), np.r_[9, 8, 7, 6, 6 - 1e-9, np.ones(20)]],
)
def test_contour_integration_finds_the_largest_eigenvalues(spectrum):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum), len(spectrum))))[0]
    matrix = (basis * spectrum) @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.largest_eigenpairs(matrix, 4)
    wanted = np.sort(spectrum[spectrum > 0])[::-1][:4]
    assert np.allclose(values, wanted, rtol=1e-12) and np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert whitening.eigenvalues_above(matrix, 0.75) == (spectrum > 0.75).sum()
