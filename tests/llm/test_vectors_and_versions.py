"""Hard negatives, whitening and version fingerprints against brute force, with odd rows."""

import hashlib
import re

import numpy as np
import pytest

from loglens.llm import fingerprints, hard_negatives, whitening

VECTORS = "vec_id bigint, embedding array<float>, label int, leaf string, n string"
TEXTS = "doc_id bigint, text string, row string, range int"


def vector_rows(count, dimension, seed):
    """Clustered made-up vectors with ties, repeated values and rows that can't take part."""
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(size=(6, dimension))
    x = centres[rnd.integers(6, size=count)] + 0.4 * rnd.normal(size=(count, dimension))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[count // 2 : count // 2 + count // 4] = x[0]
    rows = [(i, v, int(rnd.integers(10)), "clash", "clash") for i, v in enumerate(x.astype(np.float32).tolist())]
    odd = [None, [], [None] * dimension, [float("nan")] * dimension, [float("inf")] * dimension, [0.5] * (dimension + 1)]
    return rows + [(count + i, v, 1, None, None) for i, v in enumerate(odd)], x.astype(np.float32).astype(float)


def brute_negatives(rows):
    ids = np.array([r[0] for r in rows])
    labels = np.array([(r[2] + 1) % 10 if r[0] % 7 == 0 else r[2] for r in rows])
    x = np.floor(256 * np.array([r[1] for r in rows], dtype=float))
    found = set()
    for a in np.flatnonzero(ids % 50 == 0):
        scores = (x @ x[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(ids[a], ids[p], rank + 1, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits[:3])}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "SPLIT_FROM", 30)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    rows, _ = vector_rows(1500, 12, 1)
    extra = [rows[5], (None, rows[5][1], 1, None, None), (9000, rows[6][1], None, None, None)]
    got = [tuple(r) for r in hard_negatives.hard_negatives(spark, spark.createDataFrame(rows + extra, VECTORS)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_negatives(rows[:1500])


def test_hyperplane_tree_leaves_out_only_what_is_out_of_reach():
    rnd = np.random.default_rng(3)
    x = np.floor(256 * np.repeat(rnd.normal(size=(8, 5)), 100, axis=0) + 5 * rnd.normal(size=(800, 5)))
    tree = hard_negatives.HyperplaneTree(x, int((x * x).sum(axis=1).max()))
    leaves, tree.ranges = tree.file(x)
    scores = x @ x[::20].T
    least, most = np.quantile(scores, 0.97, axis=0)[:, None], scores.max(axis=0)[:, None]
    reached = tree.reached(x[::20], least, most)
    for a in range(40):
        assert reached[a, leaves[scores[:, a] >= least[a]]].all()
    assert reached.mean() < 0.6


def test_hard_negatives_of_few_or_no_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(spark, empty).count() == 0
    lone = spark.createDataFrame([(0, [1.0, 0.0], 1, None, None)], VECTORS)
    assert hard_negatives.hard_negatives(spark, lone).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_eigenvectors_equal_a_reference_solver(size):
    x = np.random.default_rng(size).normal(size=(300, size)) * np.linspace(1, 3, size)
    a = x.T @ x
    values, vectors = whitening.eigenvectors(a)
    right, reference = np.linalg.eigh(a)
    assert np.allclose(values, right[::-1], rtol=1e-12)
    assert np.allclose(np.abs((vectors * reference[:, ::-1]).sum(axis=0)), 1, atol=1e-12)


def test_eigenvectors_of_tied_and_missing_variances():
    for diagonal in ([2, 2, 2], [0, 0, 0, 5], [1, 1, 2, 2, 0, 0], [-1, 1, 0]):
        turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(diagonal),) * 2))
        a = turn @ np.diag(diagonal).astype(float) @ turn.T
        values, vectors = whitening.eigenvectors(a)
        assert np.allclose(values, sorted(diagonal, reverse=True), atol=1e-12)
        assert np.allclose(a @ vectors, vectors * values, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(diagonal)), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    rows, x = vector_rows(700, 40, 2)
    got = whitening.whitened_vectors(spark, spark.createDataFrame(rows + rows[:3], VECTORS)).toPandas()
    x = np.floor(64 * np.vstack([x, x[:3]])).astype(int) + 1_000_000
    n = len(x)
    assert len(got) == 32 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(deviation[i] == d for i, d in zip(got["vec_id"], got["deviation"], strict=True))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = np.abs((x - x.mean(axis=0)) @ vectors[:, ::-1][:, :32] / np.sqrt(values[::-1][:32]))
    components = got[got["vec_id"] >= 3].pivot(index="vec_id", columns="component", values="whitened")
    assert np.allclose(np.abs(components), expected[3:700], atol=1e-7)
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1][:32] / values.sum())


def test_whitening_without_variance_gives_no_rows(spark):
    for rows in ([], [(1, None, 1, None, None)], [(i, [1.0, 2.0], 1, None, None) for i in range(5)]):
        assert whitening.whitened_vectors(spark, spark.createDataFrame(rows, VECTORS)).count() == 0


def sentences(text):
    return set(re.findall(fingerprints.PIECE, text))


def share(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ORDER_BLOCK", 5)
    rnd = np.random.default_rng(4)
    line = lambda: " ".join(rnd.choice(["ka", "lo", "Mi", "ren", "été", "𝒳"], size=rnd.integers(1, 9))) + rnd.choice([". ", "\n", "! "])
    texts = ["".join(line() for _ in range(rnd.integers(0, 40))) for _ in range(60)]
    texts += [None, "", "a", "中文没有空格。第二句。", "x" * 5000, "same. " * 300, texts[3], texts[3], "".join(f"Sentence {i}. " for i in range(9000))]
    ids = rnd.permutation(len(texts)) * 10**16  # beyond what a double can tell apart by one
    got = {r.doc_id: r for r in fingerprints.version_fingerprints(spark, spark.createDataFrame([(int(i), t, "clash", 1) for i, t in zip(ids, texts, strict=True)], TEXTS)).collect()}
    ordered = sorted((int(i), t or "") for i, t in zip(ids, texts, strict=True))
    assert len(got) == len(texts)
    for at, (i, text) in enumerate(ordered):
        following = ordered[(at + 1) % len(ordered)][1]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[i].near_edited == pytest.approx(share(sentences(text), sentences(edited)))
        assert got[i].near_next == pytest.approx(share(sentences(text), sentences(following)))
    prints = {}
    for i, text in ordered:
        assert prints.setdefault(text, got[i].fingerprint) == got[i].fingerprint


def test_fingerprints_of_repeated_missing_and_no_ids(spark):
    rows = [(None, "Lone. Text.", None, 1), (None, "Lone. Text.", None, 1), (7, "One. Two.", None, 1), (7, "One. Two.", None, 1), (7, "Three.", None, 1)]
    got = fingerprints.version_fingerprints(spark, spark.createDataFrame(rows, TEXTS)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 11), (0, 11), (7, 6), (7, 9), (7, 9)]
    assert all(r.near_next == 1.0 for r in got if r.doc_id is None)
    for rows, count in (([], 0), ([(None, None, None, 1)], 1), ([(5, "Only one.", None, 1)], 1)):
        got = fingerprints.version_fingerprints(spark, spark.createDataFrame(rows, TEXTS)).collect()
        assert [r.near_next for r in got] == [1.0] * count


def test_unlike_texts_are_compared_once_and_small_tables_grow(spark, monkeypatch):
    written, saved = [], fingerprints.saved
    monkeypatch.setattr(fingerprints, "saved", lambda session, rows, name: written.append(name) or saved(session, rows, name))
    docs = spark.createDataFrame([(i, "".join(f"Text {i} line {k}.\n" for k in range(100)), "plain", 1) for i in range(20)], TEXTS)
    first = sorted(map(tuple, fingerprints.version_fingerprints(spark, docs).collect()))
    assert written.count("differences") == 1 and all(r[-1] == 0.0 for r in first)
    monkeypatch.setattr(fingerprints, "ROOM", 0)
    assert sorted(map(tuple, fingerprints.version_fingerprints(spark, docs).collect())) == first
    assert written.count("differences") > 2
