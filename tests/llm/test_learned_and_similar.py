"""Learned models and similarity searches against brute force and planted cases."""

import collections
import math
import random
import re
import zlib

import numpy as np

from loglens.llm import benchmark_overlap, class_lm, language, near_copies, quality, vectors

SCHEMA = "doc_id bigint, text string, lang string, node string"


def words(seed, count, sounds="ka lo mi ren tas vo shi due pra nel gor bi"):
    rnd = random.Random(seed)
    parts = sounds.split()
    return ["".join(rnd.choices(parts, k=rnd.randint(1, 4))) for _ in range(count)]


def table(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang[i] if lang else None, "clash") for i, t in enumerate(texts)], SCHEMA)


def shingles(text):
    w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def test_near_copies_equal_brute_force(spark):
    texts = [None, "", "  ", "one two", "One  two", "one three"]
    for family in range(12):
        base = words(family, 120)
        for copy in range(8):
            rnd, changed = random.Random(family * 100 + copy), list(base)
            for _ in range(copy // 2):
                changed[rnd.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    near_copies.BUCKET_BLOCK, block = 4, near_copies.BUCKET_BLOCK
    try:
        got = {r.doc_id: r for r in near_copies.near_copy_classes(spark, table(spark, texts)).collect()}
    finally:
        near_copies.BUCKET_BLOCK = block
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    assert [got[i].class_id for i in range(len(texts))] == root
    assert [got[i].kept for i in range(len(texts))] == [root[i] == i for i in range(len(texts))]


def test_near_copies_find_the_one_true_link_of_a_group(spark):
    # In family 6 the estimates rank wrong links above the only true one in every bucket.
    texts, size, families = [], 30, (5, 6, 7)
    for family in families:
        base = words(5000 + family, 500)
        spots = random.Random(family).sample(range(5, 495, 6), 60)
        edited = lambda own, base=base: " ".join(f"new{own[i]}" if i in own else w for i, w in enumerate(base))
        texts.append(edited({i: "x" for i in spots[:8]}))
        for copy in range(1, size):
            own = {i: copy for i in random.Random(family * 100 + copy).sample(spots[8:], 4)}
            texts.append(edited(own | ({i: "x" for i in spots[:2]} if copy == 1 else {})))
    for start in range(0, len(texts), size):
        first, *others = (shingles(t) for t in texts[start : start + size])
        assert [len(first & x) >= 0.8 * len(first | x) for x in others] == [True] + [False] * (size - 2)
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(spark, table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [i // size * size for i in range(len(texts))]


def test_near_copies_with_repeated_passages(spark):
    texts = []
    for family in range(12):
        base = words(7000 + family, 300)
        texts += [" ".join(base), " ".join(base + base[:90] * 100)]
    assert all(len(shingles(a) & shingles(b)) >= 0.8 * len(shingles(a) | shingles(b)) for a, b in zip(texts[::2], texts[1::2], strict=True))
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(spark, table(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [i // 2 * 2 for i in range(len(texts))]


def test_near_copy_rows_without_id_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b c d e f", "x", "y"), (1, "a b c d e f", "x", "y"), (2, "a b c d e f", "x", "y")], SCHEMA)
    assert sorted(str(r.doc_id) for r in near_copies.without_near_copies(spark, rows).collect()) == ["1", "None"]
    assert near_copies.near_copy_classes(spark, rows.where("false")).count() == 0


def test_benchmark_passages_with_changed_words(spark):
    items = [words(1000 + i, 30) for i in range(5)]
    fill = words(7, 300)
    changed = list(items[1])
    changed[7] = changed[21] = "other"
    texts = [" ".join(fill), " ".join(fill[:50] + items[0] + fill[50:]), " ".join(fill[:9] + changed).upper(), None, "", " ".join(items[2][:5])]
    bench = spark.createDataFrame([(i, ", ".join(w)) for i, w in enumerate(items)] + [(9, None), (None, "x"), (8, "too short")], "item_id bigint, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_overlap.benchmark_leaks(table(spark, texts), bench).collect()) == [(1, 0), (2, 1)]
    assert sorted(r.doc_id for r in benchmark_overlap.without_benchmark(table(spark, texts), bench).collect()) == [0, 3, 4, 5]
    assert benchmark_overlap.benchmark_leaks(table(spark, texts), bench.where("false")).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    rows = [c + rng.normal(size=16) * 0.08 * (k % 4) for c in centres for k in range(6)]
    vecs = [(i, [float(x) for x in v], 0) for i, v in enumerate(rows)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, [], 0), (905, [float("inf")] * 16, 0), (None, vecs[0][1], 0)]
    vectors.LIST_BLOCK, block = 3, vectors.LIST_BLOCK
    try:
        got = {r.vec_id: r for r in vectors.linked_vectors(spark, spark.createDataFrame(vecs + odd, "vec_id bigint, embedding array<double>, node int")).collect()}
    finally:
        vectors.LIST_BLOCK = block
    x = np.stack(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    true = (x @ x.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in (900, 901, 902, 903, 904, 905))
    assert got[6].component_id == 6 and not got[7].kept


def test_language_on_held_out_texts(spark):
    sounds = {"aa": "ka lo mi ren", "bb": "shi due pra nel", "cc": "gor bi tas vo"}
    lang = [list(sounds)[i % 3] for i in range(300)]
    texts = [" ".join(words(i, 25, sounds[lang[i]])) for i in range(300)]
    texts[0], texts[1], texts[2] = None, "123 ...", ""
    rows = {r.doc_id: r for r in language.languages_of(table(spark, texts, lang)).collect()}
    assert [rows[i].lang_pred for i in range(3)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in rows.values())
    held = [i for i in range(3, 300) if rows[i].held_out]
    assert held == [i for i in range(3, 300) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([rows[i].lang_pred == lang[i] for i in held]) > 0.95
    assert language.languages_of(table(spark, texts, lang).where("false")).count() == 0
    assert {r.lang_pred for r in language.languages_of(table(spark, texts)).collect()} == {"und"}


def test_text_scores_equal_direct_counts(spark):
    texts = [None, "", "  É é"] + [" ".join(words(i % 40, 60)).title() for i in range(120)]
    token = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = collections.Counter(w for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2 for w in token(t))
    total = sum(counts.values())
    class_lm.FREQUENT_WORDS, frequent = 600, class_lm.FREQUENT_WORDS
    try:
        rows = class_lm.score_texts(spark, table(spark, texts)).collect()
    finally:
        class_lm.FREQUENT_WORDS = frequent
    assert len(rows) == len(texts)
    for r in rows:
        t = token(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), rel_tol=1e-9)
        assert r.score < 0
    assert class_lm.score_texts(spark, table(spark, texts).where("false")).count() == 0


def test_rare_words_have_the_class_of_their_neighbours(spark, monkeypatch):
    """Made-up sentences: nouns follow "the", verbs follow "they"; rare ones occur three times."""
    monkeypatch.setattr(class_lm, "FREQUENT_WORDS", 1300)
    draw = np.random.default_rng(5)
    nouns, verbs = ([f"{kind}{i}" for i in range(600) for _ in range(12)] + [f"rare{kind}{i}" for i in range(60) for _ in range(3)] for kind in "nv")
    lines = [f"the {n} they {v}" for n, v in zip(draw.permutation(nouns), draw.permutation(verbs))]
    learned = [" ".join(lines[i::200]) for i in range(200)]
    right = " ".join(f"the raren{i} they rarev{i}" for i in range(60))
    wrong = " ".join(f"the rarev{i} they raren{i}" for i in range(60))
    held = [i for i in range(2000) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    ids = [i for i in range(2000) if zlib.crc32(str(i).encode()) % 7 != 2][:200]
    docs = spark.createDataFrame([*zip(held, (right, wrong)), *zip(ids, learned)], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in class_lm.score_texts(spark, docs).collect()}
    assert score[held[0]] > score[held[1]] + 60


def test_quality_finds_faults_without_labels(spark):
    good = [" ".join(words(i, 80)).capitalize() + "." for i in range(150)]
    bad = [" ".join(w + "$$$" for w in words(i, 80)) for i in range(12)] + ["!! ".join(words(i, 80)).upper() for i in range(12)]
    rows = quality.score_quality(table(spark, good + bad + [None, "", "  "])).orderBy("doc_id").collect()
    keep = [r.keep for r in rows]
    assert all(keep[:150]) and not any(keep[150:])
    assert quality.good_documents(table(spark, good + bad)).columns == ["doc_id", "text", "lang", "node"]
    assert quality.score_quality(table(spark, good).where("false")).count() == 0


def test_quality_training_sample_is_bounded(spark, monkeypatch):
    sizes, fit = [], quality._fit
    monkeypatch.setattr(quality, "_fit", lambda x, y: sizes.append(len(y)) or fit(x, y))
    docs = table(spark, [" ".join(words(i, 30)) for i in range(300)])
    for ids in ("CAST(NULL AS bigint) AS doc_id", "7L AS doc_id", "doc_id"):
        quality.train(docs.selectExpr(ids, "text"), 50)
    assert sizes == [50, 50, 50]


def test_codewords_keep_their_distance():
    for languages in range(2, 201):
        codes = language.codewords(languages)
        apart = (codes.shape[1] - codes @ codes.T) / 2 + 1000 * np.eye(languages)
        assert apart.min() >= (language.LEAST_DISTANCE if languages > 5 else 2 ** (languages - 2))


def test_every_one_of_twelve_languages_is_recognised(spark):
    rnd = random.Random(5)
    sounds = {f"l{i:02d}": " ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(8)) for i in range(12)}
    lang = [f"l{i % 12:02d}" for i in range(600)]
    rows = language.languages_of(table(spark, [" ".join(words(i, 25, sounds[lang[i]])) for i in range(600)], lang)).collect()
    right = collections.Counter(r.lang_pred for r in rows if r.held_out and r.lang_pred == lang[r.doc_id])
    total = collections.Counter(lang[r.doc_id] for r in rows if r.held_out)
    assert all(right[x] >= 0.9 * total[x] for x in sounds)


def test_rows_that_repeat_an_id_are_judged_by_their_text(spark):
    a, b, c = (" ".join(words(i, 60)) for i in range(3))
    near = b + " end"
    rows = [(1, a, "x", "y"), (5, a, "x", "y"), (5, b, "x", "y"), (5, near, "x", "y"), (7, c, "x", "y"), (7, c, "x", "y"), (8, "", "x", "y")]
    left = [(r.doc_id, r.text) for r in near_copies.without_near_copies(spark, spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(x for x in left if x[0] != 5) == [(1, a), (7, c), (8, "")]
    assert [x for x in left if x[0] == 5] in ([(5, b)], [(5, near)])


def test_quality_keeps_clean_text_without_word_spaces(spark):
    # Made-up sentences from common letters of each script.
    scripts = {"zh": "的一是在不了有和人这中大为上个国我以要他时来用们生到作地于出就分对成会可主发年动同工也能下过子说产种面而方后多定行学法所民得经",
               "ja": "あいうえおかきくけこさしすせそたちつてとなにのはひまみもやゆよらりるれわをん日本語人大小中国出入学生先年",
               "th": "กขคงจชซญดตถทธนบปผพฟภมยรลวศษสหอะาิีุูเแโใไ่้"}
    marks = {"zh": "。", "ja": "。", "th": " "}

    def clean(script, seed):
        rnd = random.Random(seed)
        vocabulary = ["".join(random.Random(i).choices(scripts[script], k=1 + i % 3)) for i in range(400)]
        return "".join("".join(rnd.choices(vocabulary, k=rnd.randint(6, 20))) + marks[script] for _ in range(rnd.randint(8, 20)))

    latin = [" ".join(words(i, 80)).capitalize() + "." for i in range(400)]
    junk = [" ".join(w + "$$$" for w in words(i, 80)) for i in range(20)] + ["!! ".join(words(i, 80)).upper() for i in range(20)]
    junk += [" ".join(words(i, 6) * 60) for i in range(20)]
    for count in (2, 60):
        foreign = [clean(s, i) for s in scripts for i in range(count)]
        spoilt = [clean(s, 900)[:6] * 90 for s in scripts] + ["#$%".join(clean(s, 901)[:150]) for s in scripts]
        keep = [r.keep for r in quality.score_quality(table(spark, latin + foreign + junk + spoilt)).orderBy("doc_id").collect()]
        assert all(keep[: 400 + len(foreign)])
        assert not any(keep[400 + len(foreign) :])
