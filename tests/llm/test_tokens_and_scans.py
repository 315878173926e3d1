"""Tokens, secrets, licences and surrogates against plain one-text versions of the same rules."""

import hashlib
import os
import random
import re
import string

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from loglens.llm import byte_bpe, licenses, personal_data, secrets

# Made-up credentials, numbers and names.
TEXTS = [
    None, "", " ", "😀 token=abc password: \"hunter2222\" x", "AKIA" + "Q7" * 10 + " secret = AKIA" + "B" * 16,
    "token=token:abcdefgh", "deadbeef" * 3, "see QmFzZTY0IHNlY3JldCBrZXkgZm9yIHRlc3Rpbmcu ok", "an_ordinary_identifier_name_of_version_2",
    "CC-BY CC  by éclair. ccby by cc BY", "GNU Lesser General Public License. All Rights Reserved.", "all all rights reservedK general public licenses",
    "Licensed under the Apache License, Version 2.0.", "It's 12 o'clock\n\n  \tnow   中文テスト", "a" * 3000, " " * 500 + "x", "word " * 4000,
]


def docs(spark, texts=TEXTS):
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(None, "no id", None, None), (3, texts[3] if len(texts) > 3 else None, "x", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, start string, kind int")


def test_tokens_equal_the_reference_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path) as f:
        ranks = byte_bpe.read_ranks(f.read())
    encoder = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    table = docs(spark)
    texts = dict(table.select("doc_id", "text").collect())
    rows = byte_bpe.token_digests(spark, table, "file://" + path).collect()
    assert len(rows) == table.count()
    for r in rows:
        ids = encoder.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_tokens_with_a_small_table():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"aa": 259}
    coder = byte_bpe.ByteBpe(ranks, r"\S+|\s+")
    assert [np.frombuffer(x, "<u4").tolist() for x in coder.encode(["aabcx", "aaaaa", ""])] == [[97, 258, 120], [259, 259, 97], []]


def test_pieces_merge_alike_alone_and_together():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path) as f:
        coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(f.read()))
    encoder = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    draw = random.Random(4)
    pieces = ["".join(draw.choices("etaoin shrdlüß中文".replace(" ", ""), k=draw.randint(2, 90))) for _ in range(400)]
    pieces += ["a" * n for n in (2, 3, 4, 5, 31, 32, 33)] + ["".join(draw.choices("etaoinshrdlu", k=20_000)), "ab" * 8_000]
    for piece in pieces:
        assert coder.merge_one(piece.encode()).tolist() == encoder.encode_ordinary(piece) or piece.encode() in coder.ranks
    short = [x.encode() for x in pieces if 32 <= len(x.encode()) < 64]
    assert [x.tolist() for x in coder.merge(short)] == [coder.merge_one(x).tolist() for x in short]


def base_spans(text):
    rules = {"assign": (re.compile(secrets.ASSIGNED), 2, 6), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile("[0-9a-f]+"), 0, 24)}
    found = [(m.start(), k, f"{n}:{m.start()}:{m.end()}") for k, (n, (rule, group, least)) in enumerate(rules.items())
             for m in rule.finditer(text or "") if len(m.group(group)) >= least]
    return [x[2] for x in sorted(found)]


def test_secret_positions(spark):
    table = docs(spark)
    texts = dict(table.select("doc_id", "text").collect())
    for r in secrets.secret_digest(table).collect():
        want = base_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == want
        assert r.n_random == (r.doc_id == 7)


def test_masked_secrets_leave_other_text_and_columns(spark):
    table = docs(spark)
    masked = secrets.without_secrets(table)
    assert masked.columns == table.columns and masked.count() == table.count()
    got = dict(masked.select("doc_id", "text").collect())
    assert got[0] is None and got[8] == TEXTS[8] and got[16] == TEXTS[16]
    assert got[3] == '😀 token=abc [secret]" x' and got[6] == "[secret]"


def phrase_facts(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_license_phrases_and_rules(spark):
    table = docs(spark)
    texts = dict(table.select("doc_id", "text").collect())
    rows = {r.doc_id: r for r in licenses.scan_licenses(table).collect()}
    for i, r in rows.items():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == phrase_facts(texts[i])
        assert 0 <= r.score <= 1
    assert rows[12].labels == "apache-2.0" and "lgpl" in rows[10].labels and rows[15].labels == ""
    assert [d.label for d in rows[10].detections] == ["lgpl", "reserved"]


def test_every_license_is_found_by_identifier_and_name(spark):
    short = """AGPL-3.0 Apache Apache-1.1 Apache-2.0 Artistic-2.0 Beerware BSL-1.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause 0BSD BUSL-1.1 CC0-1.0 CC-BY-NC-ND-4.0
        CC-BY-NC-SA-4.0 CC-BY-NC-4.0 CC-BY-ND-4.0 CC-BY-SA-4.0 CC-BY-4.0 CC-PDDC CDDL-1.0 CECILL-2.1 CPL-1.0 EPL-2.0 EUPL-1.2 GFDL-1.3 GPL-2.0 GPL-3.0
        GPL-1.0 ISC LGPL-2.1 LGPL-2.0 LPPL-1.3c MIT MPL-1.1 MPL-2.0 MS-PL MS-RL NCSA ODbL-1.0 ODC-By-1.0 OFL-1.1 OpenSSL OSL-3.0 PHP-3.01 PostgreSQL
        PDDL-1.0 PSF-2.0 SSPL-1.0 Unlicense WTFPL Zlib ZPL-2.1""".split()
    cases = [(f"released under {name}", row[0]) for name, row in zip(short, licenses.LICENSES, strict=True)]
    cases += [(text.lower(), label) for text, label in cases]
    optional = r"\(\?:[^()]*\)(?:\?|\{0,3\})| \?|v\?|\[13\]\?"
    plain = lambda name: re.sub(r"\(\?:([^()|]*)[^()]*\)", r"\1", re.sub(optional, "", name)).replace("[sc]", "c").replace("[ -]", " ")
    for label, _, _, name in licenses.LICENSES:
        cases += [(f"see ({x})", label) for x in plain(name).split("|") if re.fullmatch(r"[\w -]+", x)]
    cases += [("AGPLv3", "agpl"), ("released under gpl v3", "gpl-3.0"), ("the X11 License", "mit"), ("SPDX-License-Identifier: MIT", "mit")]
    rows = {r.doc_id: r.labels.split(",") for r in licenses.scan_licenses(docs(spark, [c[0] for c in cases])).where("doc_id <> 3").collect()}
    assert [c for i, c in enumerate(cases) if i != 3 and c[1] not in rows[i]] == []


def test_licenses_in_sentences_and_links(spark):
    cases = {"Photos provided by MIT.": "", "This is not licensed under the GPL v2.": "", "It isn't released under GPL-2.0 but under the MIT License": "mit",
             "under GNU GPL version 3": "gpl-3.0", "the Apache License applies": "apache", "GNU Lesser General Public License version 3": "gpl,lgpl",
             "see https://www.gnu.org/licenses/gpl-3.0.html": "gpl-3.0", "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
             "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0", "er kam mit der Bahn": "", "licensed under MIT": "mit", "LGPLv2.1": "lgpl",
             "released under the terms of the MIT license": "mit", "GNU General Public License, version 2": "gpl,gpl-2.0", "the undergrowth": ""}
    rows = {r.doc_id: r.labels for r in licenses.scan_licenses(docs(spark, list(cases)).where("kind = 0")).collect()}
    assert {text: rows[i] for i, text in enumerate(cases)} == cases


def test_every_passage_can_pass_the_first_test():
    for _, keyword, pattern, _ in licenses.PASSAGES:
        assert any(hint in f"{keyword} {pattern.lower()}" for hint in licenses.HINTS)


def test_surrogates_keep_format_and_references(spark):
    texts = ["Mail Bob.Smith7@mail.example.com or bob.smith7@mail.example.com, +1 (017) 555-7713 / +1 017 555 7713; 4845168114407329 "
             "& 4845-1681-1440-7329 from 97.51.17.173. Version 2.0.", "Frau Müller met Mr. Jones; Herr Müller", None, "", "nothing here",
             "again bob.smith7@mail.example.com"]
    rows = {r.doc_id: r for r in personal_data.with_surrogates(spark, docs(spark, texts), "key").collect()}
    out = rows[0].text
    assert not re.search("ob.smith7|7713|7329|97.51", out, re.I) and out.endswith("Version 2.0.")
    mails = re.findall(r"[\w.]+@[\w.]+", out)
    assert mails[0] == mails[1].rstrip(",") and re.search(r"again (\S+)", rows[5].text)[1] == mails[0]
    phones = re.search(r"(\+1 \(\d{3}\) \d{3}-\d{4}) / (\+1 \d{3} \d{3} \d{4})", out)
    assert re.sub(r"\D", "", phones[1]) == re.sub(r"\D", "", phones[2])
    assert rows[1].text.startswith("Frau ") and "Müller" not in rows[1].text and rows[1].n_replaced == 3
    assert rows[2].text is None and rows[3].text == "" and rows[4].n_replaced == 0


def test_kinds_of_personal_data(spark):
    # Made-up names and numbers.
    texts = ["Mr. John Smith met Dr. Alan M. Turing. Later Mr. Smith's dog", "call 415-555-0199, 415.555.0199 or 020 7946 0958; phone: 415 555 0199",
             "Tel 030/12345678, 01 42 68 53 00", "pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000", "from 2001:db8:85a3::8a2e:370:7334 and fe80::1",
             "on 05-2024 at 12:30:15 std::abc, 415 555 0199 1.2.3.4.5 AB12 house Drive Mr", None, "Госпожа Анна Иванова и Господин Иванов"]
    rows = {r.doc_id: r for r in personal_data.with_surrogates(spark, docs(spark, texts).where("kind = 0"), "key").collect()}
    said = re.fullmatch(r"Mr\. (\w+) (\w+) met Dr\. (\w+) (\w+) (\w+)\. Later Mr\. (\w+)'s dog", rows[0].text)
    assert said and said[2] == said[6] and len(set(said.groups())) == 5 and not {"John", "Smith", "Alan", "M.", "Turing"} & set(said.groups())
    phones = re.fullmatch(r"call (\d{3}-\d{3}-\d{4}), (\d{3}\.\d{3}\.\d{4}) or (\d{3} \d{4} \d{4}); phone: (\d{3} \d{3} \d{4})", rows[1].text)
    assert len({re.sub(r"\D", "", phones[i]) for i in (1, 2, 4)}) == 1 and "0199" not in rows[1].text and "7946" not in rows[1].text
    assert rows[2].n_replaced == 2 and not re.search("12345678|42 68", rows[2].text)
    accounts = re.fullmatch(r"pay (GB\d\d [A-Z]{4}(?: \d{4}){3} \d\d) or (DE\d{20})", rows[3].text)
    assert all(int("".join(str(int(c, 36)) for c in (a[4:] + a[:4]).replace(" ", ""))) % 97 == 1 for a in accounts.groups())
    assert not re.search("WEST|0532013", rows[3].text)
    assert rows[4].n_replaced == 2 and "7334" not in rows[4].text and "fe80" not in rows[4].text
    assert rows[5].text == texts[5] and rows[6].text is None
    woman, man = re.fullmatch(r"Госпожа [а-яА-Я]+ ([а-яА-Я]+ова) и Господин ([а-яА-Я]+ов)", rows[7].text).groups()
    assert "Иванов" not in (woman, man)


def test_many_matches_in_one_text(spark):
    # Made-up addresses.
    text = " ".join(f"user{i}@mail.example.com" for i in range(8000))
    row = personal_data.with_surrogates(spark, docs(spark, [text]).where("doc_id = 0"), "key").collect()[0]
    assert row.n_replaced == 8000 and len(set(row.text.split(" "))) == 8000 and "example.com" not in row.text


def test_surrogates_end_when_all_values_of_a_length_are_taken(spark):
    found = spark.range(100).selectExpr("'phone' kind", "lpad(id, 2, '0') found")
    taken = found.join(personal_data.taken_values(spark, found, "key"), F.expr("found = identity"))
    values = [r.v for r in taken.select(personal_data.surrogate(found.kind, found.found, F.col("attempt"), "key").alias("v")).collect()]
    assert len(set(values)) == 100 and min(map(len, values)) > 2


def test_taken_surrogates_are_replaced(spark):
    # Two-digit house codes stand for a crowded range of values: many first surrogates collide.
    found = spark.createDataFrame([("card", f"{i:02d}") for i in range(0, 30)], "kind string, found string")
    taken = personal_data.taken_values(spark, found, "key").collect()
    attempts = {r.identity: r.attempt for r in taken}
    rows = spark.createDataFrame([("card", f"{i:02d}", attempts.get(f"{i:02d}", 0)) for i in range(0, 30)], "kind string, found string, attempt int")
    values = [r.v for r in rows.select(personal_data.surrogate(rows.kind, rows.found, rows.attempt, "key").alias("v")).collect()]
    assert attempts and len(set(values)) == 30 and not {f"{i:02d}" for i in range(30)} & set(values)


def test_empty_tables(spark):
    none = docs(spark).where("false")
    path = "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    assert byte_bpe.token_digests(spark, none, path).count() == 0
    assert secrets.secret_digest(none).count() == 0 and licenses.scan_licenses(none).count() == 0
    assert personal_data.with_surrogates(spark, none, "key").count() == 0


def test_random_keys_of_every_encoding_are_found(spark):
    # Made-up keys, alone and among ordinary file names with numbers.
    rnd = random.Random(11)
    alphabets = {"hex": "0123456789ABCDEF", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "base36": string.digits + string.ascii_lowercase,
                 "base64": string.ascii_letters + string.digits + "+/"}
    parts = "report final version summer image upload user profile backup config server client".split()
    joined = (lambda w: "".join(x.title() for x in w), "_".join, "/".join, lambda w: "-".join(w).upper() + "-")
    names = lambda: " ".join(rnd.choice(joined)(rnd.choices(parts, k=4)) + str(rnd.randint(1, 2030)) for _ in range(100))
    rows = []
    for encoding, letters in alphabets.items():
        for length in (32, 40, 64):
            for i in range(60):
                key = "".join(rnd.choices(letters, k=length))
                rows.append((encoding, length, i < 30, key, f"see {key} " + (names() if i < 30 else "now")))
    rows += [("none", 0, True, "-", names()) for _ in range(50)]
    docs = spark.createDataFrame(rows, "encoding string, length int, crowded boolean, key string, text string").repartition(8)
    found = docs.select("*", F.filter(secrets.secret_spans(F.col("text")), lambda s: s["kind"] == "random")["found"].alias("found")).collect()
    share = lambda pick: np.mean([r.key in r.found for r in found if pick(r)])
    for encoding in alphabets:
        assert share(lambda r: r.encoding == encoding and not r.crowded) >= 0.9
        assert share(lambda r: r.encoding == encoding and r.crowded and r.length == 64) >= 0.85
    for encoding in ("hex", "base64"):
        assert share(lambda r: r.encoding == encoding and r.crowded) >= 0.9
    assert sum(len(r.found) for r in found if r.encoding == "none") <= 0.005 * 50 * 100
