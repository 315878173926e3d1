"""Secrets in texts, found by their form or by how random they look.

Three patterns find assigned secrets, access key ids and long hexadecimal strings. Other long tokens
are taken for secrets if they look random: their encoding is inferred from the characters they use,
and three tests (chi-squared uniformity of the alphabet, number of runs, serial correlation) ask
whether the token could be drawn evenly from that alphabet. Words can pass such tests by luck, the
more easily the shorter they are. So each token also gets the chance that written text of its length
looks as even, changes as often between digits, capitals and small letters, and keeps to the letters
of its encoding. The tokens of a document are accepted together under a bound on the share of false
discoveries (Benjamini-Hochberg).
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.spans import match_spans

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: Tokens worth testing: long, and with digits among letters.
RANDOM_TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+={0,2}"
PATTERNS = {"assign": ASSIGNED, "access": ACCESS_KEY, "hex": HEXADECIMAL}
KINDS = (*PATTERNS, "random")
MASK = "[secret]"

_DIGITS, _UPPER, _LOWER = string.digits, string.ascii_uppercase, string.ascii_lowercase
#: Alphabets by encoding, from the narrowest; the first that covers a token is its encoding.
ENCODINGS = {
    "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", _DIGITS + "abcdef"),
    "base32": (r"^[A-Z2-7]+$", _UPPER + "234567"),
    "base36": (r"^([0-9a-z]+|[0-9A-Z]+)$", _DIGITS + _LOWER),
    "base64": (r".", _UPPER + _LOWER + _DIGITS + "+/"),
}
#: Chance that two letters of written text are equal; random text has one in the size of its alphabet.
TEXT_COINCIDENCE = 0.066
#: Share of the letters of written text that lie between a and f.
TEXT_HEX_LETTERS = 0.32
#: Where a token changes between digits, capitals, small letters and other marks.
CHANGE = r"(?<=[0-9])[^0-9]|(?<=[A-Z])[^A-Z]|(?<=[a-z])[^a-z]|(?<=[+/])[^+/]"
#: Names of several words change about once in so many characters: where capitals begin words, and in one case.
MIXED_CHANGES, PLAIN_CHANGES = 8, 20
#: The randomness tests reject an even draw from this many standard errors on.
TEST_ERRORS = 3.5
FALSE_DISCOVERY_SHARE = 0.01


def randomness(token: Column) -> Column:
    """Tests of a token against an even draw: ``struct<encoding, chi, runs, serial, text_chance>``.

    ``chi``, ``runs`` and ``serial`` are in standard errors from what an even draw gives.
    ``text_chance`` is the chance that written text of this length looks as random.
    """
    plain = F.regexp_replace(F.translate(token, "-_", "+/"), "=+$", "")
    choice = F.lit(None)
    for name, (form, alphabet) in reversed(ENCODINGS.items()):
        choice = F.when(F.regexp_like(plain, F.lit(form)), F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("letters"))).otherwise(choice)
    cased = F.when(choice["name"] == "base32", plain).when(choice["name"] == "base64", plain).otherwise(F.lower(plain))
    setup = F.struct(choice["name"].alias("name"), choice["letters"].alias("letters"), cased.alias("token"),
                     F.regexp_count(plain, F.lit(CHANGE)).cast("double").alias("changes"), F.length(F.translate(plain, _DIGITS, "")).alias("marks"))

    def test(x: Column) -> Column:
        k, n = F.length(x["letters"]).cast("double"), F.length(x["token"]).cast("double")
        counts = F.transform(F.split(x["letters"], ""), lambda c: n - F.length(F.replace(x["token"], c, F.lit(""))))
        squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
        chi = squares * k / n - n
        values = F.transform(F.split(x["token"], ""), lambda c: (F.instr(x["letters"], c) - 1 - (k - 1) / 2) / k)
        pairs = F.zip_with(F.slice(values, 1, F.length(x["token"]) - 1), F.slice(values, 2, F.length(x["token"])), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        turns = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.when((p["a"] < 0) != (p["b"] < 0), 1.0).otherwise(0.0))
        products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["a"] * p["b"])
        spread = (k * k - 1) / (12 * k * k)
        excess = n * (k * TEXT_COINCIDENCE - 1)
        z = (chi - (k - 1) - F.greatest(excess, F.lit(0.0))) / F.sqrt(2 * (k - 1) + 4 * F.greatest(excess, F.lit(0.0)))
        usual = 1 + n / F.when(x["name"] == "base64", MIXED_CHANGES).otherwise(PLAIN_CHANGES)
        mixed = F.when(x["changes"] > usual, F.exp(x["changes"] - usual - x["changes"] * F.log(x["changes"] / usual))).otherwise(1.0)
        kept = F.when(x["name"] == "hex", F.pow(F.lit(TEXT_HEX_LETTERS), x["marks"])).otherwise(1.0)
        return F.struct(
            x["name"].alias("encoding"),
            ((chi - (k - 1)) / F.sqrt(2 * (k - 1))).alias("chi"),
            ((turns - (n - 1) / 2) / (F.sqrt(n - 1) / 2)).alias("runs"),
            (products / (spread * F.sqrt(n - 1))).alias("serial"),
            (mixed * kept / (1 + F.exp(-1.702 * z))).alias("text_chance"),
        )

    return F.transform(F.array(setup), test)[0]


def _discoveries(candidates: Column) -> Column:
    """The random-looking tokens of one document, accepted together."""
    tested = F.transform(candidates, lambda s: F.struct(s.alias("span"), randomness(s["found"]).alias("t")))
    even = F.filter(tested, lambda x: (x["t"]["chi"] < TEST_ERRORS) & (F.abs(x["t"]["runs"]) < TEST_ERRORS) & (F.abs(x["t"]["serial"]) < TEST_ERRORS))
    ranked = F.array_sort(F.transform(even, lambda x: F.struct(x["t"]["text_chance"].alias("chance"), x["span"].alias("span"))))
    tries = F.size(candidates)
    accepted = F.array_max(F.transform(ranked, lambda x, i: F.when(x["chance"] <= FALSE_DISCOVERY_SHARE * (i + 1) / tries, i + 1).otherwise(0)))
    return F.transform(F.slice(ranked, 1, F.coalesce(accepted, F.lit(0))), lambda x: x["span"])


def secret_spans(text: Column) -> Column:
    """All secrets of a text as ``array<struct<start, end, kind, found>>``, by start, then by kind as in ``KINDS``.

    Positions count code points and ends are exclusive; a null text has no secrets. Spans of different
    kinds may overlap.
    """
    whole = F.coalesce(text, F.lit(""))
    known = F.concat(match_spans(whole, ASSIGNED, "assign", 2, 6), match_spans(whole, ACCESS_KEY, "access"), match_spans(whole, HEXADECIMAL, "hex"))
    candidates = F.array(match_spans(whole, RANDOM_TOKEN, "random"))
    random = F.flatten(F.transform(candidates, lambda c: F.when(F.size(c) > 0, _discoveries(c)).otherwise(c)))
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(F.concat(known, random), lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda x: x["span"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets`` of every document, one row per input row; see ``secret_spans``."""
    return docs.select("doc_id", secret_spans(F.col("text")).alias("secrets"))


def secret_digest(docs: DataFrame) -> DataFrame:
    """Counts and positions of every document's secrets, without the secrets themselves."""
    found = scan_secrets(docs)
    text = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(F.array_join(F.transform(base, text), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", text), ",").alias("spans"), count("random").alias("n_random"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by a mask; texts without secrets and other columns stay as they are."""
    spans = secret_spans(F.col("text"))

    def cut(text: Column, found: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        step = lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(F.struct(
            x["end"].alias("at"),
            F.concat(s["out"], F.when(x["start"] >= s["at"], F.concat(F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(MASK))).otherwise(F.lit(""))).alias("out")))
        return F.aggregate(found, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))

    masked = F.transform(F.array(F.struct(F.col("text").alias("text"), spans.alias("spans"))),
                         lambda x: F.when(F.size(x["spans"]) > 0, cut(x["text"], x["spans"])).otherwise(x["text"]))[0]
    return docs.withColumn("text", masked)
