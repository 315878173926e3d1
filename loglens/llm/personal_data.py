"""Personal data in texts, replaced by invented values of the same kind.

E-mail addresses, phone, card and bank account numbers, IP addresses and names after a title get
surrogates drawn from a keyed hash. The same person or number gets the same surrogate in every text,
however it is spaced or capitalised, so references stay intact: each word of a name has its own
surrogate, and "Mr. Smith" still refers to "Mr. John Smith". Surrogates keep the format: separators,
country codes, title, gender and script. A check over all texts makes sure that different originals
have different surrogates and that no surrogate is another original.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import saved

#: Titles of men, of women and of either; capitalised names after one are personal data.
MALE = ("Mr", "Herr", "Señor", "Sr", "Monsieur", "Господин")
FEMALE = ("Mrs", "Ms", "Frau", "Señora", "Sra", "Madame", "Mme", "Госпожа")
EITHER = ("Dr", "Prof", "Professor")
EMAIL = r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
#: Eight groups, or fewer around a double colon; a digit tells them from names in program code.
LONG_ADDRESS = (r"(?<![\p{L}\d:.])(?=[A-Fa-f:]*\d)(?:(?:[\dA-Fa-f]{1,4}:){7}[\dA-Fa-f]{1,4}"
                r"|(?:[\dA-Fa-f]{1,4}:){1,6}(?::[\dA-Fa-f]{1,4}){1,6})(?![\p{L}\d:])")
ACCOUNT = r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?=(?:[A-Z ]*\d){8})(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])"
CARD = r"(?<!\d)(?:\d{4}[ -]?){3}\d{1,7}(?!\d)"
#: Phone numbers by form: with a country code, an area code in brackets, even separators or a leading zero and at
#: least nine digits. Other forms could be any number and count only after a word like "phone".
PHONE = "|".join((
    r"(?<![\d+])\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,3}(?!\d)",
    r"(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    r"(?<![\d.-])\d{3}(?<even>[.-])\d{3}\k<even>\d{4}(?![.-]?\d)",
    r"(?<![\d.,/-])0\d{1,4}[ /-](?=(?:[ -]?\d){6})\d{3,4}[ -]?\d{3,5}(?![.,/-]?\d)",
    r"(?<![\d.,/-])0\d(?<pair>[ .-])\d\d(?:\k<pair>\d\d){3}(?![.,/-]?\d)",
    r"(?<!\d)(?=\d)(?<=(?i:phone|tel|telefon|téléphone|teléfono|mobile|mobil|fax|call)[.:]{0,2} {0,2})\d[\d ./()-]{4,16}\d(?!\d)"))
TITLE = rf"(?:{'|'.join(MALE + FEMALE + EITHER)})\.? (?:(?:{'|'.join(EITHER)})\.? )*"
WORD = r"(?:\p{Lu}\.|\p{Lu}\p{L}*(?:[-'’]\p{Lu}\p{L}+)*)"
NAME = rf"(?<!\p{{L}}){TITLE}{WORD}(?: {WORD}){{0,2}}"
ANY = "|".join((EMAIL, ACCOUNT, LONG_ADDRESS, ADDRESS, CARD, PHONE, NAME))
#: Surrogates keep their length for so many attempts; then they grow, as all values of that length may be taken.
SAME_LENGTH_ATTEMPTS = 4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column) -> Column:
    """Personal data of a text as it stands there, without overlaps, from the left."""
    may_hold = F.regexp_like(text, F.lit(r"@|\d[\d. /()-]{5}|:[\dA-Fa-f]{0,4}:")) | reduce(or_, (F.contains(text, F.lit(t)) for t in MALE + FEMALE + EITHER))
    return F.when(may_hold, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _title(match: Column) -> Column:
    """The title before a name with the space after it; empty for other matches."""
    return F.regexp_extract(match, f"^{TITLE}(?=\\p{{Lu}})", 0)


def _entities(match: Column) -> Column:
    """What a match refers to: ``array<struct<kind, found>>``, one for each word of a name, else one.

    A name's ``found`` is the first title and the word.
    """
    def words(title: Column) -> Column:
        parts = F.split(F.substring(match, F.length(title) + 1, F.length(match)), " ")
        kind = lambda i: F.when(i == F.size(parts) - 1, "name").otherwise("given")
        return F.transform(parts, lambda w, i: F.struct(kind(i).alias("kind"), F.concat(F.regexp_extract(title, r"^\p{L}+", 0), F.lit(" "), w).alias("found")))

    kind = (F.when(F.contains(match, F.lit("@")), "email").when(F.regexp_like(match, F.lit(r"^[A-Z]{2}\d\d[ A-Z\d]+$")), "account")
            .when(F.regexp_like(match, F.lit(f"^(?:{ADDRESS}|{LONG_ADDRESS})$")), "address")
            .when(F.regexp_like(match, F.lit(f"^(?:{CARD})$")), "card").otherwise("phone"))
    single = F.array(F.struct(kind.alias("kind"), match.alias("found")))
    return _let(_title(match), lambda title: F.when((title != "") & ~F.contains(match, F.lit("@")), words(title)).otherwise(single))


def _identity(kind: Column, found: Column) -> Column:
    """What all spellings of one entity have in common."""
    plain = F.when(kind.isin("email", "address"), F.lower(found)).when(kind.isin("name", "given"), F.lower(F.regexp_replace(found, r"^\S+ ", "")))
    return plain.when(kind == "account", F.replace(found, F.lit(" "))).otherwise(F.regexp_replace(found, r"\D", ""))


def _account_rest(account: Column) -> Column:
    """Remainder modulo 97 of an account number whose letters count as 10 to 35."""
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.split(account, ""), F.lit(0), lambda s, c: (s * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)


def surrogate(kind: Column, found: Column, attempt: Column, key: str) -> Column:
    """The invented value for an entity; ``attempt`` counts the values before it that were taken.

    Names come without their title. Account numbers have right check digits.
    """
    hashed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, _identity(kind, found), attempt.cast("string")), 256)

    def built(x: Column) -> Column:
        digits = F.translate(x, "abcdef", "172839")
        letters = F.translate(x, "0123456789abcdef", "bdfgklmnprstvzhj")

        def swap(s: Column, c: Column) -> Column:
            at = s["at"] % 60 + 1
            new = F.when(F.regexp_like(c, F.lit(r"\d")), F.substring(digits, at, F.lit(1))).when(F.regexp_like(c, F.lit(r"\p{L}")), F.substring(letters, at, F.lit(1)))
            return F.struct((s["at"] + F.when(new.isNull(), 0).otherwise(1)).alias("at"), F.concat(s["out"], F.coalesce(new, c)).alias("out"))

        def shaped(value: Column) -> Column:
            return F.aggregate(F.split(value, ""), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), swap, lambda s: s["out"])

        def account(rest: Column) -> Column:
            country = F.substring(found, 1, 2)
            check = 98 - _account_rest(F.concat(F.replace(rest, F.lit(" ")), country, F.lit("00")))
            return F.concat(country, F.lpad(check.cast("string"), 2, "0"), rest)

        longer = F.greatest(attempt - SAME_LENGTH_ATTEMPTS, F.lit(0))
        octet = lambda i: (F.conv(F.substring(x, 4 * i + 1, 4), 16, 10).cast("int") % 254 + 1).cast("string")
        group = lambda i: F.substring(x, 4 * i + 1, 4)
        short = ~F.contains(found, F.lit(":")) & (longer == 0)
        address = F.when(short, F.concat_ws(".", *map(octet, range(4)))).otherwise(F.concat_ws(":", F.lit("2001:db8"), *map(group, range(6))))
        country = F.regexp_extract(found, r"^(\+\d{1,3})[ (-]", 1)
        woman = F.regexp_extract(found, r"^\S+", 0).isin(*FEMALE)
        sounds = F.concat(*(F.concat(F.substring(letters, i, 1), F.substring(F.translate(x, "0123456789abcdef", "aeiouaeiouaeioua"), i + 20, 1)) for i in range(1, 7)))
        latin = F.concat(F.initcap(sounds), F.when(woman & (kind == "given"), "na").otherwise("n"))
        cyrillic = F.concat(F.initcap(F.translate(sounds, "abdefghijklmnoprstuvz", "абдефгхийклмнопрстувз")),
                            F.when(kind == "given", F.when(woman, "на").otherwise("н")).when(woman, "ова").otherwise("ов"))
        name = F.when(F.regexp_like(found, F.lit(r" \p{IsCyrillic}")), cyrillic).otherwise(latin)
        email = F.concat(shaped(F.lower(F.regexp_extract(found, "^[^@]+", 0))), F.lit("@"), F.substring(letters, 50, 10), F.lit(".example.net"))
        number = F.concat(country, shaped(F.substring(found, F.length(country) + 1, F.length(found))), F.substring(digits, F.lit(33), longer))
        return (F.when(kind == "email", email).when(kind.isin("name", "given"), name).when(kind == "address", address)
                .when(kind == "account", _let(F.upper(shaped(F.substring(found, F.lit(5), F.length(found)))), account)).otherwise(number))

    return _let(hashed, built)


def taken_values(spark: SparkSession, found: DataFrame, key: str) -> DataFrame:
    """Entities whose first surrogates were taken: ``kind, identity, attempt``.

    ``found`` has ``kind, found``. A surrogate is taken if a smaller entity of its kind has it too, or if it
    occurs as an original. Such entities try again until none is left.
    """
    identity = _identity(F.col("kind"), F.col("found"))
    entities = saved(spark, found.distinct().withColumn("identity", identity), "entities")
    originals = entities.select("kind", F.col("identity").alias("value")).distinct()
    tried = entities.withColumn("attempt", F.lit(0))
    while True:
        value = surrogate(F.col("kind"), F.col("found"), F.col("attempt"), key)
        valued = saved(spark, tried.withColumn("value", _identity(F.col("kind"), F.when(F.col("kind").isin("name", "given"), F.concat(F.lit("- "), value)).otherwise(value))), "surrogates")
        shared = valued.groupBy("kind", "value").agg(F.min("identity").alias("first"), F.max("identity").alias("last")).where("first <> last")
        repeats = valued.join(shared, ["kind", "value"]).where("identity <> first").select("kind", "identity")
        clashes = valued.join(originals, ["kind", "value"]).select("kind", "identity")
        again = saved(spark, repeats.union(clashes).distinct().withColumn("again", F.lit(1)), "taken")
        if again.isEmpty():
            return valued.where("attempt > 0").select("kind", "identity", "attempt").distinct()
        tried = valued.drop("value").join(again, ["kind", "identity"], "left").select(
            "kind", "identity", "found", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def with_surrogates(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """Every document with its personal data replaced: ``doc_id, text, n_replaced``, one row per input row.

    ``key`` is secret: without it surrogates can't be traced back by trying originals; an empty one is an
    error. Null texts stay null. Rows without a ``doc_id`` get first surrogates even where those were taken.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    matches = _matches(F.coalesce("text", F.lit("")))
    each = docs.select("doc_id", F.explode(F.flatten(F.transform(matches, _entities))).alias("e")).select("doc_id", "e.kind", "e.found")
    taken = taken_values(spark, each.select("kind", "found"), key)
    rows = docs.select("doc_id", "text", matches.alias("matches"))
    if taken.isEmpty():
        rows = rows.withColumn("attempts", F.create_map().cast("map<string,int>"))
    else:
        name = F.concat_ws(":", "kind", "identity")
        known = each.withColumn("identity", _identity(F.col("kind"), F.col("found"))).join(taken, ["kind", "identity"])
        known = known.groupBy("doc_id").agg(F.map_from_entries(F.collect_set(F.struct(name.alias("name"), "attempt"))).alias("attempts"))
        rows = rows.join(known, "doc_id", "left")

    def invented(e: Column) -> Column:
        attempt = F.coalesce(F.try_element_at("attempts", F.concat_ws(":", e["kind"], _identity(e["kind"], e["found"]))), F.lit(0))
        return surrogate(e["kind"], e["found"], attempt, key)

    def replaced(match: Column) -> Column:
        return _let(_entities(match), lambda es: F.concat(F.when(es[0]["kind"].isin("name", "given"), _title(match)).otherwise(""),
                                                          F.array_join(F.transform(es, invented), " ")))

    between = F.split("text", F.lit(ANY), -1)
    pieces = F.zip_with(between, F.transform("matches", replaced), lambda b, r: F.concat(b, F.coalesce(r, F.lit(""))))
    return rows.select("doc_id", F.when(F.size("matches") > 0, F.array_join(pieces, "")).otherwise(F.col("text")).alias("text"),
                       F.size("matches").cast("long").alias("n_replaced"))
