"""Licence statements in texts, found by ordered signature rules.

Each rule is a pattern with a label and a priority. Rules are made from a list of licences and the
ways in which texts refer to them: a machine-readable tag, a grant ("licensed under ..."), a title or
a link; passages of the licences themselves and links to their texts have rules of their own. A text
meets the patterns of a licence only if it holds one of the licence's keywords. Where detections
overlap, one that lies within another of at least its priority is dropped, so that the "General Public
License" within "Lesser General Public License" doesn't count, nor a licence that a text denies
("not licensed under ...").
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.spans import match_spans

#: Words are runs of these characters: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Phrases that are counted wherever their words stand side by side.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: A version after a licence's name.
VERSION = r"(?:,? ?(?:version |v\.? ?)?\d(?:\.\d)?)?"

#: Label, keywords, short identifier and written name of each licence. Keywords are in lower case, and every way
#: to write the licence after a space holds one of them; identifiers in tags are found by the tag.
LICENSES = (
    ("agpl", "affero|agpl", r"AGPL-[13]\.0(?:-only|-or-later)?", rf"(?:GNU )?Affero General Public Licen[sc]e{VERSION}|AGPL ?v?[13]?"),
    ("apache", "apache", r"Apache", r"Apache (?:Software )?Licen[sc]e"),
    ("apache-1.1", "apache", r"Apache-1\.1", r"Apache (?:Software )?Licen[sc]e,? (?:Version )?1\.1"),
    ("apache-2.0", "apache", r"Apache-2\.0", r"Apache (?:Software )?Licen[sc]e,? ?(?:Version |v)?2(?:\.0)?|Apache 2(?:\.0)?"),
    ("artistic", "artistic", r"Artistic-[12]\.0", r"Artistic Licen[sc]e(?: [12]\.0)?"),
    ("beerware", "beer", r"Beerware", r"Beer-?ware Licen[sc]e"),
    ("boost", "boost|bsl-", r"BSL-1\.0", r"Boost Software Licen[sc]e"),
    ("bsd-2", "bsd", r"BSD-2-Clause", r"(?:Simplified|2-clause|Free)[ -]BSD(?: Licen[sc]e)?"),
    ("bsd-3", "bsd", r"BSD-3-Clause", r"(?:New|Modified|Revised|3-clause)[ -]BSD(?: Licen[sc]e)?"),
    ("bsd-4", "bsd", r"BSD-4-Clause", r"(?:Original|Old|4-clause)[ -]BSD(?: Licen[sc]e)?"),
    ("bsd", "bsd", r"0BSD", r"BSD(?:-style)? Licen[sc]e"),
    ("bsl", "business source|busl-", r"BUSL-1\.1", r"Business Source Licen[sc]e"),
    ("cc0", "cc0", r"CC0-1\.0", r"CC0(?: 1\.0)?(?: Universal)?"),
    ("cc-by-nc-nd", "nc-nd", r"CC-BY-NC-ND-[1-4]\.\d", r"CC[ -]BY-NC-ND(?: [1-4]\.\d)?"),
    ("cc-by-nc-sa", "nc-sa", r"CC-BY-NC-SA-[1-4]\.\d", r"CC[ -]BY-NC-SA(?: [1-4]\.\d)?"),
    ("cc-by-nc", "by-nc", r"CC-BY-NC-[1-4]\.\d", r"CC[ -]BY-NC(?: [1-4]\.\d)?"),
    ("cc-by-nd", "by-nd", r"CC-BY-ND-[1-4]\.\d", r"CC[ -]BY-ND(?: [1-4]\.\d)?"),
    ("cc-by-sa", "by-sa", r"CC-BY-SA-[1-4]\.\d", r"CC[ -]BY-SA(?: [1-4]\.\d)?"),
    ("cc-by", "cc-by|cc by", r"CC-BY-[1-4]\.\d", r"CC[ -]BY(?: [1-4]\.\d)?"),
    ("cc", "creative commons|cc-pddc", r"CC-PDDC", r"Creative Commons(?: [A-Z][A-Za-z-]+){0,3}(?: Licen[sc]e)?"),
    ("cddl", "common development|cddl", r"CDDL-1\.[01]", r"Common Development and Distribution Licen[sc]e|CDDL"),
    ("cecill", "cecill", r"CECILL-[ABC12](?:\.\d)?", r"CeCILL(?:-[ABC])?"),
    ("cpl", "common public|cpl-", r"CPL-1\.0", r"Common Public Licen[sc]e"),
    ("epl", "eclipse|epl-", r"EPL-[12]\.0", r"Eclipse Public Licen[sc]e"),
    ("eupl", "european union|eupl-", r"EUPL-1\.[012]", r"European Union Public Licen[sc]e"),
    ("gfdl", "free documentation|gfdl-", r"GFDL-1\.[123](?:-only|-or-later)?", r"(?:GNU )?Free Documentation Licen[sc]e"),
    ("gpl-2.0", "gpl|general public", r"GPL-2\.0(?:-only|-or-later)?", r"(?:GNU )?(?:GPL|General Public Licen[sc]e),? ?(?:version |v\.? ?)?2(?:\.0)?"),
    ("gpl-3.0", "gpl|general public", r"GPL-3\.0(?:-only|-or-later)?", r"(?:GNU )?(?:GPL|General Public Licen[sc]e),? ?(?:version |v\.? ?)?3(?:\.0)?"),
    ("gpl", "general public|gpl", r"GPL-1\.0", r"(?:GNU )?General Public Licen[sc]e|(?:GNU )?GPL"),
    ("isc", "under isc|under the isc|of the isc|isc licen", r"ISC", r"ISC Licen[sc]e"),
    ("lgpl", "lesser general|lgpl", r"LGPL-[23]\.[01](?:-only|-or-later)?", rf"(?:GNU )?Lesser General Public Licen[sc]e{VERSION}|(?:GNU )?LGPL ?v?[23]?(?:\.[01])?"),
    ("lgpl", "library general|lgpl-2.0", r"LGPL-2\.0", rf"(?:GNU )?Library General Public Licen[sc]e{VERSION}"),
    ("lppl", "latex|lppl-", r"LPPL-1\.\d\w?", r"LaTeX Project Public Licen[sc]e"),
    ("mit", "under mit|under the mit|of the mit|mit licen|expat licen|x11 licen", r"MIT(?:-0)?", r"(?:MIT|Expat|X11) Licen[sc]e"),
    ("mpl-1.1", "mozilla|mpl-", r"MPL-1\.[01]", r"Mozilla Public Licen[sc]e,? (?:Version |v)?1\.[01]"),
    ("mpl-2.0", "mozilla|mpl-", r"MPL-2\.0", r"Mozilla Public Licen[sc]e(?:,? (?:Version |v)?2(?:\.0)?)?"),
    ("ms-pl", "microsoft|ms-pl", r"MS-PL", r"Microsoft Public Licen[sc]e"),
    ("ms-rl", "microsoft|ms-rl", r"MS-RL", r"Microsoft Reciprocal Licen[sc]e"),
    ("ncsa", "ncsa", r"NCSA", r"(?:University of Illinois/)?NCSA(?: Open Source)? Licen[sc]e"),
    ("odbl", "open database|odbl-", r"ODbL-1\.0", r"Open Database Licen[sc]e"),
    ("odc-by", "attribution licen|odc-by-", r"ODC-By-1\.0", r"Open Data Commons Attribution Licen[sc]e"),
    ("ofl", "open font|ofl-", r"OFL-1\.[01]", r"(?:SIL )?Open Font Licen[sc]e"),
    ("openssl", "openssl", r"OpenSSL", r"OpenSSL Licen[sc]e"),
    ("osl", "open software|osl-", r"OSL-[123]\.\d", r"Open Software Licen[sc]e"),
    ("php", "php", r"PHP-3\.\d+", r"PHP Licen[sc]e"),
    ("postgresql", "postgresql", r"PostgreSQL", r"PostgreSQL Licen[sc]e"),
    ("public-domain", "public domain|pddl-", r"PDDL-1\.0", r"(?:in(?:to)?|to) the public domain"),
    ("python", "python|psf-", r"(?:PSF|Python)-2\.0", r"Python Software Foundation Licen[sc]e"),
    ("sspl", "server side|sspl-", r"SSPL-1\.0", r"Server Side Public Licen[sc]e"),
    ("unlicense", "unlicense", r"Unlicense", r"The Unlicense"),
    ("wtfpl", "wtfpl|do what the f", r"WTFPL", r"WTFPL|Do What The F\w+ You Want To Public Licen[sc]e"),
    ("zlib", "zlib", r"Zlib", r"zlib(?:/libpng)? Licen[sc]e"),
    ("zpl", "zope|zpl-", r"ZPL-[12]\.\d", r"Zope Public Licen[sc]e"),
)
#: Ways to refer to a licence, from the surest: pattern around its identifier (I) or name (N), and how sure a match is.
FORMS = (
    (r"SPDX-License-Identifier:[^\n]{0,80}?(?:I)(?![\w.-])", 1.0),
    (r"(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?(?:N|I)(?![\w.-]*\w)", 0.9),
    (r"(?:subject to|see|under) the (?:terms of )?(?:the )?(?:N)\b", 0.7),
    (r"\b(?:N)\b", 0.5),
)
#: Label of statements that a licence doesn't apply. They hide the licences they name and are no detections.
DENIED = "denied"
#: Full texts, links and stock phrases: label, keyword, pattern, how sure a match is.
PASSAGES = (
    (DENIED, "under", r"(?:\b(?:not|never|no longer)|n['’]t) (?:be |been |being )?(?:licen[sc]ed|released|distributed|published|available|provided) under "
                      r"(?:(?! but )(?:[^.;\n]|\.\d)){1,80}", 1.0),
    ("gpl-2.0", "gnu.org/", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0", 0.9),
    ("gpl-3.0", "gnu.org/", r"gnu\.org/licenses/gpl(?:-3\.0|\.html|\.txt)", 0.9),
    ("lgpl", "gnu.org/", r"gnu\.org/licenses/(?:old-licenses/)?lgpl\b", 0.9),
    ("agpl", "gnu.org/", r"gnu\.org/licenses/agpl\b", 0.9),
    ("gfdl", "gnu.org/", r"gnu\.org/licenses/fdl\b", 0.9),
    ("apache-2.0", "apache.org/", r"apache\.org/licenses/LICENSE-2\.0", 0.9),
    ("mpl-2.0", "mozilla.org/", r"mozilla\.org/(?:en-US/)?MPL/2\.0", 0.9),
    ("epl", "eclipse.org/", r"eclipse\.org/legal/epl\b", 0.9),
    ("boost", "boost.org/", r"boost\.org/LICENSE_1_0", 0.9),
    ("unlicense", "unlicense.org", r"\bunlicense\.org\b", 0.9),
    ("wtfpl", "wtfpl.net", r"\bwtfpl\.net\b", 0.9),
    ("ofl", "sil.org/", r"\bsil\.org/OFL\b", 0.9),
    ("cc0", "creativecommons.org/", r"creativecommons\.org/publicdomain/zero", 0.9),
    ("cc-by", "creativecommons.org/", r"creativecommons\.org/licenses/by/", 0.9),
    ("cc-by-sa", "creativecommons.org/", r"creativecommons\.org/licenses/by-sa/", 0.9),
    ("cc-by-nd", "creativecommons.org/", r"creativecommons\.org/licenses/by-nd/", 0.9),
    ("cc-by-nc", "creativecommons.org/", r"creativecommons\.org/licenses/by-nc/", 0.9),
    ("cc-by-nc-sa", "creativecommons.org/", r"creativecommons\.org/licenses/by-nc-sa/", 0.9),
    ("cc-by-nc-nd", "creativecommons.org/", r"creativecommons\.org/licenses/by-nc-nd/", 0.9),
    ("mit", "opensource.org/", r"opensource\.org/licen[sc]es?/mit\b", 0.9),
    ("bsd-2", "opensource.org/", r"opensource\.org/licen[sc]es?/bsd-2", 0.9),
    ("bsd-3", "opensource.org/", r"opensource\.org/licen[sc]es?/bsd-3", 0.9),
    ("isc", "opensource.org/", r"opensource\.org/licen[sc]es?/isc\b", 0.9),
    ("apache-2.0", "opensource.org/", r"opensource\.org/licen[sc]es?/apache-2", 0.9),
    ("apache-2.0", "you may not use this file", r"you may not use this file except in compliance with the Licen[sc]e", 0.7),
    ("gpl", "free software", r"This (?:program|library|file) is free software[:;,] you can redistribute it and/or modify it", 0.8),
    ("unlicense", "unencumbered software", r"This is free and unencumbered software released into the public domain", 0.9),
    ("zlib", "altered source versions", r"Altered source versions must be plainly marked as such", 0.9),
    ("mit", "permission is hereby granted", r"Permission is hereby granted, free of charge, to any person obtaining a copy", 0.9),
    ("isc", "permission to use", r"Permission to use, copy, modify, and(?:/or)? distribute this software for any purpose", 0.9),
    ("bsd", "redistribution and use", r"Redistribution and use in source and binary forms", 0.8),
    ("reserved", "reserved", r"\ball rights reserved\b", 0.6),
    ("copyright", "copyright", r"\bcopyright (?:\(c\)|©)? ?(?:19|20)\d\d\b", 0.4),
)
#: Texts with this hold a machine-readable tag, which may name any licence.
TAG = "spdx"
#: Every keyword holds one of these, or stands in a text with one of them if a rule matches: a cheap first test.
HINTS = ("licen", "under ", "gpl", "cc-", "cc by", "cc0", "apache", "bsd", "cddl", "cecill", "wtfpl", "creative commons", "public domain", "spdx", ".org/", ".net",
         "permission", "redistribut", "reserved", "copyright", "compliance", "unencumbered", "altered source")


def rules() -> list[tuple[str, str, str, float]]:
    """All rules in order of priority: label, keywords, pattern, how sure a match is."""
    made = [(label, keyword, "(?i)" + form.replace("I)", ident + ")").replace("N", name, 1) if "N" in form.replace("SPDX-License-Identifier", "")
             else "(?i)" + form.replace("(?:I)", f"(?:{ident})"), sure)
            for form, sure in FORMS for label, keyword, ident, name in LICENSES]
    return sorted(made + [(label, keyword, "(?i)" + pattern, sure) for label, keyword, pattern, sure in PASSAGES], key=lambda r: -r[3])


def license_spans(text: Column) -> Column:
    """Licence statements of a text as ``array<struct<start, end, label, sure>>``, by start.

    Positions count code points, ends are exclusive. A detection within another one of at least its
    priority is dropped; of two that cover the same span, the earlier rule's stays.
    """
    words = F.array(*(F.lit(k) for k in sorted({TAG} | {k for r in rules() for k in r[1].split("|")})))
    table = F.array(*(F.struct(F.lit(i).alias("rule"), F.array(*map(F.lit, r[1].split("|"))).alias("keywords"),
                               *(F.lit(v).alias(n) for n, v in zip(("label", "pattern", "sure"), (r[0], *r[2:]), strict=True)))
                      for i, r in enumerate(rules())))
    lower = F.array(F.struct(text.alias("text"), F.lower(text).alias("lower")))
    none = F.array().cast("array<struct<start:int,end:int,rule:int,label:string,sure:double>>")

    def detect(x: Column) -> Column:
        fitting = F.filter(table, lambda r: F.exists(r["keywords"], lambda k: F.contains(x["lower"], k)) | F.contains(x["lower"], F.lit(TAG)))
        found = F.flatten(F.transform(fitting, lambda r: F.transform(match_spans(x["text"], r["pattern"], r["label"]), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), r["rule"].alias("rule"), r["label"].alias("label"), r["sure"].alias("sure")))))
        length = lambda d: d["end"] - d["start"]
        within = lambda a, b: ((b["start"] <= a["start"]) & (a["end"] <= b["end"]) & (b["sure"] >= a["sure"])
                               & ((length(b) > length(a)) | (b["rule"] < a["rule"])))
        kept = lambda all_: F.filter(all_, lambda a: ~F.exists(all_, lambda b: within(a, b)))
        detected = F.array_sort(F.flatten(F.transform(F.array(found), kept)))
        worth = reduce(or_, (F.contains(x["lower"], F.lit(h)) for h in HINTS)) & F.exists(words, lambda k: F.contains(x["lower"], k))
        return F.when(worth, F.filter(detected, lambda d: d["label"] != DENIED)).otherwise(none)

    return F.transform(lower, detect)[0]


def word_count(text: Column) -> Column:
    """Number of words of a text."""
    return F.size(F.filter(F.split(text, BREAK + "+"), lambda w: w != ""))


def _phrase_places(text: Column, phrase: str) -> Column:
    """Numbers of the words at which a phrase starts."""
    words = f"{BREAK}+".join(phrase.split()) + f"(?!{WORD})"
    pattern = f"(?i)(?<!{WORD})" + words
    pieces = F.split(text, pattern, -1)
    counts = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), word_count)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("places"))
    step = lambda s, n: F.struct((s["at"] + n + len(phrase.split())).alias("at"), F.concat(s["places"], F.array(s["at"] + n)).alias("places"))
    return F.when(F.regexp_like(text, F.lit("(?i)" + words)), F.aggregate(counts, start, step, lambda s: s["places"])).otherwise(F.array().cast("array<int>"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every document, one row per input row; a null text counts as empty.

    ``doc_id, n_words``; of the phrases in ``PHRASES``: ``n_base`` places, ``first_word`` and
    ``last_word`` where they start, and ``base_labels``; then ``labels`` of phrases and rules together,
    ``score`` of the surest detection (0 without one) and the ``detections`` themselves.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", word_count(text).cast("long").alias("n_words"),
                        F.array(*(F.struct(F.lit(label).alias("label"), _phrase_places(text, phrase).alias("places"))
                                  for phrase, label in PHRASES.items())).alias("phrases"),
                        license_spans(text).alias("detections"))
    places = F.flatten(F.col("phrases.places"))
    base = F.transform(F.filter("phrases", lambda p: F.size(p["places"]) > 0), lambda p: p["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    sure = F.coalesce(F.array_max(F.col("detections.sure")), F.when(F.size(places) > 0, 0.5), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places).cast("long").alias("first_word"),
                        F.array_max(places).cast("long").alias("last_word"), joined(base).alias("base_labels"),
                        joined(F.concat(base, F.col("detections.label"))).alias("labels"), sure.alias("score"), "detections")
