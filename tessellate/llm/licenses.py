"""Licence mentions in texts, by ordered signature rules in plain Spark expressions.

A rule's regular expression runs only on texts that hold its keyword. Where detections
overlap, one that lies within another of the same or a higher priority is dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose every occurrence counts, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: SPDX identifier, keyword (whole words that every match holds), and expressions for the name in lower-cased words joined by
#: single spaces (so "2.0" reads "2 0").
LICENSES = [
    ("0BSD", "bsd", ["(zero clause|0 clause|free public) bsd( license)?"]),
    ("0BSD", "0bsd", ["0bsd"]),
    ("AFL-3.0", "academic free", ["academic free license( v(ersion)?)?( 3( 0)?)?"]),
    ("AGPL-3.0", "affero", ["(gnu )?affero general public license( v(ersion)?)?( 3( 0)?)?"]),
    ("Apache-1.1", "apache", ["apache( software)? license( version)? 1 1"]),
    ("Apache-2.0", "apache", ["apache( software)? license( v(ersion)?)?( ?v?2( 0)?)?", "apache 2( 0)?( license)?"]),
    ("APSL-2.0", "apple", ["apple public source license( version)?( 2( 0)?)?"]),
    ("Artistic-2.0", "artistic", ["artistic license( version)?( 2( 0)?)?"]),
    ("Beerware", "beer ware", ["beer ware( license)?"]),
    ("Beerware", "beerware", ["beerware( license)?"]),
    ("BSD-2-Clause", "bsd", ["(simplified|freebsd|2 clause|two clause) bsd( license)?", "bsd (2|two) clause( license)?"]),
    ("BSD-3-Clause", "bsd", ["(new|revised|modified|3 clause|three clause) bsd( license)?", "bsd (3|three) clause( license)?"]),
    ("BSD-4-Clause", "bsd", ["(original|4 clause|four clause) bsd( license)?", "bsd (4|four) clause( license)?"]),
    ("BSD", "bsd", ["bsd( style)? license"]),
    ("BSL-1.0", "boost", ["boost software license( version)?( 1( 0)?)?"]),
    ("BUSL-1.1", "business source", ["business source license( version)?( 1 1)?"]),
    ("CC0-1.0", "cc0", ["(creative commons )?cc0( 1 0)?( universal)?"]),
    ("CDDL-1.0", "common development", ["common development and distribution license( version)?( 1( 0)?)?"]),
    ("CDDL-1.0", "cddl", ["cddl( 1 0)?"]),
    ("CECILL-2.1", "cecill", ["cecill( free software license( agreement)?)?( v?2 1)?"]),
    ("CPL-1.0", "common public", ["common public license( version)?( 1( 0)?)?"]),
    ("ECL-2.0", "educational", ["educational community license( version)?( 2( 0)?)?"]),
    ("Elastic-2.0", "elastic", ["elastic license( version)?( 2( 0)?)?"]),
    ("EPL-1.0", "eclipse", ["eclipse public license( v(ersion)?)? 1 0"]),
    ("EPL-2.0", "eclipse", ["eclipse public license( v(ersion)?)?( 2( 0)?)?"]),
    ("EUPL-1.2", "european", ["european union public licen[cs]e( v(ersion)?)?( 1 2)?"]),
    ("EUPL-1.2", "eupl", ["eupl( v?1 2)?"]),
    ("GPL-1.0", "general public license", ["(gnu )?general public license( v(ersion)?)? 1( 0)?"]),
    ("GPL-2.0", "general public", ["(gnu )?general public license( v(ersion)?)? ?v?2( 0)?( or( any)? later( version)?)?"]),
    ("GPL-3.0", "general public", ["(gnu )?general public license( v(ersion)?)? ?v?3( 0)?( or( any)? later( version)?)?"]),
    ("GPL", "general public license", ["(gnu )?general public license"]),
    ("GPL", "gpl", ["(gnu )?gpl( license)?"]),
    ("HPND", "historical", ["historical permission notice and disclaimer"]),
    ("IPL-1.0", "ibm", ["ibm public license( version)?( 1( 0)?)?"]),
    ("ISC", "isc", ["isc license"]),
    ("LGPL-2.1", "lesser general", ["(gnu )?lesser general public license( v(ersion)?)? ?v?2 1( or( any)? later( version)?)?"]),
    ("LGPL-3.0", "lesser general", ["(gnu )?lesser general public license( v(ersion)?)?( ?v?3( 0)?)?( or( any)? later( version)?)?"]),
    ("LGPL-2.0", "library general", ["(gnu )?library general public license( v(ersion)?)?( 2( 0)?)?"]),
    ("LGPL", "lgpl", ["(gnu )?lgpl( license)?"]),
    ("LPPL-1.3c", "latex", ["latex project public license( version)?( 1 3c?)?"]),
    ("MIT", "mit", ["(the )?mit license", "mit licensed"]),
    ("MIT-0", "mit", ["mit no attribution( license)?", "mit 0"]),
    ("MPL-1.1", "mozilla", ["mozilla public license( v(ersion)?)? 1 [01]"]),
    ("MPL-2.0", "mozilla", ["mozilla public license( v(ersion)?)?( 2( 0)?)?"]),
    ("MS-PL", "microsoft", ["microsoft public license( ms pl)?"]),
    ("MS-RL", "microsoft", ["microsoft reciprocal license( ms rl)?"]),
    ("MulanPSL-2.0", "mulan", ["mulan permissive software license( v?2)?"]),
    ("MulanPSL-2.0", "mulanpsl", ["mulanpsl( v?2)?"]),
    ("NCSA", "ncsa", ["(university of illinois )?ncsa( open source)? license"]),
    ("ODbL-1.0", "database license", ["open (data commons open )?database license( v?1 0)?"]),
    ("OFL-1.1", "font license", ["(sil )?open font license( version)?( 1 1)?"]),
    ("OSL-3.0", "open software", ["open software license( v(ersion)?)?( 3( 0)?)?"]),
    ("PHP-3.01", "php", ["php license( version)?( 3 0?1)?"]),
    ("PostgreSQL", "postgresql", ["postgresql license"]),
    ("PSF-2.0", "python", ["python software foundation license( version)?( 2)?", "python license"]),
    ("QPL-1.0", "q public", ["q public license( version)?( 1( 0)?)?"]),
    ("SSPL-1.0", "server side", ["server side public license( v(ersion)?)?( 1)?"]),
    ("Unlicense", "unlicense", ["(the )?unlicense"]),
    ("UPL-1.0", "universal permissive", ["universal permissive license( v(ersion)?)?( 1 0)?"]),
    ("Vim", "vim", ["vim license"]),
    ("W3C", "w3c", ["w3c software (notice and )?license"]),
    ("WTFPL", "wtfpl", ["wtfpl"]),
    ("X11", "x11", ["x11 license"]),
    ("Zlib", "zlib", ["zlib( libpng)? license"]),
    ("ZPL-2.1", "zope", ["zope public license( version)?( 2 1)?"]),
    ("public-domain", "public domain", ["(dedicated to|released into|in) the public domain"]),
    ("proprietary", "rights reserved", ["all rights reserved"]),
    # sentences of licence texts
    ("MIT", "hereby", ["permission is hereby granted free of charge to any person obtaining a copy"]),
    ("ISC", "hereby", ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"]),
    ("BSD", "redistribution", ["redistribution and use in source and binary forms with or without modification are permitted"]),
    ("Zlib", "altered", ["altered source versions must be plainly marked as such"]),
    ("Unlicense", "unencumbered", ["this is free and unencumbered software released into the public domain"]),
]
#: Short names that a version may follow or join ("GPLv3", "GPL 3.0"), with their versions.
SHORT_NAMES = {
    "AGPL": ["1.0", "3.0"], "Apache": ["1.0", "1.1", "2.0"], "EPL": ["1.0", "2.0"], "GFDL": ["1.1", "1.2", "1.3"], "GPL": ["1.0", "2.0", "3.0"],
    "LGPL": ["2.0", "2.1", "3.0"], "MPL": ["1.0", "1.1", "2.0"],
}
#: Creative Commons licences: short name, long name and a keyword of the long name.
CREATIVE_COMMONS = {
    "CC-BY": ("cc by", "creative commons attribution", "commons attribution"),
    "CC-BY-NC": ("cc by nc", "(creative commons )?attribution noncommercial", "attribution noncommercial"),
    "CC-BY-NC-ND": ("cc by nc nd", "(creative commons )?attribution noncommercial noderiv(ative)?s", "attribution noncommercial"),
    "CC-BY-NC-SA": ("cc by nc sa", "(creative commons )?attribution noncommercial sharealike", "noncommercial sharealike"),
    "CC-BY-ND": ("cc by nd", "(creative commons )?attribution noderiv(ative)?s", "attribution"),
    "CC-BY-SA": ("cc by sa", "(creative commons )?attribution sharealike", "attribution sharealike"),
}
LATER = "( only| or( any)? later( version)?)?"


def versioned() -> list[tuple[str, str, list[str]]]:
    """Rules that take the version in their label from the text; a longer match, which has
    the version, wins over the bare name."""
    out = [("GFDL", "documentation license", ["(gnu )?free documentation license"]), ("AGPL", "agpl", ["(gnu )?agpl( license)?"]), ("MPL", "mpl", ["mpl"])]
    for name, versions in SHORT_NAMES.items():
        short = name.lower()
        for version in versions:
            major, minor = version.split(".")
            number = f"{major}( 0)?" if minor == "0" else f"{major} {minor}"
            out.append((f"{name}-{version}", short, [f"(gnu )?{short}( license)?( version)? v?{number}( license)?{LATER}"]))
            out += [(f"{name}-{version}", short + join, [f"(gnu )?{short}{join}{number[1:]}( license)?{LATER}"]) for join in (major, "v" + major)]
    out += [(f"GFDL-{v}", "documentation license", [f"(gnu )?free documentation license( v(ersion)?)? {v.replace('.', ' ')}{LATER}"]) for v in SHORT_NAMES["GFDL"]]
    for name, (short, long, keyword) in CREATIVE_COMMONS.items():
        out += [(name, short, [short]), (name, keyword, [f"{long}( international)?( license)?"])]
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            number = version.replace(".", " ")
            out += [(f"{name}-{version}", short, [f"{short} {number}"]), (f"{name}-{version}", keyword, [f"{long}( license)? {number}( international| unported)?( license)?"])]
    return out


LICENSES += versioned()
GRANT = "((this|the) (work|software|code|file|text|program|document)( is| may be)? )?(licensed|released|distributed|available|published|provided)( for use)? under( the)?( terms of)?( the)? "
#: Priority and score of the forms in which a name occurs.
NAMED, GRANTED, IDENTIFIED = (1, 0.6), (2, 0.9), (3, 1.0)
#: Beginnings of words, one of which every signature holds; other texts are not searched.
GATE = (" (?:(un)?licen[sc]|[al]?gpl|spdx|0?bsd|cc by|cc0|creative commons|attribution (share|non|noderiv)|public domain|rights reserved|permi(ssion|tted)|apache v?[12]|apachev?[12]|apache version|gfdl|epl|beer ?ware|cddl"
        "|cecill|eupl|mpl|mulan|wtfpl|mit (0|no)|altered source|unencumbered)")

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MARK = "\x01"


def signatures() -> list[tuple[str, str, str, int, float]]:
    """Label, keyword, expression, priority and score of every rule, in order: each name
    by itself and in a grant ("licensed under ..."), and SPDX identifier lines."""
    out = []
    for label, keyword, names in LICENSES:
        for name in names:
            out += [(label, keyword, name, *NAMED), (label, keyword, GRANT + name, *GRANTED)]
    for label in dict.fromkeys(label for label, *_ in LICENSES):
        identifier = label.lower().replace("-", " ").replace(".", " ")
        out.append((label, "spdx", f"spdx license identifier {identifier}( only| or later)?", *IDENTIFIED))
    return out


def _whole_words(pattern) -> Column:
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.concat(F.lit("(?<![^ ])(?:"), pattern, F.lit(")(?![^ ])"))


def _first_words(text: Column, pattern: Column) -> Column:
    """Number of the first word of each match, words counted from 0. ``text`` holds words
    joined by single spaces; matches are marked first, then looked up among the words."""
    marked = F.split(F.regexp_replace(text, pattern, F.lit(MARK + "$0")), " ")
    return F.filter(F.transform(marked, lambda w, i: F.when(w.startswith(MARK), i)), lambda i: i.isNotNull())


def _detections(text: Column) -> Column:
    rules = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(f" {keyword} ").alias("keyword"), F.lit(expression).alias("expression"),
                               F.lit(priority).alias("priority"), F.lit(score).alias("score"))
                      for label, keyword, expression, priority, score in signatures()])
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    fitting = F.filter(rules, lambda r: F.contains(padded, r["keyword"]) & F.rlike(text, _whole_words(r["expression"])))

    def places(rule):
        pattern = _whole_words(rule["expression"])
        lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.size(F.split(m, " ")))
        return F.zip_with(_first_words(text, pattern), lengths, lambda first, n: F.struct(
            first.alias("first"), (-(first + n)).alias("end"), (-rule["priority"]).alias("order"), rule["label"].alias("label"), rule["score"].alias("score")))

    return F.array_sort(F.flatten(F.transform(fitting, places)))


def _surviving(found: Column) -> Column:
    """Labels and best score of the detections that no other one contains. In the order
    of their start, longest first, a detection is inside an earlier one exactly if it
    ends no later than the furthest end so far among equal or higher priorities."""
    start = F.struct(F.array(*[F.lit(0)] * 3).alias("ends"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def step(state, d):
        end, priority = -d["end"], -d["order"]
        inside = F.element_at(state["ends"], priority) >= end
        ends = F.transform(state["ends"], lambda e, i: F.when(i < priority, F.greatest(e, end)).otherwise(e))
        return F.struct(ends.alias("ends"), F.when(inside, state["labels"]).otherwise(F.array_union(state["labels"], F.array(d["label"]))).alias("labels"),
                        F.when(inside, state["score"]).otherwise(F.greatest(state["score"], d["score"])).alias("score"))

    return F.aggregate(found, start, step)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """For every document (``doc_id, text``): ``n_words``; ``n_base``, the places of the
    base phrases, with ``first_word`` and ``last_word`` (null without one);
    ``base_labels``; ``labels``, with those of the signatures; and ``score``, the
    strongest evidence from 0 to 1. Null and empty texts have no words."""
    words = docs.select("doc_id", F.lower(F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), NOT_WORD, " "), F.lit(" "))).alias("words"))
    n_words = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1
    gated = words.select("doc_id", F.when(F.col("words") == "", 0).otherwise(n_words).cast("long").alias("n_words"),
                         F.when(F.rlike(F.concat(F.lit(" "), "words"), F.lit(GATE)), F.col("words")).alias("text"))
    text = F.col("text")
    base = F.filter(F.array(*[F.when(F.rlike(text, _whole_words(phrase)), F.lit(label)) for phrase, label in BASE_PHRASES.items()]), lambda x: x.isNotNull())
    found = gated.select(
        "doc_id", "n_words", F.when(text.isNotNull(), _first_words(text, _whole_words("|".join(BASE_PHRASES)))).alias("places"),
        F.when(text.isNotNull(), base).alias("base"), F.when(text.isNotNull(), _surviving(_detections(text))).alias("found"))
    none = F.array().cast("array<string>")
    return found.select(
        "doc_id", "n_words", F.coalesce(F.size(F.coalesce("places", F.array().cast("array<int>"))), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.coalesce("base", none))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(F.coalesce("base", none), F.coalesce("found.labels", none)))).alias("labels"),
        F.greatest(F.coalesce("found.score", F.lit(0.0)), F.when(F.size(F.coalesce("base", none)) > 0, F.lit(NAMED[1])).otherwise(0.0)).alias("score"))
