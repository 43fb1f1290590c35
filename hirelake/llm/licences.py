"""Licence and copyright statements in text, found by ordered signature rules.

Texts are reduced to lower-case words with one space between them.  A rule is
a regular expression over these words.  A cheap search for a few telling words
picks the texts worth a look, and a rule runs only where its keyword occurs.
Detections that lie inside another one of the same or a higher priority are
dropped.  All of it is built from Spark's own column functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence names as they occur in text, by label.
NAMES = {
    "agpl": "(?:gnu )?affero general public license", "apache": "apache(?: software)?", "artistic": "artistic",
    "beerware": "beerware", "boost": "boost software", "bsd": "bsd", "bsd-2": "(?:2|two) clause bsd",
    "bsd-3": "(?:3|three) clause bsd", "bsd-4": "(?:4|four) clause bsd", "cc0": "cc0", "cc-by": "cc by",
    "cc-by-nc": "cc by nc", "cc-by-nc-nd": "cc by nc nd", "cc-by-nc-sa": "cc by nc sa", "cc-by-nd": "cc by nd",
    "cc-by-sa": "cc by sa", "cddl": "common development and distribution", "cecill": "cecill", "cpl": "common public",
    "creative-commons": "creative commons", "ecl": "educational community", "epl": "eclipse public",
    "eupl": "european union public", "gfdl": "gnu free documentation", "gpl": "(?:gnu )?general public",
    "isc": "isc", "lgpl": "(?:gnu )?(?:lesser|library) general public", "lppl": "latex project public",
    "mit": "mit", "mpl": "mozilla public", "ms-pl": "microsoft public", "ms-rl": "microsoft reciprocal",
    "mulan": "mulan permissive software", "ncsa": "university of illinois ncsa open source", "odbl": "open database",
    "ofl": "(?:sil )?open font", "openssl": "openssl", "osl": "open software", "php": "php",
    "postgresql": "postgresql", "psf": "python software foundation", "qpl": "q public", "ruby": "ruby",
    "sspl": "server side public", "unlicense": "unlicense", "upl": "universal permissive", "vim": "vim",
    "w3c": "w3c software", "wtfpl": "do what the fuck you want to public", "x11": "x11", "zlib": "zlib", "zpl": "zope public",
}
#: Short names, by label; a version may follow at once (gplv3) or as words (lgpl v2 1).
SHORT_NAMES = {"agpl": "agpl", "cddl": "cddl", "epl": "epl", "gfdl": "gfdl", "gpl": "gpl", "lgpl": "lgpl", "mpl": "mpl"}
_VERSION = "(?:v?[0-9]+)?(?:(?: version)? v?[0-9]+(?: [0-9]+)*)?(?: only| or later)?"
#: Short names that also mean other things, so that alone they count only with a version.
_AMBIGUOUS = ("epl", "mpl")
_SURE_VERSION = "(?:v[12]|(?: version)? v[12]| version [12]|(?: version)? [12] [0-9])(?: [0-9])*"
#: Identifiers of the SPDX licence list, without their versions, by label.
SPDX = {
    "agpl": "agpl", "apache": "apache", "artistic": "artistic", "beerware": "beerware", "boost": "bsl", "bsd": "0bsd",
    "bsd-2": "bsd 2 clause", "bsd-3": "bsd 3 clause", "bsd-4": "bsd 4 clause", "cc0": "cc0", "cc-by": "cc by",
    "cc-by-nc": "cc by nc", "cc-by-nc-nd": "cc by nc nd", "cc-by-nc-sa": "cc by nc sa", "cc-by-nd": "cc by nd",
    "cc-by-sa": "cc by sa", "cddl": "cddl", "cecill": "cecill", "cpl": "cpl", "ecl": "ecl", "epl": "epl", "eupl": "eupl",
    "gfdl": "gfdl", "gpl": "gpl", "isc": "isc", "lgpl": "lgpl", "lppl": "lppl", "mit": "mit", "mpl": "mpl",
    "ms-pl": "ms pl", "ms-rl": "ms rl", "mulan": "mulanpsl", "ncsa": "ncsa", "odbl": "odbl", "ofl": "ofl",
    "openssl": "openssl", "osl": "osl", "php": "php", "postgresql": "postgresql", "psf": "(?:psf|python)", "qpl": "qpl",
    "ruby": "ruby", "sspl": "sspl", "unlicense": "unlicense", "upl": "upl", "vim": "vim", "w3c": "w3c", "wtfpl": "wtfpl",
    "x11": "x11", "zlib": "zlib", "zpl": "zpl",
}
#: Names made of everyday words.  After them a text must say "license" or a version.
EVERYDAY = frozenset("apache artistic boost cpl ecl gpl lgpl odbl ofl osl php postgresql qpl ruby upl vim".split())
_NUMBER = "(?: version)? v?[0-9]+(?: [0-9]+)*"
_LICENSE = f"(?:{_NUMBER})? licen[cs]e(?:{_NUMBER})?"
#: How a text states a licence: pattern around its name, and priority.
STATEMENTS = (
    ("(?:licensed|released|distributed|available|published) under (?:the |a |an )?(?:terms of the )?{name}{end}", 3),
    ("(?:subject to|governed by|terms of) the {name}{end}", 3),
    (f"the {{name}}{_LICENSE}", 2),
    (f"{{name}}(?:{_NUMBER})? licen[cs]ed?", 1),
)
#: Statements that name no licence: label, pattern, keyword and priority.
PHRASES = (
    ("cc-by", "cc by", "cc", 1),
    ("gpl", "general public license", "public", 1),
    ("reserved", "all rights reserved", "reserved", 1),
    ("copyright", "copyright(?: c)? [0-9]{4}(?: [0-9]{4})*", "copyright", 1),
    ("public-domain", "(?:released into|dedicated to|in) the public domain", "domain", 2),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby", 3),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution", 3),
    ("bsd", "redistributions (?:of source code|in binary form) must (?:retain|reproduce) the above copyright notice",
     "redistributions", 3),
    ("bsd-3", "nor the names of its contributors may be used to endorse or promote products", "endorse", 3),
    ("apache", "may not use this file except in compliance with the license", "compliance", 3),
    ("apache", "apache 2 0", "apache 2", 1),
    ("zlib", "the origin of this software must not be misrepresented", "misrepresented", 3),
    ("zlib", "altered source versions must be plainly marked as such", "altered", 3),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute", 3),
    ("no-warranty", "provided as is without warrant(?:y|ies)", "warrant", 1),
    ("no-redistribution", "(?:may not be|no part of this \\w+ may be) (?:copied|reproduced|redistributed)", "may", 2),
    ("personal-use", "for (?:personal|private) (?:and )?(?:non commercial )?use only", "only", 2),
)
#: Phrases counted by place, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: A text without any of these holds no statement that a rule could find.
TELLING = ("license", "licence", "apache 2 0", "endorse", "misrepresented", "altered source", "reserved", "copyright", "cc by", "public domain", "permission", "redistribut", "warrant",
           "reproduced", "copied", "use only", "under ", "subject to", "governed by", "terms of",
           "gpl", "gfdl", "cddl", " epl", " mpl")


def signature_rules() -> list[dict]:
    """All rules in order: every licence in every kind of statement, by its long
    and its short name, then SPDX tags, short names alone, and the phrases."""
    either = f"(?:{_LICENSE}|{_NUMBER})"
    rules = [{"label": label, "priority": priority,
              "pattern": f" {form.format(name=name, end=either if label in EVERYDAY else f'{either}?')}(?= )",
              "keyword": " " + name.replace("(?:gnu )?", "").split("(")[0].split(" ")[0]}
             for form, priority in STATEMENTS for label, name in NAMES.items()]
    rules += [{"label": label, "pattern": f" {form.format(name=f'(?:gnu )?{name}{_VERSION}', end='(?: licen[cs]e)?')}(?= )", "priority": priority,
               "keyword": f" {name}"} for form, priority in STATEMENTS for label, name in SHORT_NAMES.items()]
    rules += [{"label": label, "pattern": f" spdx license identifier {name}(?: [0-9]+[a-z]?)*(?: only| or later)?(?= )",
               "priority": 3, "keyword": f" spdx license identifier {name.split('(')[0]}"} for label, name in SPDX.items()]
    rules += [{"label": label, "pattern": f" {name}{_SURE_VERSION if name in _AMBIGUOUS else _VERSION}(?= )", "priority": 1,
               "keyword": f" {name}"} for label, name in SHORT_NAMES.items()]
    return rules + [{"label": label, "pattern": f" {pattern}(?= )", "priority": priority, "keyword": keyword}
                    for label, pattern, keyword, priority in PHRASES]


def _words(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, " ", ""))


def _detections(text: Column, rule: Column) -> Column:
    """Spans (in words) where a rule matches: the text between matches and the
    matches themselves, counted off one after the other."""
    between = F.split(text, rule["pattern"])
    found = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
    span = "array<struct<start: int, end: int, priority: int, label: string>>"
    return F.aggregate(
        F.arrays_zip(between.alias("gap"), found.alias("match")),
        F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans")),
        lambda a, m: F.struct(
            (a["at"] + _words(m["gap"]) + F.coalesce(_words(m["match"]), F.lit(0))).alias("at"),
            F.when(m["match"].isNull(), a["spans"]).otherwise(F.concat(a["spans"], F.array(F.struct(
                (a["at"] + _words(m["gap"])).cast("int").alias("start"),
                (a["at"] + _words(m["gap"]) + _words(m["match"])).cast("int").alias("end"),
                rule["priority"].cast("int").alias("priority"), rule["label"].alias("label"))))).alias("spans")),
        lambda a: a["spans"])


def _uncontained(spans: Column) -> Column:
    """Drop spans inside another one of at least their priority, in one pass
    over the spans by start, the longest first.  ``reach`` is how far earlier
    spans of each priority from 1 to 3 extend."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                           .when(a["end"] != b["end"], b["end"] - a["end"])
                           .when(a["priority"] != b["priority"], b["priority"] - a["priority"])
                           .when(a["label"] < b["label"], -1).when(a["label"] > b["label"], 1).otherwise(0))
    start = F.struct(*[F.lit(0).alias(f"reach{p}") for p in (1, 2, 3)],
                     F.array().cast("array<struct<start: int, end: int, priority: int, label: string>>").alias("kept"))

    def step(a: Column, s: Column) -> Column:
        inside = F.lit(False)
        for p in (1, 2, 3):
            inside = inside | ((s["priority"] <= p) & (a[f"reach{p}"] >= s["end"]))
        reach = [F.when(s["priority"] == p, F.greatest(a[f"reach{p}"], s["end"])).otherwise(a[f"reach{p}"])
                 .alias(f"reach{p}") for p in (1, 2, 3)]
        return F.struct(*reach, F.when(inside, a["kept"]).otherwise(F.concat(a["kept"], F.array(s))).alias("kept"))

    return F.aggregate(ordered, start, step, lambda a: a["kept"])


def scan_licences(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence statements of every whole text.

    Columns: ``key``; ``n_words``; ``n_base``, ``first_word`` and ``last_word``:
    how many places hold a phrase of ``BASE`` and where the first and the last
    start (null without any); ``base_labels``; ``detections`` with their word
    spans; ``labels``, those of both; ``score``, the highest priority found, as
    a share of the highest there is.  Label lists are distinct and sorted.  A
    missing text counts as empty and has no statement.
    """
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", " ")
    rows = documents.select(F.col(key).alias("key"), words.alias("words"))
    worth = F.lit(False)
    for telling in TELLING:
        worth = worth | F.contains("words", F.lit(telling))
    rows = rows.select("key", (_words(F.col("words")) - 1).cast("long").alias("n_words"),
                       F.when(worth, F.col("words")).alias("words"))
    rules = F.from_json(F.lit(json.dumps(signature_rules())),
                        "array<struct<label: string, pattern: string, priority: int, keyword: string>>")
    detected = F.flatten(F.transform(F.filter(rules, lambda r: F.contains(F.col("words"), r["keyword"])),
                                     lambda r: _detections(F.col("words"), r)))
    any_base = F.lit(False)
    for phrase in BASE:
        any_base = any_base | F.contains("words", F.lit(f" {phrase} "))
    rows = rows.select(
        "key", "n_words", F.when(any_base, F.split("words", f" (?=(?:{'|'.join(BASE)}) )")).alias("parts"),
        F.array_compact(F.array(*[F.when(F.contains("words", F.lit(f" {phrase} ")), F.lit(label))
                                  for phrase, label in BASE.items()])).alias("base_labels"),
        F.when(F.col("words").isNotNull(), _uncontained(detected)).alias("detections"))
    none = F.array().cast("array<struct<start: int, end: int, priority: int, label: string>>")
    rows = rows.withColumn("detections", F.coalesce("detections", none))
    return rows.select(
        F.col("key").alias(key), "n_words", F.coalesce(F.size("parts") - 1, F.lit(0)).cast("long").alias("n_base"),
        _words(F.get("parts", F.lit(0))).cast("long").alias("first_word"),
        (F.col("n_words") - _words(F.element_at("parts", -1))).cast("long").alias("last_word"),
        F.array_sort("base_labels").alias("base_labels"),
        F.array_sort(F.array_union("base_labels", F.transform("detections", lambda d: d["label"]))).alias("labels"),
        (F.coalesce(F.array_max(F.transform("detections", lambda d: d["priority"])), F.lit(0)) / 3).alias("score"),
        "detections")
