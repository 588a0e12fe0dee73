"""Licence mentions in text: ordered signature rules behind a keyword prefilter, in Spark expressions only.

Texts are reduced to lower-case words.  Only texts that hold a keyword are read
further: their stretches of words that occur in licence names are cut out, and on each
stretch every rule whose own keyword is present gives an interval.  An interval that lies
inside another of higher rank, or inside a longer one of equal rank, is dropped;
the labels of the others remain.
"""

from __future__ import annotations

import json
import re
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehouse.llm.text_columns import count_runs

#: Phrases whose plain occurrences are always reported, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Licence families: label; names as a pattern of lower-case words without articles; versions, if any.
FAMILIES = """
agpl; gnu affero general public|affero general public|agpl|agplv3; 1.0 3.0
lgpl; gnu lesser general public|gnu library general public|lesser general public|lgpl|lgplv2|lgplv3; 2.0 2.1 3.0
gpl; gnu general public|gnu gpl|gpl|gplv2|gplv3; 1.0 2.0 3.0
gfdl; gnu free documentation|gfdl; 1.1 1.2 1.3
apache; apache software|apache; 1.0 1.1 2.0
mit; mit|mit x11|expat;
bsd-2-clause; bsd 2 clause|simplified bsd|2 clause bsd|freebsd;
bsd-3-clause; bsd 3 clause|new bsd|modified bsd|revised bsd|3 clause bsd;
bsd-4-clause; bsd 4 clause|original bsd|4 clause bsd;
0bsd; 0bsd|zero clause bsd;
mpl; mozilla public|mpl; 1.0 1.1 2.0
epl; eclipse public|epl; 1.0 2.0
edl; eclipse distribution; 1.0
cddl; common development and distribution|cddl; 1.0 1.1
cpl; common public; 1.0
eupl; european union public|eupl; 1.0 1.1 1.2
cecill; cecill; 1.0 2.0 2.1
artistic; artistic|perl artistic; 1.0 2.0
bsl; boost software; 1.0
busl; business source|busl; 1.1
sspl; server side public|sspl; 1.0
elastic; elastic; 2.0
isc; isc|internet systems consortium;
zlib; zlib|zlib libpng;
libpng; libpng; 2.0
unlicense; unlicense;
wtfpl; wtfpl|do what fuck you want public; 2.0
ofl; sil open font|ofl; 1.0 1.1
psf; python software foundation|psf; 2.0
php; php; 3.0 3.01
ruby; ruby;
postgresql; postgresql;
openssl; openssl;
ncsa; university illinois ncsa open source|ncsa;
ms-pl; microsoft public|ms pl;
ms-rl; microsoft reciprocal|ms rl;
apsl; apple public source|apsl; 1.0 2.0
osl; open software|osl; 1.0 2.0 2.1 3.0
afl; academic free|afl; 1.1 2.0 2.1 3.0
upl; universal permissive|upl; 1.0
odbl; open database|odbl; 1.0
odc-by; open data commons attribution|odc by; 1.0
pddl; public domain dedication and|pddl; 1.0
blueoak; blue oak model; 1.0.0
hippocratic; hippocratic; 2.1
cc0; cc0|creative commons zero; 1.0
cc-by; cc by|creative commons attribution; 2.0 2.5 3.0 4.0
cc-by-sa; cc by sa|creative commons attribution sharealike|creative commons attribution share alike; 2.0 2.5 3.0 4.0
cc-by-nc; cc by nc|creative commons attribution noncommercial|creative commons attribution non commercial; 2.0 2.5 3.0 4.0
cc-by-nd; cc by nd|creative commons attribution noderivatives|creative commons attribution noderivs; 2.0 2.5 3.0 4.0
cc-by-nc-sa; cc by nc sa|creative commons attribution noncommercial sharealike; 2.0 2.5 3.0 4.0
cc-by-nc-nd; cc by nc nd|creative commons attribution noncommercial noderivatives; 2.0 2.5 3.0 4.0
"""

#: Sentences from licence texts themselves.
SENTENCES = {
    "mit": "permission is hereby granted free charge any person obtaining copy",
    "isc": "permission use copy modify and or distribute this software any purpose with or without fee is hereby granted",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "unlicense": "this is free and unencumbered software released into public domain",
    "gpl": "this program is free software you can redistribute it and or modify it under terms gnu general public license",
    "all-rights-reserved": "all rights reserved",
}
ARTICLES = ("a", "an", "for", "of", "the", "to")
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
STRETCH_WORDS = 60  # longer stretches of licence words are read in pieces


class Rule(NamedTuple):
    label: str
    pattern: str  # over words with one space between them
    keywords: list[str]  # every match holds one of them
    signs: list[str]  # ... and one of these, which many rules share
    rank: int  # 0 is the highest
    confidence: float


@cache
def rules() -> tuple[Rule, ...]:
    """Licence sentences, then each family's identifiers, grants, versioned names and plain names."""
    found = []

    def add(label: str, pattern: str, keywords: list[str], rank: int, confidence: float, sign: str | None = None) -> None:
        found.append(Rule(label, rf"\b{pattern}\b", keywords, [sign] if sign else keywords, rank, confidence))

    for label, sentence in SENTENCES.items():
        add(label, sentence, [max(sentence.split(), key=len)], 0, 1.0)
    for line in filter(None, FAMILIES.split("\n")):
        label, names, versions = (part.strip() for part in line.split(";"))
        longest_first = sorted(names.split("|"), key=len, reverse=True)
        keywords = sorted({max(name.split(), key=len) for name in longest_first})
        name = f"(?:{'|'.join(longest_first)})"
        grant = f"(?:licensed|released|distributed|available) under (?:terms )?{name}"
        license_ = "(?: public)? licen[sc]e"
        add(label, f"spdx license identifier {label.replace('-', ' ')}", ["spdx"], 1, 1.0)
        for version in versions.split():
            number = f"(?:{license_})?(?: version)? v?{re.sub(r'( 0)+$', '', version.replace('.', ' '))}(?: 0)*"
            add(f"{label}-{version}", grant + number, keywords, 2, 0.95, "under")
            add(f"{label}-{version}", name + number, keywords, 3, 0.9)
        add(label, f"{grant}(?:{license_})?", keywords, 4, 0.85, "under")
        add(label, name + license_, keywords, 5, 0.8, "licen")
    return tuple(found)


@cache
def prefilter() -> tuple[str, ...]:
    """Every phrase and every rule's match holds one of these."""
    signs = {"licen", "cc"}.union(*(rule.signs for rule in rules()))
    return tuple(sorted(s for s in signs if not any(o in s for o in signs - {s})))


def _vocabulary() -> str:
    words = set(re.findall(r"[a-z0-9]+", re.sub(r"licen\[sc\]e|v\?\d+|\(\?:|\\b", " ", " ".join(r.pattern for r in rules()))))
    return "|".join(sorted(words | {"license", "licence"}, reverse=True)) + r"|v?\d{1,3}"


def _detections(stretch: Column) -> Column:
    """All rules' intervals on a stretch of words: ``(start, end, rank, label, confidence)``."""
    table = F.from_json(F.lit(json.dumps([r._asdict() for r in rules()])), "array<struct<label:string,pattern:string,keywords:array<string>,rank:int,confidence:double>>")
    due = F.filter(table, lambda r: F.exists(r["keywords"], lambda k: F.contains(stretch, k)))

    def interval(rule: Column) -> Column:
        start = F.regexp_instr(stretch, rule["pattern"])
        length = F.length(F.regexp_substr(stretch, rule["pattern"]))
        return F.struct(start.alias("start"), (start + length).alias("end"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["confidence"].alias("confidence"))

    return F.filter(F.transform(due, interval), lambda d: d["start"] > 0)


def _outer(found: Column) -> Column:
    """The intervals that no interval of higher rank, or longer one of equal rank, contains."""
    def hides(o: Column, d: Column) -> Column:
        longer = (o["end"] - o["start"]) > (d["end"] - d["start"])
        return (o["start"] <= d["start"]) & (o["end"] >= d["end"]) & ((o["rank"] < d["rank"]) | (o["rank"] == d["rank"]) & longer)

    return F.filter(found, lambda d: ~F.exists(found, lambda o: hides(o, d)))


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``licenses``; a column of that name is replaced.

    Fields: ``n_words``; ``n_base``, the places of ``PHRASES``, with the
    first and last one's word number (null if none) and ``base_labels``;
    ``labels``, those and the rules' (both sorted, comma-joined, empty if none); and
    ``score``, the highest confidence of a mention, 0 if none.  A null text is
    empty.  The rules report one interval per stretch of licence words.
    """
    columns = [c for c in docs.columns if c != "licenses"]
    # Lower case also changes letters outside A-Z, but into letters that no phrase or rule has.
    lowered = docs.select(*columns, F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("__text"))
    # Every word has its own space on either side, so neighbouring phrases share none.
    plain = F.trim(F.regexp_replace("__text", f"{NOT_WORD}+", "  "))
    relevant = reduce(Column.__or__, (F.col("__text").contains(k) for k in prefilter()))
    read = lowered.select(*columns, count_runs("__text", WORD, NOT_WORD).alias("__n"),
                          F.when(relevant, F.concat(F.lit(" "), plain, F.lit(" "))).alias("__words"))
    words = F.col("__words")  # null for texts without any keyword

    def spaced(phrase: str) -> str:
        return "".join(f" {w} " for w in phrase.split())

    def places(phrase: str) -> Column:
        return (F.length(words) - F.length(F.replace(words, F.lit(spaced(phrase))))) / len(spaced(phrase))

    def words_in(part: Column) -> Column:
        return ((F.length(part) - F.length(F.replace(part, F.lit(" ")))) / 2).cast("long")

    def first(phrase: str) -> Column:
        at = F.instr(words, spaced(phrase))
        return F.when(at > 0, words_in(F.substring(words, F.lit(1), at - 1)))

    def last(phrase: str) -> Column:
        behind = F.instr(F.reverse(words), spaced(phrase)[::-1])
        return F.when(behind > 0, words_in(F.substring(words, F.lit(1), F.length(words) - behind + 1 - len(spaced(phrase)))))

    any_base = reduce(Column.__or__, (words.contains(spaced(p)) for p in PHRASES))
    base = F.filter(F.array(*(F.when(words.contains(spaced(p)), F.lit(label)) for p, label in PHRASES.items())), lambda x: x.isNotNull())

    without_articles = reduce(lambda w, a: F.replace(w, F.lit(f" {a} "), F.lit("")), ARTICLES, words)
    stretches = F.regexp_extract_all(without_articles, F.lit(rf"(?: (?:{_vocabulary()}) ){{2,{STRETCH_WORDS}}}"), F.lit(0))
    stretches = F.array_distinct(F.filter(stretches, lambda s: reduce(Column.__or__, (s.contains(k) for k in prefilter()))))
    # One transform per step, so that each step's result is worked out once and then named.
    stretches = F.transform(stretches, lambda s: F.trim(F.replace(s, F.lit("  "), F.lit(" "))))
    mentions = F.flatten(F.transform(F.transform(stretches, _detections), _outer))
    nothing = F.array().cast("array<struct<start:int,end:int,rank:int,label:string,confidence:double>>")
    read = read.select(
        *columns, "__n",
        F.when(any_base, reduce(Column.__add__, map(places, PHRASES))).otherwise(0).cast("long").alias("__places"),
        F.when(any_base, F.least(*map(first, PHRASES))).alias("__first"), F.when(any_base, F.greatest(*map(last, PHRASES))).alias("__last"),
        base.alias("__base"), F.when(words.isNotNull(), mentions).otherwise(nothing).alias("__mentions"))
    labels = F.array_sort(F.array_union("__base", F.col("__mentions.label")))
    score = F.greatest(F.when(F.col("__places") > 0, 0.8).otherwise(0.0), F.coalesce(F.array_max("__mentions.confidence"), F.lit(0.0)))
    return read.select(*columns, F.struct(
        F.col("__n").alias("n_words"), F.col("__places").alias("n_base"), F.col("__first").alias("first_word"), F.col("__last").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("__base")), ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), score.alias("score")).alias("licenses"))
