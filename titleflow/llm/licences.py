"""Recognising licences by their sentences.

Each sentence of a text is normalised to lower-case words and looked up among known licence sentences. Notices such as "released under
..." or an SPDX line, and titles, are recognised by the licence that they name, in any of its usual spellings. The identifiers found,
in order, are matched against rules: a rule names the identifiers that must follow one another, with others between them
allowed. All of it is one projection: no shuffle, no Python.

Null and empty texts have no sentence and no licence. Rows are scanned one by one; a licence is listed once a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.llm.expressions import let
from titleflow.llm.tables import table

#: Identifier of each known sentence, by its words.
SENTENCES = {
    "mit license": "mit-title",
    "the mit license": "mit-title",
    "the mit license mit": "mit-title",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "mit-condition",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission": "bsd-names",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
    "that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided "
    "that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software "
    "to the public domain worldwide": "cc0-grant",
    "all rights reserved": "all-rights-reserved",
}
#: Identifier of each licence by the names that notices use, without "license", "version", "gnu" and closing zeros.
NAMES = {
    "mit": "mit-notice", "mit mit": "mit-notice", "expat": "mit-notice", "apache 2": "apache-2-notice", "apache software 2": "apache-2-notice",
    "isc": "isc-notice", "unlicense": "unlicense-notice", "mpl 2": "mpl-2-notice", "mozilla public 2": "mpl-2-notice",
    "cc0": "cc0-notice", "cc0 1": "cc0-notice", "creative commons zero 1": "cc0-notice", "creative commons cc0 1": "cc0-notice",
    **{name: f"bsd-{n}-notice" for n, word in ((2, "simplified"), (3, "new"), (3, "modified"))
       for name in (f"bsd {n} clause", f"{n} clause bsd", f"{word} bsd", f"bsd {n} clause {word}")},
}
#: Creative Commons licences: short and long names.
COMMONS = {"by": "attribution", "by sa": "attribution sharealike", "by nc": "attribution noncommercial", "by nd": "attribution noderivatives",
           "by nc sa": "attribution noncommercial sharealike", "by nc nd": "attribution noncommercial noderivatives"}
#: GNU licences: short name, long name and version.
GNU = (("gpl", "general public", "2"), ("gpl", "general public", "3"), ("lgpl", "library general public", "2"),
       ("lgpl", "lesser general public", "2.1"), ("lgpl", "lesser general public", "3"), ("agpl", "affero general public", "3"))

#: Licences and the sentences that show them, in order. A licence with several rules needs one of them.
RULES = (
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-title",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("Apache-2.0", ("apache-2-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-3-notice",)),
    ("BSD-2-Clause", ("bsd-2-notice",)),
    ("ISC", ("isc-notice",)),
    ("ISC", ("isc-grant",)),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("Unlicense", ("unlicense-notice",)),
    ("Unlicense", ("unlicense-grant",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("CC0-1.0", ("cc0-grant",)),
    ("all-rights-reserved", ("all-rights-reserved",)),
)
for _kind, _long in COMMONS.items():
    for _version in ("4", "3", "2.5", "2"):
        _id = f"cc-{_kind.replace(' ', '-')}-{_version}"
        NAMES |= {f"{n} {_version.replace('.', ' ')}": _id for n in (f"cc {_kind}", f"creative commons {_long}")}
        RULES += ((f"CC-{_kind.replace(' ', '-').upper()}-{_version if '.' in _version else _version + '.0'}", (_id,)),)
for _short, _long, _version in GNU:
    _id, _spoken = f"{_short}-{_version}", _version.replace(".", " ")
    _name = f"{_short.upper()}-{_version if '.' in _version else _version + '.0'}"
    _grant = f"you can redistribute it and or modify it under the terms of the gnu {_long} license"
    _by, _later = "as published by the free software foundation", f"either version {_spoken} of the license or at your option any later version"
    NAMES |= {f"{n} {_spoken}{more}": _id + end for n in (_short, _long) for more, end in (("", "-notice"), (" or later", "-or-later"))}
    SENTENCES |= {f"{_grant} {_by}": f"{_long.replace(' ', '-')}-grant", _later: f"version-{_version}-or-later",
                  f"{_grant} {_by} {_later}": f"{_id}-or-later", f"{_grant} version {_spoken} {_by}": f"{_id}-notice",
                  f"{_grant} {_by} version {_spoken}": f"{_id}-notice", f"{_grant} {_by} version {_spoken} of the license": f"{_id}-notice"}
    RULES += ((f"{_name}-or-later", (f"{_id}-or-later",)), (f"{_name}-or-later", (f"{_long.replace(' ', '-')}-grant", f"version-{_version}-or-later")),
              (f"{_name}-only", (f"{_id}-notice",)))
#: Licences that another one found in the same text includes.
INCLUDED = {"BSD-2-Clause": "BSD-3-Clause"}


#: How a notice or a title begins.
NOTICE = (r"^(?:(?:(?:this|the|these|all) (?:\w+ ){1,4}?(?:is|are) )?(?:(?:dual |also )?(?:licensed|released|distributed|published|provided|"
          r"(?:made )?available) under|subject to) (?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?|spdx license identifier |"
          r"(?:the )?(?=(?:\w+ ){1,6}license\b))")
#: What is left out of a licence's name, or spelled in one way, in this order.
SPELLINGS = ((NOTICE, ""), (r" (?:\d+ )?(?:january|june|november|february) \d{4}$", ""), (r" ?\b(?:version|v) ?(?=\d)|(?<=gpl)v(?=\d)", " "),
             (r"(?<=\d) 0\b", ""), (r" or (?:at your option )?(?:any )?later(?: version)?\b", " or later"),
             (r"\b(?:gnu|the|licenses?|international|unported|universal|only)\b", ""), (r" +", " "))
#: Sentences of so many words are found wherever they stand in a part, over any number of lines. Shorter ones and notices must begin and
#: end at a line's end, so a line is joined with fewer lines than that.
LONG_WORDS = 13
#: Parts without a word of this kind aren't searched line by line.
CLUE = r"(?i)licen[cs]e|permission|redistribut|rights reserved|public domain|neither the name"


def sentence_ids(text: Column, sentences: dict[str, str] | None = None, names: dict[str, str] | None = None) -> Column:
    """Identifiers of a text's known sentences, in order. A sentence may run over lines, and begin or end at a line's end
    without a mark."""
    known, named = (F.create_map(*(F.lit(x) for pair in t.items() for x in pair)) for t in (sentences or SENTENCES, names or NAMES))

    long = F.array(*(F.struct(F.lit(f" {s} ").alias("words"), F.lit(i).alias("id")) for s, i in (sentences or SENTENCES).items()
                     if len(s.split()) >= LONG_WORDS and not i.endswith("-notice")))

    def plain(s: Column) -> Column:
        return F.replace(F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")), F.lit("licence"), F.lit("license"))

    def look_up(s: Column) -> Column:
        def named_in(words: Column) -> Column:
            for pattern, plain in SPELLINGS:
                words = F.regexp_replace(words, pattern, plain)
            return F.filter(F.transform(F.split(words, " or (?!later)| and | with "), lambda n: F.element_at(named, F.trim(n))),
                            lambda i: i.isNotNull())

        return let(plain(s), lambda w: let(F.element_at(known, w), lambda i: F.when(i.isNotNull(), F.array(i)).when(
            w.rlike(NOTICE), named_in(w)).otherwise(F.array().cast("array<string>"))))

    def in_lines(part: Column) -> Column:
        def longest(lines: Column, start: Column) -> Column:
            runs = F.transform(F.sequence(F.least(F.lit(LONG_WORDS - 1), F.size(lines) - start), F.lit(1)),
                               lambda n: look_up(F.array_join(F.slice(lines, start + 1, n), " ")))
            return F.coalesce(F.get(F.filter(runs, lambda ids: F.size(ids) > 0), F.lit(0)), F.array().cast("array<string>"))

        anywhere = let(F.concat(F.lit(" "), plain(part), F.lit(" ")), lambda words: F.transform(F.array_sort(F.filter(
            F.transform(long, lambda s: F.struct(F.position(s["words"], words).alias("at"), s["id"].alias("id"))),
            lambda s: s["at"] > 0)), lambda s: s["id"]))
        return let(F.filter(F.split(part, "\n"), lambda line: line.rlike(r"[\p{L}\p{N}]")), lambda lines: F.array_distinct(F.concat(
            F.flatten(F.transform(F.sequence(F.lit(0), F.size(lines) - 1), lambda start: longest(lines, start))), anywhere)))

    def identify(part: Column) -> Column:
        return let(look_up(part), lambda ids: F.when(
            (F.size(ids) == 0) & part.contains("\n") & part.rlike(CLUE), in_lines(part)).otherwise(ids))

    whole = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?i)(GPL[- v]*\d(?:\.\d)?)\+", "$1 or later")
    parts = F.split(whole, r"[.!?;:](?<!\b[vV][.]|[Ii]dentifier:)(?:\s+|$)|\n[^\p{L}\p{N}]*\n")
    return F.flatten(F.transform(parts, identify))


def licences_of(ids: Column, rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> Column:
    """The licences whose rules the identifiers meet, in the order of the rules."""
    line = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    met = [F.when(line.rlike(".*".join(f" {i} " for i in needed)), F.lit(name)) for name, needed in rules]
    found = F.array_distinct(F.filter(F.array(*met), lambda x: x.isNotNull()))
    for part, whole in INCLUDED.items():
        found = F.when(F.array_contains(found, whole), F.array_remove(found, part)).otherwise(found)
    return found


def find_licences(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with a struct ``licence``, which replaces a column of that name: sentences, the identifiers in order, and names."""
    return docs.withColumn("licence", let(sentence_ids(F.col("text")), lambda ids: F.struct(
        ids.alias("sentences"), licences_of(ids).alias("names"))))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return find_licences(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.col("licence.sentences").alias("sentence_ids"), F.col("licence.names").alias("licences"))
