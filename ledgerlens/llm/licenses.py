"""License notices in documents, found by MinHash over windows of text.

Every window of four neighbouring word shingles, of documents and of templates, has one
MinHash value per band. A document that has a value of a template in any band is compared
with that template on their full shingle sets.

A notice that keeps 80% of its shingles has a whole window unchanged: one changed word
costs up to five shingles in a row, so the others stay together. Such a window agrees in
every band. Where only three of a window's shingles are left, it still agrees in some band
with a probability of 97%. Templates with fewer shingles than a window are looked for by
each of their shingles."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5  # of a shingle
WINDOW = 4  # shingles
BANDS = 4  # of one MinHash value each
_WORD = r"[\p{L}\p{N}]+(?:[.\-'][\p{L}\p{N}]+)*"

#: Short notices by which works state their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT (permission notice)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                               "software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: Further wordings by license: file headers and passages of the full texts. Licenses that
#: share a wording are told apart by short passages around the words that differ.
WORDINGS = [
    ("Apache-2.0", "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. \"License\" shall mean the "
                   "terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9"),
    ("BSD-2-Clause", "provided with the distribution. This software is provided"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MIT", "Licensed under the MIT License"),
    ("GPL", "terms of the GNU General Public License"),
    ("LGPL", "terms of the GNU Lesser General Public License"),
    ("AGPL", "terms of the GNU Affero General Public License"),
    ("GPL-2.0", "This General Public License applies to most of the Free Software Foundation's software"),
    ("GPL-3.0", "The GNU General Public License is a free"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms"),
    ("AGPL-3.0", "The GNU Affero General Public License is a free"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where the body uses it per element."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shingles(text: Column) -> Column:
    """Hashes of the text's word shingles in order; one for a shorter text, none without words.

    Words are letters and digits, in lower case; punctuation between them does not count."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(_WORD), F.lit(0))
    return bind(words, lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - WORDS + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, WORDS)))
    ).otherwise(F.array().cast("array<long>")))


def window_keys(of_text: Column) -> Column:
    """The distinct MinHash values of all windows of a text's shingles, over all bands."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(of_text) - WINDOW + 1, F.lit(1)))

    def least(band: int) -> Column:
        return bind(F.transform(of_text, lambda s: F.xxhash64(s, F.lit(band))),
                    lambda ranks: F.transform(starts, lambda i: F.array_min(F.slice(ranks, i, WINDOW))))

    return F.array_distinct(F.concat(*map(least, range(BANDS))))


def _known(templates: DataFrame) -> Column:
    """The templates as one value: all their keys and shingles, and both for each template by license."""
    texts = (templates.where("license is not null").select("license", shingles(F.col("text")).alias("s"))
             .where(F.size("s") > 0)
             .select("license", F.struct(F.when(F.size("s") < WINDOW, F.col("s")).otherwise(window_keys(F.col("s"))).alias("keys"),
                                         F.array_distinct("s").alias("shingles")).alias("template"))
             .groupBy("license").agg(F.collect_list("template").alias("templates")))
    every = F.flatten(F.collect_list("templates"))
    return texts.agg(F.struct(F.array_distinct(F.flatten(every["keys"])).alias("keys"),
                              F.array_distinct(F.flatten(every["shingles"])).alias("shingles"),
                              F.collect_list(F.struct("license", "templates")).alias("licenses"))).scalar()


def find_licenses(documents: DataFrame, templates: DataFrame, containment: float = 0.8, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(doc_id, license, contained) for every license with a template of which the document
    has at least ``containment`` of the five-word shingles; ``contained`` is the largest share.

    ``templates`` has license and text, a short list that every task gets; a license can
    have several. Documents with none of the templates' words that every match needs are
    passed over first, which loses nothing. Null and blank texts and templates match
    nothing; a row without id is reported with a null id; repeated rows are reported once
    each; other columns are ignored; without documents or templates the result is empty.
    A text is handled whole in memory, with some 50 bytes a word."""
    docs = (documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
            .where(F.col("text").rlike(_needed_words(templates))).select("doc_id", "text", _known(templates).alias("known")))

    def retrieved(of_text: Column) -> Column:
        one_shingle = F.array_intersect(of_text, F.col("known.keys"))
        keys = F.concat(one_shingle, F.array_intersect(window_keys(of_text), F.col("known.keys")))
        return F.struct(keys.alias("keys"), F.array_intersect(of_text, F.col("known.shingles")).alias("shingles"))

    def share(of_text: Column, of_license: Column) -> Column:
        met = F.filter(of_license["templates"], lambda t: F.arrays_overlap(t["keys"], of_text["keys"]))
        return F.array_max(F.transform(met, lambda t: F.size(F.array_intersect(of_text["shingles"], t["shingles"])) / F.size(t["shingles"])))

    shares = bind(bind(shingles(F.col("text")), retrieved), lambda of_text: F.when(F.size(of_text["keys"]) > 0, F.filter(
        F.transform("known.licenses", lambda known: F.struct(known["license"].alias("license"), share(of_text, known).alias("contained"))),
        lambda found: found["contained"] >= containment)))
    return docs.select("doc_id", F.inline(shares))


def _needed_words(templates: DataFrame) -> str:
    """A pattern for the longest word of each shingle of each template; a match has one at least."""
    needed = set()
    for (text,) in templates.where("text is not null").select("text").collect():
        words = re.findall(r"[^\W_]+", text.lower())
        for i in range(max(1, len(words) - WORDS + 1)):
            needed.add(max(words[i:i + WORDS], key=len, default=""))
    needed.discard("")
    return "(?iu)" + ("|".join(sorted(re.escape(w) for w in needed)) or r"\b\B")
