"""Licences: known sentences, and ordered rules over them.

A text is cut into sentences, which are normalised to lower-case letters and
digits with single spaces.  Sentences of known licences have an identifier; all
others are passed over.  A licence is recognised where the identifiers of its
rule follow each other in the text.

Notices ("Licensed under ...", "you can redistribute it ... under the terms of
...") differ in their subject and in what they add, so they are reduced to the
licences that they name, which are looked up one by one.  A notice without a
version gives the licence without one, unless the text has one with it.

Sentences end at a full stop, colon or semicolon before white space.  Notices
often stand on a line or in a paragraph of their own after a line without a
full stop, while licence texts are wrapped within sentences, so a text is read
in three ways: with line ends as sentence ends, with only blank lines as
sentence ends, and with all line ends as spaces.

Null and empty texts have no licence.  Repeated rows each have theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ribbon.llm.common import read

# Known sentences by identifier.
SENTENCES = {
    "permission-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ],
    "notice-kept": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software.",
    ],
    "redistribution": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "source-keeps-notice": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "binary-keeps-notice": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ],
    "no-endorsement": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.",
        "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "use-with-notice": [
        f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies."
        for both in ("and", "and/or")
    ],
    "use-without-notice": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
}
# Licences by the sentences that follow each other in them.
RULES = {
    "MIT": ["permission-grant", "notice-kept"],
    "BSD-2-Clause": ["redistribution", "source-keeps-notice", "binary-keeps-notice"],
    "BSD-3-Clause": ["redistribution", "source-keeps-notice", "binary-keeps-notice", "no-endorsement"],
    "ISC": ["use-with-notice"],
    "0BSD": ["use-without-notice"],
    # "... under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License."
    **{f"{name}-{v}": [name, f"version-{v}"] for name, versions in (("GPL", "123"), ("LGPL", ("2", "2.1", "3")), ("AGPL", "3")) for v in versions},
}
SENTENCES |= {f"version-{v}": [f"version {v} of the License", f"either version {v} of the License, or (at your option) any later version."] for v in ("1", "2", "2.1", "3")}
# How notices name licences that have no version.
NAMES = {
    "MIT": ["MIT", "MIT License", "MIT-style license", "MIT/X11 License", "MIT (X11) License", "Expat License"],
    "BSD-2-Clause": ["BSD-2-Clause", "BSD-2-Clause License", "BSD 2-Clause Simplified License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD-3-Clause", "BSD-3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSD": ["BSD", "BSD License", "BSD-style license"],
    "ISC": ["ISC", "ISC License"],
    "0BSD": ["0BSD", "0BSD License", "Zero-Clause BSD License"],
}
# Licences with versions: full names, short names, versions by how they are written.
VERSIONED = {
    "APACHE": (["Apache License", "Apache Software License"], ["Apache", "ASL"], {"1.0": "1.0", "1.1": "1.1", "2": "2.0", "2.0": "2.0"}),
    "GPL": (["GNU General Public License", "GNU General Public License (GPL)"], ["GPL", "GNU GPL"], {"1": "1", "2": "2", "3": "3", "1.0": "1", "2.0": "2", "3.0": "3"}),
    "LGPL": (
        [f"GNU {kind} General Public License{short}" for kind in ("Lesser", "Library") for short in ("", " (LGPL)")], ["LGPL", "GNU LGPL"],
        {"2": "2", "2.0": "2", "2.1": "2.1", "3": "3", "3.0": "3"},
    ),
    "AGPL": (["GNU Affero General Public License", "GNU Affero General Public License (AGPL)"], ["AGPL", "GNU AGPL"], {"3": "3", "3.0": "3"}),
    "MPL": (["Mozilla Public License", "Mozilla Public License (MPL)"], ["MPL"], {"1.0": "1.0", "1.1": "1.1", "2": "2.0", "2.0": "2.0"}),
    **{
        f"CC-{short}": ([f"Creative Commons {full} License"], [f"CC {short}", f"Creative Commons {full}"], {v: v for v in ("1.0", "2.0", "2.5", "3.0", "4.0")})
        for short, full in {
            "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
}
# A longer rule stands for the shorter one in it, and a licence with its version for the one without.
INCLUDED = {"BSD-3-Clause": ["BSD-2-Clause", "BSD"], "BSD-2-Clause": ["BSD"]}

# Every sentence and notice has one of these words.
RELEVANT = r"(?i)licen[cs]e|permission|redistribution|\bunder\b"
# The beginning of a notice, up to the licence.  Its subject ends before the first word that makes it a condition or a denial.
GIVEN = r"(?:(?:also|dual|freely|hereby|made|now) )?(?:available|distributed|licensed|provided|published|released) under "
IS = r"(?:is|are|was|were|been) "
NOTICE = (
    rf"^(?:(?:(?:(?!{IS}{GIVEN}|(?:if|never|no|not|that|unless|when|whether|which|who) )[^ ]++ )*+{IS})?{GIVEN}"
    r"|(?:.*free software )?you (?:can|may) redistribute it and or modify it under |spdx license identifier |use of this source code is governed by "
    r"|this source code form is subject to |the contents of this file are subject to )(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
)
# What notices add to the name of a licence.
ADDED = (
    r" as published by the free software foundation| either(?= version)| of the license$| the license$| international| unported| only$| at your option.*"
    r"| (?:see|which|that can|found in|included in|as found in|in the) .*"
)
COPYRIGHT = r"(?m)^([^\p{L}\p{N}\r\n]*(?:(?:Copyright|COPYRIGHT) |(?i:copyright )?(?i:\(c\)|©) ?\d{4}|copyright \d{4})[^\r\n]*)$"
HOLDER = r"^neither the names? of .* nor the names of (?:its|their|any|other) (?:other )?contributors "


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "), "licence", "license"))


def named(licenses: Column) -> Column:
    """What is left of a licence's name in a notice: no additions, and versions as bare numbers."""
    return F.trim(F.regexp_replace(F.regexp_replace(licenses, ADDED, ""), r" ?(?:version|v) ?(?=\d)", " "))


def names() -> list[tuple[str, str]]:
    """Every licence that a notice can name, with each way to write it."""
    found = [(name, text) for name, texts in NAMES.items() for text in texts]
    for name, (full, short, versions) in VERSIONED.items():
        found += [(name, text) for text in [*full, *short, *(f"{s} License" for s in short)]]
        for written, version in versions.items():
            forms = [*(f"{text} {written}" for text in [*full, *short]), *(f"{text} {written} License" for text in short), *(f"{text} License {written}" for text in short)]
            found += [(f"{name}-{version}", text) for text in forms]
    return found


def lookup(spark: SparkSession, listed: list[tuple[str, str]]) -> Column:
    """A map from normalised text to identifier."""
    keys = spark.createDataFrame(listed, "name string, text string").select("name", normalised(F.col("text")).alias("key")).collect()  # the lists above
    return F.create_map(*(F.lit(x) for key, name in {r["key"]: r["name"] for r in keys}.items() for x in (key, name)))


def scan(documents: DataFrame) -> DataFrame:
    """``documents`` with ``licenses``, the names of all licences in each text; other columns stay."""
    spark = documents.sparkSession
    notices = names()
    by_sentence = lookup(spark, [(name, text) for name, texts in SENTENCES.items() for text in texts])
    by_name = lookup(spark, notices)

    def identifiers(text: Column, ends: str) -> Column:
        own = F.filter(F.split(text, ends), lambda s: s.rlike(RELEVANT + r"|\bversion\b"))
        # A list item's number or bullet is no part of its sentence, nor are links.
        own = F.transform(own, lambda s: normalised(F.regexp_replace(s, r"^[\s#/*;-]*(?:\(?\d{1,2}[.)]\s)?|<[^<>]*>|https?://\S+", " ")))
        own = F.transform(own, lambda s: F.regexp_replace(F.regexp_replace(s, NOTICE, "under "), HOLDER, "neither the name of the copyright holder nor the names of its contributors "))
        found = F.transform(
            own,
            lambda s: F.when(
                s.startswith("under "), F.transform(F.split(F.substring(s, 7, 1 << 30), " (?:or|and)(?: the| an?)? "), lambda n: F.try_element_at(by_name, named(n)))
            ).otherwise(F.array(F.try_element_at(by_sentence, s))),
        )
        return F.concat(F.lit(","), F.array_join(F.flatten(found), ","), F.lit(","))

    # A line with a copyright is a sentence, though it seldom has a full stop.
    text = F.regexp_replace(F.coalesce("text", F.lit("")), COPYRIGHT, "$1.")
    # No sentence ends within "v. 2.0" or "SPDX-License-Identifier: MIT".
    stop = r"(?<=[.:;])(?<!\bv\.)(?<!Identifier:)"
    unnumbered = rf"{stop}(?<!\s\d{{1,2}}\.)\s+"
    ways = [rf"{stop}\s+(?!\d{{1,2}}[.)]\s)|[\r\n]+", rf"{unnumbered}|\r?\n[^\p{{L}}\p{{N}}\r\n]*\r?\n", unnumbered]
    found = {name: F.col("_ids").contains(f",{name},") for name, _ in notices}
    for name, way in RULES.items():
        found[name] = found.get(name, F.lit(False)) | F.col("_ids").contains("," + ",".join(way) + ",")
    included = INCLUDED | {name: [base] for name in found for base in VERSIONED if name.startswith(base) and name[len(base) + 1 :][:1].isdigit()}
    whole = dict(found)
    for longer, shorter in included.items():
        for name in shorter:
            found[name] &= ~whole[longer]
    licenses = F.array(*(F.when(hit, F.lit(name)) for name, hit in found.items()))
    ids = F.when(F.col("text").rlike(RELEVANT), F.concat_ws("|", *(identifiers(text, ends) for ends in ways))).otherwise("")
    return documents.withColumn("_ids", ids).withColumn("licenses", F.when(F.col("_ids").rlike("[^,|]"), F.array_compact(licenses)).otherwise(F.array().cast("array<string>"))).drop("_ids")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licences named or quoted in every document under ``root``."""
    return scan(read(spark, root, "documents")).select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")
