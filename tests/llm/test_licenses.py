"""Licence scans on small texts and against plain searches for the notices."""

from ribbon.llm.licenses import SENTENCES, license_scan, scan


def wrapped(*names):
    words = " ".join(SENTENCES[n][0] for n in names).split()
    return "\n".join(" * " * (i > 0) + " ".join(words[i : i + 9]) for i in range(0, len(words), 9))


def test_rules_need_their_sentences_in_order(spark):
    bsd = ["redistribution", "source-keeps-notice", "binary-keeps-notice", "no-endorsement"]
    rows = [
        (None, []), ("", []), ("no licence here", []),
        ("some words\nReleased under the MIT  license.\nmore", ["MIT"]),
        ("x. Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0.", ["APACHE-2.0", "CC-BY-NC-4.0"]),
        ("He was not released under the MIT License yet.", []),
        (wrapped("permission-grant", "notice-kept"), ["MIT"]),
        (wrapped("notice-kept", "permission-grant"), []),
        (wrapped(*bsd), ["BSD-3-Clause"]), (wrapped(*bsd[:3]), ["BSD-2-Clause"]),
        ("\n".join(f"{i}. {SENTENCES[n][0]}" if i else SENTENCES[n][0] for i, n in enumerate(bsd[:3])), ["BSD-2-Clause"]),
    ]
    data = [(i, t, "kept") for i, (t, _) in enumerate(rows)]
    got = {r.doc_id: r for r in scan(spark.createDataFrame(data, "doc_id long, text string, name string")).collect()}
    assert {i: r.licenses for i, r in got.items()} == {i: e for i, (_, e) in enumerate(rows)}
    assert all(r.name == "kept" for r in got.values())
    assert scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0


APACHE = """/*
 * Copyright 2020 The Authors
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */"""
GPL = """# {} is free software{} you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation{} version {} of the License, or
# (at your option) any later version.
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
ISC = """Copyright (c) 2020, A Holder
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""


def test_headers_as_projects_write_them(spark):
    bsd = wrapped("redistribution", "source-keeps-notice", "binary-keeps-notice", "no-endorsement").replace("\n * ", "\n")
    rows = [
        (APACHE, ["APACHE-2.0"]), (APACHE.replace("License, Version", "License,\n * Version"), ["APACHE-2.0"]),
        (GPL.format("This program", ":", "", ", either", 3), ["GPL-3"]), (GPL.format("Example", ";", "", "; either", 2), ["GPL-2"]),
        (GPL.format("This library", ";", "Lesser ", ", either", 2.1), ["LGPL-2.1"]), (GPL.format("This program", ":", "Affero ", ", either", 3), ["AGPL-3"]),
        (MPL, ["MPL-2.0"]), (ISC, ["ISC"]),
        ("MIT License\n\nCopyright (c) 2020 A Holder\n\n" + wrapped("permission-grant", "notice-kept").replace("\n * ", "\n"), ["MIT"]),
        ("Copyright 2020 Example Inc.\n" + bsd.replace("the copyright\nholder", "Example Inc.").replace("the copyright holder", "Example Inc."), ["BSD-3-Clause"]),
        ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.", ["MIT"]),
        ("example is dual-licensed under the MIT licence or the Apache License 2.0.", ["MIT", "APACHE-2.0"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later\nint x;", ["GPL-2"]), ("Released under GPLv3.", ["GPL-3"]), ("Released under the GPL.", ["GPL"]),
        ("This is not licensed under the MIT License.", []), ("Ask whether it is licensed under the MIT License.", []), ("under the table", []),
        ("word " * 50_000 + "is under no license", []),
    ]
    got = {r.doc_id: r.licenses for r in scan(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")).collect()}
    assert got == {i: e for i, (_, e) in enumerate(rows)}


def test_notices_of_the_whole_table(spark, small_dir):
    notices = {"MIT": "Released under the MIT License.", "APACHE-2.0": "Licensed under the Apache License, Version 2.0"}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = {r.doc_id: set(r.licenses) for r in license_scan(spark, small_dir).collect()}
    assert got.keys() == texts.keys()
    for name, notice in notices.items():
        assert {i for i, l in got.items() if name in l} == {i for i, t in texts.items() if notice in t}
    assert sum(map(bool, got.values())) == sum("icensed under" in t or "Released under" in t for t in texts.values())
