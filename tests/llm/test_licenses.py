import random

from feedcast.llm.licenses import find_licenses


def test_finds_notices_anywhere(spark):
    rng = random.Random(4)
    filler = lambda n: " ".join(f"w{rng.randrange(900)}" for _ in range(n))
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and\nassociated documentation files, to deal in the Software"
    texts = [(f"{filler(n)}\nreleased under the MIT license\n{filler(9)}", {"MIT"}) for n in range(12)]
    texts += [(f"{filler(n * 7)} {mit} {filler(3)}", {"MIT"}) for n in range(12)]
    texts += [(f"{filler(40)} Licensed under the Apache License, Version 2.0. {filler(5)} Licensed under CC BY-NC 4.0.", {"Apache-2.0", "CC-BY-NC-4.0"}),
              ("The license was released under pressure by the MIT", set()), (filler(300), set()), (None, set()), ("", set()), ("MIT", set())]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(texts)], "doc_id long, text string, license string")
    got = {i: set() for i in range(len(texts))}
    for row in find_licenses(docs).collect():
        got[row["doc_id"]].add(row["license"])
    assert [got[i] for i in range(len(texts))] == [want for _, want in texts]
    assert find_licenses(docs.limit(0)).count() == 0


def test_altered_and_short_notices_are_always_retrieved(spark):
    rng = random.Random(5)
    filler = lambda n: " ".join(f"w{rng.randrange(9000)}" for _ in range(n))
    short = [(f"own-{i}", filler(5 + i % 2)) for i in range(80)]
    words = ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
             "files to deal in the software without restriction").split()
    texts = [f"{filler(20)} {notice} {filler(20)}" for _, notice in short]
    texts += [" ".join([filler(30 + i % 7), *words[:at], "changed", *words[at + 1:], filler(30)]) for i in range(40) for at in range(5, 22)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {(row["doc_id"], row["license"]) for row in find_licenses(docs, (*short, ("MIT", " ".join(words)))).collect()}
    assert got == {(i, f"own-{i}" if i < 80 else "MIT") for i in range(len(texts))}


def test_usual_licenses_and_their_versions_are_told_apart(spark):
    wanted = [
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
        ("Parts are under the GNU General Public License, version 2. Others are under the GNU General Public License, version 3.", {"GPL-2.0", "GPL-3.0"}),
        ("This work is licensed under the GNU General Public License.", {"GPL"}),
        ("It is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
         "by the Free Software Foundation; either version 2.1 of the License, or any later version.", {"LGPL-2.1"}),
        ("Distributed under the GNU Affero General Public License v3.0", {"AGPL-3.0"}),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", {"MPL-2.0"}),
        ("The code is licensed under the MIT License", {"MIT"}), ("It is available under the ISC license", {"ISC"}),
        ("SPDX-License-Identifier: BSD-2-Clause", {"BSD-2-Clause"}), ("Licensed under the 3-clause BSD license", {"BSD-3-Clause"}),
        ("Text is available under the Creative Commons Attribution-ShareAlike 4.0 License", {"CC-BY-SA-4.0"}),
        ("Licensed under CC BY-SA 3.0", {"CC-BY-SA-3.0"}), ("Licensed under CC BY-NC 4.0.", {"CC-BY-NC-4.0"}),
        ("This is free and unencumbered software released into the public domain.", {"Unlicense"}),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are "
         "met: 1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form must reproduce it in the "
         "documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "
         '"AS IS"', {"BSD-2-Clause"}),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(wanted)], "doc_id long, text string")
    got = {i: set() for i in range(len(wanted))}
    for row in find_licenses(docs).collect():
        got[row["doc_id"]].add(row["license"])
    assert [(text, got[i]) for i, (text, _) in enumerate(wanted)] == wanted


def test_short_tags_and_headings(spark):
    wanted = [
        ("# SPDX-License-Identifier: MIT\nimport os", {"MIT"}), ("/* SPDX-License-Identifier: ISC */", {"ISC"}), ("Licensed under MIT.", {"MIT"}),
        ("MIT License\n\nCopyright (c) 2020", {"MIT"}), ("Available under GPL v3", {"GPL-3.0"}), ("SPDX-License-Identifier: Apache-2.0", {"Apache-2.0"}),
        ("the talk at MIT was licensed", set()), ("They spoke about the MIT License at length", set()), ("MIT", set()), ("License", set()), ("", set()), (None, set()),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(wanted)], "doc_id long, text string")
    got = {i: set() for i in range(len(wanted))}
    for row in find_licenses(docs).collect():
        got[row["doc_id"]].add(row["license"])
    assert [(text, got[i]) for i, (text, _) in enumerate(wanted)] == wanted
    assert find_licenses(docs, (("own", "some notice of six words here"),)).count() == 0


def test_matches_a_plain_search(spark):
    """Whole notices of any length, by a search for their words in a row."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(12)]
    notices = tuple((f"own{i}", " ".join(rng.choice(words) for _ in range(n))) for i, n in enumerate([3, 3, 4, 4, 5, 6, 7] * 3))
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 2, 3, 30, 900]))) for _ in range(60)]
    texts += [f"{texts[i]} {notice} {texts[-i]}" for i, (_, notice) in enumerate(notices)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {(row["doc_id"], row["license"]) for row in find_licenses(docs, notices).collect()}
    assert got == {(i, name) for i, text in enumerate(texts) for name, notice in notices if f" {notice} " in f" {' '.join(text.split())} "}
