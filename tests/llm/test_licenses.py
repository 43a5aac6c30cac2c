import difflib
import random

import pytest

from tessera.llm import license_texts
from tessera.llm.licenses import COVERAGE, NOTICES, NoticeFinder, align, scan_licenses

from .conftest import prose


def test_alignment_is_in_order_and_covers_what_is_shared():
    rnd = random.Random(1)
    for _ in range(300):
        a = [rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(0, 20))]
        b = [x for x in a if rnd.random() < 0.8]
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:], strict=False))
    words = prose(1, 40).split()
    changed = words[:10] + ["new"] + words[12:]
    assert len(align(words, changed)) == sum(m.size for m in difflib.SequenceMatcher(None, words, changed, False).get_matching_blocks())


def test_notices_in_texts(documents, odd_documents, no_documents):
    texts = ["é Released under the MIT License. " + prose(1, 9), prose(2, 900) + "\nlicensed UNDER the\nApache License (version 2.0)",
             "Released under the MIT License. Released under the MIT License.", "This license is released.", "under under under"]
    rows = scan_licenses(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    found = [[(m["license"], texts[r["doc_id"]][m["start"]:m["start"] + m["length"]]) for m in r["licenses"]] for r in rows]
    assert found == [[("MIT", "Released under the MIT License")], [("Apache-2.0", "licensed UNDER the\nApache License (version 2.0")],
                     [("MIT", "Released under the MIT License")] * 2, [], []]
    assert all(r["licenses"] == [] for r in scan_licenses(odd_documents).collect())
    assert scan_licenses(no_documents).count() == 0


@pytest.mark.parametrize(("text", "license_id"), [
    ("Released under the BSD License", None), ("Released under the Apache License", None),
    ("Released under the MIT No Attribution License", None), ("Licensed under the MIT License", "MIT"),
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
    ("Licensed under CC BY 3.0", None), ("Licensed under CC BY-NC-SA 4.0", None), ("Licensed under CC BY-ND 4.0", None),
    ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"), ("Licensed under the Apache License v2.0", "Apache-2.0"),
    ("Licensed under the Apache License, Version 1.1", None),
])
def test_identifying_words_decide(text, license_id):
    found = NoticeFinder(NOTICES, COVERAGE).find(f"{prose(1, 30)}. {text}. {prose(2, 30)}")
    assert [m[0] for m in found] == ([license_id] if license_id else [])


@pytest.mark.parametrize(("text", "license_id", "least"), [
    ("Use of this source code and its bundled example programs is governed by a BSD-style license", "BSD-3-Clause", 1),
    ("Use of this source code, of the tools and of all the example programs that come with this code is governed by a "
     "BSD-style license", "BSD-3-Clause", 1),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation, either version 3", "GPL-3.0", 0.8),
    ("Released under" + " " * 900 + "the\n" + " " * 900 + "MIT License", "MIT", 1),
])
def test_words_and_blanks_put_in(text, license_id, least):
    before = f"{prose(1, 60)} of the use by a. "
    (name, share, start, end), = NoticeFinder(NOTICES, COVERAGE).find(f"{before}{text}. {prose(2, 60)} is of a")
    assert (name, start, end) == (license_id, len(before), len(before) + len(text)) or least < 1
    assert name == license_id and share >= least


def test_full_texts_and_headers():
    finder = NoticeFinder(NOTICES, COVERAGE)
    for license_id, texts in license_texts.NOTICES.items():
        for text in texts:
            plain = text.replace("{", "").replace("}", "")
            (name, share, start, _), = finder.find(f"{prose(1, 20)}\n\n{plain}\n\n{prose(2, 20)}")
            assert (name, share) == (license_id, 1), text
            assert start == len(prose(1, 20)) + 2
    # As found in a source file: another holder, marks of a comment, an older address.
    bsd = max(license_texts.NOTICES["BSD-3-Clause"], key=len).replace("{", "").replace("}", "").replace("the copyright holder nor", "Tern Ltd nor")
    assert [m[0] for m in finder.find("# " + bsd.replace("\n", "\n# "))] == ["BSD-3-Clause"]
    gpl = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
           "later version.")
    assert [m[0] for m in finder.find(gpl)] == ["GPL-2.0"]


@pytest.mark.parametrize(("text", "license_id"), [
    ("SPDX-License-Identifier: MIT", "MIT"), ("SPDX-License-Identifier: MIT-0", "MIT-0"), ("SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"),
    ("SPDX-License-Identifier: LGPL-3.0-only", "LGPL-3.0"), ("BSD 3-Clause License", "BSD-3-Clause"), ("GPLv3", "GPL-3.0"), ("GNU GPL v3", "GPL-3.0"),
    ("GNU GPL v2", "GPL-2.0"), ("Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", None), ("SPDX-License-Identifier: Unlicense", None),
    ("the GNU project and its GPL", None),
])
def test_short_forms(text, license_id):
    found = NoticeFinder(NOTICES, COVERAGE).find(f"{prose(1, 30)}. {text}. {prose(2, 30)}")
    assert [m[0] for m in found] == ([license_id] if license_id else [])
