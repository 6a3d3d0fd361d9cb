"""Tests for licence scanning. The notices are abridged and their copyright holders are fictional."""

import random
import re
from pathlib import Path

import pytest

from segmentry.llm import jobs
from segmentry.llm.licence_rules import (
    CATEGORIES,
    GAP,
    LICENCE_NAME_PATTERNS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
)
from segmentry.llm.licences import scan_licences
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS
from tests.support import assert_rows_equal, collect_column, get_physical_plan

BSD = """
 * Copyright (c) 2020 Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or
 * without modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above notice.
 * 2. Redistributions in binary form must reproduce the above notice.
"""
NON_ENDORSEMENT_CLAUSE = (
    " * 3. No name may be used to endorse or promote products without permission.\n"
)
MIT = """Copyright 2021 Nobody

Permission is hereby granted, free of charge, to any person obtaining a
copy of this software. The above copyright notice and this permission notice shall be
included in all copies. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY."""
GPL = """# You can redistribute it under the terms of the GNU General Public License as
# published by the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
APACHE = """# Copyright 2020 Nobody Inc. and others. All Rights Reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License."""
ALL_RIGHTS_RESERVED = "Copyright (c) 2020 Nobody. All rights reserved."
FILLER_TEXT = " The weather was fine. "
SPDX_TAG = "SPDX-License-Identifier:"

NOTICES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + NON_ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (NON_ENDORSEMENT_CLAUSE + BSD, ["BSD-2-Clause"], "permissive"),
    (MIT, ["MIT"], "permissive"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    ("a | b\nRELEASED UNDER THE MIT LICENCE", ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Under GPLv3. Under the LGPL 2.1 or later.",
        ["GPL-3.0", "LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        "Under CC BY-NC-SA 4.0. Icons under CC0.",
        ["CC-BY-NC-SA", "CC0-1.0"],
        "restricted",
    ),
    (
        "Under CC BY 4.0. All rights reserved.",
        ["All-Rights-Reserved", "CC-BY"],
        "proprietary",
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    ("License: MIT\nPhoto by Nobody (CC BY-SA 3.0)", ["CC-BY-SA", "MIT"], "copyleft"),
    ("I was put in cc by mistake, and it is not released under CC BY-NC.", [], "none"),
    ("Licensed under the Frobnicator Licence.", ["Unknown"], "unknown"),
    ("This file is not licensed under the MIT License.", [], "none"),
    ("They studied at MIT, and keep a driving license under the seat.", [], "none"),
    (APACHE, ["Apache-2.0"], "permissive"),
    (f"{SPDX_TAG} MIT AND GPL-3.0-only", ["GPL-3.0", "MIT"], "copyleft"),
    (f"{SPDX_TAG} GPL-2.0+ OR MIT", ["GPL-2.0-or-later", "MIT"], "permissive"),
    (
        f"{SPDX_TAG} (MIT OR ISC) AND LicenseRef-Own",
        ["ISC", "MIT", "Unknown"],
        "unknown",
    ),
    (f"{SPDX_TAG} GPL-2.0 WITH Classpath-exception-2.0", ["GPL-2.0"], "copyleft"),
    (f"{SPDX_TAG} MIT WITH Commons-Clause", ["Unknown"], "unknown"),
    ("Dual-licensed under the MIT and GPL licenses.", ["GPL", "MIT"], "copyleft"),
    (
        "This work has been released into the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    ("This work has not been released into the public domain.", [], "none"),
    ("THIS FILE IS NOT\nLICENSED UNDER THE MIT LICENSE.", [], "none"),
    ("no | la | que\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC"], "restricted"),
    ("You may not copy it except under the GPL.", ["Unknown"], "unknown"),
    ("It was formerly released under the MIT License.", ["Unknown"], "unknown"),
    ("Is it released under the MIT License?", ["Unknown"], "unknown"),
    ("Released under the MIT License for non-commercial use.", ["Unknown"], "unknown"),
    (
        MIT.replace("this software.", "this software, for teaching."),
        ["Unknown"],
        "unknown",
    ),
    (f"{ALL_RIGHTS_RESERVED} Licensed under the MIT License.", ["MIT"], "permissive"),
    ("© 2020 Nobody, all rights reserved\nLicense: MIT", ["MIT"], "permissive"),
    (
        ALL_RIGHTS_RESERVED + FILLER_TEXT * 5000 + MIT[23:],
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    (f"{MIT[:-1]}\nPhotos under CC BY-ND 4.0", ["CC-BY-ND", "MIT"], "restricted"),
    (
        f"{ALL_RIGHTS_RESERVED} Licensed under our terms.",
        ["All-Rights-Reserved", "Unknown"],
        "proprietary",
    ),
    (
        f"Licensed under the GPL v2 only.{FILLER_TEXT * 500}It runs under Python 3 or later.",
        ["GPL-2.0"],
        "copyleft",
    ),
]

# The licence lines that occur in the sample corpus.
SAMPLE_LINES = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-2.0": "under the Apache License",
    "CC-BY-NC": "under CC BY-NC",
    "GPL-3.0": "under the GNU General Public License",
    "MIT": "under the MIT License",
}

# Sentences used to generate random texts.
NOTICE_SENTENCES = {
    "holder": "Copyright (c) 2020 Nobody",
    "reserved": "All rights reserved",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "GPL-3.0": "This work is licensed under the GNU General Public\nLicense, version 3",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted",
    "source": "Redistributions of source code must retain the above notice",
    "binary": "Redistributions in binary form must reproduce the above notice",
    "endorse": "No name may be used to endorse or promote products without permission",
    "Unknown": "Licensed under the Frobnicator Licence",
    "denial": "It is not released under the MIT License",
    "ordinary": "The cat sleeps under the table",
}

LICENCE_TEXTS_DIR = Path("/usr/share/common-licenses")


def test_notices_are_recognised_by_sentence_sequence(table):
    scanned_df = scan_licences(table("text string", [text for text, _, _ in NOTICES]))
    assert_rows_equal(scanned_df.select("text", "licences", "category"), NOTICES)


@pytest.mark.skipif(
    not LICENCE_TEXTS_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_full_licence_text_produces_one_finding(table):
    licence_by_file = {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
        "BSD": "BSD-3-Clause",
    }
    licence_by_file |= {name: name for name in ["Apache-2.0", "LGPL-2.1", "MPL-2.0"]}
    texts = [(LICENCE_TEXTS_DIR / file).read_text() for file in licence_by_file]
    with_trailing_notice = (
        f"{texts[0]}\nThe rest is licensed under the Frobnicator Licence."
    )
    scanned_df = scan_licences(table("text string", [*texts, with_trailing_notice]))
    actual = [
        [finding.licence for finding in row]
        for row in collect_column(scanned_df, "findings")
    ]
    assert actual == [
        *[[name] for name in licence_by_file.values()],
        ["GPL-2.0", "Unknown"],
    ]


def reference_licences(names):
    """Return the expected licences for a sequence of ``NOTICE_SENTENCES`` keys, based on adjacent sentences."""
    licences = []
    for i, name in enumerate(names):
        before, after = names[:i][-1:], names[i + 1 :]
        if name == "bsd" and after[:2] == ["source", "binary"]:
            licences.append(
                "BSD-3-Clause" if after[2:3] == ["endorse"] else "BSD-2-Clause"
            )
        elif name == "reserved":
            while after[:1] == ["holder"]:
                after = after[2:] if after[1:2] == ["reserved"] else after[1:]
            grants = ["MIT"], ["GPL-3.0"], ["bsd", "source", "binary"]
            is_granted = after[:1] in grants or after[:3] in grants
            licences += (
                [] if before == ["holder"] and is_granted else ["All-Rights-Reserved"]
            )
        elif name in ("MIT", "GPL-3.0", "Unknown", "bsd"):
            licences.append(name.replace("bsd", "Unknown"))
    return licences


def test_random_sentence_sequences_match_reference(table):
    rng = random.Random(0)
    fragments = [
        *map(str.split, NOTICE_SENTENCES),
        ["holder", "reserved"],
        ["bsd", "source", "binary"],
    ] * 2
    fragments.append(["bsd", "source", "binary", "endorse"])
    sequences = [
        sum(rng.choices(fragments, k=rng.randint(1, 7)), []) for _ in range(1500)
    ]
    texts = [
        "".join(
            NOTICE_SENTENCES[name] + rng.choice([". ", ".\n # ", "\n\n"])
            for name in names
        )
        for names in sequences
    ]
    findings_per_text = collect_column(
        scan_licences(table("text string", texts)), "findings"
    )
    for names, findings in zip(sequences, findings_per_text, strict=True):
        assert [finding.licence for finding in findings] == reference_licences(
            names
        ), names


def test_finding_at_end_of_long_text_has_correct_span(table):
    text = f"😀 {LONG_TEXT}.\n{MIT}\nMore words."
    ((finding,),) = collect_column(
        scan_licences(table("text string", [text])), "findings"
    )
    assert text[finding.start : finding.end] == MIT
    assert finding.sentences == ["copyright", "mit_grant", "mit_notice", "as_is"]


def test_sample_corpus_is_scanned_without_shuffle(spark, sample_dir):
    expected = [
        (doc.doc_id, [name for name, line in SAMPLE_LINES.items() if line in doc.text])
        for doc in jobs.load(spark, sample_dir).collect()
    ]
    scanned_df = jobs.document_licences(spark, sample_dir)
    assert any(names for _, names in expected)
    assert (
        "Exchange" not in get_physical_plan(scanned_df)
        and get_physical_plan(scanned_df).count("find(") == 1
    )
    assert_rows_equal(scanned_df.select("doc_id", "licences"), expected)


def test_edge_case_rows_and_empty_input_have_no_licences(odd_docs, documents):
    rows = scan_licences(odd_docs).collect()
    assert_rows_equal(
        [(*r[:4], *r[-3:]) for r in rows],
        [(*r, [], "none", []) for r in EDGE_CASE_DOCUMENTS],
    )
    assert scan_licences(documents([])).collect() == []


def test_rules_reference_only_known_sentences_and_categories():
    for rule in RULES:
        assert set(re.findall(r"\w+", rule.sentences)) <= {
            *LICENCE_NAME_PATTERNS,
            *SENTENCE_PATTERNS,
            GAP,
            UNKNOWN,
        }
        assert rule.category in CATEGORIES
