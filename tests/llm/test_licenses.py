from __future__ import annotations

import random
import re

from tests.llm.rows import documents, some_texts, with_clashes
from tidewater.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return len(words), sorted((i, label) for phrase, label in PHRASES.items()
                              for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())


def scanned(spark, texts):
    return {r["doc_id"]: r for r in licenses.scan_licenses(with_clashes(documents(spark, texts), "found", "n_words")).collect()}


def test_places_equal_brute_force(spark):
    rng = random.Random(6)
    signs = ["MIT", "license", "License", "apache", "general", "public", " ", " ", "-", "\n", "é", "\xa0", "x"]
    texts = some_texts(10) + ["".join(rng.choice(signs) for _ in range(40)) for _ in range(2000)] + ["mit license " * 5000]
    for i, r in scanned(spark, texts).items():
        assert (r["n_words"], sorted((p["word"], p["label"]) for p in r["places"])) == places(texts[i])


def test_notices(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "under the GNU Lesser General Public License v2.1 or the MIT License": ["lgpl-2.1", "mit"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
        "a license to write about the boost in public": [],
    }
    rows = scanned(spark, list(cases))
    assert [sorted(f["label"] for f in rows[i]["found"]) for i in range(len(cases))] == list(cases.values())


def test_short_names(spark):
    cases = {
        "This program is free software (GPLv3).": ["gpl-3.0"],
        "License: GPL-2.0-or-later": ["gpl-2.0"],
        "The library is LGPL, the server AGPLv3.": ["agpl-3.0", "lgpl"],
        "License: LGPL-2.1+": ["lgpl-2.1"],
        "License :: Apache-2.0": ["apache-2.0"],
        "Code is licensed under Apache 2.0.": ["apache-2.0"],
        "An MIT-licensed parser": ["mit"],
        "Released under MIT.": ["mit"],
        "Dual licensed under MIT or MPL 2.0": ["mit", "mpl-2.0"],
        "Text is available under CC BY-SA.": ["cc-by-sa"],
        "She studied at MIT and runs Apache 2.0.52; the EPL match ended 2-0 on BSD.": [],
    }
    rows = scanned(spark, list(cases))
    assert [sorted(f["label"] for f in rows[i]["found"]) for i in range(len(cases))] == list(cases.values())


def test_license_fields_and_expressions(spark):
    cases = {
        "MIT OR Apache-2.0": ["apache-2.0", "mit"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["apache-2.0", "mit"],
        "License: MIT": ["mit"],
        "license = MS-PL": ["ms-pl"],
        "SPDX-License-Identifier: AFL-3.0": ["afl-3.0"],
        "License: UPL-1.0 AND (BSD-3-Clause OR GPL-2.0-or-later)": ["bsd-3-clause", "gpl-2.0", "upl-1.0"],
        "Une voiture au GPL": [],
        "It is under the GPL.": ["gpl"],
        "Students of MIT and ISC met there": [],
    }
    rows = scanned(spark, list(cases))
    assert [sorted(f["label"] for f in rows[i]["found"]) for i in range(len(cases))] == list(cases.values())


def test_contained_detections_are_dropped():
    rules = licenses.read_rules()
    assert sum(map(len, rules.values())) > 150
    text = " licensed under the mit license and all rights reserved "
    kept = licenses.detections(text, rules, licenses.keyword_automaton(rules))
    assert [text[start:end] for start, end, _ in kept] == ["licensed under the mit license", "all rights reserved"]
