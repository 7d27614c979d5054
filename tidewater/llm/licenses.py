"""Finding license notices by ordered signature rules.

Texts are reduced to lower-case words. One automaton looks for the rules'
keywords, and only rules whose keyword stands in a text run on it. Where
detections overlap, the one of higher priority, then the longer one, keeps
its place; those that it contains or touches are dropped.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import documents

#: Phrases that name a license whatever stands around them, with their labels.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}

#: Licenses as they are written in lower-case words: label | keyword | name.
LICENSES = """
mit | mit | mit license
mit-0 | mit | mit no attribution(?: license)?
apache-1.1 | apache | apache(?: software)? license(?: version)? 1 1
apache-2.0 | apache | apache(?: software)? license(?: version)? v?2(?: 0)?
gpl-1.0 | general public | (?:gnu )?general public license(?: version)? v?1(?: 0)?
gpl-2.0 | general public | (?:gnu )?general public license(?: version)? v?2(?: 0)?
gpl-3.0 | general public | (?:gnu )?general public license(?: version)? v?3(?: 0)?
lgpl | lesser general | (?:gnu )?lesser general public license
lgpl-2.1 | lesser general | (?:gnu )?lesser general public license(?: version)? v?2 1
lgpl-3.0 | lesser general | (?:gnu )?lesser general public license(?: version)? v?3(?: 0)?
agpl-3.0 | affero | (?:gnu )?affero general public license(?:(?: version)? v?3(?: 0)?)?
gfdl | free documentation | (?:gnu )?free documentation license(?: version 1 [123])?
bsd-2-clause | bsd | (?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)(?: license)?
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: license)?
bsd-4-clause | bsd | (?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?
bsd | bsd | bsd(?: style)? license
isc | isc | isc license
zlib | zlib | zlib(?: libpng)? license
libpng | libpng | libpng license
bsl-1.0 | boost | boost software license(?:(?: version)? 1 0)?
mpl-1.1 | mozilla | mozilla public license(?: version)? v?1 1
mpl-2.0 | mozilla | mozilla public license(?: version)? v?2(?: 0)?
epl-1.0 | eclipse | eclipse public license(?: version)? v?1(?: 0)?
epl-2.0 | eclipse | eclipse public license(?: version)? v?2(?: 0)?
cddl-1.0 | common development | common development and distribution license(?:(?: version)? 1 0)?
eupl-1.2 | european union public | european union public licen[cs]e(?:(?: version)? v?1 2)?
artistic-2.0 | artistic | artistic license(?:(?: version)? 2(?: 0)?)?
python-2.0 | python software | python software foundation license(?:(?: version)? 2)?
postgresql | postgresql | postgresql licen[cs]e
ofl-1.1 | open font | (?:sil )?open font license(?:(?: version)? 1 1)?
unlicense | unlicense | (?:the )?unlicense
wtfpl | what the | do what the fuck you want to public license
odbl-1.0 | open database | open(?: data commons)? database license(?: odbl)?
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc-by-3.0 | cc by | cc by 3 0
cc-by-4.0 | cc by | cc by 4 0
cc-by-sa-3.0 | cc by sa | cc by sa 3 0
cc-by-sa-4.0 | cc by sa | cc by sa 4 0
cc-by-nd-4.0 | cc by nd | cc by nd 4 0
cc-by-nc-3.0 | cc by nc | cc by nc 3 0
cc-by-nc-4.0 | cc by nc | cc by nc 4 0
cc-by-nc-sa-4.0 | cc by nc sa | cc by nc sa 4 0
cc-by-nc-nd-4.0 | cc by nc nd | cc by nc nd 4 0
cc-by-4.0 | commons | creative commons attribution(?: license)? 4 0(?: international)?
cc-by-sa-4.0 | commons | creative commons attribution share ?alike(?: license)? 4 0(?: international)?
cc-by-nc-4.0 | commons | creative commons attribution non ?commercial(?: license)? 4 0(?: international)?
cc-by-nc-sa-4.0 | commons | creative commons attribution non ?commercial share ?alike(?: license)? 4 0(?: international)?
"""

#: Short names that tell of a license wherever they stand: label | keyword | name.
SHORT_NAMES = r"""
gpl | gpl | (?:gnu gpl|(?:the|under) gpl|gpl licen[cs]e[ds]?)
gpl-1.0 | gpl | (?:gnu )?gpl(?: version)? ?v? ?1(?: 0)?(?: only| or later| or any later version)?
gpl-2.0 | gpl | (?:gnu )?gpl(?: version)? ?v? ?2(?: 0)?(?: only| or later| or any later version)?
gpl-3.0 | gpl | (?:gnu )?gpl(?: version)? ?v? ?3(?: 0)?(?: only| or later| or any later version)?
lgpl | lgpl | (?:gnu )?lgpl
lgpl-2.0 | lgpl | (?:gnu )?lgpl(?: version)? ?v? ?2(?: 0)?(?: only| or later| or any later version)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl(?: version)? ?v? ?2 1(?: only| or later| or any later version)?
lgpl-3.0 | lgpl | (?:gnu )?lgpl(?: version)? ?v? ?3(?: 0)?(?: only| or later| or any later version)?
agpl | agpl | (?:gnu )?agpl
agpl-3.0 | agpl | (?:gnu )?agpl(?: version)? ?v? ?3(?: 0)?(?: only| or later| or any later version)?
gfdl | gfdl | (?:gnu )?gfdl(?: 1 [123])?
apache-2.0 | apache | apache(?: version)? ?v?2(?: 0)?(?! (?:[0-9]|http|web|server|module))
apache-2.0 | asl 2 | asl 2 0
apache | apache licen | apache licen[cs]ed
mit | mit licen | (?:mit|expat|x11) licen[cs]ed
mit | expat | expat license
mit | x11 | x11 license
bsd | bsd licen | bsd licen[cs]ed
mpl-1.1 | mpl | mpl ?v?1 1
mpl-2.0 | mpl | mpl ?v?2(?: 0)?
cddl-1.0 | cddl | cddl(?: ?v?1(?: 0)?)?
eupl-1.2 | eupl | eupl(?: ?v?1 2)?
odbl-1.0 | odbl | odbl(?: ?v?1 0)?
0bsd | 0bsd | 0bsd
sspl-1.0 | sspl | sspl(?: ?v?1(?: 0)?)?
sspl-1.0 | server side public | server side public license(?:(?: version)? v?1(?: 0)?)?
busl-1.1 | busl | busl 1 1
busl-1.1 | business source | business source license(?: 1 1)?
ms-pl | microsoft public | microsoft public license(?: ms pl)?
ms-rl | microsoft reciprocal | microsoft reciprocal license(?: ms rl)?
afl-3.0 | academic free | academic free license(?:(?: version)? v?3(?: 0)?)?
osl-3.0 | open software | open software license(?:(?: version)? v?3(?: 0)?)?
ecl-2.0 | educational community | educational community license(?:(?: version)? 2 0)?
cpl-1.0 | common public | common public license(?:(?: version)? v?1 0)?
upl-1.0 | universal permissive | universal permissive license(?:(?: version)? v?1 0)?
lppl-1.3c | latex project | latex project public license(?:(?: version)? 1 3c?)?
elastic-2.0 | elastic license | elastic license(?: ?v?2(?: 0)?)?
ncsa | ncsa | (?:university of illinois )?ncsa open source license
php-3.01 | php license | php license(?:(?: version)? v?3 01)?
openssl | openssl license | openssl license
ruby | ruby license | ruby license
vim | vim license | vim license
json | json license | json license
zpl-2.1 | zope public | zope public license(?:(?: version)? 2 1)?
artistic-1.0 | artistic license | artistic license(?: version)? 1 0
apsl-2.0 | apple public source | apple public source license(?:(?: version)? 2 0)?
beerware | beer | beer ?ware license
blueoak-1.0.0 | blue oak | blue oak model license(?: 1 0 0)?
cdla-permissive-2.0 | community data license | community data license agreement permissive(?: version)?(?: 2 0)?
cecill-2.1 | cecill | cecill(?: free software)?(?: license)?(?: agreement)?(?:(?: version)? v?2 1)?
cpal-1.0 | common public attribution | common public attribution license(?:(?: version)? 1 0)?
curl | curl license | curl license
ftl | freetype | freetype(?: project)? license
hpnd | historical permission | historical permission notice and disclaimer
ijg | independent jpeg | independent jpeg group license
imagemagick | imagemagick | imagemagick license
mulanpsl-2.0 | mulan | mulan(?: permissive software license|psl)(?: v?2)?(?: 0)?
nasa-1.3 | nasa open source | nasa open source agreement(?: 1 3)?
npl-1.1 | netscape public | netscape public license(?:(?: version)? 1 1)?
odc-by-1.0 | open data commons | open data commons attribution license(?: v?1 0)?
opubl-1.0 | open publication | open publication license(?: v?1 0)?
pddl-1.0 | public domain dedication | (?:open data commons )?public domain dedication and license(?: v?1 0)?
polyform-noncommercial-1.0.0 | polyform | polyform noncommercial license(?: 1 0 0)?
qpl-1.0 | q public | q public license(?:(?: version)? 1 0)?
rpl-1.5 | reciprocal public | reciprocal public license(?: 1 5)?
sleepycat | sleepycat | sleepycat license
unicode-3.0 | unicode license | unicode license(?: v?3)?
w3c | w3c software | w3c software(?: and document)?(?: notice and)? license
"""

#: Short names that mean other things too, and a license only where something is licensed under them: label | keyword | name.
NAMES_AFTER_UNDER = r"""
mit | mit | mit
isc | under | isc
bsd | bsd | bsd
apache | apache | apache
zlib | zlib | zlib
epl-1.0 | epl | epl ?v?1(?: 0)?
epl-2.0 | epl | epl ?v?2(?: 0)?
bsl-1.0 | bsl | bsl 1 0
bsl-1.0 | boost | boost(?: 1 0)?
afl-3.0 | afl | afl ?v?3(?: 0)?
osl-3.0 | osl | osl ?v?3(?: 0)?
upl-1.0 | upl | upl(?: 1 0)?
ofl-1.1 | ofl | (?:sil )?ofl(?: 1 1)?
artistic-2.0 | artistic | artistic 2 0
ms-pl | ms pl | ms pl
cc-by | cc by | cc by
cc-by-sa | cc by sa | cc by sa
cc-by-nc | cc by nc | cc by nc
cc-by-nd | cc by nd | cc by nd
cc-by-nc-sa | cc by nc sa | cc by nc sa
cc-by-nc-nd | cc by nc nd | cc by nc nd
"""

#: Identifiers of licenses in the license field of a package or file, and in expressions such as "MIT OR Apache-2.0".
IDENTIFIERS = """
0bsd afl-3.0 agpl-3.0 apache-1.1 apache-2.0 apsl-2.0 artistic-1.0 artistic-2.0 blueoak-1.0.0 bsd-2-clause bsd-3-clause bsd-4-clause
bsl-1.0 busl-1.1 cc-by-3.0 cc-by-4.0 cc-by-nc-3.0 cc-by-nc-4.0 cc-by-nc-nd-4.0 cc-by-nc-sa-4.0 cc-by-nd-4.0 cc-by-sa-3.0
cc-by-sa-4.0 cc0-1.0 cddl-1.0 cddl-1.1 cecill-2.1 cpal-1.0 cpl-1.0 ecl-2.0 elastic-2.0 epl-1.0 epl-2.0 eupl-1.1 eupl-1.2 gfdl-1.2
gfdl-1.3 gpl-1.0 gpl-2.0 gpl-3.0 isc lgpl-2.0 lgpl-2.1 lgpl-3.0 lppl-1.3c mit mit-0 mpl-1.1 mpl-2.0 ms-pl ms-rl mulanpsl-2.0 ncsa
npl-1.1 odbl-1.0 odc-by-1.0 ofl-1.1 osl-3.0 pddl-1.0 qpl-1.0 rpl-1.5 sspl-1.0 unicode-3.0 unlicense upl-1.0 wtfpl zlib zpl-2.1
"""

#: Sentences of license texts and notices: label | keyword | words.
SENTENCES = r"""
mit | hereby granted free | permission is hereby granted free of charge to any person obtaining a copy of this software
isc | with or without fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
bsd | source and binary | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse or promote | neither the name of .{1,80}? may be used to endorse or promote products
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display
gpl | free software foundation | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation
zlib | as is without | provided as is without any express or implied warranty in no event will the authors be held liable
bsl-1.0 | machine executable | machine executable object code generated by a source language processor
mpl-2.0 | source code form | this source code form is subject to the terms of the mozilla public license
unlicense | unencumbered | free and unencumbered software released into the public domain
public-domain | public domain | (?:is|are|placed|released|dedicated)(?: \S+){0,2} (?:in|into|to) the public domain
all-rights-reserved | all rights reserved | all rights reserved
proprietary | proprietary and confidential | proprietary and confidential
"""

#: How a license is referred to: priority, relevance, and the words around its name.
FORMS = (
    (1, 0.7, "{name}"),
    (2, 1.0, r"(?:licen[cs]ed|released|distributed|published|available|provided)(?: \S+){{0,3}} under(?: the)?(?: terms of)?(?: the)? {name}"),
    (2, 0.9, r"(?:see|read|accept|subject to|governed by|terms of|conditions of) the {name}"),
    (3, 1.0, r"spdx license identifier {label}"),
)


class Rule(NamedTuple):
    label: str
    priority: int
    relevance: float
    pattern: re.Pattern


def read_rules() -> dict[str, list[Rule]]:
    """The rules by keyword."""
    rules: dict[str, list[Rule]] = {}

    def add(keyword: str, label: str, priority: int, relevance: float, words: str) -> None:
        rules.setdefault(keyword, []).append(Rule(label, priority, relevance, re.compile(f"(?<= )(?:{words})(?= )")))

    for line in LICENSES.strip().splitlines():
        label, keyword, name = line.split(" | ")
        for priority, relevance, form in FORMS:
            add("spdx license" if "{label}" in form else keyword, label, priority, relevance, form.format(name=name, label=_as_words(label)))
    for names, forms in ((SHORT_NAMES, FORMS[:3]), (NAMES_AFTER_UNDER, FORMS[1:2])):
        for line in names.strip().splitlines():
            label, keyword, name = line.split(" | ")
            for priority, relevance, form in forms:
                add(keyword, label, priority, relevance, form.format(name=name))
    for line in SENTENCES.strip().splitlines():
        label, keyword, words = line.split(" | ")
        add(keyword, label, 4, 1.0, words)
    return rules


def _as_words(identifier: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", identifier))


IDENTIFIED = {_as_words(label): label for label in IDENTIFIERS.split()}
#: Identifiers with a version stand for licenses in any expression, others like "mit" next to one of these or in a license field.
VERSIONED = [name for name in IDENTIFIED if re.search(" [0-9]", name)]


def _any_of(names: list[str]) -> str:
    return f"(?:{'|'.join(sorted(names, key=len, reverse=True))})(?: only| or later)?(?= )"


IDENTIFIER = re.compile(f"(?<= ){_any_of(list(IDENTIFIED))}")
NEXT = f"(?: (?:or|and) {_any_of(list(IDENTIFIED))})"
EXPRESSION = re.compile(f"(?<= )(?:licen[cs]es?(?: identifier| expression)? {_any_of(list(IDENTIFIED))}{NEXT}*"
                        f"|{_any_of(VERSIONED)}{NEXT}+|{_any_of(list(IDENTIFIED))} (?:or|and) {_any_of(VERSIONED)}{NEXT}*)")
EXPRESSION_KEYWORDS = {"license ", "licence ", "licenses ", "licences ", *VERSIONED}


def in_expressions(words: str) -> Iterator[tuple[int, int, Rule]]:
    """A detection for each identifier in a license field or expression."""
    for expression in EXPRESSION.finditer(words):
        for m in IDENTIFIER.finditer(words, expression.start(), expression.end() + 1):
            name = re.sub(" (?:only|or later)$", "", m.group())
            yield *m.span(), Rule(IDENTIFIED[name], 3, 1.0, IDENTIFIER)


def keyword_automaton(rules: dict[str, list[Rule]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for keyword in rules.keys() | EXPRESSION_KEYWORDS:
        found.add_word(keyword, keyword)
    found.make_automaton()
    return found


#: Upper case to lower case, all other ASCII characters that are no digits or letters to spaces.
TO_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def phrase_places(words: bytes) -> Iterator[tuple[int, str]]:
    """Each place of a phrase in text with one space around each word: the number of its first word, and its label."""
    for phrase, label in PHRASES.items():
        at, seen, number = words.find(b" " + phrase + b" "), 0, 0
        while at >= 0:
            number += words.count(b" ", seen, at)
            seen = at
            yield number, label
            at = words.find(b" " + phrase + b" ", at + 1)


def detections(words: str, rules: dict[str, list[Rule]], keywords: ahocorasick.Automaton) -> list[tuple[int, int, Rule]]:
    """The detections that remain, as places in ``words``."""
    there = {k for _, k in keywords.iter(words)}
    found = [(*m.span(), rule) for keyword in there for rule in rules.get(keyword, []) for m in rule.pattern.finditer(words)]
    if there & EXPRESSION_KEYWORDS:
        found += in_expressions(words)
    found.sort(key=lambda d: (-d[2].priority, d[0] - d[1], d[0], d[2].label))
    kept: list[tuple[int, int, Rule]] = []
    starts: list[int] = []
    for start, end, rule in found:
        i = bisect.bisect(starts, start)
        if (i == 0 or kept[i - 1][1] <= start) and (i == len(kept) or end <= starts[i]):
            kept.insert(i, (start, end, rule))
            starts.insert(i, start)
    return kept


SCAN = ("doc_id long, n_words long, places array<struct<word:long,label:string>>, "
        "found array<struct<label:string,first_word:long,words:string,relevance:double>>")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document its number of words, the places of license phrases, and the notices found.

    Reads ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts have no words and no notices. Each row is scanned by itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = read_rules()
        keywords = keyword_automaton(rules)
        schema = pa.schema([
            ("doc_id", pa.int64()), ("n_words", pa.int64()),
            ("places", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
            ("found", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.string()), ("relevance", pa.float64())])))])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                split = (text.as_py() or b"").translate(TO_WORDS).split()
                words = b" " + b" ".join(split) + b" "
                places = [{"word": w, "label": label} for w, label in phrase_places(words)]
                plain, found, at, number = words.decode(), [], 0, 0
                for start, end, rule in detections(plain, rules, keywords):
                    number += plain.count(" ", at, start - 1)
                    at = start - 1
                    found.append({"label": rule.label, "first_word": number, "words": plain[start:end], "relevance": rule.relevance})
                rows.append({"doc_id": doc_id, "n_words": len(split), "places": places, "found": found})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SCAN)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses of every document.

    ``n_base, first_word, last_word, base_labels`` tell of the plain phrases,
    ``labels`` of all notices. ``score`` is the relevance of the surest one.
    """
    def joined(*labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.concat(*labels))), ",")

    base, found = F.col("places.label"), F.col("found.label")
    return scan_licenses(documents(spark, data_dir)).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        joined(base).alias("base_labels"), joined(base, found).alias("labels"),
        F.coalesce(F.array_max("found.relevance"), F.when(F.size("places") > 0, 0.5), F.lit(0.0)).alias("score"))
