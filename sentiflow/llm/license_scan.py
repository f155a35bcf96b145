"""License mentions in texts, found by ordered signature rules.

Texts are reduced to lower-case words one space apart.  A rule is a regular
expression that runs only where its keyword occurs.  Detections are taken in
the order of their rules' priority; one that lies inside another of the same or
a higher priority is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sentiflow.llm import words as wd
from sentiflow.llm.decontamination import plain
from sentiflow.llm.storage import read

#: Phrases whose every occurrence is counted, with the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Family, its identifier and its name in prose, both in plain words, a keyword that every form of the name holds, and
#: the versions there are.  A label has a version only if the text names one.
LICENSES = """
mit | mit | (?:mit|expat|x11) licen[sc]e | licen |
apache | apache | apache (?:software |public )?licen[sc]e | apache | 1.0 1.1 2.0
gpl | gpl | (?:gnu )?(?:general public licen[sc]e|gpl) | gpl | 1.0 2.0 3.0
gpl | gpl | gnu public licen[sc]e | gnu public | 1.0 2.0 3.0
gpl | gpl | (?:gnu )?general public licen[sc]e | general public | 1.0 2.0 3.0
lgpl | lgpl | (?:gnu )?lgpl | lgpl | 2.0 2.1 3.0
lgpl | lgpl | (?:gnu )?(?:lesser|library) general public licen[sc]e | general public | 2.0 2.1 3.0
agpl | agpl | (?:gnu )?agpl | agpl | 1.0 3.0
agpl | agpl | (?:gnu )?affero general public licen[sc]e | affero | 1.0 3.0
gfdl | gfdl | (?:gnu )?free documentation licen[sc]e | free documentation | 1.1 1.2 1.3
bsd | bsd | bsd(?: style| type)? licen[sc]e | bsd |
bsd-2-clause | bsd 2 clause | (?:2 clause|two clause|simplified) bsd licen[sc]e | bsd |
bsd-2-clause | bsd 2 clause | (?:bsd (?:2|two) clause|freebsd) licen[sc]e | bsd |
bsd-3-clause | bsd 3 clause | (?:3 clause|three clause|new|modified|revised) bsd licen[sc]e | bsd |
bsd-3-clause | bsd 3 clause | bsd (?:3|three) clause licen[sc]e | bsd |
bsd-4-clause | bsd 4 clause | (?:4 clause|four clause|original|old) bsd licen[sc]e | bsd |
bsd-4-clause | bsd 4 clause | bsd (?:4|four) clause licen[sc]e | bsd |
0bsd | 0bsd | (?:zero clause bsd|bsd zero clause|0bsd) licen[sc]e | bsd |
mpl | mpl | mozilla public licen[sc]e | mozilla | 1.0 1.1 2.0
epl | epl | eclipse public licen[sc]e | eclipse | 1.0 2.0
cddl | cddl | common development and distribution licen[sc]e | common development | 1.0 1.1
cpl | cpl | common public licen[sc]e | common public | 1.0
isc | isc | isc licen[sc]e | isc |
zlib | zlib | zlib(?: libpng)? licen[sc]e | zlib |
libpng | libpng | (?:png reference library|libpng) licen[sc]e | png | 2.0
bsl | bsl | boost software licen[sc]e | boost | 1.0
unlicense | unlicense | the unlicen[sc]e | unlicen |
wtfpl | wtfpl | do what the fuck you want to public licen[sc]e | you want to public | 1.0 2.0
artistic | artistic | artistic licen[sc]e | artistic | 1.0 2.0
psf | psf | python software foundation licen[sc]e | python software | 2.0
python | python | python licen[sc]e | python | 2.0
php | php | php licen[sc]e | php | 3.0 3.01
ruby | ruby | ruby licen[sc]e | ruby |
postgresql | postgresql | postgresql licen[sc]e | postgresql |
openssl | openssl | openssl licen[sc]e | openssl |
openldap | oldap | openldap public licen[sc]e | openldap | 2.7 2.8
ncsa | ncsa | university of illinois ncsa open source licen[sc]e | ncsa |
afl | afl | academic free licen[sc]e | academic free | 1.1 1.2 2.0 2.1 3.0
osl | osl | open software licen[sc]e | open software | 1.0 1.1 2.0 2.1 3.0
eupl | eupl | european union public licen[sc]e | european union | 1.0 1.1 1.2
cecill | cecill | cecill(?: free software)? licen[sc]e | cecill | 1.0 1.1 2.0 2.1
ms-pl | ms pl | microsoft public licen[sc]e | microsoft public |
ms-rl | ms rl | microsoft reciprocal licen[sc]e | microsoft reciprocal |
upl | upl | universal permissive licen[sc]e | universal permissive | 1.0
mulan | mulanpsl | mulan permissive software licen[sc]e | mulan | 1.0 2.0
odbl | odbl | open (?:data commons )?(?:open )?database licen[sc]e | database | 1.0
ofl | ofl | (?:sil )?open font licen[sc]e | open font | 1.0 1.1
sspl | sspl | server side public licen[sc]e | server side | 1.0
busl | busl | business source licen[sc]e | business source | 1.1
elastic | elastic | elastic licen[sc]e | elastic | 1.0 2.0
cc0 | cc0 | creative commons (?:zero|cc0) | creative commons | 1.0
cc0 | cc0 | cc0 | cc0 | 1.0
cc-by | cc by | creative commons attribution | creative commons | 1.0 2.0 2.5 3.0 4.0
cc-by-sa | cc by sa | creative commons attribution share ?alike | creative commons | 1.0 2.0 2.5 3.0 4.0
cc-by-nc | cc by nc | creative commons attribution non ?commercial | creative commons | 1.0 2.0 2.5 3.0 4.0
cc-by-nd | cc by nd | creative commons attribution no ?deriv(?:ative)?s | creative commons | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-sa | cc by nc sa | creative commons attribution non ?commercial share ?alike | creative commons | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-nd | cc by nc nd | creative commons attribution non ?commercial no ?deriv(?:ative)?s | creative commons | 1.0 2.0 2.5 3.0 4.0
""".strip()

#: Label, keyword and a passage of the license's own text.
PASSAGES = """
mit | permission | permission is hereby granted free of charge to any person obtaining a copy
isc | permission | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | neither the name of (?:\\w+ ){1,12}may be used to endorse or promote products
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
apache-2.0 | apache | you may not use this file except in compliance with the licen[sc]e
gpl-2.0 | redistribute | redistribute it and or modify it under the terms of the gnu general public licen[sc]e .{0,60}version 2
gpl-3.0 | redistribute | redistribute it and or modify it under the terms of the gnu general public licen[sc]e .{0,60}version 3
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public licen[sc]e
zlib | warranty | this software is provided as is without any express or implied warranty in no event will the authors
unlicense | unencumbered | this is free and unencumbered software released into the public domain
bsl-1.0 | permission | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
public-domain | domain | (?:released|placed|dedicated|published) (?:in|into|to) the public domain
all-rights-reserved | rights | all rights reserved
""".strip()

#: Forms of a rule: its priority, how sure a detection is, and the expression round the identifier or the name.
_TAGGED = 4, 1.0, "spdx licen[sc]e identifier {id}"
_GRANTS = "released", "distributed", "available", "provided", "published", "covered"
_GRANTED = 3, 0.9, (f"(?:licen[sc]ed|{'|'.join(_GRANTS)}) under "
                    "(?:the )?(?:terms (?:and conditions )?of )?(?:an? |the )?(?:gnu )?(?:{name}|{id})")
_LINKED = 2, 0.8, "(?:opensource|spdx) org licen[sc]es? {id}"
_CALLED = 1, 0.6, "{id} licen[sc]ed?"
_NAMED = 1, 0.5, "{name}"


@dataclass(frozen=True)
class Rule:
    """A signature: ``pattern`` runs on texts that hold ``keyword``; what its groups match is the version."""

    label: str
    priority: int
    certainty: float
    keyword: str
    pattern: re.Pattern


class Detection(NamedTuple):
    """A license mention: where it stands in a plain text, its label, and its rule."""

    start: int
    end: int
    label: str
    rule: Rule


def _version(versions: str) -> str:
    """An optional version after an identifier or name: ``2.0`` is written 2 0, v2 or version 2 in plain words."""
    if not versions:
        return ""
    plain_forms = {v.replace(".", " ") for v in versions.split()} | {v.removesuffix(".0") for v in versions.split() if v.endswith(".0")}
    known = "|".join(sorted(plain_forms, key=lambda v: (-len(v), v)))
    return f"(?:(?: version| v)? ?(?:v ?)?({known})(?= )(?: only| or later)?)?(?: international| unported| generic| universal)?"


@cache
def rules() -> tuple[Rule, ...]:
    """All rules: five forms per license, then passages of license texts, which rank with grants."""
    made = {}
    for line in LICENSES.splitlines():
        label, spdx, name, word, versions = (part.strip() for part in f"{line} ".split(" | "))
        version = _version(versions)
        for (priority, certainty, form), keyword in ((_TAGGED, "spdx"), (_GRANTED, " under "), (_LINKED, " org licen"), (_CALLED, f" {spdx}"), (_NAMED, word)):
            pattern = f"(?<= ){form.format(id=spdx + version, name=name + version)}(?= )"
            made[pattern] = Rule(label, priority, certainty, keyword, re.compile(pattern))
    for line in PASSAGES.splitlines():
        label, keyword, passage = (part.strip() for part in line.split(" | "))
        made[passage] = Rule(label, 3, 0.9, keyword, re.compile(f"(?<= ){passage}(?= )"))
    return tuple(made.values())


#: A text without any of these holds no detection.
_GATES = ("licen", "gpl", "creative commons", "cc0", "permission", "redistribut", "endorse", "advertising", "warranty", "unencumbered",
          " domain", "all rights reserved", *(f" {grant} under " for grant in _GRANTS))


def _label(rule: Rule, match: re.Match) -> str:
    version = next((v for v in match.groups() if v), None)
    return rule.label if version is None else f"{rule.label}-{version.replace(' ', '.') if ' ' in version else version + '.0'}"


def outermost(found: list[Detection]) -> list[Detection]:
    """Drop detections that lie inside another one of their priority or a higher one, and order the rest by start.

    Of equal ones, that with the first label stays.  Each priority takes one
    pass in order of starts, in which only the furthest end so far counts.
    """
    taken: list[Detection] = []
    for priority in sorted({f.rule.priority for f in found}, reverse=True):
        own = taken + [f for f in found if f.rule.priority == priority]
        own.sort(key=lambda f: (f.start, -f.end, -f.rule.priority, f.label))
        taken, furthest = [], -1
        for f in own:
            if f.end > furthest or f.rule.priority > priority:
                taken.append(f)
            furthest = max(furthest, f.end)
    return taken


def detect(text: str) -> list[Detection]:
    """Detections in a plain text with a space at either end, by start; contained ones give way to surer ones."""
    if not any(gate in text for gate in _GATES):
        return []
    return outermost([Detection(m.start(), m.end(), _label(rule, m), rule)
                      for rule in rules() if rule.keyword in text for m in rule.pattern.finditer(text)])


def phrase_places(text: str) -> list[tuple[int, int, str]]:
    """First and last word and label of every phrase, in a plain text with a space at either end."""
    if " license " not in text:
        return []
    spots = sorted((m.start(), phrase) for phrase in PHRASES for m in re.finditer(f"(?= {phrase} )", text))
    places, counted, words = [], 0, 0
    for start, phrase in spots:
        words += text.count(" ", counted, start)
        counted = start
        places.append((words, words + phrase.count(" "), PHRASES[phrase]))
    return places


_FOUND = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in wd.slices(batches, "text"):
        rows = []
        for text in plain(batch["text"]):
            padded = f" {text} "
            places, found = phrase_places(padded), detect(padded)
            base = {label for _, _, label in places}
            starts = [first for first, _, _ in places]
            rows.append((text.count(" ") + 1 if text else 0, len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | {f.label for f in found})),
                         max([f.rule.certainty for f in found] + [0.5] * bool(places), default=0.0)))
        columns = zip(*rows, strict=True)
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                                         [c.split()[0] for c in _FOUND.split(", ")])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license mentions in the whole text of every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and a
    null text counts as empty.  Words are lower-cased runs of letters, digits
    and non-ASCII characters.  Returns one row per row:

    - ``doc_id`` and ``n_words``;
    - ``n_base``: occurrences of the phrases in ``PHRASES``; ``first_word`` and ``last_word``: smallest and
      largest number of the word one begins with, from 0, or null; ``base_labels``: their labels;
    - ``labels``: these and the labels of the rules' detections, distinct, sorted and comma-joined;
    - ``score``: certainty of the surest detection, 0 without any.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan, _FOUND)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License mentions of every document."""
    return scan_licenses(read(spark, tables_dir, "documents"))
