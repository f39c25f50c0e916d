"""Licence scans: texts in canonical form, looked up by digest among known licences.

Letter case, punctuation, line breaks, copyright statements, names of holders and spelling
variants don't matter: a text is reduced to its canonical words and the digest of all of
them is the key. What is looked
up is a whole document, and each of its lines and paragraphs, which finds the notices
that documents carry. Only whole units match, never parts of one.
"""

from __future__ import annotations

import hashlib
import re
from importlib import resources

from pyspark.sql import DataFrame

from hearth.llm.texts import map_texts

#: Spellings that count as equal.
SPELLINGS = {
    b"licence": b"license", b"licenced": b"licensed", b"licences": b"licenses", b"sublicence": b"sublicense",
    b"organisation": b"organization", b"acknowledgement": b"acknowledgment", b"favour": b"favor", b"fulfil": b"fulfill",
    b"merchantibility": b"merchantability", b"analogue": b"analog", b"whilst": b"while",
    b"v2": b"version 2", b"v3": b"version 3", b"https": b"http",
}
CANONICAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
PUNCTUATION = re.compile(rb"\xe2\x80[\x80-\xaf]")
_YEAR = rb"(?:\d{4}|19yy|year\b|[<\[{](?:year|yyyy)[>\]}])"
#: What a copyright statement begins with. "year name of author" is part of a sample dialogue in the GNU licences.
_MARK = (rb"(?:\b(?i:copyright\s*(?:\(c\)|\xc2\xa9)|copyright(?=\s+" + _YEAR + rb"))|(?i:\(c\)(?=\s*" + _YEAR + rb"))|\xc2\xa9"
         rb"|^\W*Copyright(?=[ \t]+(?!Act|Holder|Law|Licen[cs]e|Notice|Owner|Right|Statement|Treaty)[A-Z]))(?!\s+(?:year|19xx)\s+name\s+of)")
#: What follows a copyright statement in the same paragraph.
_NEXT = (rb"\b(?i:permission|redistribution|everyone|licen[cs]ed|released|distributed|published|available\s+under|this|spdx"
         rb"|all\s+rights\s+reserved|copyright(?!\s+(?:owner|holder))|version\s+\d)\b")
#: A word of a holder's name or address, where that goes on in another line.
_NAME = rb"(?!" + _NEXT + rb"|\S*(?i:licen[cs]e))(?:(?:of|and|the|by|for|de|van|von|its|other|others|authors?|owners?|holders?|contributors)\b\S*|[^\sa-z]\S*)"
#: Copyright statements: up to what follows them or the end of the paragraph, if only names come before that, or else to the end of the line.
COPYRIGHT = re.compile(
    _MARK + rb"(?:[^\n]{0,300}?(?:\n[^\w\n<]*" + _NAME + rb"(?:[ \t]+" + _NAME + rb")*[ \t]*){0,4}?"
    rb"(?=[ \t]*(?:\n?[^\w\n]*" + _NEXT + rb"|\n[ \t]*\n|\s*\Z))|[^\n]*)"
    rb"|\b(?i:all\s+rights\s+reserved)\b", re.M)
#: Places of BSD licences, in canonical words, that name the holder.
HOLDERS = re.compile(rb"(?<=neither the name of ).{1,200}?(?= may be used to endorse)|(?<=software is provided by ).{1,200}?(?= as is and any)"
                     rb"|(?<=in no event shall ).{1,200}?(?= be liable)")
#: Ends of paragraphs, also inside comments.
PARAGRAPH = re.compile(rb"\n[ \t\r]*(?:#+|//+|\*+|;+|--)?[ \t\r]*\n")

_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""" + _DISCLAIMER

_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_NOTICE = "the above copyright notice and this permission notice appear in all copies."

#: Names that notices call a licence by, by SPDX name.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    **{f"{short}-{n}": [f"GNU {name}, version {v}", f"GNU {name} v{v}", f"GNU {name} {v}", f"{name}, version {v}", f"{short} v{v}", f"{short}v{v}"]
       for short, name, numbers in (("GPL", "General Public License", ["1.0", "2.0", "3.0"]), ("LGPL", "Lesser General Public License", ["2.1", "3.0"]),
                                    ("AGPL", "Affero General Public License", ["3.0"]), ("GFDL", "Free Documentation License", ["1.2", "1.3"]))
       for n in numbers for v in {n, n.removesuffix(".0")}},
    **{f"CC-{kind}-4.0": [f"CC {kind} 4.0", f"CC-{kind}-4.0", f"Creative Commons {name} 4.0 International License", f"Creative Commons {name} 4.0 International"]
       for kind, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
}
#: Headings that may stand above a licence text which has none of its own.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "The BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "The BSD 3-Clause License", "New BSD License", "The BSD License"],
    "Unlicense": ["The Unlicense"],
}
_APACHE_HEADER = ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at""", "http://www.apache.org/licenses/LICENSE-2.0", """Unless required by applicable law or agreed to
in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the License."""]
_GNU_HEADER = """{it} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free
Software Foundation{stop} either version {v} of the License, or (at your option) any later version."""
#: File headers, as far as their first paragraph or in full.
HEADERS = {
    "Apache-2.0": [" ".join(_APACHE_HEADER[:n]) for n in (1, 2, 3)],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    **{licence: [_GNU_HEADER.format(it=it, mark=";", stop=stop, name=name, v=v) for it in ("This program", "This library", "This file") for stop in ";,"]
       for licence, name, v in (("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
                                ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
                                ("AGPL-3.0", "Affero General Public License", "3"))},
}


def _full_texts() -> dict[str, list[str]]:
    """Full licence texts by SPDX name, with and without the parts that copies may leave out."""
    texts = {"MIT": [_MIT], "ISC": [f"{_ISC}, provided that {_NOTICE}\n{_ISC_DISCLAIMER}"], "0BSD": [f"{_ISC}.\n{_ISC_DISCLAIMER}"]}
    for file in (resources.files("hearth.llm") / "licence_texts").iterdir():
        text, end = file.read_text(encoding="utf-8"), "END OF TERMS AND CONDITIONS"
        found = texts[file.name.removesuffix(".txt")] = [text]
        if end in text:  # what follows is advice on using the licence
            found += [text.partition(end)[0], text.partition(end)[0] + end]
        if file.name.startswith("CC-"):  # about the licence, between rules: before and after it
            found += re.split(r"\n={9,}\n", text)[-2:-1]
        if file.name.startswith("BSD-"):  # conditions may have bullets for numbers
            found += [re.sub(r"(?m)^\d\. ", "", text)]
    return {name: [*found, *[f"{heading}\n\n{text}" for heading in HEADINGS.get(name, []) for text in found]] for name, found in texts.items()}


def _notices(name: str) -> list[str]:
    """The usual one-line notices of a licence."""
    verbs = ("Licensed", "Released", "Distributed", "Available", *[f"This {it} is {verb}" for it in (
        "work", "project", "software", "file", "program", "document") for verb in ("licensed", "released", "distributed")])
    ids = [name, f"{name}-only", f"{name}-or-later"] if "GPL" in name or "GFDL" in name else [name]
    return [*[f"{verb} under {the}{called}" for verb in verbs for the in ("", "the ", "a ", "the terms of the ") for called in NAMES[name]],
            *[f"SPDX-License-Identifier: {i}" for i in ids]]


_TEXTS = _full_texts()
#: Known licences by SPDX name: full texts, where there is one here, and the usual notices.
KNOWN_LICENCES = {name: [*_TEXTS.get(name, []), *HEADERS.get(name, []), *(_notices(name) if name in NAMES else [])] for name in {**NAMES, **_TEXTS}}


def canonical_digest(text: bytes) -> bytes | None:
    """SHA-256 of a text's canonical words; None where no word is left."""
    words = PUNCTUATION.sub(b" ", COPYRIGHT.sub(b" ", text)).translate(CANONICAL).split()
    plain = b" ".join([SPELLINGS.get(w, w) for w in words])
    if b"redistribution and use in source and binary" in plain:
        plain = HOLDERS.sub(b"holder", plain)
    return hashlib.sha256(plain).digest() if words else None


def scan_licences(docs: DataFrame, text_col: str, keep: list[str], known: dict[str, list[str]] = KNOWN_LICENCES) -> DataFrame:
    """The ``keep`` columns with ``text_licence`` and ``notices`` of each document.

    ``text_licence`` is the licence that the document as a whole is a copy of, or null;
    ``notices`` lists, sorted, the licences that a line or paragraph of it states. Null and
    empty texts state none. ``known`` (names to texts) is a catalogue of bounded size that
    every task holds as a hash table of digests.
    """
    digests = {canonical_digest(t.encode()): name for name, texts in known.items() for t in texts}
    shared = docs.sparkSession.sparkContext.broadcast(digests)

    def compute(texts):
        find, whole, notices = shared.value.get, [], []
        for text in texts:
            text = text or b""
            units = {*text.split(b"\n"), *PARAGRAPH.split(text)}
            whole.append(find(canonical_digest(text)))
            notices.append(sorted({name for u in units if (name := find(canonical_digest(u)))}))
        return whole, notices

    return map_texts(docs, text_col, {"text_licence": "string", "notices": "array<string>"}, compute, keep)
