"""Licence notices in documents, found by looking up digests of whole canonical texts.

A notice and its known wording are brought to the same form: one case, no
punctuation, no copyright lines, one spelling. Then equality is enough, and a
small table of digests serves the whole corpus without comparing any texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from hashlib import md5
from importlib.resources import files

from pyspark.sql import DataFrame

from starloom.llm.tables import map_texts, utf8

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_3 = BSD_2.replace("THIS SOFTWARE IS", """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.

THIS SOFTWARE IS""", 1)
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
# Licences kept as files of their own, up to this line and whole.
LONG = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
TITLES = [("MIT", MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]), ("ISC", ISC, ["ISC License", "The ISC License"]),
          ("BSD-2-Clause", BSD_2, ["BSD 2-Clause License", "The BSD 2-Clause License"]),
          ("BSD-3-Clause", BSD_3, ["BSD 3-Clause License", "The BSD 3-Clause License"])]


def gnu_notices(name: str, version: str) -> list[str]:
    """The notice that puts a program under a GNU licence: what it says of the version, and as a whole."""
    out = []
    for which in (f"either version {version} of the License, or (at your option) any later version.",
                  f"version {version} of the License.", f"version {version}."):
        terms = (f"is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as "
                 f"published by the Free Software Foundation; {which}")
        out.append(terms)
        for thing in ("program", "library"):
            start = f"""This {thing} {terms} This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY
                WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
                GNU {name} for more details. You should have received a copy of the GNU {name} along with this {thing}"""
            out += [f"{start}. If not, see <http://www.gnu.org/licenses/>.", f"{start}; if not, see <http://www.gnu.org/licenses/>.",
                    f"{start}; if not, write to the Free Software Foundation, Inc.,"]
    return out


# SPDX identifier and wording, of whole licences and of the notices that name one.
KNOWN = [
    *[(name, text) for name, text, _ in TITLES],
    *[(name, f"{title}\n{text}") for name, text, titles in TITLES for title in titles],
    ("Apache-2.0", APACHE_HEADER), ("MPL-2.0", MPL_HEADER),
    *[("GPL-" + v, text) for v in ("2.0", "3.0") for text in gnu_notices("General Public License", v.removesuffix(".0"))],
    *[("LGPL-" + v, text) for v in ("2.1", "3.0") for text in gnu_notices("Lesser General Public License", v.removesuffix(".0"))],
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License").'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    *[(name, f"SPDX-License-Identifier: {name}") for name in
      ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", *LONG, "CC-BY-NC-4.0", "CC-BY-4.0", "CC-BY-SA-4.0")],
]
# Lines that name the holder of a copyright, unlike those of a licence that speak of copyright.
COPYRIGHT = re.compile(
    r"^[^a-z0-9\n]*(?:copyright\b(?!\W+(?:notice|holder|owner|law|line|disclaimer|permission|licen[sc]e|interest|patent|treaty"
    r"|statement|doctrines|like|also|the|those|on|if|is|are|and|or|in|to|for|of)|\W*$)|\(c\)|©)[^\n]*$", re.IGNORECASE | re.MULTILINE)
ITEM = re.compile(r"^[^\w\n]*[0-9][.)][ \t]", re.MULTILINE)
SIGNS = re.compile(r"[\W_]+")
# Spellings that mean the same, as pattern and common form, after case and punctuation are gone.
SPELLINGS = [(re.compile(pattern), common) for pattern, common in [
    (r"\blicence", "license"), (r"\bsub license", "sublicense"), (r"\bnon infringement\b", "noninfringement"),
    (r"\bwork is licensed\b", "licensed"), (r"\bthis (?=licensed)", ""), (r"\bv(?:ersion)? ?(?=\d)", ""),
    (r"\bcreative commons\b", "cc"), (r"\band or\b", "and"), (r"\bhttps\b", "http"), (r"\ball rights reserved\b", ""),
    # The foundation has moved, and BSD texts name their holder in three places.
    (r"\b(?:59 temple place|51 franklin st)[a-z0-9 ]{0,40}? boston ma [0-9]+ [0-9]+(?: usa)?\b", ""),
    (r"\bneither the name of .{1,150}? nor the names of (?:its|any|other) contributors\b", "neither name"),
    (r"\bsoftware is provided by .{1,150}? as is and any express\b", "software is provided as is and any express"),
    (r"\bin no event shall .{1,150}? be liable for any direct\b", "in no event liable for any direct")]]
# Every built-in wording holds one of these.
SPEAKS = re.compile(r"licen[sc]e|permi(?:ssion|tted)", re.IGNORECASE)
# A wording of so many words is also found inside other text; a shorter one must be a line or paragraph of its own.
RUN_WORDS = 20
ANCHOR = 5


def canonical(text: str) -> str:
    """A text in the form in which licence texts are compared."""
    out = SIGNS.sub(" ", ITEM.sub(" ", COPYRIGHT.sub(" ", text)).lower())
    for pattern, common in SPELLINGS:
        out = pattern.sub(common, out)
    return " ".join(out.split())


def digest(words: str) -> bytes:
    return md5(words.encode(), usedforsecurity=False).digest()


def known_wordings() -> list[tuple[str, str]]:
    """(SPDX identifier, wording) of the common licences and notices."""
    long = [(name, files(__package__).joinpath("licence_texts", f"{name}.txt").read_text("utf-8")) for name in LONG]
    return [*KNOWN, *long, *[(name, text[:text.index(END_OF_TERMS) + len(END_OF_TERMS)]) for name, text in long if END_OF_TERMS in text]]


class Wordings:
    """Digests of known wordings, and how those that may stand inside other text begin."""

    def __init__(self, known: Iterable[tuple[str, str]]):
        self.names, self.runs = defaultdict(set), defaultdict(set)
        self.hint = SPEAKS
        for name, wording in known:
            text = canonical(wording)
            if not text:
                continue
            self.names[digest(text)].add(name)
            words = text.split()
            if len(words) >= RUN_WORDS:
                self.runs[tuple(words[:ANCHOR])].add((len(words), words[-1], digest(text)))
            if not SPEAKS.search(text):
                self.hint = re.compile("")
        self.first = {start[0] for start in self.runs}

    def scan(self, text: str) -> tuple[str | None, list[str]]:
        """The licence that a text is, and all that its lines, paragraphs and longer runs of words are."""
        if not self.hint.search(text):
            return None, []
        whole = canonical(text)
        found = set(self.names.get(digest(whole), ()))
        name = max(found, default=None)
        for part in {*re.split(r"\n[ \t\r]*\n", text), *text.split("\n")}:
            if self.hint.search(part):
                found |= self.names.get(digest(canonical(part)), set())
        words = whole.split()
        for i in [i for i, word in enumerate(words) if word in self.first]:
            for size, last, key in self.runs.get(tuple(words[i:i + ANCHOR]), ()):
                if i + size <= len(words) and words[i + size - 1] == last and digest(" ".join(words[i:i + size])) == key:
                    found |= self.names[key]
        return name, sorted(found)


def licence_scan(docs: DataFrame, known: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Per row of docs: the licence that its whole text is, and all that whole parts of it are.

    Parts are lines, paragraphs (between blank lines) and, for wordings of at
    least RUN_WORDS words, any run of words. known lists (identifier, wording)
    pairs, known_wordings() by default. A null, empty or unknown text has
    license null and no entry in licenses. Repeated rows are scanned on their own.
    """
    wordings = Wordings(known_wordings() if known is None else known)

    def make():
        return lambda texts: list(zip(*[wordings.scan((t or b"").decode()) for t in texts], strict=True))

    return map_texts(docs.select("doc_id", utf8()), make, "license string, licenses array<string>")
