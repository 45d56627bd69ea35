"""Recognise license texts and notices by their wording.

Three-word sequences that are unique within a template show where a document may hold
it.  Each such block is compressed with the template as a raw zstandard dictionary: the
more bytes that saves, the better the template explains the block.  In this order, exact
differences in wording confirm a template or rule it out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from difflib import SequenceMatcher
from pathlib import Path

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from scorelake.llm.common import bound_batches, read_table


def _under(name: str) -> list[str]:
    return [*(f"{how} under the {name}." for how in ("Licensed", "Released", "Distributed")), f"under the {name}."]


def _gnu(name: str, version: str) -> list[str]:
    return [*_under(f"GNU {name}, version {version}"),
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
            f"{name} as published by the Free Software Foundation; either version {version} of the License, or (at your "
            "option) any later version.",
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
            f"{name} version {version} as published by the Free Software Foundation."]


def _creative(code: str, name: str) -> list[str]:
    return [f"Licensed under CC {code} 4.0.", f"licensed under a Creative Commons {name} 4.0 International License."]


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
        "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
        "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
        "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
        "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN "
        "ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_ADVERTS = ("All advertising materials mentioning features or use of this software must display the following "
            "acknowledgement: This product includes software developed by the organization. ")
_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
          "products derived from this software without specific prior written permission. ")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted{}. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY "
        "SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
        "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
        "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")

# Public notices and short license texts, by SPDX name.
NOTICES = {
    "MIT": ["The MIT License", "MIT License Copyright (c)", *_under("MIT License"),
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY "
            "KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
            "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
            "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF "
            "OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."],
    "Apache-2.0": [*_under("Apache License, Version 2.0"),
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."],
    "GPL-1.0": _gnu("General Public License", "1"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "BSD-2-Clause": [*_under("BSD 2-Clause License"), _BSD.format("")],
    "BSD-3-Clause": [*_under("BSD 3-Clause License"), _BSD.format(_NAMES)],
    "BSD-4-Clause": [*_under("BSD 4-Clause License"), _BSD.format(_ADVERTS + _NAMES)],
    "ISC": [*_under("ISC License"),
            _ISC.format(", provided that the above copyright notice and this permission notice appear in all copies")],
    "0BSD": [_ISC.format("")],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software. Permission is granted to anyone to use "
             "this software for any purpose, including commercial applications, and to alter it and redistribute it "
             "freely, subject to the following restrictions: The origin of this software must not be misrepresented; you "
             "must not claim that you wrote the original software. If you use this software in a product, an "
             "acknowledgment in the product documentation would be appreciated but is not required. Altered source "
             "versions must be plainly marked as such, and must not be misrepresented as being the original software. "
             "This notice may not be removed or altered from any source distribution."],
    "BSL-1.0": _under("Boost Software License, Version 1.0"),
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-2.0": ["under the terms of the Eclipse Public License v2.0", "under the terms of the Eclipse Public License 2.0"],
    "CC-BY-4.0": _creative("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "all-rights-reserved": ["All rights reserved."],
}


def load_templates() -> dict[str, list[str]]:
    """The notices, identifier lines and whole license texts, by SPDX name."""
    out = {name: [*texts, f"SPDX-License-Identifier: {name}"] for name, texts in NOTICES.items()}
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        # What follows the terms explains how to apply them.
        text = re.split("END OF TERMS AND CONDITIONS", path.read_text("utf-8"))[0]
        # Earlier prints name the Lesser license by its former name.
        former = text.replace("Lesser General", "Library General")
        out.setdefault(path.stem, []).extend([text] if former == text or "LGPL" in path.stem else [text, former])
    return out


MENTION = re.compile(r"licen[sc]e|copyright|all rights reserved|permission (?:is|to)|redistribut|free software", re.IGNORECASE)
# Lines without a mention that may lie between two of one block.
GAP = 2
# Share of the template's words that the passage must have in order, with no more added.
WORDING = 0.9
# Of compression.
LEVEL = 9
# Words left out or added in one place beyond this are a condition, not a variant.
CLAUSE = 8
# A version, a decimal number, a number of clauses or a word.
WORD = re.compile(r"\b(?:version|v)[\s.,*#/]*(\d+(?:\.\d+)*)|\d+(?:\.\d+)+|\d-clause|[^\W_]+", re.IGNORECASE)
# What tells licenses apart; no difference may touch it.
TELLING = re.compile(r"version .*|\d+\.\d+.*|\d-clause|affero|lesser|general|public|apache|mit|bsd|isc|mozilla|eclipse|boost|"
                     r"artistic|creative|commons|attribution|sharealike|noncommercial|noderivatives|by|sa|nc|nd|"
                     r"not|no|without|must|only|except")


def split_words(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Lower-cased words and their places; "v. 2.0" and "Version 2" are one word alike."""
    found = list(WORD.finditer(text))
    return ([f"version {re.sub(r'(\.0)+$', '', m[1])}" if m[1] else m[0].lower() for m in found], [m.span() for m in found])


def unknown_blocks(text: str, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """[start, end) of runs of lines that mention a license outside the ``known`` spans.
    A copyright line beside a known license belongs to it."""
    blocks: list[list[int]] = []
    for m in MENTION.finditer(text):
        if any(a < m.end() and m.start() < b for a, b in known):
            continue
        before = max((b for _, b in known if b <= m.start()), default=0)
        after = min((a for a, _ in known if a >= m.end()), default=len(text))
        beside = (before and text.count("\n", before, m.start()) <= GAP + 1
                  or after < len(text) and text.count("\n", m.end(), after) <= GAP + 1)
        if beside and m[0].lower() == "copyright":
            continue
        start = max(before, text.rfind("\n", 0, m.start()) + 1)
        end = text.find("\n", m.end())
        end = min(after, len(text) if end < 0 else end)
        if blocks and blocks[-1][1] >= before and text.count("\n", blocks[-1][1], start) <= GAP + 1:
            blocks[-1][1] = max(end, blocks[-1][1])
        else:
            blocks.append([start, end])
    return [(a, b) for a, b in blocks]


class Templates:
    """Templates of three words or more, found by their unique three-word sequences."""

    def __init__(self, templates: dict[str, list[str]]):
        self.plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        self.primed: dict[int, zstandard.ZstdCompressor] = {}
        self.known = [(name, text, split_words(text)[0]) for name, texts in templates.items() for text in texts]
        self.places: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
        self.unique = []
        for k, (_, _, words) in enumerate(self.known):
            triples = list(zip(words, words[1:], words[2:]))
            count = Counter(triples)
            self.unique.append(sum(n == 1 for n in count.values()))
            for at, triple in enumerate(triples):
                if count[triple] == 1:
                    self.places[triple].append((k, at))
        self.seen: dict[tuple, tuple | None] = {}

    def remembered(self, how, k: int, what):
        """``how(k, what)``, kept for blocks that come again and again."""
        key = how.__name__, k, what
        if key not in self.seen:
            if len(self.seen) >= 20_000:
                self.seen.clear()
            self.seen[key] = how(k, what)
        return self.seen[key]

    def saved(self, k: int, block: str) -> tuple[int, float]:
        """Bytes that knowing template ``k`` saves of the compressed block, and their share."""
        if k not in self.primed:
            known = zstandard.ZstdCompressionDict(self.known[k][1].encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.primed[k] = zstandard.ZstdCompressor(write_content_size=False, dict_data=known)
        data = block.encode("utf-8", "surrogatepass")
        alone = len(self.plain.compress(data))
        less = alone - len(self.primed[k].compress(data))
        return less, less / alone

    def compare(self, k: int, words: tuple[str, ...]) -> tuple[int, int, int, str] | None:
        """(first word, end, words that differ, differences) of template ``k`` within
        ``words``, None if the wording isn't there."""
        wanted = self.known[k][2]
        steps = SequenceMatcher(None, wanted, words, autojunk=False).get_opcodes()
        same = [s for s in steps if s[0] == "equal"]
        if not same:
            return None
        start, end = same[0][3], same[-1][4]
        lost, told = 0, []
        for what, a, b, c, d in steps:
            c, d = max(c, start), min(d, end)
            if what == "equal" or a == b and c >= d:
                continue
            gone, new = wanted[a:b], words[c:d]
            lost += max(len(gone), len(new))
            if abs(len(gone) - len(new)) > CLAUSE or any(
                    map(TELLING.fullmatch, (Counter(gone) - Counter(new)) + (Counter(new) - Counter(gone)))):
                return None
            told.append(f"{' '.join(gone)} > {' '.join(new)}")
        return (start, end, lost, "; ".join(told)) if lost <= (1 - WORDING) * len(wanted) else None

    def recognise(self, text: str) -> list[tuple[int, int, str, float, str]]:
        """(start, end, license, share of bytes saved, differences in wording) of every
        license in a text, in order and without overlaps."""
        words, spans = split_words(text)
        votes = defaultdict(list)
        for at, triple in enumerate(zip(words, words[1:], words[2:])):
            for k, place in self.places.get(triple, ()):
                votes[k].append(at - place)
        blocks = []
        for k, starts in votes.items():
            if 2 * len(starts) < self.unique[k]:
                continue
            starts.sort()
            size = len(self.known[k][2])
            slack = int((1 - WORDING) * size)
            cuts = [0, *(j for j in range(1, len(starts)) if starts[j] - starts[j - 1] > slack), len(starts)]
            for a, b in zip(cuts, cuts[1:]):
                if 2 * (b - a) >= self.unique[k]:
                    at = starts[(a + b) // 2]
                    low, high = max(0, at - slack), min(len(words), at + size + slack)
                    less, share = self.remembered(self.saved, k, text[spans[low][0]:spans[high - 1][1]])
                    blocks.append((less, share, k, low, high))
        chosen: list[tuple[int, int, str, float, str]] = []
        # The template that saves most bytes first; its wording must confirm it.
        for _, share, k, low, high in sorted(blocks, reverse=True):
            if match := self.remembered(self.compare, k, tuple(words[low:high])):
                start, end = spans[low + match[0]][0], spans[low + match[1] - 1][1]
                if all(end <= a or b <= start for a, b, *_ in chosen):
                    chosen.append((start, end, self.known[k][0], share, match[3]))
        return sorted(chosen)


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Licenses of documents (doc_id, text), by default those of ``load_templates``.

    Returns (doc_id, start, end, license, saved, differences), offsets in code
    points, a row per license text or notice, however close they stand.  Lines that
    mention a license but have no template's wording give rows whose license is NULL;
    so do texts whose name, version or conditions differ from every template.  NULL
    and empty texts have no rows.
    """
    templates = load_templates() if templates is None else templates
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.string()]

    def scan(batches):
        known = Templates(templates)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                found = known.recognise(text)
                found += [(*block, None, None, None) for block in unknown_blocks(text, [f[:2] for f in found])]
                rows += [(doc, *f) for f in sorted(found, key=lambda f: f[:2])]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 6, kinds)],
                                             ["doc_id", "start", "end", "license", "saved", "differences"])

    return bound_batches(docs).select("doc_id", "text").mapInArrow(
        scan, "doc_id long, start long, end long, license string, saved double, differences string")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses of every document."""
    return find_licenses(read_table(spark, folder, "documents"))
