"""License statements in whole texts, found with templates of mandatory and free wording.

A template is license wording in lower-case words. ``[ ... ]`` encloses an optional region,
``{3}`` stands for up to three words of any kind. Each template is compiled into an automaton
over words; a text matches where all mandatory words stand in order with nothing between
them but what the template allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.words import texts_of, words_of

#: Short mentions and the license each names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: License names, notices and short identifiers. Nothing may stand in them that narrows the
#: license: a version or a region is spelled out, never left free.
NOTICES = {
    "licensed under the apache license version 2 [ 0 ] [ the license ]": "apache-2",
    "gnu general public license [ as published by the free software foundation ] [ either ] version 2": "gpl-2",
    "gnu general public license [ as published by the free software foundation ] [ either ] version 3": "gpl-3",
    "gnu general public license v2": "gpl-2",
    "gnu general public license v3": "gpl-3",
    "gpl 2 0": "gpl-2",
    "gpl 3 0": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license [ version ] [ v ] 2": "mpl-2",
    "redistributions of source code must retain the {2} copyright notice": "bsd",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2 0": "apache-2",
    "spdx license identifier bsd 2 clause": "bsd",
    "spdx license identifier bsd 3 clause": "bsd",
    "spdx license identifier mpl 2 0": "mpl-2",
    "spdx license identifier isc": "isc",
}
#: The restrictions of Creative Commons licenses, as their names and as their codes spell them.
CREATIVE_COMMONS = {
    "by": ("", "by"),
    "by-sa": ("sharealike", "by sa"),
    "by-nd": ("noderivatives", "by nd"),
    "by-nc": ("noncommercial", "by nc"),
    "by-nc-sa": ("noncommercial sharealike", "by nc sa"),
    "by-nc-nd": ("noncommercial noderivatives", "by nc nd"),
}


def creative_commons() -> dict[str, str]:
    """Names and codes of all Creative Commons licenses, each with all of its restrictions."""
    names = {}
    for code, (restriction, short) in CREATIVE_COMMONS.items():
        names |= {f"cc {short} {version}": f"cc-{code}" for version in ("4 0", "3 0", "2 0")}
        for spelling in (restriction, restriction.replace("derivatives", "derivs"), restriction.replace("non", "non ")):
            name = ["creative commons attribution", *spelling.split(), "[ 4 0 ] [ 3 0 ] [ 2 0 ] [ international ] [ unported ]"]
            names[" ".join([*name, "[ public ] license"])] = f"cc-{code}"
    return names


NOTICES |= creative_commons()

DISCLAIMER = (
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties "
    "including but not limited to the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed in no event shall the copyright {2} or contributors be liable for any direct indirect incidental special "
    "exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of "
    "use data or profits or business interruption however caused and on any theory of liability whether in contract strict "
    "liability or tort including negligence or otherwise arising in any way out of the use of this software even if "
    "advised of the possibility of such damage"
)
#: Licenses as they stand in a LICENSE file, from the grant on: a text with one more condition is no match.
WHOLE_TEXTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
    "and this permission notice [ including the next paragraph ] shall be included in all copies or substantial portions "
    "of the software the software is provided as is without warranty of any kind express or implied including but not "
    "limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall "
    "the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract "
    "tort or otherwise arising from out of or in connection with the software or the use or other dealings in the software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies the software is provided as "
    "is and the author disclaims all warranties with regard to this software": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met [ 1 ] redistributions of source code must retain the above copyright notice this list of "
    "conditions and the following disclaimer [ 2 ] redistributions in binary form must reproduce the above copyright notice "
    "this list of conditions and the following disclaimer in the documentation and or other materials provided with the "
    "distribution [ [ 3 ] neither the name of {8} nor the names of its contributors may be used to endorse or promote "
    f"products derived from this software without specific prior written permission ] {DISCLAIMER}": "bsd",
}

ANY = None


class Automaton:
    """The words that each state accepts, and the states reached without a word."""

    def __init__(self, template: str):
        self.accepts: list[bytes | None] = []
        self.skips: dict[int, list[int]] = {}
        opened: list[int] = []
        anchor: list[bytes] = []
        plain = True
        for part in template.encode().split():
            if part == b"[":
                opened.append(len(self.accepts))
            elif part == b"]":
                self.skips.setdefault(opened.pop(), []).append(len(self.accepts))
            elif part.startswith(b"{"):
                count, first = int(part[1:-1]), len(self.accepts)
                for state in range(first, first + count):
                    self.skips.setdefault(state, []).append(first + count)
                self.accepts += [ANY] * count
            else:
                self.accepts.append(part)
                if plain and not opened:
                    anchor.append(part)
                    continue
            plain = False
        if not anchor or opened:
            raise ValueError(f"a template starts with a mandatory word and closes its brackets: {template!r}")
        self.anchor = b" " + b" ".join(anchor) + b" "

    def reach(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for state in self.skips.get(waiting.pop(), ()):
                if state not in states:
                    states.add(state)
                    waiting.append(state)
        return states

    def match(self, words: list[bytes], start: int) -> int:
        """How many words the longest match from ``start`` takes; 0 without a match."""
        end, longest, states = len(self.accepts), 0, self.reach({0})
        for at in range(start, len(words)):
            word = words[at]
            states = self.reach({s + 1 for s in states if s < end and self.accepts[s] in (ANY, word)})
            if not states:
                break
            if end in states:
                longest = at + 1 - start
        return longest


def anchors(line: bytes, anchor: bytes) -> Iterator[int]:
    """Word numbers at which ``anchor`` stands in a line of words with single spaces."""
    at, counted, number = line.find(anchor), 0, 0
    while at >= 0:
        number += line.count(b" ", counted, at)
        counted = at
        yield number
        at = line.find(anchor, at + 1)


def find_licenses(docs: DataFrame, templates: dict[str, str], text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licenses``: every place of every template in the whole text.

    ``templates`` maps templates to labels. A place has ``template``, ``label``,
    ``first_word`` (from 0) and ``n_words``; places may overlap. A null text has no words.
    Columns already named so are replaced.
    """

    @F.arrow_udf("n_words long, licenses array<struct<template string, label string, first_word long, n_words long>>")
    def scanned(texts: pa.Array) -> pa.Array:
        automata = [(template, label, Automaton(template)) for template, label in templates.items()]
        rows = []
        for value in texts_of(texts):
            words = words_of(value)
            line = b" " + b" ".join(words) + b" "
            found = [
                {"template": template, "label": label, "first_word": start, "n_words": length}
                for template, label, automaton in automata
                for start in anchors(line, automaton.anchor)
                if (length := automaton.match(words, start))
            ]
            rows.append({"n_words": len(words), "licenses": found})
        place = pa.struct({"template": pa.string(), "label": pa.string(), "first_word": pa.int64(), "n_words": pa.int64()})
        return pa.array(rows, pa.struct({"n_words": pa.int64(), "licenses": pa.list_(place)}))

    found = scanned(docs[text])
    return docs.withColumns({"n_words": found["n_words"], "licenses": found["licenses"]})
