"""License scan: texts are matched against license templates compiled into token automata.

A template is plain wording with two kinds of markup: ``[words]`` may be left out, and ``{n}``
stands for up to n words of any kind, such as a holder's name. All other words are mandatory and
must match exactly, one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerstar.llm.frames import map_texts, read

# Bytes that are not part of a word become spaces; A-Z become a-z. Bytes from 128 up belong to
# characters outside ASCII, which all count as word characters.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128
                   else 32 for b in range(256))
QUOTES = re.compile(b"\xe2\x80[\x98-\x9f]")  # typographic quotation marks, left out of comparisons


@dataclass(frozen=True)
class Template:
    """``certainty`` is the score of a text in which this wording stands; ``name_only`` marks
    short names, whose places are counted; ``opening`` marks the first sentence of a license, which
    gives no label where a whole license starts at the same word."""
    label: str
    wording: str
    certainty: float
    name_only: bool = False
    opening: bool = False


MIT = "permission is hereby granted free of charge to any person obtaining a copy of "
BSD = ("redistribution and use in source and binary forms with or without modification are permitted "
       "provided that the following conditions are met ")
ISC = ("permission to use copy modify [and] [or] distribute this software for any purpose with or "
       "without fee is hereby granted ")
BSD_SOURCE = ("[1] [a] [i] redistributions of source code must retain the above copyright notice this list "
              "of conditions and the following disclaimer ")
BSD_BINARY = ("[2] [b] [ii] redistributions in binary form must reproduce the above copyright notice this "
              "list of conditions and the following disclaimer in the documentation and or other "
              "materials provided with the distribution ")
BSD_ADVERTS = ("[3] [c] [iii] all advertising materials mentioning features or use of this software must "
               "display the following acknowledgement this product includes software developed by {20} ")
BSD_NO_NAMES = ("[3] [4] [c] [d] [iii] [iv] neither the name of {20} nor the names of [its] [other] "
                "contributors may be used to endorse or promote products derived from this software without "
                "specific prior written permission ")
BSD_DISCLAIMER = (
    "this software is provided by {20} as is and any express or implied warranties including but not "
    "limited to the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed in no event shall {20} be liable for any direct indirect incidental special exemplary "
    "or consequential damages including but not limited to procurement of substitute goods or services "
    "loss of use data or profits or business interruption however caused and on any theory of liability "
    "whether in contract strict liability or tort including negligence or otherwise arising in any way "
    "out of the use of this software even if advised of the possibility of such damage")

# The openings of licenses have labels of their own: what follows may be other conditions.
TEMPLATES = (
    Template("mit", "mit license", 0.6, True),
    Template("apache", "apache license", 0.6, True),
    Template("gpl", "general public license", 0.6, True),
    Template("apache", "licensed under the apache license [version {2}]", 0.9),
    Template("mit", "released under the [terms of the] mit license", 0.9),
    Template("gpl", "licensed under the [terms of the] gnu [lesser] general public license", 0.9),
    Template("lgpl", "gnu lesser general public license", 0.7),
    Template("agpl", "gnu affero general public license", 0.7),
    Template("mpl", "mozilla public license", 0.7),
    Template("cc-by", "licensed under [a] [the] [creative commons] [cc] by {1} 0", 0.9),
    Template("cc-by-nc", "licensed under [a] [the] [creative commons] [cc] by nc", 0.9),
    Template("cc-by-sa", "licensed under [a] [the] [creative commons] [cc] by sa", 0.9),
    Template("mit-style", MIT + "[this software and associated documentation files] {12} to deal in the "
             "software without restriction", 0.6, opening=True),
    Template("mit", MIT + "this software and associated documentation files [the software] to deal in the "
             "software without restriction including without limitation the rights to use copy modify "
             "merge publish distribute sublicense and or sell copies of the software and to permit "
             "persons to whom the software is furnished to do so subject to the following conditions "
             "the above copyright notice and this permission notice [including the next paragraph] shall "
             "be included in all copies or substantial portions of the software the software is provided "
             "as is without warranty of any kind express or implied including but not limited to the "
             "warranties of merchantability fitness for a particular purpose and noninfringement in no "
             "event shall {20} be liable for any claim damages or other liability whether in an action "
             "of contract tort or otherwise arising from out of or in connection with the software or "
             "the use or other dealings in the software", 1.0),
    Template("bsd-style", BSD, 0.6, opening=True),
    Template("bsd-2-clause", BSD + BSD_SOURCE + BSD_BINARY + BSD_DISCLAIMER, 1.0),
    Template("bsd-3-clause", BSD + BSD_SOURCE + BSD_BINARY + BSD_NO_NAMES + BSD_DISCLAIMER, 1.0),
    Template("bsd-4-clause", BSD + BSD_SOURCE + BSD_BINARY + BSD_ADVERTS + BSD_NO_NAMES + BSD_DISCLAIMER, 1.0),
    Template("isc-style", ISC, 0.6, opening=True),
    Template("isc", ISC + "provided that the above copyright notice and this permission notice appear in all "
             "copies the software is provided as is and {20} [disclaims] [disclaim] all warranties with "
             "regard to this software including all implied warranties of merchantability and fitness in "
             "no event shall {20} be liable for any special direct indirect or consequential damages or "
             "any damages whatsoever resulting from loss of use data or profits whether in an action of "
             "contract negligence or other tortious action arising out of or in connection with the use "
             "or performance of this software", 1.0),
    Template("all-rights-reserved", "copyright {6} all rights reserved", 0.5),
)


class Automaton:
    """A template as a list of steps. A text step takes one word (``None``: any word); a jump
    step may skip to another one without taking a word, which is what optional wording is."""

    def __init__(self, template: Template):
        self.template = template
        steps: list[tuple[str, object]] = []
        opened: list[int] = []
        for part in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", template.wording):
            if part == "[":
                opened.append(len(steps))
                steps.append(("jump", None))
            elif part == "]":
                steps[opened.pop()] = ("jump", len(steps))
            elif part[0] == "{":
                end = len(steps) + 2 * int(part[1:-1])
                steps += [("jump", end), ("take", None)] * int(part[1:-1])
            else:
                steps.append(("take", part.encode()))
        self.steps, self.end = steps, len(steps)
        self.open = [self._reach(i) for i in range(self.end + 1)]
        firsts = {steps[i][1] for i in self.open[0] if i < self.end}
        if None in firsts or self.end in self.open[0]:
            raise ValueError(f"a template must start with a fixed word: {template.wording!r}")
        self.firsts = firsts

    def _reach(self, start: int) -> frozenset[int]:
        """The text steps (or the end) that can follow without taking a word."""
        found, todo = set(), [start]
        while todo:
            i = todo.pop()
            if i < self.end and self.steps[i][0] == "jump":
                todo += [i + 1, self.steps[i][1]]
            else:
                found.add(i)
        return frozenset(found)

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the wording stands in ``words`` from ``start`` on."""
        now, at = self.open[0], start
        while now and self.end not in now and at < len(words):
            word = words[at]
            now = frozenset().union(*(self.open[i + 1] for i in now
                                      if self.steps[i][1] is None or self.steps[i][1] == word))
            at += 1
        return self.end in now


SCHEMA = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()),
                    ("labels", pa.string()), ("score", pa.float64())])


def scanner(templates: tuple[Template, ...]) -> Callable[[bytes], tuple]:
    starts: dict[bytes, list[Automaton]] = {}
    for automaton in map(Automaton, templates):
        for word in automaton.firsts:
            starts.setdefault(word, []).append(automaton)

    def scan(text: bytes) -> tuple:
        words = text.translate(WORD_BYTES).split()
        places, base, labels, score = [], set(), set(), 0.0
        plain = [QUOTES.sub(b"", word) for word in words] if QUOTES.search(text) else words
        for at in [i for i, word in enumerate(plain) if word in starts]:
            here = []
            for automaton in starts[plain[at]]:
                if automaton.accepts(plain, at):
                    found = automaton.template
                    here.append(found)
                    score = max(score, found.certainty)
                    # Names are counted as the text has its words; quotes are no obstacle to a label.
                    if found.name_only and (plain is words or automaton.accepts(words, at)):
                        places.append(at)
                        base.add(found.label)
            whole = [found for found in here if not found.opening]
            labels |= {found.label for found in whole or here}
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), score)

    return scan


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """License names and wording in every whole text of ``docs`` (doc_id, text).

    One row per input row: the text's words (``n_words``), the places where a license's name
    stands (``n_base``, first and last of them as word numbers from 0, null without any), their
    labels, the labels of all templates found, and the certainty of the strongest one (0 if none).
    A null or empty text has no words and no labels; repeated rows are each scanned.
    """
    return map_texts(docs, lambda: scanner(templates), SCHEMA)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or granted in each document."""
    return scan_licenses(read(spark, folder, "documents"))
