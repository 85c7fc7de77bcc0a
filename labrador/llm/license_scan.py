"""Finds license notices and license texts by templates.

A template is plain wording with marked regions: ``[...]`` may be left out (regions may lie inside
one another) and ``<name 8>`` stands for up to eight words of any kind, such as a holder's name.
All other words must follow one another exactly. Templates are compiled into one automaton that
reads words; its states are worked out when a text first leads there.

A scan looks for the first two words of each template and runs the automaton only from there.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What separates words: all of ASCII but digits and letters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_WORDS = bytes(32 if b in SEPARATORS else b for b in range(256)).lower()

#: Phrases that name a license.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_WARRANTY = """the software is provided as is [and the author disclaims all warranties with regard to this software]
 [without warranty of any kind express or implied]"""
_BSD = """redistribution and use in source and binary forms with or without modification are permitted [provided that
 the following conditions are met] [1] redistributions of source code must retain the above copyright notice this list of conditions
 and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions
 and the following disclaimer in the documentation and or other materials provided with the distribution"""
#: Wording of common licenses and notices, by label.
TEMPLATES = {
    "mit": [
        "released under [the terms of] the mit license",
        """permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
         [the software] to deal in the software without restriction including without limitation the rights to use copy modify merge publish
         distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject
         to the following conditions the above copyright notice and this permission notice [including the next paragraph] shall be included
         in all copies or substantial portions of the software [""" + _WARRANTY + "]"],
    "isc": [
        """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
         the above copyright notice and this permission notice appear in all copies [""" + _WARRANTY + "]"],
    "bsd-2": [_BSD],
    "bsd-3": [_BSD + """ [3] neither the name of <holder 12> nor the names of its contributors may be used to endorse or promote products
         derived from this software without specific prior written permission"""],
    "apache-2": ["licensed under the apache license version 2 [0] [the license you may not use this file except in compliance with the license]"],
    "gpl-2": ["licensed under the [gnu] general public license [gpl] [version] 2", "licensed under the gnu gpl [version] 2"],
    "gpl-3": [
        "licensed under the [gnu] general public license [gpl] [version] 3", "licensed under the gnu gpl [version] 3",
        """free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free
         software foundation either version 3 of the license or [at your option] any later version"""],
    "lgpl": ["licensed under the [gnu] lesser general public license [version] [2 1] [3]"],
    "mpl-2": ["subject to the terms of the mozilla public license v 2 0 [if a copy of the mpl was not distributed with this file you can obtain one at]"],
    "cc-by": ["licensed under cc by 4 0", "licensed under [a] [the] creative commons attribution [3 0] [4 0] [international] license"],
    "cc-by-nc": ["licensed under cc by nc [4 0]", "licensed under [a] [the] creative commons attribution noncommercial [3 0] [4 0] [international] license"],
    "cc-by-sa": ["licensed under cc by sa [4 0]", "licensed under [a] [the] creative commons attribution sharealike [3 0] [4 0] [international] license"],
    "cc0": ["to the extent possible under law <author 12> has waived all copyright and related or neighboring rights to"],
}


class TemplateAutomaton:
    """One automaton for many templates; its states are sets of places in them."""

    def __init__(self, templates: Mapping[str, Iterable[str]]):
        self.words: list[dict[bytes, int]] = []  # place: the word that leads on, and where to
        self.any: dict[int, int] = {}            # place: where any word leads
        self.skips: dict[int, list[int]] = {}    # place: where no word is needed to get
        self.labels: dict[int, str] = {}
        self.starts: dict[bytes, set[int]] = {}  # first two words: first places of templates
        for label, texts in templates.items():
            for text in texts:
                self._add(label, text.lower())
        self.known = {word for place in self.words for word in place}
        self.openings = list(self.starts)
        self._closed = [self._reach(self.starts[o]) for o in self.openings]
        self._next: dict[tuple[frozenset, bytes], frozenset] = {}

    def _place(self) -> int:
        self.words.append({})
        return len(self.words) - 1

    def _add(self, label: str, text: str) -> None:
        parts = re.findall(r"\[|\]|<\w+ \d+>|[^\s\[\]<>]+", text)
        if len(parts) < 2 or any(p[0] in "[]<" for p in parts[:2]):
            raise ValueError(f"a template starts with two fixed words: {text!r}")
        first = at = self._place()
        regions: list[int] = []
        for part in parts:
            if part == "[":
                regions.append(at)
                continue
            if part == "]":
                self.skips.setdefault(regions.pop(), []).append(at)
                continue
            if part[0] == "<":
                ways = [at]
                for _ in range(int(part[1:-1].split()[1])):
                    self.any[ways[-1]] = place = self._place()
                    ways.append(place)
                at = self._place()
                for way in ways:
                    self.skips.setdefault(way, []).append(at)
                continue
            before, at = at, self._place()
            self.words[before][part.encode()] = at
        if regions:
            raise ValueError(f"a region of the template is not closed: {text!r}")
        self.labels[at] = label
        self.starts.setdefault(f" {parts[0]} {parts[1]} ".encode(), set()).add(first)

    def _reach(self, places: Iterable[int]) -> frozenset:
        found, todo = set(places), list(places)
        while todo:
            for place in self.skips.get(todo.pop(), ()):
                if place not in found:
                    found.add(place)
                    todo.append(place)
        return frozenset(found)

    def _step(self, state: frozenset, word: bytes) -> frozenset:
        places = {self.words[p][word] for p in state if word in self.words[p]}
        return self._reach(places | {self.any[p] for p in state if p in self.any})

    def match(self, words: list[bytes], at: int, opening: int) -> dict[str, int]:
        """Labels of the templates that fit from word ``at`` on, each with the end of its longest fit."""
        state, found = self._closed[opening], {}
        for end in range(at, len(words)):
            word = words[end] if words[end] in self.known else b""
            key = (state, word)
            if key not in self._next:
                self._next[key] = self._step(*key)
            state = self._next[key]
            if not state:
                break
            for place in state & self.labels.keys():
                found[self.labels[place]] = end + 1
        return found


def places(text: bytes, patterns: list[bytes]) -> list[tuple[int, int]]:
    """Word number and pattern number wherever one of ``patterns`` stands in ``text``, in order.

    Words in both are surrounded by single spaces.
    """
    found = []
    for k, pattern in enumerate(patterns):
        at = text.find(pattern)
        while at >= 0:
            found.append((at, k))
            at = text.find(pattern, at + 1)
    found.sort()
    word = last = 0
    for i, (at, k) in enumerate(found):
        word += text.count(b" ", last, at)
        last = at
        found[i] = (word, k)
    return found


@lru_cache(maxsize=4)
def _automaton(templates: tuple[tuple[str, tuple[str, ...]], ...]) -> TemplateAutomaton:
    return TemplateAutomaton(dict(templates))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, Iterable[str]] = TEMPLATES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which licenses each text names or holds.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of ``phrases``), ``first_word`` and
    ``last_word`` (their first and last start, from 0; else null), ``base_labels`` (of the phrases),
    ``labels`` (of phrases and ``templates``; both sorted and joined by commas, empty if there are
    none) and ``score``, the share of words that lie in a phrase or a fitting template. Words are runs
    of letters and digits in lower case. A null text has no words. Repeated rows come back each.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    patterns = [f" {p} ".encode() for p in phrases]
    sizes, names = [p.count(b" ") - 1 for p in patterns], list(phrases.values())
    wording = tuple((label, tuple(texts)) for label, texts in templates.items())

    def scan(text: str | None) -> tuple:
        automaton = _automaton(wording)
        words = (text or "").encode().translate(_TO_WORDS).split()
        joined = b" " + b" ".join(words) + b" "
        base = places(joined, patterns)
        spans = [(at, at + sizes[k]) for at, k in base]
        labels = base_labels = {names[k] for _, k in base}
        for at, opening in places(joined, automaton.openings):
            fits = automaton.match(words, at, opening)
            labels = labels | fits.keys()
            spans += [(at, end) for end in fits.values()]
        covered = last = 0
        for start, end in sorted(spans):
            covered += max(0, end - max(start, last))
            last = max(last, end)
        return (len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None,
                ",".join(sorted(base_labels)), ",".join(sorted(labels)), covered / max(len(words), 1))

    fields = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
              "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}

    def scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*(scan(t.as_py()) for t in batch.column("text")))) or [()] * len(fields)
            columns = [pa.array(values, kind) for values, kind in zip(found, fields.values())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *fields])

    return rows.mapInArrow(scan_all, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, "
                                     "first_word long, last_word long, base_labels string, labels string, score double")
