"""License phrases and templates, compared with a plain search over words."""

from __future__ import annotations

import re

import pytest

from labrador.llm.license_scan import PHRASES, TemplateAutomaton, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_phrases_equal_a_plain_search(spark, rows, docs, nothing, repeated):
    notes = [(1000, "Under the MIT license; under the mit-license. CC-BY NC, cc by nc by nc"), (1001, "ccc by nc under the mit licenses"),
             (1002, "É Apache License, Version 2.0 " * 3000)]
    more = docs.select("doc_id", "text", "size").unionByName(spark.createDataFrame([(i, t, "x") for i, t in notes], "doc_id long, text string, size string"))
    found = {r["doc_id"]: r for r in scan_licenses(more).collect()}
    for i, text in [*((r[0], r[1]) for r in rows), *notes]:
        words = WORD.findall(_lower(text or ""))
        at = [(k, label) for phrase, label in PHRASES.items() for p in [phrase.split()]
              for k in range(len(words)) if words[k: k + len(p)] == p]
        r = found[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(at))
        assert (r["first_word"], r["last_word"]) == ((min(at)[0], max(at)[0]) if at else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in at}))
        assert {label for _, label in at} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert scan_licenses(nothing).count() == 0 and scan_licenses(repeated).count() == 5


@pytest.mark.parametrize("text,labels", [
    ("free for all use by Jane and John Doe", {"free": 6, "named": 9}), ("free for any use by me", {"named": 6}),
    ("free for all use", {"free": 4}), ("free for use", {"free": 3}), ("free for all our use", {}), ("free for any use by a b c d e", {"named": 9}), ("free for", {}),
])
def test_regions_may_be_left_out_or_replaced_and_all_other_words_count(text, labels):
    automaton = TemplateAutomaton({"free": ["free for [all [your own]] use [by jane]"], "named": ["free for <what 1> use by <who 3> <rest 1>"]})
    assert automaton.match(text.lower().encode().split(), 0, 0) == labels


def test_unclosed_regions_and_missing_openings_are_errors():
    for template in ("free for [all use", "[free] for all", "free"):
        with pytest.raises(ValueError):
            TemplateAutomaton({"x": [template]})


def test_notices_add_labels(spark):
    texts = ["This work is licensed under the GNU General Public License, version 3.0.", "Licensed under CC BY-NC 4.0",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
             "provided that the above copyright notice and this permission notice appear in all copies.",
             "Licensed under whatever license, version 3"]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["base_labels"], r["labels"]) for r in found] == [("", "gpl-3"), ("cc-by-nc", "cc-by-nc"), ("", "isc"), ("", "")]
    assert found[2]["score"] == 1 and found[3]["score"] == 0
