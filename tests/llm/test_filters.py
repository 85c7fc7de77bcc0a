"""Quality rules, language identification, host reputation and language-model scores."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from labrador.llm.host_reputation import host_reputation, judge_urls, public_suffix, registered_domain
from labrador.llm.interpolated_lm import CLASSES, context_shares, mixture_weights, score_texts, tally
from labrador.llm.language_id import LETTERS, TRIGRAMS, identify_languages, in_known_language, learn_languages
from labrador.llm.quality_rules import first_rule, judge_quality, learn_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_statistics_and_base_rules(docs, rows, nothing, repeated):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("bad"))
    found = {r["doc_id"]: r for r in judge_quality(docs, labels).collect()}
    for i, text, *_ in rows:
        w, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        count = Counter(zip(w, w[1:], w[2:]))
        repeats = len({j for k in range(len(w) - 2) if count[tuple(w[k: k + 3])] > 1 for j in (k, k + 1, k + 2)})
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), repeats)
        assert r["base_failed"] == (len(w) < 50 or 2 * repeats > len(w)) and r["kept"] == (not r["base_failed"])
    assert judge_quality(nothing, labels).count() == 0 and judge_quality(repeated, labels).count() == 5


def test_rules_are_learned_from_labels(spark):
    clean = " ".join(f"word{k}" for k in range(60))
    rows = [(i, clean.replace(" ", " # ") if i % 4 == 0 else clean + f" x{i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("bad"))
    found = judge_quality(docs, labels).collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == {i for i, _ in rows if i % 4 == 0}
    assert all(r["rule"] for r in found if not r["kept"])


def test_a_rule_that_fails_does_not_end_the_list(spark):
    """Made-up texts: of those with ``#`` nine in ten are bad, of the fewer ones with ``!`` all."""
    clean = " ".join(f"word{k}" for k in range(60))
    rows = [(i, clean.replace(" ", " # ") if i % 4 == 0 else clean.replace(" ", "! ") if i % 20 == 1 else clean) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bad = (F.col("doc_id") % 4 == 0) & (F.col("doc_id") % 40 != 0) | (F.col("doc_id") % 20 == 1)
    found = judge_quality(docs, docs.select("doc_id", bad.cast("int").alias("bad"))).collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == {i for i, _ in rows if i % 20 == 1}


def test_every_kind_of_bad_document_gets_a_rule(spark):
    """Made-up statistics: texts with an odd number of symbols per word are bad, in ten kinds."""
    statistics = spark.range(2400).select(
        F.col("id").alias("doc_id"), F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"), (F.col("id") % 20 * 100).alias("n_symbols"),
        *(F.lit(0).alias(c) for c in ("n_capitals", "n_shouts", "n_dup_lines", "n_repeat_words")), (F.col("id") % 2).alias("bad"))
    rule = first_rule(learn_rules(statistics))
    assert statistics.where(rule.isNotNull() != (F.col("bad") == 1)).count() == 0


def test_languages(docs, rows, nothing):
    model = learn_languages(docs.where("doc_id % 2 = 0").select("text", "lang"))
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    for i, text, lang, *_ in rows:
        if not any(c.isalpha() for c in text or ""):
            assert (found[i]["lang_pred"], found[i]["score"]) == ("und", 0)
        elif i < 60:  # prose
            assert found[i]["lang_pred"] == lang and 0 <= found[i]["score"] <= 1
    assert in_known_language(docs).columns == docs.columns
    assert learn_languages(nothing.select("text", "lang")) is None and in_known_language(nothing).count() == 0


def test_margins_are_mean_weights_of_a_texts_trigrams(spark):
    """Made-up words; rows without a text or a language teach nothing, and a repeated row counts twice."""
    rows = [("the cat and the hat", "en"), ("the cat and the hat", "en"), ("der Hut und die Katze", "de"), ("el gato y el sombrero", "es"), (None, "en"), (None, "fr"), ("le chat", None), ("", "de")]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en", "es"] and model.weights.shape == (model.code.shape[1], TRIGRAMS)
    for text in ("", "x", "The Hut!", "der Gato y\n\u00fcber 9 \u4e2d"):
        b = [int(LETTERS[c]) for c in b" " + text.encode() + b"  "]
        found = [(x * 7919 ^ y * 613 ^ z * 31) % TRIGRAMS for x, y, z in zip(b, b[1:], b[2:])] if text else []
        assert np.allclose(model.margins([text.encode()])[0], model.weights[:, found].sum(axis=1, dtype=float) / (10 + len(found)), rtol=1e-12, atol=0)


def test_texts_without_any_known_language_stay(docs, rows):
    found = in_known_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["doc_id"] for r in found.collect()} == {i for i, text, *_ in rows if any(c.isalpha() for c in text or "")}


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("https://A.Example.net/en/1?q=/de/", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://x.net/en/", "x.net", "/en/", "net/", "block"), ("http://x.net", "x.net", "", None, "allow"),
    ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"), (None, "", "", None, "allow"), ("/en/", "", "", None, "allow"),
    ("http://spam.org/x", "spam.org", "/x", None, "block"), ("http://spam.org/fr/x#y", "spam.org", "/fr/x", "org/fr/", "allow"),
])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    others = [(i, f"http://{'spam.org' if i % 2 else f'good{i % 9}.com'}/{i}") for i in range(1, 200)]
    pages = spark.createDataFrame([(0, url), *others], "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2 == 1) for i, _ in others], "page_id long, is_bad boolean")
    found = judge_urls(pages, labels, rules).where("page_id = 0").first()
    assert (found["host"], found["path"], found["rule"], found["verdict"]) == (host, path, rule, verdict)


def test_domains_and_suffixes(spark):
    hosts = {"a.b.example.com": ("example.com", "com"), "www.shop.co.uk": ("shop.co.uk", "co.uk"), "shop.co.uk": ("shop.co.uk", "co.uk"),
             "co.uk": ("co.uk", "co.uk"), "co.museum": ("co.museum", "museum"), "disco.uk": ("disco.uk", "uk"), "localhost": ("localhost", "localhost"), "": ("", "")}
    found = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", registered_domain(F.col("host")), public_suffix(F.col("host")))
    assert {h: (d, s) for h, d, s in found.collect()} == hosts


def test_reputation_equals_plain_arithmetic(spark):
    """Made-up outcomes of pages: bad and all labelled ones by host."""
    hosts = {"a.x.com": (9, 10), "b.x.com": (3, 4), "y.com": (0, 12), "z.co.uk": (5, 5), "w.co.uk": (0, 3), "new.x.com": (0, 0)}
    domain = {h: ".".join(h.split(".")[-3 if h.endswith("co.uk") else -2:]) for h in hosts}
    suffix = {d: d.split(".", 1)[1] for d in domain.values()}

    def added_up(parent, counts):
        return {p: tuple(sum(c[k] for h, c in counts.items() if parent[h] == p) for k in (0, 1)) for p in parent.values()}

    def shrunk(counts, prior):
        bad, pages = (sum(c[k] for c in counts.values()) for k in (0, 1))
        p, some = (bad + 0.5) / (pages + 1), [c for c in counts.values() if c[1]]
        spread = sum(n * (b / n - p) ** 2 for b, n in some) / (p * (1 - p))
        room = pages - sum(n * n for _, n in some) / pages - (len(some) - 1)
        like = (spread - (len(some) - 1)) / room if len(some) > 1 and room > 0 else 0.1
        strength = 1 / min(max(like, 0.001), 0.9) - 1
        return {h: (b + strength * (prior(h) if prior else p)) / (n + strength) for h, (b, n) in counts.items()}, strength

    by_domain = added_up(domain, hosts)
    suffixes, _ = shrunk(added_up(suffix, by_domain), None)
    domains, _ = shrunk(by_domain, lambda d: suffixes[suffix[d]])
    shares, strength = shrunk(hosts, lambda h: domains[domain[h]])
    pages = [(h, k < bad) for h, (bad, n) in hosts.items() for k in range(n)] + [("new.x.com", None)]
    found = {r["host"]: r for r in host_reputation(spark.createDataFrame(pages, "host string, is_bad boolean")).collect()}
    for h, (_, n) in hosts.items():
        assert found[h]["share"] == pytest.approx(shares[h])
        assert found[h]["lower"] == pytest.approx(max(0, shares[h] - 1.64 * math.sqrt(shares[h] * (1 - shares[h]) / (n + strength + 1))))


def test_text_scores(docs, rows, nothing, repeated):
    tokens = {i: (t or "").encode().lower().split() + [b"\n"] for i, t, *_ in rows}
    count = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total, distinct = sum(count.values()), len(count)
    found = {r["doc_id"]: r for r in score_texts(docs.withColumn("learn", F.col("doc_id") % 5 != 0)).collect()}
    for i, ws in tokens.items():
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(ws), sum(w in count for w in ws), total)
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in ws))
    pairs = Counter(p for i, ws in tokens.items() if i % 5 for p in zip([b"\n", *ws], ws))
    deleted = np.array([(n - 1, count[context] - 1, count[word] - 1) for (context, word), n in pairs.items() for _ in range(n)])
    weight = mixture_weights(tally(*context_shares(*deleted.T, total - 1, distinct + 1)))
    for i, ws in tokens.items():
        expected = 0.0
        for context, word in zip([b"\n", *ws], ws):
            among_all = (count[word] + 1) / (total + distinct + 1)
            share = weight[min(count[context].bit_length(), CLASSES - 1)]
            expected += math.log10(share * pairs[context, word] / max(count[context], 1) + (1 - share) * among_all)
        assert found[i]["score"] == pytest.approx(expected, rel=1e-5)
    repeats = next(i for i, t, *_ in rows if t and t.startswith("a b c d"))
    assert found[repeats]["score"] > found[repeats]["base_score"]
    assert score_texts(nothing.withColumn("learn", F.lit(True))).count() == 0
    assert score_texts(repeated.withColumn("learn", F.lit(None).cast("boolean"))).count() == 5
