"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit tells the languages
whose bit is 1 from those whose bit is 0, by the trigrams of a text's letters. A text gets the
language whose codeword is nearest to the classifiers' margins, each weighted by how well its
classifier separates the languages. As any two codewords differ in many bits, a few wrong
classifiers do no harm. Where two languages are about equally near, the text is ambiguous.

The classifiers learn from a sample of labelled documents per language, drawn by a hash of
the text. Prediction reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrador.llm.copies import unused

TRIGRAMS = 1 << 14
CHUNK = 1 << 18
UNDETERMINED = "und"
LETTER = r"\p{L}"
#: Bytes as the classifiers see them: ASCII letters in lower case, other ASCII as a space.
LETTERS = np.array([c if c >= 128 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256)], dtype=np.uint16)


def trigrams(data: np.ndarray) -> np.ndarray:
    """Hashed trigram at each byte but the last two.

    Products may overflow their 16 bits: ``TRIGRAMS`` divides 2 ** 16, so the remainder stays the same.
    """
    b = LETTERS[data]
    return ((b[:-2] * 7919 ^ b[1:-1] * 613 ^ b[2:] * 31) % TRIGRAMS).astype(np.intp)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 per language; of random codes, the one whose nearest rows differ most."""
    bits = 15 if languages <= 16 else 31
    rng, best, best_gap = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, bits))
        code[:, np.abs(code.sum(axis=0)) == languages] *= np.where(np.arange(languages) % 2, 1, -1)[:, None] if languages > 1 else 1
        same = code @ code.T - 2 * bits * np.eye(languages, dtype=int)
        gap = (bits - same.max()) // 2
        if gap > best_gap:
            best, best_gap = code, gap
    return best


@dataclass
class LanguageModel:
    """``weights``: log-odds per bit and trigram; ``trust``: weight of each bit; ``scale``: its usual margin."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    scale: np.ndarray

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Mean log-odds per bit of each text, read in chunks of bounded size.

        Weights are looked up bit by bit, as those of one bit fit into a processor's cache. Of few languages, several
        bits tell the same ones apart; their weights are equal and summed once.
        """
        _, first, equal = np.unique(self.code, axis=1, return_index=True, return_inverse=True)
        bits = self.weights[first].astype(np.float64)
        out, n = np.zeros((len(texts), self.code.shape[1])), np.full(len(texts), 10.0)  # few trigrams say little
        chunk: list[tuple[int, bytes]] = []
        held = 0

        def add() -> None:
            data = np.frombuffer(b" ".join([b"", *(t for _, t in chunk), b"  "]), np.uint8)
            sizes = np.array([len(t) + 1 for _, t in chunk])
            owner = np.array([i for i, _ in chunk])
            found, starts = trigrams(data)[: sizes.sum()], np.cumsum(sizes) - sizes
            values = np.array([np.add.reduceat(weights.take(found, mode="clip"), starts) for weights in bits])  # all in range: "clip" only spares a copy
            np.add.at(out, owner, values[equal].T)
            np.add.at(n, owner, sizes)

        for i, text in enumerate(texts):
            for at in range(0, len(text), CHUNK):
                chunk.append((i, text[at: at + CHUNK]))
                held += len(chunk[-1][1])
                if held >= CHUNK:
                    add()
                    chunk, held = [], 0
        if chunk:
            add()
        return out / n[:, None]

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the nearest language, its share of the nearness, and its lead over the next."""
        strength = 3 * np.clip(self.margins(texts) / self.scale, -3, 3)
        loss = np.log1p(np.exp(-strength[:, None, :] * self.code)) @ self.trust
        near = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share = near / near.sum(axis=1, keepdims=True)
        ranked = np.sort(share, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)
        return share.argmax(axis=1), ranked[:, -1], lead


def learn_languages(labelled: DataFrame, most_documents: int = 5000) -> LanguageModel | None:
    """A model from ``text`` and ``lang``; null without any labelled text.

    ``most_documents``: about how many documents of each language to learn from.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().orderBy("lang").collect()}
    languages = list(sizes)
    if not languages:
        return None
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    size = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[F.col("lang")]
    sample = known.where(draw * size < most_documents).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                data = np.frombuffer(b" " + text.as_py().encode() + b" ", np.uint8)
                if len(data) > 2:
                    totals.setdefault(lang, np.zeros(TRIGRAMS, np.int64))
                    for at in range(0, len(data) - 2, CHUNK):
                        totals[lang] += np.bincount(trigrams(data[at: at + CHUNK + 2]), minlength=TRIGRAMS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen)), "trigram": pa.array(seen, pa.int64()), "n": pa.array(total[seen])})

    counts = np.ones((len(languages), TRIGRAMS))
    rows = sample.mapInArrow(count, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
    for r in rows.toLocalIterator():  # languages x hashed trigrams
        counts[languages.index(r["lang"]), r["trigram"]] += r["n"]
    share = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = ((code == s).T @ share / np.maximum((code == s).sum(axis=0), 1)[:, None] for s in (1, -1))
    weights = np.log(np.maximum(ones, 1e-9) / np.maximum(zeros, 1e-9))
    expected = share @ weights.T * code  # margin of each language's typical text, positive where the bit comes out right
    trust = np.maximum(expected.min(axis=0), 0.01)
    return LanguageModel(languages, code, weights.astype(np.float32), trust / trust.mean(), np.maximum(np.abs(expected).mean(axis=0), 1e-6))


def language_of(model: LanguageModel | None, text: Column, least_lead: float = 0.1) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A null text, or one without a letter, is undetermined (``und``) with score 0, as is every
    text without a model. ``ambiguous``: the two nearest languages' scores are less than
    ``least_lead`` apart.
    """
    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    if model is None:
        return undetermined

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        best, score, lead = model.predict([(t or "").encode() for t in texts])
        return pd.DataFrame({"lang_pred": np.array(model.languages, dtype=object)[best], "score": score, "ambiguous": lead < least_lead})

    return F.when(text.rlike(LETTER), predict(text)).otherwise(undetermined)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``, which replace columns of these names."""
    found = docs.withColumn("_language", language_of(model, F.col(text_column)))
    return found.withColumns({n: F.col(f"_language.{n}") for n in ("lang_pred", "score", "ambiguous")}).drop("_language")


def in_known_language(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``docs`` less those of no or ambiguous language, judged by a model learned from ``docs``.

    If no text has a language to learn from, only texts without a letter go.
    """
    model = learn_languages(docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")))
    if model is None:
        return docs.where(F.col(text_column).rlike(LETTER))
    name = unused(docs, "_language")
    found = docs.withColumn(name, language_of(model, F.col(text_column)))
    return found.where((F.col(f"{name}.lang_pred") != UNDETERMINED) & ~F.col(f"{name}.ambiguous")).drop(name)
