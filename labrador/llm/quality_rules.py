"""Learned decision lists of readable quality rules.

Sequential covering learns one rule after another from labelled documents. A rule is a
conjunction of thresholds on text statistics that mostly low-quality documents meet. It grows
condition by condition on two thirds of the labelled documents, loses the last conditions
that do not pay on the other third, and then takes the documents that it covers out of the
way of the next rule. A rule that does not hold on the other third is set aside, and the next
one is grown from another first condition. The finished list is an ordered column expression.

All labelled documents take part. What leaves the cluster is how many good and bad ones lie
between two thresholds of a statistic: a table of fixed size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrador.llm.scratch import stored
from labrador.llm.text import words

SYMBOLS = "#*$%&|<>"


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated three-word windows per document.

    A null text counts as empty. ``n_repeat_words``: words in a window of three words that is
    found more than once in the text. Equal windows are found by sorting the windows' 64-bit
    hashes, so very long texts take little more than their share of time.
    """
    text = F.coalesce(text_column, F.lit(""))
    parts = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), words(text).alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = parts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(r"[!?]")).cast("long").alias("n_shouts"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") > 2, F.sort_array(F.transform(
            F.slice("words", F.lit(1), F.size("words") - 2),
            lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")),
        ))).otherwise(F.array()).alias("windows"),
    )
    repeated = hashed.withColumn("repeats", F.sort_array(F.transform(
        F.filter("windows", lambda w, k: (k > 0) & (w["h"] == F.get("windows", k - 1)["h"])
                 | F.coalesce(w["h"] == F.get("windows", k + 1)["h"], F.lit(False))),
        lambda w: w["i"]))).drop("windows")
    # A window adds its three words, less those that the window before it has covered.
    covered = F.aggregate("repeats", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
                          lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")))["n"]
    return repeated.withColumn("n_repeat_words", covered).drop("repeats")


def fails_base_rules(least_words: int = 50, most_repeated: int = 50) -> Column:
    """Too short, or more than ``most_repeated`` per cent of the words in repeated windows."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


#: What rules may test, each as a share so that it means the same for any length.
MEASURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "shouts_per_word": "n_shouts / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _met(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that a document meets, else null."""
    return F.coalesce(F.lit(None).cast("string"), *(F.when(_met(r), F.lit(" and ".join(map(str, r)))) for r in rules))


def _tallies(rows: DataFrame, rules: list[Rule], thresholds: dict[str, list[float]]) -> np.ndarray:
    """Bad and good documents that meet a rule and one more condition, for all rules and conditions at once.

    Axes: rule, held out or not, measure, threshold, above or not above it, bad or good.
    ``rows`` have ``places``: for each measure the number of thresholds below its value.
    """
    names, most_places = list(thresholds), max(map(len, thresholds.values()))
    least = np.zeros((len(rules), len(names)), np.int32)
    most = np.full_like(least, most_places)
    for r, rule in enumerate(rules):
        for c in rule:
            m, k = names.index(c.measure), thresholds[c.measure].index(c.threshold)
            if c.above:
                least[r, m] = max(least[r, m], k + 1)
            else:
                most[r, m] = min(most[r, m], k)
    bounds = rows.sparkSession.createDataFrame(pa.table({"rule": pa.array(range(len(rules)), pa.int32())} | {
        f"{side}{m}": values[:, m] for side, values in (("least", least), ("most", most)) for m in range(len(names))}))
    met = reduce(and_, (F.get("places", F.lit(m)).between(F.col(f"least{m}"), F.col(f"most{m}")) for m in range(len(names))))
    found = (rows.join(F.broadcast(bounds), met).select("rule", "held_out", "bad", F.posexplode("places").alias("measure", "place"))
             .groupBy("rule", "held_out", "measure", "place").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
             .toArrow())  # rules x measures x thresholds
    rule, held_out, measure, place, bad, n = (found.column(c).to_numpy().astype(np.int64) for c in found.column_names)
    counts = np.zeros((len(rules), 2, len(names), most_places + 1, 2), np.int64)
    counts[rule, held_out, measure, place] = np.stack([bad, n - bad], axis=-1)
    below = counts.cumsum(axis=3)[:, :, :, :-1]
    out = np.stack([counts.sum(axis=3, keepdims=True) - below, below], axis=4)
    for m, name in enumerate(names):
        out[:, :, m, len(thresholds[name]):] = 0
    return out


def _next_rule(rows: DataFrame, thresholds: dict[str, list[float]], most_conditions: int, precision: float, least_covered: int) -> Rule | None:
    """The rule that grows from the best first condition of all whose rules hold on the held-out documents.

    First conditions are tried in the order of their gain, several at once after the first.
    Those with too few held-out bad documents are left out, as no rule that they start can have more.
    """
    shape = len(thresholds), max(map(len, thresholds.values())), 2

    def condition(at: int) -> Condition:
        m, k, below = np.unravel_index(at, shape)
        name = list(thresholds)[m]
        return Condition(name, not below, thresholds[name][k])

    def tallies(rules: list[Rule]) -> np.ndarray:
        return _tallies(rows, rules, thresholds).reshape(len(rules), 2, -1, 2)

    def gain(counts: np.ndarray) -> np.ndarray:
        bad, good = counts[:, 0], counts[:, 1]
        return bad * ((bad + 1) / (bad + good + 2)) ** 4  # many bad ones, but above all few good ones

    learned, held_out = tallies([()])[0]
    firsts = [c for c in np.argsort(-gain(learned), kind="stable") if learned[c, 0] and held_out[c, 0] >= least_covered]
    size = 1
    while firsts:
        # Every start of a rule, with the bad and good held-out documents that it covers.
        grown = [[((condition(c),), *held_out[c].tolist())] for c in firsts[:size]]
        growing = [starts for starts, c in zip(grown, firsts) if learned[c, 1]]
        for _ in range(most_conditions - 1):
            if not growing:
                break
            still = []
            for starts, (inside, outside) in zip(growing, tallies([starts[-1][0] for starts in growing])):
                best, rule = gain(inside).argmax(), starts[-1][0]
                if inside[best, 0] and condition(best) not in rule:
                    starts.append(((*rule, condition(best)), *outside[best].tolist()))
                    if inside[best, 1] and outside[best, 0] >= least_covered:
                        still.append(starts)
            growing = still
        for starts in grown:
            holding = [(bad - good, -k, rule) for k, (rule, bad, good) in enumerate(starts) if bad >= least_covered and bad >= precision * (bad + good)]
            if holding:
                return max(holding, key=lambda h: h[:2])[2]
        firsts, size = firsts[size:], 8 * size
    return None


def learn_rules(statistics: DataFrame, most_conditions: int = 3, precision: float = 0.95,
                least_covered: int = 5, least_share: float = 0.002, thresholds: int = 32) -> list[Rule]:
    """Rules for low quality, most useful first.

    ``statistics``: those of labelled documents, with ``bad`` (1 or 0). A rule is kept if at
    least ``precision`` of the held-out documents that it covers are bad. One that fails gives way
    to the rule of the next first condition, and the list ends when none is left. A rule must cover
    ``least_covered`` held-out bad documents and ``least_share`` of them all, so the list stays
    readable however many labels there are. Without bad documents there are no rules.
    """
    rows = stored(statistics.withColumn("held_out", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "labelled-statistics")
    steps = [k / (thresholds + 1) for k in range(1, thresholds + 1)]
    # Thresholds lie where bad documents do, so rare kinds of them can be told apart as well.
    edges = rows.groupBy("bad").agg(*(F.percentile_approx(F.expr(e), steps, 10_000).alias(m) for m, e in MEASURES.items())).collect()
    if not any(r["bad"] for r in edges):
        return []
    values = {m: sorted({v for r in edges for v in r[m]}) for m in MEASURES}

    def place(measure: str) -> Column:
        value = F.expr(MEASURES[measure])
        return F.size(F.filter(F.array(*map(F.lit, values[measure])), lambda t: t < value))

    rows = stored(rows.withColumn("places", F.array(*map(place, values))), "placed-statistics")
    least_covered = max(least_covered, math.ceil(least_share * rows.where("held_out and bad = 1").count()))
    rules: list[Rule] = []
    while rule := _next_rule(rows.where(first_rule(rules).isNull()), values, most_conditions, precision, least_covered):
        rules.append(rule)
    return rules


def judge_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics and verdict per row of ``docs``: ``base_failed``, ``kept`` and the learned ``rule`` met.

    ``labels`` has ``doc_id`` and ``bad`` (1 or 0; null: not labelled). Documents that fail
    the base rules are out in any case; the learned list judges the others. Repeated rows get
    a row each. An empty table gives an empty result, and one without labels only base rules.
    """
    statistics = stored(text_statistics(docs, id_column, text_column), "text-statistics").withColumn("base_failed", fails_base_rules())
    known = labels.where("bad is not null").groupBy("doc_id").agg(F.max("bad").cast("long").alias("bad"))
    rules = learn_rules(statistics.where(~F.col("base_failed")).join(known, "doc_id"))
    judged = statistics.withColumn("rule", F.when(~F.col("base_failed"), first_rule(rules)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")
