"""Toxicity of a text: a weighted lexicon, matched after undoing common disguises.

Text is folded first: compatibility forms, letters of other scripts that look
Latin, and digits that stand for letters inside a word. A 1 can stand for i or
l, so these two count as one letter, in the lexicon too. An Aho-Corasick
automaton then finds all lexicon terms in one pass; matches inside an
exception phrase do not count. The summed weight, alone and per word, gives
the score. Terms, weights and the final curve are learned from labelled rows.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.folds import held_out, share

#: Insults that count before any label is seen.
SEED_TERMS = """
asshole bastard bitch clown crap creep disgusting dumb dumbass fool idiot idiotic imbecile jerk
loser moron pathetic pig scum shit slut stupid trash worthless
""".split()
#: Harmless phrases that hold a term.
EXCEPTIONS = """
class clown|clown fish|fool proof|guinea pig|pig iron|sore loser|trash bag|trash bin|trash can
""".strip().split("|")
#: Cyrillic and Greek letters, each with the Latin one that looks the same. Capitals have their own.
CAPITAL_LOOKALIKES = str.maketrans(
    dict("АA ВB ЕE КK МM НH ОO РP СC ТT УY ХX ІI ЈJ ЅS ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX".split())
)
LOOKALIKES = str.maketrans(
    dict("аa еe оo рp сc уy хx іi јj ѕs ԁd һh αa οo ρp νv ιi κk τt υu".split())
)
DIGITS = str.maketrans("013457@$!", "oleastasi")
#: A symbol for a letter stands beside letters; an exclamation mark only between them.
_DISGUISED = re.compile(r"(?<=[^\W\d_])(?:[@$]+|[013457]|!(?=[^\W\d_]))|[013457@$]+(?=[^\W\d_])")
_OTHER = re.compile(r"[\W_]+")
STEM_LENGTHS = (4, 5, 6)
SEED_WEIGHT = 3.0


def fold(text: str) -> str:
    """Lower-case words between single spaces, with disguises undone."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).translate(CAPITAL_LOOKALIKES).lower().translate(LOOKALIKES)
    text = _DISGUISED.sub(lambda m: m[0].translate(DIGITS), text.lower())
    return one_stroke(f" {_OTHER.sub(' ', text).strip()} ")


def one_stroke(text: str) -> str:
    """Lower-case text with i written as l."""
    return text.replace("i", "l")


@dataclass
class ToxicityModel:
    """Weights by term; a term is " word " or, for any word with that beginning, " stem"."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=lambda: list(EXCEPTIONS))
    curve: tuple[float, float, float] = (-4.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(one_stroke(term), (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(one_stroke(f" {phrase} "), (len(phrase) + 2, 0.0))
        found.make_automaton()
        return found


def measure(text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """Log of the summed weight, and of the weight per hundred words."""
    text = fold(text)
    best: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    if len(automaton):
        for end, (length, weight) in automaton.iter(text):
            start = end - length + 1
            if weight:
                best[start] = max(weight, best.get(start, 0.0))
            else:
                excused.append((start, end))
    total = last = 0.0
    excused.sort(reverse=True)
    for at in sorted(best):
        while excused and excused[-1][0] <= at:
            last = max(last, excused.pop()[1])
        if at >= last:
            total += best[at]
    return float(np.log1p(total)), float(np.log1p(100 * total / max(1, text.count(" ") - 1)))


def _terms(text: str) -> set[str]:
    words = {w for w in fold(text).split() if len(w) > 2 and not w.isdigit()}
    stems = {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) > n}
    return stems | {f" {w} " for w in words}


def _texts_with(texts: DataFrame, only: frozenset[str] | None, least: float) -> dict[str, int]:
    """In how many texts each term is, for terms in at least ``least`` of them.

    A few thousand terms at most can be in a fixed share of texts, so they fit the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                terms = _terms(text.as_py())
                seen.update(terms if only is None else terms & only)
        columns = [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())]
        yield pa.record_batch(columns, ["term", "n"])

    counted = texts.select("text").mapInArrow(run, "term string, n long").groupBy("term")
    rows = counted.agg(F.sum("n").alias("n")).filter(F.col("n") >= least).collect()
    return {r["term"]: r["n"] for r in rows}


def learn(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = 20_000,
    least_share: float = 0.01,
    least_weight: float = 3.0,
) -> ToxicityModel:
    """Terms, weights and curve from labelled documents outside the held-out fold.

    At most about ``sample`` labelled rows are read, whole, and chosen by a
    hash of the id; equal texts count once. A term must be in ``least_share`` of
    the toxic texts (three at least) and have log-odds of ``least_weight``.
    A document labelled more than once is toxic if any label says so.
    """
    seed = {one_stroke(f" {term} "): SEED_WEIGHT for term in SEED_TERMS}
    known = (
        labels.filter(F.col("toxic").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    chosen = known.filter(share(sample, known.count(), "doc_id"))
    texts = (
        docs.select("doc_id", "text")
        .filter(F.col("text").isNotNull())
        .join(chosen, "doc_id")
        .groupBy(F.xxhash64("text").alias("same"))
        .agg(F.max("toxic").cast("int").alias("toxic"), F.first("text").alias("text"))
        .select("text", "toxic")
    )

    totals = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic:
        return ToxicityModel(seed)
    least = max(3, least_share * n_toxic)
    in_toxic = _texts_with(texts.filter("toxic = 1"), None, least)
    in_clean = _texts_with(texts.filter("toxic = 0"), frozenset(in_toxic), 0)
    weights = {
        term: float(
            np.log((n + 0.5) / (n_toxic + 1))
            - np.log((in_clean.get(term, 0) + 0.5) / (n_clean + 1))
        )
        for term, n in in_toxic.items()
    }
    found = {term: weight for term, weight in weights.items() if weight >= least_weight}
    model = ToxicityModel(seed | found)
    return ToxicityModel(model.weights, model.exceptions, _curve(texts, model))


def _curve(texts: DataFrame, model: ToxicityModel) -> tuple[float, float, float]:
    """Logistic regression of the label on the two measures, by Newton's method."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            both = [measure(t.as_py(), automaton) for t in batch.column(0)]
            columns = [pa.array([round(m[i], 1) for m in both], pa.float64()) for i in (0, 1)]
            yield pa.record_batch([*columns, batch.column(1)], ["total", "dense", "toxic"])

    rows = (
        texts.mapInArrow(run, "total double, dense double, toxic int")
        .groupBy("total", "dense", "toxic")
        .agg(F.count("*").alias("n"))
        .collect()  # rounded measures of a bounded sample
    )
    x = np.array([[1.0, r["total"], r["dense"]] for r in rows])
    y = np.array([r["toxic"] for r in rows], float)
    n = np.array([r["n"] for r in rows], float)
    prior = np.array(ToxicityModel({}).curve)
    keep = np.diag([0.01, 0.05, 0.05]) * max(1.0, n.sum() / 1000)
    curve = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (n * (y - p)) - keep @ (curve - prior)
        curve = curve + np.linalg.solve((x.T * (n * p * (1 - p))) @ x + keep, slope)
    return tuple(float(c) for c in curve)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, score) of every row, from 0 to 1; null and empty texts get the score of no match."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        a, b, c = model.curve
        for batch in batches:
            both = np.array([measure(t.as_py() or "", automaton) for t in batch.column(1)])
            both = both.reshape(-1, 2)
            scores = 1 / (1 + np.exp(-np.clip(a + b * both[:, 0] + c * both[:, 1], -30, 30)))
            yield pa.record_batch([batch.column(0), pa.array(scores)], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)
