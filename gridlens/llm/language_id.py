"""Language of a text from unigram piece probabilities, summed over all segmentations.

Every language has a probability for each piece of one fixed vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, so no
single segmentation has to be right. The probabilities are fitted by
expectation-maximisation on the words of a bounded sample of documents whose
language is known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm import lattice
from gridlens.llm.folds import drawn, held_out

UNDETERMINED = "und"
UNKNOWN = 1e-9
MEMO_WORDS = 600_000
STEADY_LETTERS = 50
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case, cut into parts of bounded length."""
    words = _WORD.findall(text.lower())
    wide = lattice.WORD_CHARS
    if max(map(len, words), default=0) > wide:
        words = [w[i : i + wide] for w in words for i in range(0, len(w), wide)]
    return words


def letter_pieces(pieces: list[str]) -> list[str]:
    """The distinct lower-case letter strings of a tokenizer's vocabulary."""
    stripped = (p.lstrip("▁Ġ").removesuffix("</w>").lower() for p in pieces)
    return sorted({p for p in stripped if p.isalpha() and len(p) <= lattice.WORD_CHARS})


def fit_language(words: list[str], counts: np.ndarray, pieces: list[str], rounds: int) -> np.ndarray:
    """Piece probabilities that explain the counted words, by expectation-maximisation."""
    table = lattice.PieceTable(pieces)
    grid, lengths = lattice.letters(words)
    found = lattice.edges(grid, table)
    mass = np.full(len(pieces) + 1, 0.01)
    for ids in found:
        seen = ids >= 0
        np.add.at(mass, ids[seen], np.broadcast_to(counts[:, None], ids.shape)[seen])
    for _ in range(rounds):
        mass[-1] = 0
        chance = (mass / mass.sum())[:, None]
        left = lattice.total_probability(found, lengths, chance, UNKNOWN)[..., 0]
        right = np.zeros_like(left)
        right[np.arange(len(words)), lengths] = 1
        total = left[np.arange(len(words)), lengths]
        mass = np.full(len(pieces) + 1, 0.01)
        for start in range(grid.shape[1] - 1, -1, -1):
            for length, ids in enumerate(found[: grid.shape[1] - start], 1):
                piece = ids[:, start]
                step = chance[piece, 0]
                if length == 1:
                    step = np.maximum(step, UNKNOWN)
                through = step * right[:, start + length]
                right[:, start] += through
                np.add.at(mass, piece, left[:, start] * through / total * counts)
    mass[-1] = 0
    return mass[:-1] / mass.sum()


class LanguageModel:
    """Fitted languages; picklable, and bounded by vocabulary times languages."""

    def __init__(self, languages: list[str], pieces: list[str], chances: np.ndarray):
        self.languages = languages
        self.pieces = pieces
        self.chances = np.vstack([chances, np.zeros((1, len(languages)))])

    def log_chances(
        self, table: lattice.PieceTable, words: Iterable[str]
    ) -> tuple[list[str], np.ndarray]:
        """The words by length, and the log probability of each in each language."""
        words = sorted(words, key=len)
        parts = []
        for i in range(0, len(words), 20_000):
            grid, lengths = lattice.letters(words[i : i + 20_000])
            reach = lattice.total_probability(
                lattice.edges(grid, table), lengths, self.chances, UNKNOWN
            )
            parts.append(np.log(reach[np.arange(len(lengths)), lengths]))
        return words, np.concatenate(parts)


def labelled_sample(docs: DataFrame, docs_per_language: int = 1500) -> DataFrame | None:
    """About ``docs_per_language`` rows of each non-null ``lang`` outside the held-out fold.

    The sample is fixed by a hash of ``doc_id`` and holds whole texts; it
    bounds what one language's fit reads, whatever the size of the table.
    None if no row has a language.
    """
    known = docs.filter(F.col("lang").isNotNull() & ~held_out()).select("doc_id", "text", "lang")
    totals = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return None
    limit = F.create_map(
        *(F.lit(x) for lang, n in totals.items() for x in (lang, docs_per_language / n))
    )
    return known.filter(drawn(limit[F.col("lang")], "doc_id"))


def fit(
    docs: DataFrame, pieces: list[str], docs_per_language: int = 1500, rounds: int = 2
) -> LanguageModel:
    """Fit each language on its labelled sample."""
    pieces = letter_pieces(pieces)
    sample = labelled_sample(docs, docs_per_language)
    if sample is None:
        return LanguageModel([], pieces, np.zeros((len(pieces), 0)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, Counter] = {}
            for text, lang in zip(batch.column(0), batch.column(1)):
                seen.setdefault(lang.as_py(), Counter()).update(words_of(text.as_py() or ""))
            rows = [(lang, w, n) for lang, c in seen.items() for w, n in c.items()]
            columns = zip(*rows) if rows else ([], [], [])
            types = (pa.string(), pa.string(), pa.int64())
            yield pa.record_batch(
                [pa.array(list(c), t) for c, t in zip(columns, types)], ["lang", "word", "n"]
            )

    def fit_one(words: pd.DataFrame) -> pd.DataFrame:
        words = words.sort_values("word")
        chances = fit_language(list(words["word"]), words["n"].to_numpy(float), pieces, rounds)
        return pd.DataFrame({"lang": words["lang"].iloc[0], "chances": [chances.tolist()]})

    counted = sample.select("text", "lang").mapInArrow(
        count, "lang string, word string, n long"
    )
    fitted = (
        counted.groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .applyInPandas(fit_one, "lang string, chances array<double>")
    )
    by_language = {r["lang"]: r["chances"] for r in fitted.collect()}
    languages = sorted(by_language)
    chances = np.array([by_language[x] for x in languages]).reshape(len(languages), len(pieces)).T
    return LanguageModel(languages, pieces, chances)


class _Scorer:
    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = lattice.PieceTable(model.pieces)
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)))

    def learn(self, words: set[str]) -> None:
        if len(self.rows) > MEMO_WORDS:
            self.clear()
        new = words.difference(self.rows)
        if new:
            new, scores = self.model.log_chances(self.table, new)
            self.rows.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, scores])

    def predict(self, texts: list[str]) -> list[tuple[str, float, float, int]]:
        listed = [words_of(t) for t in texts]
        self.learn(set().union(*listed))
        out = []
        for words in listed:
            if not any(c.isalpha() for w in words for c in w) or not self.model.languages:
                out.append((UNDETERMINED, 0.0, 0.0, 0))
                continue
            at = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
            total = self.scores[at].sum(axis=0)
            best = int(total.argmax())
            share = 1 / np.exp(np.maximum(total - total[best], -700)).sum()
            out.append((self.model.languages[best], float(share), float(total[best]), sum(map(len, words))))
        return out


def by_size(texts: list[str], limit: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``limit`` characters."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``lang_pred``, ``score``, ``log_chance`` and ``letters`` of every row, beside those in ``keep``.

    ``score`` is the posterior probability of the predicted language under
    equal priors, and ``log_chance`` the log probability of all ``letters`` in
    it. A text that is null or has no letter is "und" with score 0.
    """
    added = {"lang_pred": pa.string(), "score": pa.float64(), "log_chance": pa.float64(), "letters": pa.int64()}
    names = [f"k{i}" for i in range(len(keep))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(len(keep)))
            found = [x for part in by_size(texts) for x in scorer.predict(part)]
            arrays = batch.columns[: len(keep)]
            arrays += [pa.array([x[i] for x in found], t) for i, t in enumerate(added.values())]
            yield pa.record_batch(arrays, [*names, *added])

    rows = docs.select(*(F.col(c).alias(n) for c, n in zip(keep, names)), F.col("text").alias("text"))
    kinds = [f"{n} {rows.schema[n].dataType.simpleString()}" for n in names]
    found = rows.mapInArrow(run, ", ".join([*kinds, "lang_pred string, score double, log_chance double, letters long"]))
    return found.toDF(*keep, *added)


def least_fits(found: DataFrame) -> dict[str, tuple[float, float]]:
    """By language, the usual log probability per letter and the least that still counts as it.

    ``found`` holds the columns of :func:`identify`, ``doc_id`` and the known ``lang``; every
    row outside the held-out fold whose language was recognised counts. The least lies twice as
    far from the usual as the lowest thousandth of them, and is never nearer than twice the usual.
    """
    right = found.filter((F.col("lang") == F.col("lang_pred")) & (F.col("letters") > 0) & ~held_out())
    each = F.col("log_chance") / F.col("letters")
    usual = right.groupBy("lang").agg(F.percentile_approx(each, 0.5, 1_000_000).alias("usual"))
    usual = {r["lang"]: r["usual"] for r in usual.collect()}
    if not usual:
        return {}
    usual_of = F.create_map(*(F.lit(x) for pair in usual.items() for x in pair))[F.col("lang")]
    steady = steadied(F.col("log_chance"), F.col("letters"), usual_of)
    lowest = right.groupBy("lang").agg(F.percentile_approx(steady, 0.001, 1_000_000).alias("low")).collect()
    return {r["lang"]: (usual[r["lang"]], min(2 * r["low"] - usual[r["lang"]], 2 * usual[r["lang"]])) for r in lowest}


def steadied(log_chance, letters, usual):
    """Log probability per letter, drawn to the usual one where few letters say little."""
    return (log_chance + STEADY_LETTERS * usual) / (letters + STEADY_LETTERS)
