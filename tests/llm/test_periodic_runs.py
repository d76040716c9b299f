"""Repeated stretches of words against a search over every period. All texts are made up."""

import random
import time

import numpy as np
import pyarrow as pa

from gridlens.llm import periodic_runs

SCHEMA = "doc_id long, text string, n_words long, runs string"


def brute(words):
    """Runs by trying every period; the first period that fits an interval is its smallest."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rng):
    """Few distinct words, and often a stretch that repeats."""
    kinds = rng.choice([1, 2, 2, 3, 5, 50])
    words = [rng.randrange(kinds) for _ in range(rng.randint(0, 60))]
    if words and rng.random() < 0.7:
        period = rng.randint(1, len(words))
        words += (words[-period:] * rng.randint(1, 6))[: rng.randint(0, 80)]
        words += [rng.randrange(kinds) for _ in range(rng.randint(0, 9))]
    return words


def test_runs_of_several_texts():
    rng = random.Random(3)
    for _ in range(300):
        texts = [made_up(rng) for _ in range(rng.randint(1, 5))]
        words = np.array([w for t in texts for w in t], np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        got = list(zip(*(x.tolist() for x in periodic_runs.find_runs(words, owner))))
        starts = np.cumsum([0, *map(len, texts)]).tolist()
        assert got == [(s + at, e + at, p) for t, at in zip(texts, starts) for s, e, p in brute(t)]


def test_documents(spark):
    chorus = "one two three four five "
    texts = [None, "", " \n\t", "word", chorus * 4 + "six", "x" + " x" * 11, "x" + " x" * 10, "a\x0bb\x85 " * 7]
    texts += [f"start {chorus * 3}five {chorus * 3}end", " ".join(map(str, range(50_000)))]
    rows = [(i, t, 1, "clash") for i, t in enumerate(texts)] + [(4, texts[4], 1, "again"), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = periodic_runs.periodic_runs(docs).collect()
    assert sorted((r.doc_id for r in got), key=str) == sorted((r[0] for r in rows), key=str)
    for r in got:
        words = (dict((i, t) for i, t, *_ in rows)[r.doc_id] or "").replace("\x0b", " ").split(" ")
        words = [w for part in words for w in part.split("\n") if w.strip("\t")]
        runs = brute(words) if len(words) < 1000 else []
        dropped = {i for s, e, p in runs for i in range(s + p, e)}
        assert r.n_words == len(words)
        assert [tuple(x) for x in r.runs] == [(s, e - s, p) for s, e, p in runs]
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    by_id = {r.doc_id: r for r in got}
    assert by_id[4].collapsed == chorus + "six" and [tuple(x) for x in by_id[4].runs] == [(0, 20, 5)]
    assert by_id[5].collapsed == "x" and by_id[6].runs == []
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_very_long_periodic_texts():
    """Texts of some megabytes, such as a log that repeats one line, take seconds."""
    for line, period in (("word", 1), ("the token is", 3)):
        n = 1_000_000 // period * period
        began = time.time()
        n_words, runs, collapsed = periodic_runs._describe(pa.array([f"{line} " * (n // period)]))
        assert (n_words[0].as_py(), collapsed[0].as_py()) == (n, line)
        assert runs[0].as_py() == [{"start": 0, "length": n, "period": period}]
        assert time.time() - began < 60
