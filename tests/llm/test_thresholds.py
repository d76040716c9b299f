"""Thresholds come from every labelled row, however small the samples that models learn from."""

import random
import zlib

import numpy as np
import pytest

from gridlens.llm import language_id, quality_rules


def test_no_more_good_rows_are_lost_than_allowed(spark):
    """Made-up texts of random words, all labelled good; 40 of them grow the forest."""
    rng = random.Random(5)

    def word() -> str:
        return "".join(rng.choices("abcdefghij#&", [9] * 10 + [1, 1], k=rng.randint(2, 12)))

    docs = spark.createDataFrame([(i, " ".join(word() for _ in range(30))) for i in range(2000)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "1 as quality")
    judged = quality_rules.judge(docs, labels, sample=40, lost=0.002).select("base_failed", "anomaly", "kept").toPandas()
    assert not judged["base_failed"].any()
    assert 0 < (~judged["kept"]).sum() <= 4


def test_least_fits_use_every_labelled_row(spark):
    """Made-up scores: 6,000 rows of one language, some far below the others."""
    rng = random.Random(6)
    rows = [(i, "xx", "xx", -200.0 * (rng.uniform(1, 1.5) + 2 * (i % 700 == 0)), 100) for i in range(6000)]
    rows += [(6000, "xx", "yy", -9e9, 100), (6001, None, "xx", -9e9, 100), (6002, "xx", "und", 0.0, 0)]
    found = spark.createDataFrame(rows, "doc_id long, lang string, lang_pred string, log_chance double, letters long")
    kept = [r[3] for r in rows[:6000] if zlib.crc32(str(r[0]).encode()) % 3 != 1]
    usual = np.median(kept) / 100
    low = np.quantile([language_id.steadied(x, 100, usual) for x in kept], 0.001)
    got = language_id.least_fits(found)
    assert list(got) == ["xx"]
    assert got["xx"] == pytest.approx((usual, min(2 * low - usual, 2 * usual)), rel=1e-2)
    assert language_id.least_fits(found.limit(0)) == {}
