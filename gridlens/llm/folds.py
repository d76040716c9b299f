"""The split of documents into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of ids kept for measuring; a null id is held out too."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(True))


def share(bound: int, total: int, *key: str) -> Column:
    """Keep about ``bound`` of ``total`` rows, always the same ones, chosen by a hash of ``key``."""
    return F.lit(True) if total <= bound else drawn(F.lit(bound / total), *key)


def drawn(fraction: Column, *key: str) -> Column:
    """True for about this fraction of rows, by a number from 0 to 1 made of two hashes of ``key``.

    It has twelve decimal places, so a bounded sample of any table keeps its size.
    """
    coarse, fine = (F.pmod(F.xxhash64(F.lit(part), *key), F.lit(1_000_000)) for part in ("sample", "finer"))
    return coarse / 1e6 + fine / 1e12 < fraction
