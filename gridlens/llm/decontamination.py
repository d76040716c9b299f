"""Benchmark passages in training documents, found by winnowed fingerprints.

Every text becomes hashes of overlapping word runs; of each stretch of
consecutive runs only the smallest hash is kept. Two texts that share a
window of ``WINDOW_WORDS`` words keep the same hash inside it, so joining the
fingerprints of documents and benchmark items finds every shared window.
The hits are then extended: all windows of such a document are looked up
among those of the items. Everything is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.session import materialize

WINDOW_WORDS = 13
RUN_WORDS = 7
HIT_SHARE = 20
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, _BREAKS), "")


def _every(items: Column, length: int, of: Callable[..., Column]) -> Column:
    """``of`` applied to each ``length`` consecutive items, in order; empty if there are fewer.

    Items are fetched one by one: cutting slices would copy the whole array for each of them.
    """
    first = F.sequence(F.lit(0), F.greatest(F.size(items) - length, F.lit(0)))
    values = F.transform(first, lambda i: of(*(F.get(items, i + k) for k in range(length))))
    return F.when(F.size(items) >= length, values).otherwise(F.array().cast("array<bigint>"))


def runs(words: Column, length: int) -> Column:
    """Hash of every run of ``length`` words."""
    return _every(words, length, F.xxhash64)


def fingerprints(hashes: Column) -> Column:
    """The smallest hash of each window of runs, once each."""
    return F.array_distinct(_every(hashes, WINDOW_WORDS - RUN_WORDS + 1, F.least))


def _whole_windows(words: Column, span: Column, spans: list[int]) -> Column:
    """Hash of every run of ``span`` words, for a span among ``spans``."""
    chosen = F.when(span == spans[0], runs(words, spans[0]))
    for length in spans[1:]:
        chosen = chosen.when(span == length, runs(words, length))
    return chosen


def row_key() -> Column:
    """Identifies a row by id and text, since an id may come with several texts."""
    return F.xxhash64("doc_id", "text")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Shared words and items of every document.

    An item's windows are its runs of 13 words, or the whole item if it has
    fewer. A document word inside an occurrence of any window is hit; with 5%
    of its words hit, a document is contaminated. Null texts have no words,
    items without an id mark words but are not listed, and repeated rows give
    repeated results. ``key`` is the row's ``row_key``.
    """
    texts = docs.select("doc_id", "text", row_key().alias("key"))
    items = (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("item"))
        .filter(F.size("item") > 0)
        .distinct()
        .withColumn("span", F.least(F.size("item"), F.lit(WINDOW_WORDS)))
    )
    # At most 13 lengths. Items below one window have no guaranteed fingerprint; their whole
    # text is looked up.
    present = {r["span"] for r in items.select("span").distinct().collect()} | {WINDOW_WORDS}
    spans = sorted(present)
    # Written in steps: an expression used inside another one's loop would be computed for each element.
    items = materialize(
        items.select(
            "item_id",
            "span",
            F.array_distinct(_whole_windows(F.col("item"), F.col("span"), spans)).alias("windows"),
            runs(F.col("item"), RUN_WORDS).alias("runs"),
        )
    )

    tokens = texts.select("doc_id", "key", words(F.col("text")).alias("words"))
    tokens = tokens.select("*", runs(F.col("words"), RUN_WORDS).alias("runs"))
    # Written once, since both the join and the result need what the words of all texts give.
    prints_of = {span: f"prints_{span}" for span in spans}
    counted = materialize(
        tokens.select(
            "doc_id",
            "key",
            F.size("words").cast("long").alias("n_words"),
            fingerprints(F.col("runs")).alias(prints_of[WINDOW_WORDS]),
            *(F.array_distinct(runs(F.col("words"), n)).alias(prints_of[n]) for n in spans[:-1]),
        )
    )
    in_docs = reduce(
        DataFrame.unionByName,
        (
            counted.select("key", F.explode(name).alias("print"), F.lit(span).alias("span"))
            for span, name in prints_of.items()
        ),
    )
    prints = F.when(
        F.col("span") == WINDOW_WORDS, fingerprints(F.col("runs"))
    ).otherwise(F.col("windows"))
    in_items = items.select("span", F.explode(prints).alias("print"))
    # Texts that share a fingerprint are looked up once, window by window, whatever the number of items.
    likely = in_docs.join(in_items.select("span", "print"), ["span", "print"], "left_semi").select("key", "span").distinct()
    item_windows = items.select("item_id", "span", F.explode("windows").alias("window"))
    in_texts = (
        likely.join(texts.select("key", "text").dropDuplicates(["key"]), "key")
        .select("key", "span", words(F.col("text")).alias("words"))
        .select("key", "span", F.posexplode(_whole_windows(F.col("words"), F.col("span"), spans)).alias("start", "window"))
    )
    hits = materialize(in_texts.join(item_windows.select("span", "window"), ["span", "window"], "left_semi"))
    # How many words the spans of a text cover, overlaps counted once.
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("span")).alias("end")))),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"]))).alias("n"),
        ),
    )["n"]
    occurring = hits.select("key", "span", "window").distinct().join(item_windows, ["span", "window"])
    hits = (
        hits.groupBy("key")
        .agg(covered.alias("n_hit"))
        .join(occurring.groupBy("key").agg(F.array_sort(F.collect_set("item_id")).alias("items")), "key")
    )
    none = F.lit(0).cast("long")
    return (
        counted.select("doc_id", "key", "n_words")
        .join(hits, "key", "left")
        .select(
            "doc_id",
            "key",
            "n_words",
            F.coalesce("n_hit", none).alias("n_hit"),
            F.coalesce(F.size("items").cast("long"), none).alias("n_items"),
            F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
            (F.coalesce("n_hit", none) > 0).alias("any_hit"),
        )
        .withColumn("contaminated", F.col("any_hit") & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))
        .drop("any_hit")
    )
