"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal text are linked. A group that no single shard can hold
fills whole shards, one after the other. All other documents start in shards
given by their ids. In every round each document may follow most of its group
to another shard, as far as that shard's quota of linked documents has room.
Documents without links have no preference; they fill the shards up to sizes
that differ by one at most.

Members of a group that started in the same shard have the same neighbours
and move together, so the state has one row for each group and starting shard
instead of one for each document or pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridlens.session import materialize

BUCKET_ROWS = 20_000


def _bucket(total: int, *key: str) -> Column:
    """Small groups of rows that can be numbered in one task each."""
    return F.pmod(F.xxhash64(F.lit("bucket"), *key), F.lit(total // BUCKET_ROWS + 1))


def _numbered(rows: DataFrame, within: list[str], total: int, name: str) -> DataFrame:
    """Number rows from 0 without gaps in each group, however large a group is.

    Rows are numbered in hashed buckets; each bucket starts where the counts
    of the buckets before it end.
    """
    rows = rows.withColumn("_bucket", _bucket(total, "doc_id", "text_crc32"))
    key = [*within, "_bucket"]
    before = W.partitionBy(*within).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*key)
        .agg(F.count("*").alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    order = W.partitionBy(*key).orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("_at", F.row_number().over(order) - 1)
        .join(starts, [c for c in key])
        .withColumn(name, F.col("_start") + F.col("_at"))
        .drop("_bucket", "_at", "_start")
    )


def _seats(place: Column, free: list[int], taken: list[int]) -> tuple[Column, Column]:
    """Shard and slot of the row numbered ``place`` when free slots are filled shard by shard.

    Shard s has ``free[s]`` free slots; the first of them is ``taken[s]``.
    """
    shard = slot = F.lit(None).cast("long")
    end = sum(free)
    for s in reversed(range(len(free))):
        start = end - free[s]
        shard = F.when(place < end, F.lit(s)).otherwise(shard)
        slot = F.when(place < end, place - start + taken[s]).otherwise(slot)
        end = start
    return shard.cast("int"), slot.cast("long")


def _propagate(parts: DataFrame, quotas: list[int], rounds: int) -> DataFrame:
    """Move the parts (group, origin, n) of every group towards each other; adds ``shard``."""
    n_shards = len(quotas)
    state = materialize(parts.withColumn("shard", F.col("origin")))
    for step in range(rounds):
        held = state.groupBy("group", "shard").agg(F.sum("n").alias("held"))
        load = {r["shard"]: r["n"] for r in held.groupBy("shard").agg(F.sum("held").alias("n")).collect()}
        room = F.array(*(F.lit(max(0.0, 1 - load.get(s, 0) / max(quotas[s], 1))) for s in range(n_shards)))
        # In every other round a group whose best shard is full may try another one; in the
        # rounds between, documents that leave a full shard make room in it.
        free = F.pmod(F.xxhash64("group", F.lit(step)), F.lit(n_shards)).cast("int")
        totals = held.groupBy("group").agg(
            F.sum("held").alias("total"),
            F.max_by("shard", F.struct("held", F.element_at(room, F.col("shard") + 1), "shard")).alias("top"),
            F.max("held").alias("top_held"),
        )
        wanted = totals.select(
            "group",
            F.when((F.element_at(room, F.col("top") + 1) > 0) | F.lit(step % 2 == 0), F.col("top"))
            .when(F.col("top_held") < F.col("total"), free)
            .otherwise(F.col("top"))
            .alias("target"),
        )
        asked = state.join(wanted, "group")
        moving = asked.filter("target != shard").groupBy("target").agg(F.sum("n").alias("n"))
        inflow = {r["target"]: r["n"] for r in moving.collect()}
        if not inflow:
            break
        leaving = asked.filter("target != shard").groupBy("shard").agg(F.sum("n").alias("n"))
        outflow = {r["shard"]: r["n"] for r in leaving.collect()}
        admitted = [
            (quotas[s] - load.get(s, 0) + 0.5 * outflow.get(s, 0)) / inflow[s] if inflow.get(s) else 0.0
            for s in range(n_shards)
        ]
        chance = F.element_at(F.array(*(F.lit(float(a)) for a in admitted)), F.col("target") + 1)
        draw = F.pmod(F.xxhash64("group", "origin", F.lit(step)), F.lit(1 << 20)) / (1 << 20)
        moved = F.when(draw < chance, F.col("target")).otherwise(F.col("shard"))
        state = materialize(asked.select("group", "origin", "n", moved.alias("shard")), replaces=state)
    return state


def shard_documents(docs: DataFrame, n_shards: int, rounds: int = 8) -> DataFrame:
    """Give every row a shard from 0 and a gapless slot in it; shard counts differ by one at most.

    ``size`` is the UTF-8 length plus 8 and ``text_crc32`` the checksum of the
    text; a null text counts as empty in both, and is linked to nothing.
    Repeated rows are placed one by one.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64("text").alias("group"),
            F.col("text").isNull().alias("alone"),
        )
    )
    total = rows.count()
    quotas = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    groups = materialize(rows.filter(~F.col("alone")).groupBy("group").agg(F.count("*").alias("n")).filter("n > 1"))

    # Each of these groups holds more than one shard's part of all rows, so they are fewer than the shards.
    large = groups.filter(F.col("n") > quotas[0]).orderBy("group").collect()
    begin, filled = F.lit(None).cast("long"), 0
    for r in large:
        begin = F.when(~F.col("alone") & (F.col("group") == r["group"]), F.lit(filled)).otherwise(begin)
        filled += r["n"]
    rows = rows.withColumn("begin", begin)
    filling = _numbered(rows.filter("begin is not null"), ["group"], total, "place")
    shard, slot = _seats(F.col("begin") + F.col("place"), quotas, [0] * n_shards)
    filling = filling.withColumn("shard", shard).withColumn("slot", slot)
    taken = [min(quotas[s], max(0, filled - sum(quotas[:s]))) for s in range(n_shards)]
    quotas = [quota - n for quota, n in zip(quotas, taken)]

    open_shards = [s for s in range(n_shards) if quotas[s]] or [0]
    start = F.pmod(F.xxhash64("doc_id"), F.lit(len(open_shards))).cast("int") + 1
    rows = rows.filter("begin is null").withColumn("origin", F.element_at(F.array(*map(F.lit, open_shards)), start))
    parts = rows.filter(~F.col("alone")).groupBy("group", "origin").agg(F.count("*").alias("n"))
    placed = _propagate(parts.join(groups.select("group"), "group"), quotas, rounds)
    placed = placed.select("group", "origin", "shard", F.lit(True).alias("linked"))
    rows = rows.join(placed, ["group", "origin"], "left").withColumn(
        "linked", F.coalesce("linked", F.lit(False)) & ~F.col("alone")
    )
    rows = rows.withColumn("shard", F.when(F.col("linked"), F.col("shard")).otherwise(F.col("origin")))

    # Linked documents keep their shard up to its exact size; whatever is over fills the gaps.
    rows = materialize(_numbered(rows, ["shard", "linked"], total, "place").drop("origin", "alone"))
    counts: dict[tuple[int, bool], int] = {
        (r["shard"], r["linked"]): r["n"]
        for r in rows.groupBy("shard", "linked").agg(F.count("*").alias("n")).collect()
    }
    held = [min(quotas[s], counts.get((s, True), 0)) for s in range(n_shards)]
    kept = [min(quotas[s] - held[s], counts.get((s, False), 0)) for s in range(n_shards)]

    def of_shard(linked: list[int], single: list[int]) -> Column:
        values = (F.element_at(F.array(*map(F.lit, v)), F.col("shard") + 1) for v in (linked, single))
        return F.when(F.col("linked"), next(values)).otherwise(next(values))

    limit = of_shard(held, kept)
    first = of_shard(taken, [t + h for t, h in zip(taken, held)])
    staying = rows.filter(F.col("place") < limit).withColumn("slot", F.col("place") + first)
    over = _numbered(rows.filter(F.col("place") >= limit).drop("place"), [], total, "place")
    free = [quotas[s] - held[s] - kept[s] for s in range(n_shards)]
    shard, slot = _seats(F.col("place"), free, [taken[s] + held[s] + kept[s] for s in range(n_shards)])
    moved = over.withColumn("shard", shard).withColumn("slot", slot)
    columns = ["doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")]
    return filling.select(*columns).unionByName(staying.select(*columns)).unionByName(moved.select(*columns))
