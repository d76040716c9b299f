"""Gateway connections: how many are open at once, and which requests stay unanswered.

A connection is a request with a reply. It is open from its arrival up to,
but not including, the reply. Redelivered rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.timing import micros_between

SLOT = "minute"


def connections(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """``request_id, received_at, replied_at`` of every request whose reply came later than itself."""
    arrived = requests.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    answered = replies.groupBy("request_id").agg(F.min("replied_at").alias("replied_at"))
    return arrived.join(answered, "request_id").where(F.col("replied_at") > F.col("received_at"))


def peak_connections(open_between: DataFrame) -> DataFrame:
    """Per clock hour with an arrival: ``hour, n_arrived, peak_open, peak_at``.

    The number of open connections is counted at every arrival, itself and
    others at the same moment included. It is a running sum over all
    arrivals and replies in order of time. That sum is taken within each minute and carried
    over by the totals of the minutes before, so no task sees more events
    than a minute holds; only one row per minute is ever in one place.
    """
    events = open_between.select(
        F.explode(
            F.array(
                F.struct(F.col("received_at").alias("at"), F.lit(1).alias("came"), F.lit(0).alias("went")),
                F.struct(F.col("replied_at").alias("at"), F.lit(0).alias("came"), F.lit(1).alias("went")),
            )
        ).alias("e")
    )
    moments = events.groupBy("e.at").agg(F.sum("e.came").alias("came"), F.sum("e.went").alias("went"))
    moments = moments.withColumn("slot", F.date_trunc(SLOT, "at"))
    change = F.col("came") - F.col("went")
    slots = moments.groupBy("slot").agg(F.sum(change).alias("change"))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("slot", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum(change).over(Window.partitionBy("slot").orderBy("at"))
    counted = moments.withColumn("within", so_far).where("came > 0").join(carried, "slot")
    at, epoch = F.col("at").cast("timestamp_ntz"), F.lit("1970-01-01").cast("timestamp_ntz")
    best = F.max(F.struct((F.col("before") + F.col("within")).alias("n"), (-micros_between(epoch, at)).alias("age")))
    hours = counted.groupBy(F.date_trunc("hour", "at").cast("timestamp_ntz").alias("hour"))
    return hours.agg(F.sum("came").cast("long").alias("n_arrived"), best.alias("best")).select(
        "hour",
        "n_arrived",
        F.col("best.n").cast("long").alias("peak_open"),
        F.timestamp_add("MICROSECOND", -F.col("best.age"), epoch).alias("peak_at"),
    )


def unanswered(pairs: DataFrame, limit_seconds: int) -> DataFrame:
    """Requests without a reply, or with one after more than ``limit_seconds``.

    ``pairs`` has one row per request id: ``request_id, received_at, client, replied_at``.
    """
    waited = micros_between(F.col("received_at"), F.col("replied_at"))
    rows = pairs.select("request_id", "received_at", "client", "replied_at", waited.alias("waited_us"))
    return rows.where(
        F.col("received_at").isNotNull()
        & (F.col("replied_at").isNull() | (F.col("waited_us") > limit_seconds * 1_000_000))
    )
