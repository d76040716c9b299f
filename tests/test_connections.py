"""Open gateway connections and unanswered requests, against values worked out by hand and SQL."""

import datetime as dt
import os

import duckdb
import pytest

from gridlens.functions.connections import connections, peak_connections, unanswered
from gridlens.plans import jobs, run_queries
from gridlens.plans.duckdb_sql import JOB_SQL
from gridlens.sources import read_table
from gridlens.streaming import jobs as streams

REQUESTS = "request_id long, received_at timestamp_ntz, client string, body string"
REPLIES = "request_id long, replied_at timestamp_ntz, body string"


def at(hour, minute, second=0, micro=0):
    return dt.datetime(2026, 3, 1, hour, minute, second, micro)


def test_peaks_by_hand(spark):
    """Made-up connections: one stays open over an hour without arrivals, and a reply frees its place at once."""
    spans = {
        1: (at(9, 0), at(12, 30)),
        2: (at(9, 10), at(9, 20)),
        3: (at(9, 20), at(9, 20, 0, 1)),  # arrives as 2 ends
        4: (at(9, 30), at(9, 40)),
        5: (at(9, 30), at(9, 31)),
        6: (at(12, 0), at(12, 0)),  # no time passes: not counted
        7: (at(12, 5), at(12, 6)),
        8: (at(12, 30), at(13, 0)),  # arrives as 1 ends
    }
    requests = [(i, a, "x", "{}") for i, (a, _) in spans.items()] + [(1, at(9, 0), "x", "{}"), (9, at(10, 0), "x", "{}")]
    replies = [(i, b, "{}") for i, (_, b) in spans.items()] + [(1, at(12, 30), "{}"), (10, at(10, 0), "{}")]
    opened = connections(spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(replies, REPLIES))
    got = sorted(map(tuple, peak_connections(opened).collect()))
    assert got == [(at(9, 0), 5, 3, at(9, 30)), (at(12, 0), 2, 2, at(12, 5))]
    assert peak_connections(opened.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equal_to_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("boards", "board_cells", "run_requests", "run_replies"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{base}/{table}.parquet'")
    asked = read_table(spark, base, "run_requests").where("body <> ''").dropDuplicates(["request_id"])
    answered = read_table(spark, base, "run_replies").dropDuplicates(["request_id"]).drop("body")
    results = {
        "peak_connections": run_queries.peak_connections(spark, base),
        "cell_history_job": jobs.cell_history_job(spark, base),
        "stream_unanswered_requests": unanswered(asked.join(answered, "request_id", "left"), 300),
    }
    for name, result in results.items():
        query = con.execute(JOB_SQL[name])
        assert result.columns == [d[0] for d in query.description]
        assert sorted(map(tuple, result.collect()), key=repr) == sorted(query.fetchall(), key=repr), name


def test_unanswered_requests_follow_both_streams(spark, scratch):
    """Made-up requests and replies that arrive in any order, over two runs of the job."""

    def arrive(rows, schema, name):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def follow():
        folders = [f"{scratch}/{name}" for name in ("requests", "replies", "out", "checkpoint")]
        streams.start_unanswered_requests(spark, *folders).awaitTermination()
        return {r.request_id: r.waited_us for r in streams.read_unanswered_requests(spark, folders[2]).collect()}

    start = at(10, 0)
    arrive([(i, start, "x", "{}") for i in (1, 2, 3, 4)], REQUESTS, "requests")
    arrive([(5, start, "x", ""), (6, start, "x", None), (1, start, "x", "{}")], REQUESTS, "requests")
    arrive([(1, at(10, 5), "{}"), (2, at(10, 5, 0, 1), "{}"), (7, at(10, 1), "{}")], REPLIES, "replies")
    assert follow() == {2: 300_000_001, 3: None, 4: None}
    arrive([(3, at(10, 1), "{}"), (99, at(10, 1), "{}")], REPLIES, "replies")
    arrive([(7, start, "x", "{}"), (8, start, "y", "{}")], REQUESTS, "requests")
    assert follow() == {2: 300_000_001, 4: None, 8: None}
