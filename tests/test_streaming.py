"""Streaming jobs reach the batch result, with redeliveries across batches and a restart."""

import datetime as dt

from gridlens.functions.requests import typed_requests
from gridlens.functions.timing import phase_durations
from gridlens.streaming import jobs as streams


def _write_files(spark, rows, schema, folder):
    for chunk in rows:
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)


REQ_SCHEMA = "request_id long, received_at timestamp_ntz, client string, body string"


def test_request_intake_with_restart(spark, scratch):
    # Requests and redeliveries made up for the test.
    t = dt.datetime(2026, 3, 1)
    first = [
        [(1, t, "a", '{"engine":"mpi"}'), (2, t, "a", "[1]")],
        [(3, t, "b", '{"engine":"spark","tamanho":4}'), (1, t, "a", '{"engine":"mpi"}')],
    ]
    later = [[(2, t, "a", "[1]"), (4, t, "c", "")]]
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    _write_files(spark, first, REQ_SCHEMA, src)
    streams.start_request_intake(spark, src, out, ckpt).awaitTermination()
    _write_files(spark, later, REQ_SCHEMA, src)
    streams.start_request_intake(spark, src, out, ckpt).awaitTermination()
    got = sorted(map(tuple, streams.read_request_intake(spark, out).collect()))
    all_rows = [r for chunk in first + later for r in chunk]
    expected = sorted(map(tuple, typed_requests(spark.createDataFrame(all_rows, REQ_SCHEMA)).collect()))
    assert got == expected
    assert len(got) == 4


def test_request_counts_ignore_redeliveries_across_a_restart(spark, scratch):
    t = dt.datetime(2026, 3, 1, 10, 15)
    chunks = [[(1, t, "a", '{"engine":"mpi"}')], [(1, t, "a", '{"engine":"mpi"}'), (2, t, "a", "x")]]
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for chunk in chunks:
        _write_files(spark, [chunk], REQ_SCHEMA, src)
        streams.start_request_counts(spark, src, out, ckpt).awaitTermination()
    got = sorted((r.window_start, r.status, r.n_requests) for r in streams.read_request_counts(spark, out).collect())
    hour = dt.datetime(2026, 3, 1, 10)
    assert got == [(hour, "invalid_json", 1), (hour, "ok", 1)]


MARK_SCHEMA = "run_id long, mark int, ts timestamp_ntz, host string, recorded_at timestamp_ntz"


def test_run_timing_takes_late_marks_across_a_restart(spark, scratch):
    t = dt.datetime(2026, 3, 1, 10)
    def us(n):
        return t + dt.timedelta(microseconds=n)

    chunks = [
        [(1, 0, us(0), "h", t), (1, 1, us(5), "h", t)],
        [(2, 0, us(0), "h", t), (1, 2, us(30), "h", t)],
        [(1, 3, us(40), "h", t), (1, 1, us(3), "h", t), (2, 3, us(9), "h", t)],
    ]
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for arrived in (chunks[:2], chunks[2:]):
        _write_files(spark, arrived, MARK_SCHEMA, src)
        streams.start_run_timing(spark, src, out, ckpt).awaitTermination()
    got = sorted(map(tuple, streams.read_run_timing(spark, out).collect()))
    rows = [r for c in chunks for r in c]
    expected = sorted(map(tuple, phase_durations(spark.createDataFrame(rows, MARK_SCHEMA)).collect()))
    assert got == expected


REPLY_SCHEMA = "request_id long, replied_at timestamp_ntz, body string"


def test_reply_ingest_takes_each_reply_once_across_a_restart(spark, scratch):
    # Replies made up for the test; the first one is delivered again after the restart.
    t = dt.datetime(2026, 3, 1, 10)
    message = "**RESULTADO CORRETO**\\ntam=8; tempos: init=1, comp=2, fim=3, tot=6\\n"
    blocks = (1, t, '{"status": "ok", "message": "%s", "duration": 7.5}' % message)
    chunks = [[blocks, (2, t, '{"error": "no answer"}')], [blocks, (3, t, "not json")]]
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for chunk in chunks:
        _write_files(spark, [chunk], REPLY_SCHEMA, src)
        streams.start_reply_ingest(spark, src, out, ckpt).awaitTermination()
    got = streams.read_reply_ingest(spark, out).collect()
    assert sorted((r.request_id, r.kind, r.duration_s, r.engine_s, r.error) for r in got) == [
        (1, "mpi", 7.5, 6.0, None), (2, "error", None, None, "no answer"), (3, "unparsed", None, None, None),
    ]


POINT_SCHEMA = (
    "point_id long, board_id string, x double, y double, weight double, sensor string, "
    "observed_at timestamp_ntz, ingested_at timestamp_ntz"
)


def test_points_binning_counts_each_point_once_across_a_restart(spark, scratch):
    def point(i, x, weight, minute, board="a"):
        t = dt.datetime(2026, 3, 1, 10, minute)
        return (i, board, x, 1.5, weight, "s", t, t)

    boards = spark.createDataFrame([("a", 4, 4)], "board_id string, n_rows long, n_cols long")
    first = [[point(1, 0.5, 2.0, 0), point(1, 3.5, 2.0, 1), point(2, 0.1, None, 0)], [point(2, 0.1, None, 2), point(3, 9.0, 1.0, 2)]]
    later = [[point(1, 0.5, 2.0, 3), point(4, 0.9, 0.5, 3), point(5, 1.0, 1.0, 3, "b")]]
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for chunks in (first, later):
        _write_files(spark, chunks, POINT_SCHEMA, src)
        streams.start_points_binning(spark, src, boards, out, ckpt).awaitTermination()
    assert list(map(tuple, streams.read_points_binning(spark, out).collect())) == [("a", 0, 1, 3, 2.5)]
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert {(r.point_id, r.reason) for r in rejected.collect()} == {(3, "out_of_bounds"), (5, "unmatched_board")}
