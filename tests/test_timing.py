"""Phase durations and mark-quality flags."""

import datetime as dt

from gridlens.functions.timing import marks_quality, phase_durations

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _marks(spark, rows):
    data = [(run, mark, T0 + dt.timedelta(microseconds=us), None, T0) for run, mark, us in rows]
    return spark.createDataFrame(data, "run_id long, mark int, ts timestamp_ntz, host string, recorded_at timestamp_ntz")


ROWS = [
    # complete run, with a repeated row and a later retry of mark 2
    (1, 0, 0), (1, 1, 100), (1, 2, 350), (1, 2, 350), (1, 2, 900), (1, 3, 400),
    # mark 3 missing
    (2, 0, 0), (2, 1, 10), (2, 2, 20),
    # clock skew: mark 1 before mark 0
    (3, 0, 50), (3, 1, 40), (3, 2, 60), (3, 3, 70),
    # only an unknown mark value
    (4, 7, 5),
    # clean
    (5, 0, 0), (5, 1, 1), (5, 2, 2), (5, 3, 3),
]


def test_durations(spark):
    got = {r.run_id: tuple(r)[1:] for r in phase_durations(_marks(spark, ROWS)).collect()}
    assert got[1] == (100, 250, 50, 400)
    assert got[2] == (10, 10, None, None)
    assert got[3] == (-10, 20, 10, 20)
    assert 4 not in got
    assert got[5] == (1, 1, 1, 3)


def test_quality_flags(spark):
    got = {r.run_id: (r.n_rows, r.missing_marks, r.has_retry, r.out_of_order) for r in marks_quality(_marks(spark, ROWS)).collect()}
    assert got == {
        1: (6, [], True, False),
        2: (3, [3], False, False),
        3: (4, [], False, True),
        4: (1, [0, 1, 2, 3], False, False),
    }


def test_whole_table_against_python(spark, data_root):
    import collections
    import os

    from gridlens.sources import read_table

    for folder in ("odd", "sf0.01"):
        raw = read_table(spark, os.path.join(data_root, folder), "run_marks")
        rows = raw.collect()
        first = {}
        times = collections.defaultdict(set)
        counts = collections.Counter()
        for r in rows:
            counts[r.run_id] += 1
            if r.mark in (0, 1, 2, 3):
                key = (r.run_id, r.mark)
                first[key] = min(first.get(key, r.ts), r.ts)
                times[key].add(r.ts)
        runs = {run for run, _ in first}

        def us(run, a, b):
            if (run, a) in first and (run, b) in first:
                d = first[(run, b)] - first[(run, a)]
                return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
            return None

        expected = {run: (us(run, 0, 1), us(run, 1, 2), us(run, 2, 3), us(run, 0, 3)) for run in runs}
        got = {r.run_id: tuple(r)[1:] for r in phase_durations(raw).collect()}
        assert got == expected, folder

        flagged = {}
        for run in counts:
            present = [m for m in (0, 1, 2, 3) if (run, m) in first]
            missing = [m for m in (0, 1, 2, 3) if m not in present]
            retry = any(len(times[(run, m)]) >= 2 for m in present)
            ts = [first[(run, m)] for m in present]
            disorder = any(b <= a for a, b in zip(ts, ts[1:]))
            if missing or retry or disorder:
                flagged[run] = (counts[run], missing, retry, disorder)
        got_q = {r.run_id: (r.n_rows, r.missing_marks, r.has_retry, r.out_of_order) for r in marks_quality(raw).collect()}
        assert got_q == flagged, folder
