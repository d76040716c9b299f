"""Every analysis of engine runs against values worked out by hand.

The requests, replies and marks below are made up for the test.
"""

import datetime as dt
import random

import pytest

from gridlens.functions.outages import engine_outages
from gridlens.plans import run_queries as runs
from gridlens.sources.tables import SCHEMAS, table_path


def at(minute, second=0):
    return dt.datetime(2026, 3, 1, 9, minute, second)


REQUESTS = [
    (1, at(1), "a", '{"engine": "spark", "tamanho": 8, "geracoes": 10}'),
    (1, at(1), "a", '{"engine": "spark", "tamanho": 8, "geracoes": 10}'),  # delivered twice
    (2, at(2), "a", '{"engine": "spark", "tamanho": 8, "geracoes": 20}'),
    (3, at(3), "b", '{"engine": "spark", "tamanho": 16, "geracoes": 10}'),
    (4, at(4), "b", '{"engine": "mpi", "tamanho": 16, "geracoes": 4}'),
    (5, at(5), "b", '{"engine": "mpi"}'),
    (6, at(6), "c", "[1]"),
]
SPARK = (
    '{"engine": "spark", "tamanho_tabuleiro": 8, "numero_geracoes": %d, "celulas_vivas": 5, "correto": %s, '
    '"comp_time_s": %s, "total_time_s": %s, "duration": %s}'
)
BLOCKS = (
    "**RESULTADO CORRETO**\\ntam=8; tempos: init=0.5, comp=1.25, fim=0.25, tot=2.0 \\n"
    "**RESULTADO ERRADO**\\ntam=32; tempos: init=0.25, comp=0.5, fim=0.25, tot=1.0 \\n"
)
REPLIES = [
    (1, at(11), SPARK % (10, "true", 0.5, 1.0, 1.5)),
    (2, at(12), SPARK % (1, "false", 0, 0.25, 1.0)),
    (3, at(13), '{"error": "engine call failed", "details": "timeout"}'),
    (4, at(14), '{"status": "ok", "message": "%s", "duration": 4.0}' % BLOCKS),
    (5, at(15), '{"error": "engine call failed", "details": "timeout"}'),
    (6, at(16), '{"error": "request is not an object"}'),
]
# Seconds of marks 0 to 3; run 4 lacks the last one, and run 7 has its first two the wrong way round.
MARKS = {1: (0, 1, 3, 4), 2: (0, 1, 5, 6), 3: (0, 1, 9, 10), 4: (0, 1, 2), 5: (0, 1, 2, 3), 7: (1, 0)}
S = 1_000_000

EXPECTED = {
    "request_status_counts": [
        (dt.date(2026, 3, 1), "not_object", None, 1), (dt.date(2026, 3, 1), "ok", "mpi", 2), (dt.date(2026, 3, 1), "ok", "spark", 3),
    ],
    "client_activity": [("a", 2, 2, 0, 1, at(1), at(2)), ("b", 3, 3, 0, 0, at(3), at(5)), ("c", 1, 0, 1, 0, at(6), at(6))],
    "parameter_drop_check": [(2, 8, 20, 8, 1)],
    "verdict_rates": [("mpi", 8, 1, 1, 1.0), ("mpi", 32, 1, 0, 0.0), ("spark", 8, 2, 1, 0.5)],
    "engine_error_summary": [
        ("engine call failed", "timeout", 2, at(13), at(15)), ("request is not an object", None, 1, at(16), at(16)),
    ],
    "gateway_overhead": [(1, "spark", 1.5, 1.0, 0.5), (2, "spark", 1.0, 0.25, 0.75), (4, "mpi", 4.0, 3.0, 1.0)],
    "cell_update_throughput": [
        (1, "spark", 8, 10, 640, 0.5, 1280.0), (2, "spark", 8, 1, 64, 0.0, None),
        (4, "mpi", 8, 20, 1280, 1.25, 1024.0), (4, "mpi", 32, 116, 118784, 0.5, 237568.0),
    ],
    "mpi_output_rows": [(4, 1, 8, True, 0.5, 1.25, 0.25, 2.0), (4, 2, 32, False, 0.25, 0.5, 0.25, 1.0)],
    "run_timing": [
        (1, S, 2 * S, S, 4 * S, 4), (2, S, 4 * S, S, 6 * S, 4), (3, S, 8 * S, S, 10 * S, 4),
        (4, S, S, None, None, 3), (5, S, S, S, 3 * S, 4), (7, -S, None, None, None, 2),
    ],
    "marks_quality": [(1, 5, [], True, False), (4, 3, [3], False, False), (7, 2, [2, 3], False, True)],
    "duration_stats": [
        ("mpi", 10, 1, S, S, 1.0 * S), ("mpi", 16, 1, S, S, 1.0 * S),
        ("spark", 8, 2, 2 * S, 4 * S, 3.0 * S), ("spark", 16, 1, 8 * S, 8 * S, 8.0 * S),
    ],
    "slowest_runs": [("mpi", 1, 5, 3 * S), ("spark", 1, 3, 10 * S), ("spark", 2, 2, 6 * S), ("spark", 3, 1, 4 * S)],
    # Compute time is 3,125 us a cell update on one route and the same for all runs on the other.
    "fit_runtime_scaling": [("mpi", 2, 1.0 * S, 0.0, None), ("spark", 3, 0.0, 3125.0, 1.0)],
    "flag_slow_runs": [],
    "run_report": [
        (1, "spark", 8, 10, "spark", 8, 10, 2 * S, 4 * S, 1.5), (2, "spark", 8, 20, "spark", 8, 1, 4 * S, 6 * S, 1.0),
        (3, "spark", 16, 10, "error", None, None, 8 * S, 10 * S, None), (4, "mpi", 16, 4, "mpi", None, None, S, None, 4.0),
        (5, "mpi", 10, 10, "error", None, None, S, 3 * S, None),
    ],
    "engine_outages": [],
}


@pytest.fixture(scope="module")
def folder(spark):
    from gridlens.session import scratch_path

    marks = [(run, m, at(20, s), "host", at(30)) for run, times in MARKS.items() for m, s in enumerate(times)]
    marks.append((1, 1, at(20, 2), "host", at(30)))  # taken again later
    base = scratch_path(spark, "runs")
    for name, rows in {"run_requests": REQUESTS, "run_replies": REPLIES, "run_marks": marks}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(base, name))
    return base


def plain(rows):
    """Rows in a fixed order, with numbers rounded for comparison."""
    rounded = [tuple(round(v, 3) + 0.0 if isinstance(v, float) else v for v in r) for r in rows]
    return sorted(rounded, key=lambda r: [(v is not None, v if v is not None else 0) for v in r if not isinstance(v, list)])


@pytest.mark.parametrize("name", EXPECTED)
def test_values_by_hand(spark, folder, name):
    assert plain(getattr(runs, name)(spark, folder).collect()) == plain(EXPECTED[name])


def test_slow_runs_by_a_lower_limit(spark, folder):
    """Every run takes as long as its route's line says, so all are over half of that."""
    got = plain(runs.flag_slow_runs(spark, folder, factor=0.5).collect())
    assert [(r[0], r[2], round(r[3]), r[4]) for r in got] == [(i, s * S, s * S, 1.0) for i, s in enumerate((2, 4, 8, 1, 1), 1)]


def test_single_failures_are_outages_if_asked_for(spark, folder):
    got = runs.engine_outages(spark, folder, min_failed=1).collect()
    assert plain(got) == [(3, "spark", at(13), at(13), None, 1), (5, "mpi", at(15), at(15), None, 1)]


def test_outages_equal_a_plain_loop(spark):
    """Made-up answers with ties in time, outages over several minutes, and one without a time."""
    rng = random.Random(5)
    rows = [(i, rng.choice("xy"), at(rng.randrange(50), rng.choice((0, 30))), rng.random() < 0.7) for i in range(400)]
    expected = []
    for engine in "xy":
        series = []
        for i, _, when, failed in [*sorted((r for r in rows if r[1] == engine), key=lambda r: (r[2], r[0])), (0, 0, None, False)]:
            if failed:
                series.append((i, when))
                continue
            if len(series) >= 3:
                expected.append((series[0][0], engine, series[0][1], series[-1][1], when, len(series)))
            series = []
    answers = spark.createDataFrame([*rows, (900, "x", None, True)], "request_id long, engine string, replied_at timestamp_ntz, failed boolean")
    assert len(expected) > 20
    assert sorted(map(tuple, engine_outages(answers, 3).collect())) == sorted(expected, key=lambda r: r[0])
    assert engine_outages(answers.limit(0)).collect() == []
