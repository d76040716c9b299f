"""Reply parsing: kinds, typed spark fields, parallel-engine blocks."""

import datetime as dt

from gridlens.functions.replies import mpi_output_rows, parse_replies

# Reply texts below, error messages included, are made up for the test.
MPI = (
    '{"status": "ok", "message": "**RESULTADO CORRETO**\\ntam=8; tempos: init=0.5, comp=1.25, fim=0.25, tot=2.0 \\n'
    "noise line\\n**RESULTADO ERRADO**\\n**RESULTADO CORRETO**\\ntam=16; tempos: init=1, comp=2, fim=3, tot=6\\n"
    '**RESULTADO ERRADO**\\ntam=32; tempos: init=0.1, comp=0.2, fim=0.3, tot=0.6   \\n", "duration": 9.5}'
)
SPARK = (
    '{"engine": "spark", "tamanho_tabuleiro": 8, "numero_geracoes": 1, "celulas_vivas": 5, "correto": false, '
    '"init_time_s": 0.1, "comp_time_s": 0.9, "finish_time_s": 0.05, "total_time_s": 1.05, "duration": 1.2}'
)
BODIES = {
    1: SPARK,
    2: MPI,
    3: '{"error": "engine call failed", "details": "name resolution failed"}',
    4: '{"error": "request is not an object"}',
    5: "not json at all",
    6: '{"status": "ok", "message": 5}',
    7: '{"engine": "spark", "tamanho_tabuleiro": "8", "duration": "1"}',
}


def _parsed(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(k, t, v) for k, v in BODIES.items()] + [(1, t, SPARK)]
    df = spark.createDataFrame(rows, "request_id long, replied_at timestamp_ntz, body string")
    return parse_replies(df)


def test_kinds_and_fields(spark):
    got = {r.request_id: r for r in _parsed(spark).collect()}
    assert len(got) == len(BODIES)
    assert [got[k].kind for k in sorted(got)] == ["spark", "mpi", "error", "error", "unparsed", "unparsed", "spark"]
    s = got[1]
    assert (s.side, s.passes, s.live_cells, s.correct, s.engine_s, s.duration_s) == (8, 1, 5, False, 1.05, 1.2)
    m = got[2]
    assert (m.n_sizes, m.n_correct, m.duration_s) == (3, 2, 9.5)
    assert abs(m.engine_s - 8.6) < 1e-9
    assert got[3].error == "engine call failed" and got[3].details == "name resolution failed"
    assert got[4].error == "request is not an object" and got[4].details is None
    assert got[7].side is None and got[7].duration_s is None


def test_mpi_blocks(spark):
    rows = sorted((r.seq, r.side, r.correct, r.tot_s) for r in mpi_output_rows(_parsed(spark)).collect())
    assert rows == [(1, 8, True, 2.0), (2, 16, True, 6.0), (3, 32, False, 0.6)]


def _python_reply(body):
    """Independent reply parser on Python's json and re modules (a test oracle)."""
    import json
    import re

    def no_constants(name):
        raise ValueError(name)

    try:
        v = json.loads(body, parse_constant=no_constants)
    except ValueError:
        v = None
    obj = isinstance(v, dict)

    def integer(x):
        return x if isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63 else None

    def number(x):
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

    if obj and v.get("engine") == "spark" and isinstance(v.get("engine"), str):
        kind = "spark"
    elif obj and v.get("status") == "ok" and isinstance(v.get("message"), str):
        kind = "mpi"
    elif obj and "error" in v:
        kind = "error"
    else:
        kind = "unparsed"
    out = {"kind": kind, "duration_s": number(v.get("duration")) if kind != "unparsed" else None}
    if kind == "spark":
        out.update(side=integer(v.get("tamanho_tabuleiro")), passes=integer(v.get("numero_geracoes")),
                   live_cells=integer(v.get("celulas_vivas")),
                   correct=v.get("correto") if isinstance(v.get("correto"), bool) else None,
                   engine_s=number(v.get("total_time_s")))
    if kind == "mpi":
        lines = v["message"].split("\n")
        num = r"[0-9]+(?:\.[0-9]+)?"
        timing = re.compile(rf"tam=([0-9]+); tempos: init=({num}), comp=({num}), fim=({num}), tot=({num}) *")
        blocks = []
        i = 0
        while i + 1 < len(lines):
            m = timing.fullmatch(lines[i + 1])
            if lines[i] in ("**RESULTADO CORRETO**", "**RESULTADO ERRADO**") and m:
                blocks.append((lines[i] == "**RESULTADO CORRETO**", float(m.group(5))))
                i += 2
            else:
                i += 1
        out.update(n_sizes=len(blocks), n_correct=sum(c for c, _ in blocks),
                   engine_s=sum(t for _, t in blocks) if blocks else None)
    if kind == "error" and isinstance(v.get("error"), str):
        out["error"] = v["error"]
    return out


def test_whole_table_against_python(spark, data_root):
    import os

    from gridlens.sources import read_table

    for folder in ("odd", "sf0.01"):
        raw = read_table(spark, os.path.join(data_root, folder), "run_replies")
        bodies = {r.request_id: r.body for r in raw.collect()}
        for r in parse_replies(raw).collect():
            expected = _python_reply(bodies[r.request_id])
            for key, value in expected.items():
                got = getattr(r, key)
                if isinstance(value, float) and got is not None:
                    assert abs(got - value) <= 1e-9 * max(1.0, abs(value)), (folder, key, bodies[r.request_id])
                else:
                    assert got == value, (folder, key, bodies[r.request_id])
