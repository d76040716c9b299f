"""Request-body validation: status order, route defaults, strict JSON and integer typing."""

import pytest

from gridlens.functions.requests import typed_requests, validate_requests

# (body, status, tamanho, geracoes); engine is the route when ok. The bodies, broken
# ones included, are made up for the test.
CASES = [
    ('{"engine":"spark","tamanho":3,"geracoes":1}', "ok", 3, 1),
    ('{"engine":"mpi","tamanho":2}', "ok", 2, 10),
    ('{"engine":"spark"}', "ok", 8, 1),
    ('{"engine":"mpi","tamanho":null}', "ok", None, 10),
    ('{"engine":"other"}', "unknown_route", None, None),
    ('{"engine":', "invalid_json", None, None),
    ("[1]", "not_object", None, None),
    ("", "empty", None, None),
    (None, "empty", None, None),
    ("   ", "invalid_json", None, None),
    ('{"engine":"mpi"} x', "invalid_json", None, None),
    ('{"engine":"mpi"}{"a":1}', "invalid_json", None, None),
    ('1],[2', "invalid_json", None, None),
    (' \n{"engine":"spark"}\t ', "ok", 8, 1),
    (' {"engine":"spark"}', "invalid_json", None, None),
    ('{"engine":"Spark"}', "unknown_route", None, None),
    ('{"engine":" mpi"}', "unknown_route", None, None),
    ('{"engine":1}', "unknown_route", None, None),
    ('{"engine":null}', "unknown_route", None, None),
    ('{"tamanho":8}', "unknown_route", None, None),
    ('{"engine":"mpi","engine":"spark"}', "ok", 8, 1),
    ('{"engine":"spark","tamanho":"8","geracoes":2.0}', "ok", None, None),
    ('{"engine":"spark","tamanho":1e2,"geracoes":true}', "ok", None, None),
    ('{"engine":"spark","tamanho":-5,"geracoes":9223372036854775807}', "ok", -5, 9223372036854775807),
    ('{"engine":"spark","tamanho":9223372036854775808}', "ok", None, 1),
    ('{"engine":"mpi","powmin":3,"powmax":6,"note":{"x":[1,2]},"c":"é中"}', "ok", 10, 10),
    ("5", "not_object", None, None),
    ('"spark"', "not_object", None, None),
    ("null", "not_object", None, None),
]


@pytest.fixture(scope="module")
def validated(spark):
    rows = [(i, body) for i, (body, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_id long, body string")
    return {r.request_id: r for r in validate_requests(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_request_case(validated, i):
    body, status, tamanho, geracoes = CASES[i]
    got = validated[i]
    assert got.status == status, body
    assert (got.tamanho, got.geracoes) == (tamanho, geracoes), body
    if status != "ok":
        assert got.engine is None
    else:
        assert got.engine in ("mpi", "spark")


def test_redeliveries_collapse(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    rows = [(1, t, "a", '{"engine":"mpi"}'), (1, t, "a", '{"engine":"mpi"}'), (2, t, "b", "[]")]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp_ntz, client string, body string")
    got = {r.request_id: r.status for r in typed_requests(df).collect()}
    assert got == {1: "ok", 2: "not_object"}


def _python_validate(body):
    """Independent validator on Python's json module (a test oracle)."""
    import json

    if body is None or body == "":
        return ("empty", None, None, None)

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(body, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return ("invalid_json", None, None, None)
    if body != body.strip(" \t\n\r") and body.strip(" \t\n\r") == "":
        return ("invalid_json", None, None, None)
    if not isinstance(value, dict):
        return ("not_object", None, None, None)
    engine = value.get("engine")
    if not isinstance(engine, str) or engine not in ("mpi", "spark"):
        return ("unknown_route", None, None, None)
    defaults = {"mpi": (10, 10), "spark": (8, 1)}[engine]

    def integer(key, default):
        if key not in value:
            return default
        v = value[key]
        if isinstance(v, bool) or not isinstance(v, int) or not (-(2**63) <= v < 2**63):
            return None
        return v

    return ("ok", engine, integer("tamanho", defaults[0]), integer("geracoes", defaults[1]))


def test_whole_table_against_python(spark, data_root):
    import os

    from gridlens.sources import read_table

    for folder in ("odd", "sf0.01"):
        df = read_table(spark, os.path.join(data_root, folder), "run_requests")
        for r in validate_requests(df).collect():
            expected = _python_validate(r.body)
            assert (r.status, r.engine, r.tamanho, r.geracoes) == expected, (folder, r.body)
