"""Validation of raw run-request bodies.

A body is meant to be a JSON object naming a route in ``engine`` (``mpi`` or
``spark``), a board side in ``tamanho`` and a pass count in ``geracoes``.
Each row gets the first status that applies:

``empty``
    SQL null or the empty string.
``invalid_json``
    Not exactly one JSON value (blank bodies included).
``not_object``
    Valid JSON, but not an object.
``unknown_route``
    ``engine`` missing, null, not a string, or not exactly a known route.
``ok``
    Otherwise. ``tamanho``/``geracoes`` are the given JSON integer, null for
    an explicit null or any other value, and the route default when missing.

Rejected rows keep null ``engine``, ``tamanho`` and ``geracoes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.json_values import as_integer, as_string, enable_duplicate_keys, field, is_object, strict_json

# Route defaults (board side, passes) for keys missing from the body.
ROUTE_DEFAULTS: dict[str, tuple[int, int]] = {"mpi": (10, 10), "spark": (8, 1)}
STATUSES = ["empty", "invalid_json", "not_object", "unknown_route", "ok"]


def _default(engine: Column, defaults: dict[str, tuple[int, int]], i: int) -> Column:
    out = F.lit(None).cast("long")
    for route, values in defaults.items():
        out = F.when(engine == route, F.lit(values[i]).cast("long")).otherwise(out)
    return out


def _decoded(requests: DataFrame, body: str) -> DataFrame:
    """Add the parsed body and the three looked-up fields as columns.

    They are separate columns so that each is computed once per row: built
    inside one expression, the parse would be repeated in every branch that
    uses it.
    """
    with_v = requests.withColumn("_v", strict_json(F.col(body)))
    return with_v.withColumns(
        {
            "_engine": as_string(field(F.col("_v"), "engine")),
            "_tamanho": field(F.col("_v"), "tamanho"),
            "_geracoes": field(F.col("_v"), "geracoes"),
            "_is_object": is_object(F.col("_v")),
        }
    )


def _typed(body: Column, defaults: dict[str, tuple[int, int]]) -> dict[str, Column]:
    engine_raw = F.col("_engine")
    status = (
        F.when(body.isNull() | (body == ""), "empty")
        .when(F.col("_v").isNull(), "invalid_json")
        .when(~F.col("_is_object"), "not_object")
        .when(engine_raw.isNull() | ~engine_raw.isin(*defaults), "unknown_route")
        .otherwise("ok")
    )
    ok = status == "ok"

    def param(col: str, i: int) -> Column:
        f = F.col(col)
        return F.when(ok, F.when(f.isNull(), _default(engine_raw, defaults, i)).otherwise(as_integer(f)))

    return {
        "status": status,
        "engine": F.when(ok, engine_raw),
        "tamanho": param("_tamanho", 0),
        "geracoes": param("_geracoes", 1),
    }


def validate_requests(requests: DataFrame, body: str = "body", defaults: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Add ``status, engine, tamanho, geracoes`` to every row (repeats kept)."""
    defaults = ROUTE_DEFAULTS if defaults is None else defaults
    enable_duplicate_keys(requests.sparkSession)
    decoded = _decoded(requests, body)
    typed = _typed(F.col(body), defaults)
    return decoded.select(*requests.columns, *[c.alias(name) for name, c in typed.items()])


def distinct_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id; redelivered rows are exact copies."""
    return requests.dropDuplicates([key])


def typed_requests(requests: DataFrame, defaults: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """One validated row per request: ``request_id, received_at, client, status, engine, tamanho, geracoes``."""
    return validate_requests(distinct_requests(requests), defaults=defaults).select(
        "request_id", "received_at", "client", "status", "engine", "tamanho", "geracoes"
    )
