"""Every grid analysis equals its DuckDB SQL statement on the raw tables.

Run on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

import os

import duckdb
import pytest

from gridlens.plans import grid_queries
from gridlens.plans.duckdb_sql import GRID_SQL

TABLES = ["boards", "board_cells", "grid_points", "shapes"]
FOLDERS = ["sf0.001", "odd"]


def _analysis(name):
    return getattr(grid_queries, "isolated_cells" if name == "isolated_cells_job" else name)


def _rows(rows):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_root, folder, t)}.parquet'")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(GRID_SQL))
def test_matches_duckdb_sql(spark, duck, data_root, folder, name):
    df = _analysis(name)(spark, os.path.join(data_root, folder))
    got = _rows(tuple(r) for r in df.collect())
    cur = duck[folder].execute(GRID_SQL[name])
    expected = _rows(cur.fetchall())
    assert df.columns == [d[0] for d in cur.description]
    assert got == expected
