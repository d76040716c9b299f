"""Approximate analyses stay within their stated error of the exact answer."""

import collections
import os

from gridlens.plans import grid_queries, run_queries
from gridlens.sources import read_table


def test_distinct_cells_within_five_percent(spark, data_root):
    for folder in ("odd", "sf0.01"):
        base = os.path.join(data_root, folder)
        raw = read_table(spark, base, "board_cells").collect()
        exact = collections.defaultdict(set)
        rows = collections.Counter()
        for r in raw:
            rows[r.board_id] += 1
            if r.r is not None and r.c is not None:
                exact[r.board_id].add((r.r, r.c))
        for r in grid_queries.approx_distinct_cells(spark, base).collect():
            d = len(exact[r.board_id])
            assert r.n_rows_raw == rows[r.board_id]
            assert abs(r.approx_cells - d) <= 0.05 * d, (r.board_id, r.approx_cells, d)


def test_quantile_ranks_within_one_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    runs = run_queries._runs_with_route(spark, base).where("total_us is not null").select("engine", "total_us").collect()
    by_engine = collections.defaultdict(list)
    for r in runs:
        by_engine[r.engine].append(r.total_us)
    for r in run_queries.approx_duration_quantiles(spark, base).collect():
        values = sorted(by_engine[r.engine])
        n = len(values)
        assert r.n_runs == n
        for q, got in ((0.5, r.p50_us), (0.9, r.p90_us), (0.99, r.p99_us)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.engine, q)
