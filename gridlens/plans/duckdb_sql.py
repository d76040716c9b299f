"""SQL for DuckDB stating what each grid analysis returns.

These statements state what each analysis returns in plain SQL over the raw
tables registered as views (``boards``, ``board_cells``, ``grid_points``,
``shapes``). Neighbour counts here *gather* with a range self-join, while
the Spark operators *scatter* and aggregate, so the two never share a
formulation. The test-suite compares every analysis with its statement.
"""

from __future__ import annotations

# Valid boards and the distinct in-bounds cells on them.
_BASE = """
vb AS (
  SELECT board_id, n_rows, n_cols FROM boards
  WHERE n_rows IS NOT NULL AND n_cols IS NOT NULL AND n_rows >= 1 AND n_cols >= 1
),
cells AS (
  SELECT DISTINCT bc.board_id, bc.r, bc.c, vb.n_rows, vb.n_cols
  FROM board_cells bc JOIN vb ON bc.board_id = vb.board_id
  WHERE bc.r IS NOT NULL AND bc.c IS NOT NULL
    AND bc.r >= 0 AND bc.r < vb.n_rows AND bc.c >= 0 AND bc.c < vb.n_cols
),
vals AS (
  SELECT d.board_id, d.r, d.c, vb.n_rows, vb.n_cols, CAST(coalesce(sum(d.v), 0) AS BIGINT) AS v
  FROM (SELECT DISTINCT * FROM board_cells) d JOIN vb ON d.board_id = vb.board_id
  WHERE d.r IS NOT NULL AND d.c IS NOT NULL
    AND d.r >= 0 AND d.r < vb.n_rows AND d.c >= 0 AND d.c < vb.n_cols
  GROUP BY ALL
),
offs AS (SELECT a.unnest AS dr, b.unnest AS dc FROM unnest([-1, 0, 1]) a, unnest([-1, 0, 1]) b)
"""


def _counts(src: str, name: str) -> str:
    """CTEs ``{name}_cand`` and ``{name}``: every in-bounds position next to or on a
    cell of ``src`` with ``occ`` and ``n`` (cells among its eight neighbours)."""
    return f"""
{name}_cand AS (
  SELECT DISTINCT s.board_id, s.r + o.dr AS r, s.c + o.dc AS c, s.n_rows, s.n_cols
  FROM {src} s, offs o
  WHERE s.r + o.dr >= 0 AND s.r + o.dr < s.n_rows AND s.c + o.dc >= 0 AND s.c + o.dc < s.n_cols
),
{name} AS (
  SELECT p.board_id, p.r, p.c, p.n_rows, p.n_cols,
         bool_or(q.r = p.r AND q.c = p.c) AS occ,
         CAST(count(*) FILTER (WHERE NOT (q.r = p.r AND q.c = p.c)) AS BIGINT) AS n
  FROM {name}_cand p JOIN {src} q
    ON q.board_id = p.board_id AND q.r BETWEEN p.r - 1 AND p.r + 1 AND q.c BETWEEN p.c - 1 AND p.c + 1
  GROUP BY ALL
)"""


def _pass(src: str, name: str, keep: tuple[int, int], add: tuple[int, int] | None) -> str:
    born = f"OR (NOT occ AND n BETWEEN {add[0]} AND {add[1]})" if add else ""
    return _counts(src, f"{name}_nb") + f""",
{name} AS (
  SELECT board_id, r, c, n_rows, n_cols FROM {name}_nb
  WHERE (occ AND n BETWEEN {keep[0]} AND {keep[1]}) {born}
)"""


def _chain(keep, add, k: int) -> str:
    parts, src = [], "cells"
    for i in range(1, k + 1):
        parts.append(_pass(src, f"s{i}", keep, add))
        src = f"s{i}"
    return ",".join(parts)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join([_BASE, *ctes])


ISOLATED_CELLS = _with(_counts("cells", "nb")) + """
SELECT board_id, r, c FROM nb WHERE occ AND n = 0"""

TO_CELLS = """
SELECT board_id, CAST(floor(x) AS BIGINT) AS r, CAST(floor(y) AS BIGINT) AS c, count(*) AS v
FROM grid_points
WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
GROUP BY ALL"""

CLIP = _with() + "SELECT board_id, r, c FROM cells"

TRANSLATE = """
SELECT DISTINCT board_id, r + 1 AS r, c AS c FROM board_cells WHERE r IS NOT NULL AND c IS NOT NULL"""

EXPAND_NEIGHBORS = _with() + """
SELECT s.board_id, s.r + o.dr AS r, s.c + o.dc AS c, CAST(o.dr AS BIGINT) AS dr, CAST(o.dc AS BIGINT) AS dc
FROM cells s, offs o
WHERE NOT (o.dr = 0 AND o.dc = 0)
  AND s.r + o.dr >= 0 AND s.r + o.dr < s.n_rows AND s.c + o.dc >= 0 AND s.c + o.dc < s.n_cols"""

NEIGHBOR_COUNTS = _with(_counts("cells", "nb")) + """
SELECT board_id, r, c, n FROM nb WHERE n >= 1"""

ANNOTATE_NEIGHBORS = _with() + """
SELECT a.board_id, a.r, a.c, a.v,
       CAST(count(b.r) AS BIGINT) AS n
FROM vals a LEFT JOIN cells b
  ON b.board_id = a.board_id AND b.r BETWEEN a.r - 1 AND a.r + 1 AND b.c BETWEEN a.c - 1 AND a.c + 1
 AND NOT (b.r = a.r AND b.c = a.c)
GROUP BY a.board_id, a.r, a.c, a.v"""

POPULATION = _with() + """
SELECT vb.board_id, CAST(count(cells.r) AS BIGINT) AS n_cells
FROM vb LEFT JOIN cells ON cells.board_id = vb.board_id GROUP BY vb.board_id"""

KEEP_SUPPORTED = _with(_counts("cells", "nb")) + """
SELECT board_id, r, c FROM nb WHERE occ AND n BETWEEN 2 AND 3"""

FIND_GAPS = _with(_counts("cells", "nb")) + """
SELECT board_id, r, c, n FROM nb WHERE NOT occ AND n BETWEEN 3 AND 3"""

CLASSIFY_CELLS = _with(_counts("cells", "nb")) + """
SELECT board_id, r, c, n,
       CASE WHEN occ AND n < 2 THEN 'sparse' WHEN occ AND n > 3 THEN 'crowded'
            WHEN occ THEN 'kept' ELSE 'added' END AS label
FROM nb WHERE occ OR n = 3"""

APPLY_RULE = _with(_chain((2, 3), (3, 3), 1)) + "\nSELECT board_id, r, c FROM s1"

ITERATE_RULE = _with(_chain((2, 3), (3, 3), 4)) + "\nSELECT board_id, r, c FROM s4"

MAJORITY_SMOOTH = _with(_chain((4, 8), (5, 8), 3)) + "\nSELECT board_id, r, c FROM s3"

DESPECKLE = _with(_chain((1, 8), None, 1)) + "\nSELECT board_id, r, c FROM s1"

DILATE_CELLS = _with(_chain((0, 8), (1, 8), 1)) + "\nSELECT board_id, r, c FROM s1"

ERODE_CELLS = _with(_chain((8, 8), None, 1)) + "\nSELECT board_id, r, c FROM s1"

CLOSE_GAPS = _with(_pass("cells", "d1", (0, 8), (1, 8)), _pass("d1", "e1", (8, 8), None)) + """
SELECT board_id, r, c FROM e1"""

OPEN_CELLS = _with(_pass("cells", "e1", (8, 8), None), _pass("e1", "d1", (0, 8), (1, 8))) + """
SELECT board_id, r, c FROM d1"""

POPULATION_HISTORY = _with(
    _chain((2, 3), (3, 3), 4),
    """
states AS (
  SELECT 0 AS pass, board_id FROM cells UNION ALL SELECT 1, board_id FROM s1
  UNION ALL SELECT 2, board_id FROM s2 UNION ALL SELECT 3, board_id FROM s3
  UNION ALL SELECT 4, board_id FROM s4
)""",
) + """
SELECT vb.board_id, CAST(p.pass AS BIGINT) AS pass,
       CAST(count(st.board_id) AS BIGINT) AS n_cells
FROM vb CROSS JOIN (SELECT unnest(range(0, 5)) AS pass) p
LEFT JOIN states st ON st.board_id = vb.board_id AND st.pass = p.pass
GROUP BY ALL"""

MERGE_CELLS = _with() + """
SELECT board_id, r, c FROM cells UNION SELECT board_id, r + 1, c FROM cells"""

DENSIFY = _with() + """
SELECT vb.board_id, CAST(rr.r AS BIGINT) AS r, CAST(cc.c AS BIGINT) AS c, coalesce(vals.v, 0) AS v
FROM vb, LATERAL (SELECT unnest(range(0, vb.n_rows)) AS r) rr, LATERAL (SELECT unnest(range(0, vb.n_cols)) AS c) cc
LEFT JOIN vals ON vals.board_id = vb.board_id AND vals.r = rr.r AND vals.c = cc.c"""

FOCAL_SUM = _with(
    """
pos AS (
  SELECT vb.board_id, CAST(rr.r AS BIGINT) AS r, CAST(cc.c AS BIGINT) AS c
  FROM vb, LATERAL (SELECT unnest(range(0, vb.n_rows)) AS r) rr, LATERAL (SELECT unnest(range(0, vb.n_cols)) AS c) cc
)"""
) + """
SELECT p.board_id, p.r, p.c, CAST(coalesce(sum(q.v), 0) AS BIGINT) AS focal_sum
FROM pos p LEFT JOIN vals q
  ON q.board_id = p.board_id AND q.r BETWEEN p.r - 1 AND p.r + 1 AND q.c BETWEEN p.c - 1 AND p.c + 1
 AND NOT (q.r = p.r AND q.c = p.c)
GROUP BY p.board_id, p.r, p.c"""

RENDER_ROWS = _with(
    """
win AS (
  SELECT board_id, greatest(0, 0) AS lo_r, least(7, n_rows - 1) AS hi_r,
         greatest(0, 0) AS lo_c, least(7, n_cols - 1) AS hi_c FROM vb
),
grid AS (
  SELECT w.board_id, rr.r, cc.c
  FROM win w, LATERAL (SELECT unnest(range(w.lo_r, w.hi_r + 1)) AS r) rr,
       LATERAL (SELECT unnest(range(w.lo_c, w.hi_c + 1)) AS c) cc
),
occ AS (SELECT DISTINCT board_id, r, c FROM board_cells)"""
) + """
SELECT g.board_id, CAST(g.r AS BIGINT) AS r,
       string_agg(CASE WHEN o.r IS NULL THEN '.' ELSE 'X' END, '' ORDER BY g.c) AS line
FROM grid g LEFT JOIN occ o ON o.board_id = g.board_id AND o.r = g.r AND o.c = g.c
GROUP BY g.board_id, g.r"""

_MATCH = """
shape AS (SELECT r, c FROM shapes WHERE shape_id = 'block'),
ext AS (SELECT max(r) AS mr, max(c) AS mc, count(*) AS n_expected FROM shape),
expected AS (
  SELECT vb.board_id, s.r + vb.n_rows - 1 - ext.mr AS r, s.c + vb.n_cols - 1 - ext.mc AS c
  FROM vb, shape s, ext
),
m AS (
  SELECT vb.board_id, vb.n_rows, vb.n_cols,
    (SELECT count(*) FROM cells WHERE cells.board_id = vb.board_id) AS n_cells,
    (SELECT n_expected FROM ext) AS n_expected,
    (SELECT count(*) FROM expected e JOIN cells ce ON ce.board_id = e.board_id AND ce.r = e.r AND ce.c = e.c
      WHERE e.board_id = vb.board_id) AS n_matched
  FROM vb
)"""

MATCH_PATTERN = _with(_MATCH) + """
SELECT board_id, CAST(n_cells AS BIGINT) AS n_cells, CAST(n_expected AS BIGINT) AS n_expected,
       CAST(n_matched AS BIGINT) AS n_matched,
       (n_cells = n_expected AND n_matched = n_expected) AS is_exact
FROM m"""

SUMMARIZE_GRIDS = _with(_MATCH) + """
SELECT board_id, n_rows, n_cols, CAST(n_cells AS BIGINT) AS n_cells,
       (n_cells = n_expected AND n_matched = n_expected) AS is_exact,
       CAST(json_object('board_id', board_id, 'n_rows', n_rows, 'n_cols', n_cols, 'n_cells', n_cells,
                        'is_exact', (n_cells = n_expected AND n_matched = n_expected)) AS VARCHAR) AS record
FROM m"""

NEIGHBOR_HISTOGRAM = _with(_counts("cells", "nb")) + """
SELECT board_id, n, count(*) AS n_cells FROM nb WHERE occ GROUP BY ALL"""

BOARD_BOUNDS = _with() + """
SELECT board_id, min(r) AS min_r, max(r) AS max_r, min(c) AS min_c, max(c) AS max_c, count(*) AS n_cells
FROM cells GROUP BY board_id"""

EDGE_CELLS = _with() + """
SELECT board_id, r, c FROM cells WHERE r = 0 OR c = 0 OR r = n_rows - 1 OR c = n_cols - 1"""

TOP_CELLS_BY_VALUE = _with() + """
SELECT board_id, rank, r, c, v FROM (
  SELECT board_id, r, c, v, CAST(row_number() OVER (PARTITION BY board_id ORDER BY v DESC, r, c) AS BIGINT) AS rank
  FROM vals) WHERE rank <= 10"""

TILE_ROLLUP = _with() + """
SELECT board_id, CAST(floor(r / 16) AS BIGINT) AS tr, CAST(floor(c / 16) AS BIGINT) AS tc,
       count(*) AS n_cells, CAST(sum(v) AS BIGINT) AS v_sum
FROM vals GROUP BY ALL"""

HOT_TILES = _with() + """
SELECT board_id, row_number() OVER (PARTITION BY board_id ORDER BY n_cells DESC, tr, tc) AS rank, tr, tc, n_cells
FROM (SELECT board_id, r // 16 AS tr, c // 16 AS tc, count(*) AS n_cells FROM cells GROUP BY ALL)
QUALIFY rank <= 10"""

REPEATED_BOARDS = _with(
    """
corner AS (SELECT board_id, min(r) AS r0, min(c) AS c0 FROM cells GROUP BY board_id),
outline AS (
  SELECT board_id, r0, c0, list((r - r0, c - c0) ORDER BY r, c) AS places
  FROM cells JOIN corner USING (board_id) GROUP BY ALL
)"""
) + """
SELECT board_id, first_value(board_id) OVER w AS first_board_id, count(*) OVER (PARTITION BY places) AS n_boards,
       r0 - first_value(r0) OVER w AS dr, c0 - first_value(c0) OVER w AS dc
FROM outline WINDOW w AS (PARTITION BY places ORDER BY board_id)"""

PASS_DIFF = _with(_chain((2, 3), (3, 3), 4)) + " UNION ALL ".join(
    f"""
SELECT board_id, CAST({i} AS BIGINT) AS pass, r, c, '{change}' AS change
FROM (SELECT board_id, r, c FROM {new} EXCEPT SELECT board_id, r, c FROM {old})"""
    for i, before, after in [(1, "cells", "s1"), (2, "s1", "s2"), (3, "s2", "s3"), (4, "s3", "s4")]
    for change, new, old in [("appeared", after, before), ("disappeared", before, after)]
)

BOUNDARY_CELLS = _with(_counts("cells", "nb")) + """
SELECT board_id, r, c, n FROM nb WHERE occ AND n < 8"""

HOLE_CELLS = _with(_counts("cells", "nb")) + """
SELECT board_id, r, c FROM nb WHERE NOT occ AND n = 8"""

BORN_DIED_COUNTS = _with(_counts("cells", "nb")) + """
SELECT vb.board_id,
  CAST(count(*) FILTER (WHERE nb.occ AND nb.n < 2) AS BIGINT) AS n_sparse,
  CAST(count(*) FILTER (WHERE nb.occ AND nb.n > 3) AS BIGINT) AS n_crowded,
  CAST(count(*) FILTER (WHERE nb.occ AND nb.n BETWEEN 2 AND 3) AS BIGINT) AS n_kept,
  CAST(count(*) FILTER (WHERE NOT nb.occ AND nb.n = 3) AS BIGINT) AS n_added
FROM vb LEFT JOIN nb ON nb.board_id = vb.board_id GROUP BY vb.board_id"""

LOCATE_PATTERN = _with(
    """
shape AS (SELECT r, c FROM shapes WHERE shape_id = 'block'),
anchor AS (SELECT r, c FROM shape ORDER BY r, c LIMIT 1),
cand AS (SELECT DISTINCT ce.board_id, ce.r - a.r AS dr, ce.c - a.c AS dc FROM cells ce, anchor a)"""
) + """
SELECT k.board_id, k.dr, k.dc FROM cand k
WHERE NOT EXISTS (
  SELECT 1 FROM shape s WHERE NOT EXISTS (
    SELECT 1 FROM cells ce WHERE ce.board_id = k.board_id AND ce.r = s.r + k.dr AND ce.c = s.c + k.dc))"""

SHAPE_CENSUS = _with(
    """
anchor AS (SELECT shape_id, min(r) AS ar FROM shapes GROUP BY shape_id),
anchor2 AS (SELECT s.shape_id, s.r, min(s.c) AS c FROM shapes s JOIN anchor a ON a.shape_id = s.shape_id AND s.r = a.ar GROUP BY ALL),
size AS (SELECT shape_id, count(*) AS k FROM shapes GROUP BY shape_id),
cand AS (SELECT DISTINCT a.shape_id, ce.board_id, ce.r - a.r AS dr, ce.c - a.c AS dc FROM cells ce, anchor2 a),
hits AS (
  SELECT k.shape_id, k.board_id, k.dr, k.dc, count(*) AS h
  FROM cand k JOIN shapes s ON s.shape_id = k.shape_id
  JOIN cells ce ON ce.board_id = k.board_id AND ce.r = s.r + k.dr AND ce.c = s.c + k.dc
  GROUP BY ALL
)"""
) + """
SELECT h.board_id, h.shape_id, count(*) AS n_placements
FROM hits h JOIN size z ON z.shape_id = h.shape_id AND h.h = z.k GROUP BY ALL"""

CELL_QUALITY_REPORT = """
WITH cls AS (
  SELECT bc.*, CASE
    WHEN bc.r IS NULL OR bc.c IS NULL THEN 'null_coord'
    WHEN b.board_id IS NULL THEN 'unknown_board'
    WHEN b.n_rows IS NULL OR b.n_cols IS NULL OR b.n_rows < 1 OR b.n_cols < 1 THEN 'invalid_board'
    WHEN bc.r < 0 OR bc.r >= b.n_rows OR bc.c < 0 OR bc.c >= b.n_cols THEN 'out_of_bounds'
    ELSE 'in_bounds' END AS k
  FROM board_cells bc LEFT JOIN boards b ON b.board_id = bc.board_id
)
SELECT board_id,
  count(*) AS n_rows_raw,
  count(*) FILTER (WHERE k = 'null_coord') AS n_null_coord,
  count(*) FILTER (WHERE k = 'unknown_board') AS n_unknown_board,
  count(*) FILTER (WHERE k = 'invalid_board') AS n_invalid_board,
  count(*) FILTER (WHERE k = 'out_of_bounds') AS n_out_of_bounds,
  count(*) FILTER (WHERE k = 'in_bounds') AS n_in_bounds,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT board_id, r, c, v, loaded_at FROM board_cells d
                                    WHERE d.board_id = cls.board_id)) AS n_repeated,
  count(DISTINCT (r, c)) FILTER (WHERE k = 'in_bounds') AS n_cells
FROM cls GROUP BY board_id"""

POINTS_QUALITY_REPORT = """
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY point_id
      ORDER BY ingested_at NULLS FIRST, board_id NULLS FIRST, x NULLS FIRST, y NULLS FIRST,
               weight NULLS FIRST, sensor NULLS FIRST, observed_at NULLS FIRST) AS rn
    FROM grid_points) WHERE rn = 1
),
cls AS (
  SELECT f.*, CASE
    WHEN f.x IS NULL OR f.y IS NULL OR NOT isfinite(f.x) OR NOT isfinite(f.y) THEN 'bad_coord'
    WHEN b.board_id IS NULL OR b.n_rows IS NULL OR b.n_cols IS NULL OR b.n_rows < 1 OR b.n_cols < 1 THEN 'unmatched_board'
    WHEN floor(f.x) < 0 OR floor(f.x) >= b.n_rows OR floor(f.y) < 0 OR floor(f.y) >= b.n_cols THEN 'out_of_bounds'
    ELSE 'binned' END AS k
  FROM firsts f LEFT JOIN boards b ON b.board_id = f.board_id
),
raw AS (SELECT board_id, count(*) AS n_rows_raw FROM grid_points GROUP BY board_id),
per AS (
  SELECT board_id, count(*) AS n_points,
    count(*) FILTER (WHERE k = 'bad_coord') AS n_bad_coord,
    count(*) FILTER (WHERE k = 'unmatched_board') AS n_unmatched_board,
    count(*) FILTER (WHERE k = 'out_of_bounds') AS n_out_of_bounds,
    count(*) FILTER (WHERE k = 'binned') AS n_binned,
    count(*) FILTER (WHERE ingested_at > observed_at + INTERVAL 1 HOUR) AS n_late
  FROM cls GROUP BY board_id
)
SELECT raw.board_id, raw.n_rows_raw, coalesce(n_points, 0) AS n_points, coalesce(n_bad_coord, 0) AS n_bad_coord,
  coalesce(n_unmatched_board, 0) AS n_unmatched_board, coalesce(n_out_of_bounds, 0) AS n_out_of_bounds,
  coalesce(n_binned, 0) AS n_binned, coalesce(n_late, 0) AS n_late
FROM raw LEFT JOIN per ON per.board_id = raw.board_id"""

BOARD_VALIDATION = """
WITH usage AS (SELECT board_id, count(*) AS n FROM board_cells GROUP BY board_id)
SELECT b.board_id, 'null_extent' AS problem, coalesce(u.n, 0) AS n_rows_raw
FROM boards b LEFT JOIN usage u ON u.board_id = b.board_id WHERE b.n_rows IS NULL OR b.n_cols IS NULL
UNION ALL
SELECT b.board_id, 'nonpositive_extent', coalesce(u.n, 0)
FROM boards b LEFT JOIN usage u ON u.board_id = b.board_id
WHERE b.n_rows IS NOT NULL AND b.n_cols IS NOT NULL AND (b.n_rows < 1 OR b.n_cols < 1)
UNION ALL
SELECT u.board_id, 'unregistered', u.n FROM usage u WHERE u.board_id NOT IN (SELECT board_id FROM boards)"""

# Analysis name -> SQL statement.
GRID_SQL = {
    "isolated_cells_job": ISOLATED_CELLS,
    "to_cells": TO_CELLS,
    "clip": CLIP,
    "translate": TRANSLATE,
    "expand_neighbors": EXPAND_NEIGHBORS,
    "neighbor_counts": NEIGHBOR_COUNTS,
    "annotate_neighbors": ANNOTATE_NEIGHBORS,
    "population": POPULATION,
    "keep_supported": KEEP_SUPPORTED,
    "find_gaps": FIND_GAPS,
    "classify_cells": CLASSIFY_CELLS,
    "apply_rule": APPLY_RULE,
    "iterate_rule": ITERATE_RULE,
    "majority_smooth": MAJORITY_SMOOTH,
    "despeckle": DESPECKLE,
    "dilate_cells": DILATE_CELLS,
    "erode_cells": ERODE_CELLS,
    "close_gaps": CLOSE_GAPS,
    "open_cells": OPEN_CELLS,
    "population_history": POPULATION_HISTORY,
    "merge_cells": MERGE_CELLS,
    "densify": DENSIFY,
    "focal_sum": FOCAL_SUM,
    "render_rows": RENDER_ROWS,
    "match_pattern": MATCH_PATTERN,
    "summarize_grids": SUMMARIZE_GRIDS,
    "neighbor_histogram": NEIGHBOR_HISTOGRAM,
    "board_bounds": BOARD_BOUNDS,
    "edge_cells": EDGE_CELLS,
    "top_cells_by_value": TOP_CELLS_BY_VALUE,
    "tile_rollup": TILE_ROLLUP,
    "hot_tiles": HOT_TILES,
    "repeated_boards": REPEATED_BOARDS,
    "pass_diff": PASS_DIFF,
    "boundary_cells": BOUNDARY_CELLS,
    "hole_cells": HOLE_CELLS,
    "born_died_counts": BORN_DIED_COUNTS,
    "locate_pattern": LOCATE_PATTERN,
    "shape_census": SHAPE_CENSUS,
    "cell_quality_report": CELL_QUALITY_REPORT,
    "points_quality_report": POINTS_QUALITY_REPORT,
    "board_validation": BOARD_VALIDATION,
}

# Open connections at every arrival, as a running sum over arrivals and replies.
PEAK_CONNECTIONS = """
WITH asked AS (SELECT request_id, min(received_at) AS a FROM run_requests GROUP BY 1),
answered AS (SELECT request_id, min(replied_at) AS b FROM run_replies GROUP BY 1),
open AS (SELECT a, b FROM asked JOIN answered USING (request_id) WHERE b > a),
moments AS (
  SELECT t, sum(d) AS d, sum(s) AS s
  FROM (SELECT a AS t, 1 AS d, 1 AS s FROM open UNION ALL SELECT b, -1, 0 FROM open) GROUP BY t
),
counted AS (SELECT t, s, sum(d) OVER (ORDER BY t) AS n FROM moments)
SELECT CAST(date_trunc('hour', t) AS TIMESTAMP) AS hour, CAST(sum(s) AS BIGINT) AS n_arrived,
  CAST(max(n) AS BIGINT) AS peak_open, arg_min(t, (-n, t)) AS peak_at
FROM counted WHERE s > 0 GROUP BY 1"""

UNANSWERED_REQUESTS = """
WITH asked AS (
  SELECT request_id, min((received_at, client)) AS q FROM run_requests WHERE body <> '' GROUP BY 1
),
answered AS (SELECT request_id, min(replied_at) AS replied_at FROM run_replies GROUP BY 1)
SELECT request_id, q[1] AS received_at, q[2] AS client, replied_at,
  date_diff('microsecond', q[1], replied_at) AS waited_us
FROM asked LEFT JOIN answered USING (request_id)
WHERE replied_at IS NULL OR date_diff('microsecond', q[1], replied_at) > 300000000"""

CELL_HISTORY = """
WITH loads AS (
  SELECT b.board_id, r, c, b.loaded_at, max(v) AS v
  FROM board_cells b JOIN boards USING (board_id)
  WHERE n_rows >= 1 AND n_cols >= 1 AND r >= 0 AND r < n_rows AND c >= 0 AND c < n_cols AND v IS NOT NULL
  GROUP BY ALL
),
changes AS (
  SELECT *, lag(v) OVER (PARTITION BY board_id, r, c ORDER BY loaded_at) AS before FROM loads
  QUALIFY before IS DISTINCT FROM v
)
SELECT board_id, r, c, loaded_at AS valid_from,
  lead(loaded_at) OVER (PARTITION BY board_id, r, c ORDER BY loaded_at) AS valid_to, v
FROM changes"""

#: What jobs and run analyses return.
JOB_SQL = {
    "peak_connections": PEAK_CONNECTIONS,
    "stream_unanswered_requests": UNANSWERED_REQUESTS,
    "cell_history_job": CELL_HISTORY,
}
