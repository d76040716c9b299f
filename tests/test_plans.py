"""Plan shape: the fused pass stays in the JVM and shuffles once per pass."""

import os

from gridlens import operators as ops
from gridlens.operators.rules import LIFE
from gridlens.sources import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _cells(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    boards = read_table(spark, base, "boards")
    return ops.clean_cells(read_table(spark, base, "board_cells"), boards)


def test_fused_passes_have_no_python_and_one_exchange_each(spark, data_root):
    base_plan = _plan(_cells(spark, data_root))
    base = base_plan.count("Exchange")
    for k in (1, 2, 3):
        plan = _plan(ops.iterate_rule(_cells(spark, data_root), LIFE, k))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert plan.count("Exchange hashpartitioning") - base_plan.count("Exchange hashpartitioning") == k
    assert base >= 1


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = _cells(spark, data_root)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<board_id:string,r:bigint,c:bigint>" in text
    assert "IsNotNull(r)" in text


def test_top_cells_limits_before_the_shuffle(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    boards = read_table(spark, base, "boards")
    values = ops.cell_values(read_table(spark, base, "board_cells"), boards)
    plan = _plan(ops.top_cells_by_value(values, 10))
    assert "WindowGroupLimit" in plan


def test_cell_aggregate_never_reuses_board_partitioning(spark, data_root):
    """With the board table too big to broadcast, the join is partitioned by board
    only; the neighbour aggregate must still shuffle on the full position key so
    that one large board is spread over many tasks."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = _plan(ops.isolated_cells(_cells(spark, data_root)))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(board_id" in line]
    assert any("n_rows" in line and "n_cols" in line for line in exchanges)
