"""Table readers and binning of raw rows into board cells."""

from gridlens.sources.points import bin_points, latest_point_rows, to_cells
from gridlens.sources.tables import SCHEMAS, read_table, read_tables, table_path

__all__ = [
    "SCHEMAS",
    "bin_points",
    "latest_point_rows",
    "read_table",
    "read_tables",
    "table_path",
    "to_cells",
]
