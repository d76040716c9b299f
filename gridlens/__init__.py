"""gridlens: neighbourhood analytics on large, sparse 2-D boards with PySpark.

Bin any table into board cells, count each cell's occupied neighbours, find
isolated cells, gaps and holes, run neighbour-count rules (despeckle,
majority smoothing, dilation, erosion, or the classic survive-2-3/born-3
rule) for one or many passes, compare boards with expected shapes, and
export dense rasters and per-board summaries. Companion jobs validate JSON
run requests, parse engine replies and turn timing marks into durations.
"""

__version__ = "0.1.0"
