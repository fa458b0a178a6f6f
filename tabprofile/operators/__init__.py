"""DataFrame operators of the profiler: each takes and returns DataFrames."""
