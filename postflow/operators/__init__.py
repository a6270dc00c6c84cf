"""DataFrame transforms.  Each takes and returns DataFrames; none collects rows."""
