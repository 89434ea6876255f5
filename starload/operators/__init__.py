"""DataFrame transforms of the loader. Each takes and returns DataFrames."""
