"""DataFrame operators: each takes and returns DataFrames and does no I/O."""
