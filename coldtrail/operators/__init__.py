"""DataFrame operators.  Each takes and returns DataFrames and works on batch and streaming input."""
