"""Pure-Python reference implementations of the loads, run batch by batch and row by row."""
