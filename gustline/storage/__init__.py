"""Storage layer: lake tables, table maintenance, and scratch space for intermediate results."""
