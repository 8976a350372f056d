"""Spark utilities shared by the operators: file I/O, scratch space, broadcasts, skew and sums."""
