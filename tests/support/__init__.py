"""Test helpers: synthetic tables, brute-force reference implementations and result comparison."""
