"""Shared test helpers: row builders, comparisons and brute-force implementations of the jobs."""
