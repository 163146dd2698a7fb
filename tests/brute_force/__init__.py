"""Brute-force reference implementations of jobs that SQL cannot express. Each takes the data directory and returns the expected rows."""
