"""Slow, row-by-row reference implementations that define each job's expected output. They share no code with the library."""
