"""Utilities for running on large clusters: shared scratch space, skew-tolerant joins and parallel writes."""
