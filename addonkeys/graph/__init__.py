"""Iterative algorithms on the ownership graph and on chains of reused guids.

These functions are eager: calling them triggers Spark jobs. Each iteration is materialized to the
shared scratch directory, so losing an executor recomputes at most one iteration. Only counts are
collected to the driver.
"""
