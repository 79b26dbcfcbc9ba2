"""Reusable DataFrame operators: reject tagging, deduplication, key and
constraint checks, column handling and profiling."""
