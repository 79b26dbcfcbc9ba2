"""Structured Streaming jobs over the order feed.

Each job reads the feed as a file stream, keeps its progress in a checkpoint
folder and writes every micro-batch as a partition of its own, so running a
batch again after a failure gives the same tables.
"""
