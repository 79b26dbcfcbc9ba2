"""Readers: named Parquet table sets, CSV and JSON-lines deliveries, manifests."""
