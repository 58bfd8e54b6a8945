"""Structured Streaming jobs that keep totals, features, forecasts and scores up to date.

Late lines and duplicates may arrive with unbounded delay, so there are no watermarks: seen line IDs stay in
the state store, which uses RocksDB and is therefore not limited by executor memory.
"""
