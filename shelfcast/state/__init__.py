"""Persisted tables that are updated incrementally in batches. Every step is safe to interrupt and rerun."""
