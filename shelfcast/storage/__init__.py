"""Storage for intermediate results, job outputs and state."""
