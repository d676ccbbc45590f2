"""Whole runs: stage chaining, resuming, incremental refresh."""
