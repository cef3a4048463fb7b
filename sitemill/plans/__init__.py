"""Utilities for controlling query execution: lineage truncation and parallelism."""
