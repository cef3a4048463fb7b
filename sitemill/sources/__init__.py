"""Read input tables, export files and manage stored tables."""
