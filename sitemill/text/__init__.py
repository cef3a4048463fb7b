"""Word statistics and pattern search over a text collection."""
