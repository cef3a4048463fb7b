"""Nearest-neighbour indexing and principal component analysis for embeddings."""
