"""Algorithms on the article link graph."""
